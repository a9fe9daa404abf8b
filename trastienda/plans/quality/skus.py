"""Suggest corrections for misspelt SKUs whose lines would be dropped during loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.text import normalize_sku
from trastienda.operators.frames import repartition_if_few_splits, union_all
from trastienda.operators.lookups import force_shuffle_join
from trastienda.operators.spelling import find_one_edit_matches
from trastienda.schemas.raw import PURCHASE_EXPORT, POS_EXPORT
from trastienda.schemas.stored import VARIANTS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables


def suggest_sku_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each raw SKU that matches no variant.

    The load drops lines with unknown SKUs. Returns one row per unknown SKU, with its line count,
    the number of stored SKUs one edit away, and the first of those candidates.
    """
    tables = Tables(spark, data_dir)
    stored_skus = tables.read(VARIANTS).select("sku")
    incoming_skus = union_all(
        tables.read(export).select(normalize_sku("sku_variante").alias("sku"))
        for export in (POS_EXPORT, PURCHASE_EXPORT)
    )
    sku_counts = (
        incoming_skus.groupBy("sku")
        .agg(F.count("sku").alias("line_count"))
        .filter("line_count > 0")
    )
    unknown_skus = materialize(
        sku_counts.join(force_shuffle_join(stored_skus), "sku", "left_anti")
    )
    matches = find_one_edit_matches(
        unknown_skus.select("sku"), repartition_if_few_splits(stored_skus, "sku"), "sku"
    )
    return unknown_skus.join(force_shuffle_join(matches), "sku", "left").fillna(
        {"candidates": 0}
    )
