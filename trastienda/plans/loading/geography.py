"""Load provinces and localities from saved geography service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.frames import repartition_if_few_splits, union_all
from trastienda.operators.lookups import join_parent, resolve_key
from trastienda.operators.merge import insert_missing
from trastienda.plans.reporting import Report, report
from trastienda.schemas.model import Table
from trastienda.schemas.raw import GEO_RESPONSES
from trastienda.schemas.stored import LOCALITIES, PROVINCES
from trastienda.session import run_concurrently
from trastienda.sources.geo_json import with_place_names
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.scratch import materialize
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse


def link_localities(responses: DataFrame, provinces: DataFrame) -> DataFrame:
    """Look up each response's requested `provincia_id`, rejecting localities with no match."""
    joined = resolve_key(responses, provinces, {"provincia": "nombre"}, "provincia_id")
    is_orphan = (F.col("recurso") == LOCALITIES.name) & F.isnull("provincia_id")
    return joined.withColumn(
        "reason", F.coalesce("reason", F.when(is_orphan, "unknown_province"))
    )


def add_geography(input_path: str, staging: Staging, warehouse: Warehouse) -> Report:
    """Insert missing provinces and localities, and quarantine invalid responses.

    Provinces are committed first and are not rolled back if the locality load fails.
    """
    source = read_raw(warehouse.spark, input_path, GEO_RESPONSES)
    responses = materialize(
        with_place_names(repartition_if_few_splits(source.rows, "cuerpo"))
    )
    name = F.explode("names").alias("nombre")

    def insert(table: Table, incoming: DataFrame) -> int:
        new_rows = insert_missing(
            warehouse.read(table), incoming, warehouse.last_id(table)
        )
        with warehouse.transaction() as transaction:
            return transaction.append(table, new_rows).count

    provinces = insert(
        PROVINCES, responses.filter(F.col("recurso") == PROVINCES.name).select(name)
    )

    validated = link_localities(responses, warehouse.read(PROVINCES))
    accepted = validated.filter(
        (F.col("recurso") == LOCALITIES.name) & F.isnull("reason")
    )
    quarantine_input = validated.select(*GEO_RESPONSES.columns, "reason")
    localities, rejected = run_concurrently(
        warehouse.spark,
        lambda: insert(LOCALITIES, accepted.select("provincia_id", name)),
        lambda: staging.quarantine(
            "load_geography", quarantine_input, source.unreadable
        ),
    )
    return report(
        "load_geography", provinces=provinces, localities=localities, rejected=rejected
    )


def load_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved responses, and return all existing and new provinces and localities."""
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse()
    last_province_id = warehouse.last_id(PROVINCES)
    last_locality_id = warehouse.last_id(LOCALITIES)
    add_geography(tables.raw_path(GEO_RESPONSES), tables.trial_staging(), warehouse)

    provinces = warehouse.read(PROVINCES).withColumn(
        "province", F.lit(None).cast("string")
    )
    localities = join_parent(
        warehouse.read(LOCALITIES), provinces, "provincia_id", province="nombre"
    )
    kinds = [
        ("province", provinces, last_province_id),
        ("locality", localities, last_locality_id),
    ]
    return union_all(
        df.select(
            F.lit(kind).alias("kind"),
            F.col("nombre").alias("name"),
            "province",
            F.when(F.col("id") <= last_existing_id, F.col("id")).alias("stored_id"),
            "id",
        )
        for kind, df, last_existing_id in kinds
    )
