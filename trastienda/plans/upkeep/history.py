"""Change history (SCD Type 2) of customer email and locality, which the upsert overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.frames import union_all
from trastienda.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    row_number,
    running_max,
    running_min,
)
from trastienda.plans.staging.customers import clean_customers
from trastienda.schemas.raw import CUSTOMER_SHEET
from trastienda.schemas.stored import CUSTOMERS
from trastienda.sources.tables import Tables


def build_version_history(
    df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one numbered version per change in the tracked columns, by `seq` with nulls first."""
    groups = OrderedGroups(df, [key], ["seq", *tracked_columns])
    values = F.struct(*tracked_columns)
    with_previous_df = groups.accumulate(
        df,
        previous=running_max(
            F.struct("seq", values.alias("values")), WindowFrame.BEFORE
        ),
    )
    changes = with_previous_df.filter(
        ~values.eqNullSafe(F.col("previous.values"))
    ).drop("previous")
    versions = groups.accumulate(
        changes, version_no=row_number(), to_seq=running_min("seq", WindowFrame.AFTER)
    )
    return versions.selectExpr(
        key,
        "CAST(version_no AS INT) AS version_no",
        *tracked_columns,
        "seq AS from_seq",
        "to_seq",
        "to_seq IS NULL AS is_current",
    )


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the version history of each customer's email and locality.

    The upsert keeps only the latest values. This returns one row per change, valid from `from_seq`
    until `to_seq`, with the stored values as the first version.
    """
    tables = Tables(spark, data_dir)
    existing_df = tables.read(CUSTOMERS).selectExpr(
        "dni", "email", "localidad_id AS locality_id"
    )
    incoming_df = clean_customers(tables.read(CUSTOMER_SHEET)).filter("dni IS NOT NULL")
    combined_df = union_all(
        [existing_df, incoming_df.select("seq", *existing_df.columns)]
    )
    return build_version_history(combined_df, "dni", ["email", "locality_id"])
