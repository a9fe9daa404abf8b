"""Streaming upsert of customer sheet rows into the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.operators.lookups import broadcast_if_small
from trastienda.plans.loading.customers import (
    CUSTOMER_DIMENSION,
    validate_customers,
    resolve_email_owners,
    validate_email_ownership,
)
from trastienda.plans.staging.customers import clean_customers
from trastienda.schemas.model import COUNT, ID, TEXT, Field, Table
from trastienda.schemas.raw import CUSTOMER_SHEET
from trastienda.schemas.stored import CUSTOMERS, LOCALITIES
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Transaction, Warehouse
from trastienda.streaming.replay import DEFAULT_BATCHES, replay
from trastienda.streaming.runner import start_file_stream

EMAIL_OWNERS = Table("live_email_owners", Field("email", TEXT), Field("dni", TEXT))
ACCEPTED_ROWS = Table(
    "live_accepted_customers", Field("dni", TEXT), Field("accepted_rows", COUNT)
)
REJECTED_CUSTOMERS = Table(
    "live_rejected_customers",
    Field("seq", ID),
    *CUSTOMERS.without("id").fields,
    Field("reason", TEXT),
)


def start_customer_upsert(
    inbox: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start upserting sheet rows using the batch load's rules. Rows must arrive in `seq` order.

    Email ownership is persisted across micro-batches, so the result doesn't depend on batch
    boundaries. The first batch records the owners of existing emails. Later batches write only
    newly claimed emails and the customers they change.
    """

    def apply_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        prevalidated_df = materialize(
            validate_customers(clean_customers(batch_df), warehouse.read(LOCALITIES))
        )
        recorded_owners_df = materialize(
            read_matching_rows(EMAIL_OWNERS, "email", prevalidated_df, warehouse)
        )
        prior_owners_df = (
            recorded_owners_df
            if warehouse.has(EMAIL_OWNERS)
            else warehouse.read(CUSTOMERS)
        )
        owners_df = materialize(resolve_email_owners(prior_owners_df, prevalidated_df))
        validated_df = materialize(validate_email_ownership(prevalidated_df, owners_df))
        existing_df = read_matching_rows(
            CUSTOMERS, "dni", validated_df.filter("reason IS NULL"), warehouse
        )
        merge_result = CUSTOMER_DIMENSION.merge(
            validated_df, materialize(existing_df), warehouse
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.patch(CUSTOMERS, merge_result.table),
            lambda: transaction.append(
                EMAIL_OWNERS, owners_df.join(recorded_owners_df, "email", "left_anti")
            ),
            lambda: transaction.append(ACCEPTED_ROWS, merge_result.changes),
            lambda: transaction.append(
                REJECTED_CUSTOMERS, validated_df.filter("reason IS NOT NULL")
            ),
        )

    inboxes = {CUSTOMER_SHEET: inbox}
    return start_file_stream("customer_upsert", inboxes, warehouse, apply_batch, every)


def read_matching_rows(
    table: Table, join_key: str, batch_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Read the stored rows whose join key appears in the batch.

    A small batch's keys are broadcast, so unmatched rows are not shuffled.
    """
    keys_df = broadcast_if_small(batch_df.select(join_key).distinct())
    return warehouse.read(
        table, pick=lambda df: df.join(keys_df, join_key, "left_semi")
    )


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the customer sheet as a stream, and return the final customer table."""
    warehouse = replay(
        Tables(spark, data_dir), [CUSTOMER_SHEET], start_customer_upsert, batches
    )
    batch_counts_df = warehouse.read(ACCEPTED_ROWS)
    accepted_counts_df = batch_counts_df.groupBy("dni").agg(
        F.sum("accepted_rows").alias("rows")
    )
    return (
        warehouse.read(CUSTOMERS)
        .join(accepted_counts_df, "dni", "left")
        .selectExpr(
            "dni",
            "nombre AS first_name",
            "apellido AS last_name",
            "fecha_nacimiento AS birth_date",
            "genero AS gender",
            "email",
            "localidad_id AS locality_id",
            "coalesce(`rows`, 0) AS accepted_rows",
            "id",
        )
    )
