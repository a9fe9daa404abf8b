"""Upsert customers by national id. Only email and locality are updated for existing customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.constraints import with_violation
from trastienda.operators.evolution import default_value
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import lookup
from trastienda.plans.loading.dimensions import Dimension
from trastienda.plans.loading.guard import LoadResult
from trastienda.plans.reporting import Report, report
from trastienda.plans.staging.customers import stage_customers
from trastienda.schemas.model import TIME
from trastienda.schemas.raw import CUSTOMER_SHEET
from trastienda.schemas.staged import STAGED_CUSTOMERS
from trastienda.schemas.stored import CUSTOMERS, LOCALITIES
from trastienda.sources.scratch import materialize_with_metrics
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables
from trastienda.sources.warehouse import Warehouse

CUSTOMER_DIMENSION = Dimension(
    "load_customers",
    CUSTOMERS,
    key="dni",
    order="seq",
    mutable=("email", "localidad_id"),
)


def validate_customers(
    staged: DataFrame, localities: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Map staged rows to the warehouse's column names and add each row-level `violation`.

    The sign-up date defaults to `now` if the source sheet omits sign-up dates. A blank date
    stays null.
    """
    default = default_value(CUSTOMERS["fecha_alta"], now or datetime.now())
    signup = F.when(F.col("signup_omitted"), default).otherwise(
        F.col("signup_date").cast(TIME)
    )
    customers = staged.withColumn("fecha_alta", signup).selectExpr(
        "seq",
        "first_name AS nombre",
        "last_name AS apellido",
        "dni",
        "email",
        "birth_date AS fecha_nacimiento",
        "gender AS genero",
        "locality_id AS localidad_id",
        "fecha_alta",
    )
    return with_violation(customers, CUSTOMERS, {LOCALITIES.name: localities})


def resolve_email_owners(existing: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the single `dni` allowed to use each `email`.

    The owner is the customer with that email in `existing`, or else the first valid row to use it.
    An email shared by several existing customers gets a null owner, so nobody may claim it.
    Ownership persists after an email change, which makes the result independent of batch
    boundaries.
    """
    incoming = validated.filter("violation IS NULL").select("email", "dni", "seq")
    is_existing = F.isnull("seq")
    existing_dni = F.when(is_existing, F.col("dni"))
    owner = F.when(F.min(existing_dni) == F.max(existing_dni), F.min(existing_dni))
    return (
        union_all([existing.select("email", "dni"), incoming])
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            F.when(F.bool_or(is_existing), owner)
            .otherwise(F.min_by("dni", "seq"))
            .alias("dni")
        )
    )


def validate_email_ownership(validated: DataFrame, owners: DataFrame) -> DataFrame:
    """Replace `violation` with `reason`, also rejecting rows that use another customer's email."""
    is_taken = F.isnotnull("email") & ~F.col("owner").eqNullSafe(F.col("dni"))
    reason = F.coalesce("violation", F.when(is_taken, "taken:email"))
    with_owner = lookup(validated, owners.withColumnRenamed("dni", "owner"), "email")
    return with_owner.withColumn("reason", reason).drop("violation", "owner")


def screen_staged_customers(
    staged: DataFrame, existing: DataFrame, localities: DataFrame
) -> DataFrame:
    validated = validate_customers(staged, localities)
    return validate_email_ownership(
        validated, resolve_email_owners(existing, validated)
    )


def upsert_customers(
    staging: Staging,
    warehouse: Warehouse,
    strict: bool = False,
    last_locality_id: int | None = None,
    record: str | None = None,
    now: datetime | None = None,
) -> LoadResult:
    """Upsert the staged customers. Locality ids above `last_locality_id` are treated as unknown.

    For idempotency, the load stores a digest of the validated batch and is a no-op if given the
    same batch again: a second run would accept rows whose email the first run released. If
    `record` is set, the metrics are saved under that key in the same commit as the load.
    """
    localities = warehouse.read(LOCALITIES)
    if last_locality_id is not None:
        localities = localities.filter(F.col("id") <= last_locality_id)
    batch = validate_customers(staging.read(STAGED_CUSTOMERS), localities, now)
    # Exclude sign-up times: they may default to the current time and never update an existing row.
    digest = F.bit_xor(
        F.xxhash64(F.to_json(F.struct(*batch.drop("fecha_alta").columns)))
    )
    batch, fingerprint = materialize_with_metrics(
        batch, digest=digest, offered=F.count("*")
    )
    job = CUSTOMER_DIMENSION.job
    existing = warehouse.read(CUSTOMERS)
    if warehouse.notes.get(job) == fingerprint:
        metrics = report(
            job, offered=fingerprint["offered"], inserted=0, updated=0, is_repeat=True
        )
        outcome_cols = {"outcome": F.lit("untouched"), "stored_id": F.col("id")}
        return LoadResult(metrics, existing.withColumns(outcome_cols))

    def build_notes(metrics: Report) -> dict[str, Report]:
        return {job: fingerprint, record: metrics} if record else {job: fingerprint}

    validated = validate_email_ownership(batch, resolve_email_owners(existing, batch))
    return CUSTOMER_DIMENSION.load(validated, staging, warehouse, strict, build_notes)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the customer sheet, and return every customer with its outcome."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    stage_customers(tables.raw_path(CUSTOMER_SHEET), staging)
    return upsert_customers(staging, tables.trial_warehouse()).outcomes.selectExpr(
        "dni",
        "nombre AS first_name",
        "apellido AS last_name",
        "email",
        "fecha_nacimiento AS birth_date",
        "genero AS gender",
        "localidad_id AS locality_id",
        "fecha_alta AS signup_at",
        "outcome",
        "stored_id",
        "id",
    )
