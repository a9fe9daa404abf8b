"""Stage the customer sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.text import map_codes, normalize_dni
from trastienda.plans.reporting import Report, report
from trastienda.schemas.codes import GENDERS
from trastienda.schemas.raw import CUSTOMER_SHEET
from trastienda.schemas.staged import STAGED_CUSTOMERS
from trastienda.sources.cells import is_column_absent
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.staging import Staging
from trastienda.sources.tables import Tables


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Normalize national ids (DNI) and map gender codes to warehouse values, keeping all rows."""
    return raw_customers.select(
        "seq",
        F.col("nombre").alias("first_name"),
        F.col("apellido").alias("last_name"),
        normalize_dni("dni").alias("dni"),
        "email",
        F.col("fecha_nacimiento").alias("birth_date"),
        F.col("direccion").alias("address"),
        F.col("id_localidad").alias("locality_id"),
        F.col("fecha_alta").alias("signup_date"),
        map_codes("genero", GENDERS).alias("gender"),
        is_column_absent(raw_customers, "fecha_alta").alias("signup_omitted"),
    )


def stage_customers(input_path: str, staging: Staging) -> Report:
    """Stage a customer sheet. Only rows with unparseable cells are quarantined."""
    source = read_raw(staging.spark, input_path, CUSTOMER_SHEET)
    staged_count = staging.write(STAGED_CUSTOMERS, clean_customers(source.rows))
    rejected_count = 0
    if source.unreadable is not None:
        rejected_count = staging.quarantine("stage_customers", source.unreadable)
    return report("stage_customers", customers=staged_count, rejected=rejected_count)


def transform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer sheet and return the staged rows."""
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging()
    stage_customers(tables.raw_path(CUSTOMER_SHEET), staging)
    return staging.read(STAGED_CUSTOMERS).drop("signup_omitted")
