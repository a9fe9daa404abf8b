"""Sales staff rosters and seller eligibility per ticket.

The employee table is small and manually maintained, so each branch's staff is joined to its tickets
as a single short array. This avoids join fan-out and re-aggregating the tickets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.draws import DEFAULT_SEED, random_choice
from trastienda.operators.lookups import join_parent, lookup
from trastienda.schemas.codes import SUPERVISOR
from trastienda.schemas.stored import BRANCHES, EMPLOYEES, SALE_HEADERS
from trastienda.sources.tables import Tables


def filter_sales_staff(employees: DataFrame) -> DataFrame:
    """Return employees with a non-null role other than supervisor."""
    return employees.filter(F.col("cargo") != SUPERVISOR)


def _collect_sorted_staff(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields))).alias("staff")


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each branch's sales staff, earliest hire date first.

    Branches with the same name share a row because the POS identifies branches only by name. Null
    hire dates sort last.
    """
    tables = Tables(spark, data_dir)
    staff = filter_sales_staff(tables.read(EMPLOYEES))
    return (
        join_parent(
            staff, tables.read(BRANCHES), "sucursal_id", "inner", branch="nombre"
        )
        .filter("branch IS NOT NULL")
        .groupBy("branch")
        .agg(_collect_sorted_staff(F.isnull("fecha_ingreso"), "fecha_ingreso", "id"))
        .selectExpr(
            "branch",
            "size(staff) AS staff_count",
            "staff.id AS employee_ids",
            "staff.fecha_ingreso AS hire_dates",
        )
    )


def with_eligible_staff(headers: DataFrame, employees: DataFrame) -> DataFrame:
    """Add `eligible_ids` and `eligible_count` for the branch's sales staff hired by the sale date.

    Sales with no eligible staff are dropped.
    """
    staff_by_branch = filter_sales_staff(employees).groupBy("sucursal_id")
    rosters = staff_by_branch.agg(
        _collect_sorted_staff("id", "fecha_ingreso"),
        F.min("fecha_ingreso").alias("opened"),
    )
    sale_date = F.to_date("fecha_hora")
    eligible_employees = F.filter(
        "staff", lambda employee: employee["fecha_ingreso"] <= sale_date
    )
    return (
        lookup(headers, rosters, "sucursal_id", "inner")
        .filter(F.col("opened") <= sale_date)
        .withColumn("eligible_ids", eligible_employees["id"])
        .withColumn("eligible_count", F.size("eligible_ids"))
        .drop("staff", "opened")
    )


def eligible_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ticket's seller against the branch's sales staff as of the sale date.

    Returns one row per ticket that has eligible staff, listing all eligible employee ids.
    """
    tables = Tables(spark, data_dir)
    return with_eligible_staff(
        tables.read(SALE_HEADERS), tables.read(EMPLOYEES)
    ).selectExpr(
        "id AS sale_id",
        "eligible_count",
        "eligible_ids",
        "array_contains(eligible_ids, empleado_id) AS seller_eligible",
    )


def assign_sellers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each ticket to an eligible employee.

    Use this to attribute sales when the recorded seller is unreliable. Assignment is deterministic
    for a given seed.
    """
    tables = Tables(spark, data_dir)
    return with_eligible_staff(
        tables.read(SALE_HEADERS), tables.read(EMPLOYEES)
    ).select(
        F.col("id").alias("sale_id"),
        "eligible_count",
        random_choice("eligible_ids", "id", seed, "seller").alias("employee_id"),
    )
