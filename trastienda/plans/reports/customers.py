"""Customer reports: RFM scores, cohort retention and sales by demographic profile."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.rules import first_matching_label
from trastienda.functions.times import (
    completed_years,
    month_start,
    calendar_months_between,
)
from trastienda.operators.calendar import forward_fill_months
from trastienda.operators.lookups import join_parent
from trastienda.operators.ordered import WindowFrame, accumulate, running_sum
from trastienda.plans.views import get_dated_headers
from trastienda.schemas.model import COUNT
from trastienda.schemas.stored import CUSTOMERS, LOCALITIES, PROVINCES, SALE_HEADERS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

SCORE_LEVELS = 5

# Maps each age band to its exclusive upper bound.
AGE_BANDS = {"under 18": 18, "18-29": 30, "30-44": 45, "45-59": 60, "60+": float("inf")}


def compute_rfm(headers: DataFrame) -> DataFrame:
    """Compute each buyer's `frequency`, `spend` and `recency_days` as of the last sale overall."""
    dated_headers = headers.filter("fecha_hora IS NOT NULL")
    last_sale_date = F.to_date(F.max("fecha_hora"))
    customer_stats = dated_headers.groupBy(
        F.col("cliente_id").alias("customer_id")
    ).agg(
        last_sale_date.alias("last_day"),
        F.count("*").alias("frequency"),
        total("total_venta").alias("spend"),
    )
    recency = F.datediff(dated_headers.select(last_sale_date).scalar(), "last_day")
    return customer_stats.select(
        "customer_id", recency.alias("recency_days"), "frequency", "spend"
    )


def quantile_scores(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Add a 1-based quantile score per metric, from the share of rows with a strictly lower value.

    `df` should be materialized. Only distinct values are ranked, to find each score's lower bound.
    Rows are then scored against those thresholds, without a shuffle.
    """
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    value_counts = (
        df.unpivot([], metric_columns, "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = accumulate(
        materialize(value_counts),
        ["score"],
        ["merit"],
        worse=running_sum("count", WindowFrame.BEFORE),
        better=running_sum("count", WindowFrame.AFTER),
    ).fillna(0, ["worse", "better"])
    level = F.expr(f"1 + {SCORE_LEVELS} * worse DIV (worse + count + better)").alias(
        "level"
    )
    thresholds = (
        ranked.groupBy("score", level).agg(F.min("merit").alias("floor")).collect()
    )

    scores = dict.fromkeys(metrics, F.lit(1))
    for name, level, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, level).otherwise(scores[name])
    return df.withColumns(scores)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers by recency, frequency and monetary value (RFM), for targeting offers.

    Each score is the buyer's quintile among all buyers, with 5 the best. Ties share a score.
    """
    rfm = materialize(compute_rfm(Tables(spark, data_dir).read(SALE_HEADERS)))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    return quantile_scores(rfm, metrics)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by month of first purchase.

    Returns one row per cohort and month since acquisition, through the month of the latest sale.
    """
    headers = get_dated_headers(Tables(spark, data_dir))
    headers_with_month = headers.withColumn("month", month_start("fecha_hora"))
    # Each partition of both windows holds one row per month, regardless of ticket volume.
    cohort_activity = (
        headers_with_month.groupBy("cliente_id", "month")
        .agg(F.sum("total_venta").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cliente_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.first("customers").over(cohort_window)
    )
    last_month = headers_with_month.select(F.max("month")).scalar()
    cohort_months = forward_fill_months(
        with_cohort_size, ["cohort_month"], "month", last_month
    )

    has_activity = ~F.col("is_quiet")
    active_customers = coalesce_zero(F.when(has_activity, F.col("customers")), COUNT)
    return cohort_months.select(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
        "cohort_size",
        active_customers.alias("active_customers"),
        coalesce_zero(F.when(has_activity, F.col("revenue"))).alias("revenue"),
        (active_customers / F.col("cohort_size")).alias("retention"),
    )


def sales_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer home province, gender and age band.

    Age is computed as of the sale date. Missing attributes are grouped as `unknown`, so the rows
    add up to total sales.
    """
    tables = Tables(spark, data_dir)
    customers = join_parent(
        tables.read(CUSTOMERS),
        tables.read(LOCALITIES),
        "localidad_id",
        provincia_id="provincia_id",
    )
    customers = join_parent(
        customers, tables.read(PROVINCES), "provincia_id", province="nombre"
    )
    customer_columns = {
        "province": "province",
        "gender": "genero",
        "born": "fecha_nacimiento",
    }
    sales = join_parent(
        tables.read(SALE_HEADERS), customers, "cliente_id", **customer_columns
    )

    age = completed_years("born", F.to_date("fecha_hora"))
    profile_columns = ["province", "gender", "age_band"]
    return (
        sales.withColumn("age", age)
        .withColumn(
            "age_band",
            first_matching_label(
                {
                    band: F.col("age") < upper_bound
                    for band, upper_bound in AGE_BANDS.items()
                }
            ),
        )
        .fillna("unknown", profile_columns)
        .groupBy(*profile_columns)
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("cliente_id").alias("buyers"),
            total("total_venta").alias("revenue"),
        )
    )
