"""Weekly demand forecasting and price elasticity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero
from trastienda.functions.money import safe_divide
from trastienda.plans.views import get_dated_lines, with_product
from trastienda.schemas.model import COUNT
from trastienda.schemas.stored import SALE_LINES
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

_WEEKS_PER_YEAR = 52
# Radius of the triangular kernel that smooths last year's sales. Weights reach 0 at this distance.
_SEASON_RADIUS_WEEKS = 4
# Number of recent weeks used to measure year-over-year growth.
_GROWTH_WEEKS = 26
# Prior strengths in units sold. Category growth is shrunk toward shop-wide growth, which is in turn
# shrunk toward no growth.
_CATEGORY_PRIOR_UNITS = 2000
_SHOP_PRIOR_UNITS = 300
# Weekly units at which a category's seasonal estimate and its mean get equal weight.
_SEASON_PRIOR_UNITS = 5
# Number of recent weeks averaged as a fallback when there is no prior-year history.
_RECENT_WEEKS = 8

_MIN_PRICE_SPREAD = 1e-9


def _sum_units_between(start_week: int, end_week: int) -> Column:
    in_range = (F.col("week") >= start_week) & (F.col("week") < end_week)
    return F.sum(F.when(in_range, F.col("units")).otherwise(0))


def _smoothed_growth(
    current: Column, previous: Column, prior_growth: Column, prior_units: int
) -> Column:
    """Return the ratio of current to previous units, shrunk toward `prior_growth` at low volume."""
    return safe_divide(current + prior_growth * prior_units, previous + prior_units)


def seasonal_forecast(history: DataFrame, weeks: int) -> DataFrame:
    """Forecast weeks 0 to `weeks` - 1 per `category_id` from historical `units` (`week` < 0).

    The seasonal estimate is the smoothed sales for the same week last year times year-over-year
    growth. Low-volume categories are noisier, so they are shrunk more toward their yearly mean.
    Categories without enough prior-year history fall back to their recent mean.
    """
    first_week = history.agg(F.min("week")).first()[0] or 0
    yoy_weeks = max(0, min(_GROWTH_WEEKS, -first_week - _WEEKS_PER_YEAR))
    current = _sum_units_between(-yoy_weeks, 0)
    previous = _sum_units_between(-yoy_weeks - _WEEKS_PER_YEAR, -_WEEKS_PER_YEAR)
    shop_growth = history.select(
        _smoothed_growth(current, previous, F.lit(1), _SHOP_PRIOR_UNITS)
    ).scalar()

    distance = F.abs(F.col("week") - (F.col("ahead") - _WEEKS_PER_YEAR))
    kernel_weight = (
        F.greatest(_SEASON_RADIUS_WEEKS - distance, F.lit(0)) / _SEASON_RADIUS_WEEKS**2
    )
    history_weeks = -F.min("week")
    category_stats = (
        history.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .groupBy("category_id", "ahead")
        .agg(
            (history_weeks >= _WEEKS_PER_YEAR + _SEASON_RADIUS_WEEKS).alias(
                "has_last_year"
            ),
            F.sum(kernel_weight * F.col("units")).alias("last_year"),
            (_sum_units_between(-_WEEKS_PER_YEAR, 0) / _WEEKS_PER_YEAR).alias("mean"),
            (
                _sum_units_between(-_RECENT_WEEKS, 0)
                / F.least(history_weeks, F.lit(_RECENT_WEEKS))
            ).alias("recent"),
            current.alias("now"),
            previous.alias("then"),
        )
    )
    mean = F.greatest("mean", F.lit(0.0))
    growth = _smoothed_growth(
        F.col("now"), F.col("then"), shop_growth, _CATEGORY_PRIOR_UNITS
    )
    blended = mean + (F.col("last_year") * growth - mean) * mean / (
        mean + _SEASON_PRIOR_UNITS
    )
    units = F.when(F.col("has_last_year"), blended).otherwise(F.col("recent"))
    return category_stats.select(
        "category_id",
        F.col("ahead").alias("week"),
        F.greatest(F.round(units, 6), F.lit(0.0)).alias("forecast_units"),
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 4), weeks: int = 8
) -> DataFrame:
    """Forecast weekly units per category from sales before `cutoff`, and include the actuals."""
    tables = Tables(spark, data_dir)
    lines = with_product(get_dated_lines(tables), tables)
    week = F.floor(F.datediff(F.to_date("sold_at"), F.lit(cutoff)) / 7).cast("int")
    weekly_units = materialize(
        lines.groupBy("category_id", week.alias("week")).agg(
            F.sum("cantidad").alias("units")
        )
    )
    forecast = seasonal_forecast(weekly_units.filter("week < 0"), weeks)
    return forecast.join(weekly_units, ["category_id", "week"], "left").select(
        "category_id",
        F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"),
        coalesce_zero("units", COUNT).alias("actual_units"),
        "forecast_units",
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category.

    `elasticity` is the least-squares slope of log(quantity) on log(price / list price). It is null
    for categories where that price ratio never varied.
    """
    tables = Tables(spark, data_dir)
    lines = with_product(tables.read(SALE_LINES), tables)
    points = lines.filter(
        "cantidad > 0 AND precio_unitario_cobrado > 0 AND list_price > 0"
    ).select(
        "category_id",
        F.ln(safe_divide(F.col("precio_unitario_cobrado"), F.col("list_price"))).alias(
            "x"
        ),
        F.ln("cantidad").alias("y"),
    )
    prices_vary = F.max("x") - F.min("x") >= _MIN_PRICE_SPREAD
    return points.groupBy("category_id").agg(
        F.count("*").alias("line_count"),
        F.when(prices_vary, F.regr_slope("y", "x")).alias("elasticity"),
        F.when(prices_vary, F.regr_intercept("y", "x")).alias("intercept"),
    )
