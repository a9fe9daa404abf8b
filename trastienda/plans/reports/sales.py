"""Revenue and margin reports by period, branch and product."""

from datetime import date
from decimal import ROUND_CEILING, Decimal
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trastienda.functions.aggregates import coalesce_zero, total
from trastienda.functions.money import safe_divide
from trastienda.functions.times import month_start
from trastienda.operators.ordered import (
    WindowFrame,
    accumulate,
    row_number,
    running_sum,
)
from trastienda.plans.views import (
    get_dated_headers,
    get_dated_lines,
    get_sales_for_month,
    with_product,
    with_product_id,
)
from trastienda.schemas.model import COUNT, TOTAL
from trastienda.schemas.stored import PRODUCTS, SALE_HEADERS, SALE_LINES, VARIANTS
from trastienda.sources.scratch import materialize
from trastienda.sources.tables import Tables

# A product gets the first class whose threshold exceeds the cumulative revenue share of the
# products ranked above it.
ABC_SHARES = {"A": Decimal("0.80"), "B": Decimal("0.95")}

# Use 52 weeks so that year-over-year comparisons fall on the same weekday.
_DAYS_IN_52_WEEKS = 364


def sales_margin_cube(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Aggregate sales and margin over every combination of month, branch, channel and category.

    `rolled_up` is a bitmask of the rolled-up dimensions: month (8), branch (4), channel (2) and
    category (1). If `month` (`yyyy-MM`) is given, only that month's sales are read.

    A ticket has one month, branch and channel, so ticket counts are additive across them. Only
    category requires counting at two grains: per category and overall. This avoids expanding the
    lines 16 times for a distinct count.
    """
    tables = Tables(spark, data_dir)
    if month:
        headers, lines = get_sales_for_month(tables, date.fromisoformat(f"{month}-01"))
    else:
        headers = tables.read(SALE_HEADERS)
        lines = tables.read(SALE_LINES)
    lines = with_product(lines, tables, "left")
    ticket_totals = lines.groupingSets(
        [["venta_id", "category_id"], ["venta_id"]], "venta_id", "category_id"
    ).agg(
        F.grouping("category_id").alias("all_categories"),
        F.lit(1).alias("tickets"),
        F.sum("cantidad").alias("units"),
        F.sum("subtotal").alias("revenue"),
        F.sum(F.col("cantidad") * F.col("costo_unitario_historico")).alias("cost"),
    )
    headers = headers.select(
        F.col("id").alias("venta_id"),
        month_start("fecha_hora").alias("month_start"),
        F.col("sucursal_id").alias("branch_id"),
        F.col("canal_venta").alias("channel"),
    )
    ticket_dims = ["month_start", "branch_id", "channel"]
    line_dims = ["all_categories", "category_id"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tickets", "units", "revenue", "cost")
    ]
    base_totals = (
        ticket_totals.join(headers, "venta_id")
        .groupBy(*ticket_dims, *line_dims)
        .agg(*sum_exprs)
    )

    grouping_sets = [
        [*line_dims, *dims]
        for size in range(4)
        for dims in combinations(ticket_dims, size)
    ]
    cube = base_totals.groupingSets(grouping_sets, *line_dims, *ticket_dims).agg(
        F.grouping_id().alias("left_out"), *sum_exprs
    )
    margin = F.col("revenue") - F.col("cost")
    return cube.select(
        (F.col("left_out") * 2 + F.col("all_categories"))
        .cast("int")
        .alias("rolled_up"),
        *ticket_dims,
        "category_id",
        "tickets",
        "units",
        F.col("revenue").cast(TOTAL),
        F.col("cost").cast(TOTAL),
        margin.cast(TOTAL).alias("margin"),
        safe_divide(margin, F.col("revenue")).alias("margin_rate"),
    )


def top_products_per_branch(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` products by revenue for each branch and month.

    `revenue_share` is relative to the branch's total revenue for that month.
    """
    tables = Tables(spark, data_dir)
    lines = with_product_id(get_dated_lines(tables), tables)
    lines = lines.withColumn("month_start", month_start("sold_at"))

    # Include the group total as an extra row with `place` 0. Spark applies the top-N limit within
    # each task, so no group is ever shuffled in full to a single task.
    group_cols = ["branch_id", "month_start"]
    sales = lines.groupingSets(
        [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
    ).agg(F.sum("cantidad").alias("units"), total("subtotal").alias("revenue"))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.isnotnull("product_id"), F.desc("revenue"), "product_id"
    )
    top_rows = sales.withColumn("row", F.row_number().over(rank_window)).filter(
        F.col("row") <= places + 1
    )
    total_revenue = F.min_by("revenue", "row").over(Window.partitionBy(*group_cols))
    return top_rows.select(
        *group_cols,
        (F.col("row") - 1).alias("place"),
        "product_id",
        "units",
        "revenue",
        safe_divide(F.col("revenue"), total_revenue).alias("revenue_share"),
    ).filter("place > 0")


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share.

    Products are ranked by descending revenue and split at the `ABC_SHARES` thresholds. A product
    without revenue is always class C.
    """
    tables = Tables(spark, data_dir)
    lines_by_variant = tables.read(SALE_LINES).groupBy(F.col("variante_id").alias("id"))
    product_revenue = (
        lines_by_variant.agg(F.sum("subtotal").alias("revenue"))
        .join(tables.read(VARIANTS), "id")
        .groupBy(F.col("producto_id").alias("product_id"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    products = materialize(
        tables.read(PRODUCTS)
        .selectExpr("id AS product_id")
        .join(product_revenue, "product_id", "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )
    total_revenue = products.agg(total("revenue")).first()[0]
    ranked = accumulate(
        products,
        [],
        [-F.col("revenue"), "product_id"],
        place=row_number(),
        revenue_before=running_sum("revenue", WindowFrame.BEFORE),
    )
    preceding_revenue = coalesce_zero("revenue_before")
    abc_class = F.when(F.col("revenue") <= 0, "C")
    for label, share in ABC_SHARES.items():
        # Revenue is in whole cents, so rounding the threshold up to cents keeps `<` exact.
        threshold = (total_revenue * share).quantize(Decimal("0.01"), ROUND_CEILING)
        abc_class = abc_class.when(preceding_revenue < threshold, label)
    return ranked.withColumns(
        {"revenue_before": preceding_revenue, "abc_class": abc_class.otherwise("C")}
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per branch, with 7- and 28-day rolling sums and the prior-year value.

    Days without sales are zero-filled so that the rolling windows span calendar days.
    """
    headers = get_dated_headers(Tables(spark, data_dir))
    sales = headers.selectExpr(
        "sucursal_id AS branch_id", "to_date(fecha_hora) AS sale_date", "total_venta"
    )
    daily_sales = materialize(
        sales.groupBy("branch_id", "sale_date").agg(
            F.count("*").alias("tickets"), F.sum("total_venta").alias("revenue")
        )
    )
    epoch_day = F.unix_date("sale_date")
    first_day, last_day = (
        daily_sales.select(agg_fn(epoch_day)).scalar() for agg_fn in (F.min, F.max)
    )
    date_spine = (
        daily_sales.select("branch_id")
        .distinct()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .select("branch_id", F.date_from_unix_date("day").alias("sale_date"))
    )
    series = date_spine.join(
        daily_sales, ["branch_id", "sale_date"], "left"
    ).withColumns(
        {
            "tickets": coalesce_zero("tickets", COUNT),
            "revenue": coalesce_zero("revenue"),
        }
    )
    # Window partitions stay small: each branch has one row per day, regardless of ticket volume.
    branch_window = Window.partitionBy("branch_id").orderBy("sale_date")
    return series.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(branch_window.rowsBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(branch_window.rowsBetween(-27, 0)),
            "revenue_year_ago": F.lag("revenue", _DAYS_IN_52_WEEKS).over(branch_window),
        }
    )
