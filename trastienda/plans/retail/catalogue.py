"""Product catalogue logic: SKU codes, variants, text fields and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.draws import DEFAULT_SEED
from trastienda.functions.money import line_subtotal, round_money
from trastienda.functions.text import build_sku, format_text, normalize_sku
from trastienda.operators.dedupe import dedupe_keep_first
from trastienda.operators.frames import union_all
from trastienda.operators.lookups import join_parent, lookup, with_group_aggregates
from trastienda.operators.sampling import sample_per_group
from trastienda.schemas.model import TOTAL
from trastienda.schemas.raw import PRODUCT_MASTER, POS_EXPORT
from trastienda.schemas.stored import CUSTOMERS, PRODUCTS, VARIANTS
from trastienda.sources.tables import Tables


def build_sku_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a SKU for each product master row and count the distinct variants that share it.

    Three-letter abbreviations are not unique, so `claimants` > 1 indicates a collision.
    """
    sku_cols = ("producto", "color", "talle")
    with_skus = (
        Tables(spark, data_dir)
        .read(PRODUCT_MASTER)
        .withColumn("built_sku", build_sku(*sku_cols))
    )
    with_counts = with_group_aggregates(
        with_skus, ["built_sku"], claimants=F.count_distinct(*sku_cols)
    )
    return with_counts.select("seq", "built_sku", "claimants")


def expand_variants(
    products: DataFrame, variants: DataFrame, colors: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Explode products into one row per colour and size, with `variant_id` if the variant exists.

    `products` must have `product_id`, `name`, and the array columns `color_ids` and `size_ids`.
    """
    exploded = products.withColumn("color_id", F.explode("color_ids"))
    exploded = join_parent(
        exploded.drop("color_ids"), colors, "color_id", color="nombre"
    )
    exploded = exploded.withColumn("size_id", F.explode("size_ids"))
    exploded = join_parent(exploded.drop("size_ids"), sizes, "size_id", size="nombre")
    join_keys = ["product_id", "color_id", "size_id"]
    existing_variants = (
        variants.withColumnsRenamed(
            {"producto_id": "product_id", "talle_id": "size_id"}
        )
        .groupBy(*join_keys)
        .agg(F.min("id").alias("variant_id"))
    )
    with_skus = exploded.select(
        *join_keys, build_sku("name", "color", "size").alias("built_sku")
    )
    return with_skus.join(existing_variants, join_keys, "left")


def fill_missing_texts(
    spark: SparkSession,
    data_dir: str,
    email_template: str = "{}.{}@correo.example",
    description_template: str = "{}, temporada 2025",
) -> DataFrame:
    """Propose values for null emails and descriptions, and flag duplicate proposals.

    `email_template` takes the last and first name; `description_template` takes the product name.
    """
    tables = Tables(spark, data_dir)
    fill_rules = [
        (
            CUSTOMERS,
            "email",
            F.lower(format_text(email_template, "apellido", "nombre")),
        ),
        (PRODUCTS, "descripcion", format_text(description_template, "nombre")),
    ]
    proposals = union_all(
        tables.read(table)
        .filter(F.isnull(column))
        .select(F.lit(table.name).alias("table_name"), "id", proposal.alias("proposal"))
        for table, column, proposal in fill_rules
    )
    return with_group_aggregates(
        proposals, ["table_name", "proposal"], shared=F.count("*") > 1
    )


def enrich_prices(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Enrich raw sale lines with the list price and cost from the first master row for each SKU."""
    master_prices = master.select(
        normalize_sku("sku").alias("normal_sku"),
        F.col("seq").alias("entry_seq"),
        round_money("precio_lista").alias("list_price"),
        round_money("costo_estimado").alias("unit_cost"),
    )
    catalogue = dedupe_keep_first(master_prices, ["normal_sku"], "entry_seq")
    keyed_lines = lines.withColumn("normal_sku", normalize_sku("sku_variante"))
    enriched_lines = lookup(keyed_lines, catalogue, "normal_sku").drop("normal_sku")
    return enriched_lines.withColumn("in_catalogue", F.isnotnull("entry_seq")).drop(
        "entry_seq"
    )


def enrich_line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product master's list price and cost for each POS line.

    `list_amount` is the line amount before discounts. Lines with an unmatched SKU are kept, with
    null values.
    """
    tables = Tables(spark, data_dir)
    list_amount = line_subtotal(F.col("cantidad"), "list_price").cast(TOTAL)
    return enrich_prices(tables.read(POS_EXPORT), tables.read(PRODUCT_MASTER)).select(
        "seq",
        "in_catalogue",
        "list_price",
        "unit_cost",
        list_amount.alias("list_amount"),
    )


def sample_variants_per_product(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample `size` variants per product, e.g. for an inventory spot check.

    If a product has `size` or fewer variants, all of them are returned.
    """
    stored_variants = Tables(spark, data_dir).read(VARIANTS)
    variants = stored_variants.selectExpr(
        "producto_id AS product_id", "id AS variant_id"
    )
    group_sizes = variants.groupBy("product_id").agg(F.count("*").alias("group_size"))
    sampled = sample_per_group(variants, "product_id", "variant_id", size, seed)
    with_group_sizes = sampled.join(group_sizes, "product_id")
    return with_group_sizes.select("product_id", "pick_no", "group_size", "variant_id")
