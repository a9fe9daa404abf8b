"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.lookups import lookup
from trastienda.session import configure_skew_join, set_defaults
from trastienda.sources import files
from trastienda.sources.outputs import write_table
from trastienda.sources.scratch import make_scratch_path, scratch_scope

ROW_TYPE = "struct<doc_id: long, text_hash: long>"
ROW_FIELD = f"row {ROW_TYPE}"

_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_skew_join(spark).read.parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for Python workers, unless the session already sets a limit."""
    set_defaults(configure_skew_join(spark), _ARROW_SETTINGS)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def row_key() -> Column:
    """Build the join key for results. A text hash distinguishes rows with null or duplicate IDs."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's `row` key and `text`, replacing null text with an empty string."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join results to their documents, overwriting columns of the same name.

    `results` must have at most one row per `row` key.
    """
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, row_key()).drop(*results.drop("row").columns)
    return lookup(
        keyed_docs, results.withColumnRenamed("row", join_key), join_key, how
    ).drop(join_key)


def without(docs: DataFrame, excluded: DataFrame, are_many: bool = False) -> DataFrame:
    """Anti-join the documents against `excluded` on the `row` key.

    Set `are_many` when the keys cover a large fraction of the corpus. This forces a shuffle hash
    join, which avoids both broadcasting the keys and sorting the texts.
    """
    keys = store(excluded.select("row"))
    return join_results(
        docs, keys.hint("shuffle_hash") if are_many else keys, "left_anti"
    )


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by `row` key, comparing only those with duplicate IDs."""
    key = temp_column_name()
    id_struct = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    duplicate_ids = store(
        docs.groupBy(id_struct.alias(key)).count().filter("count > 1").select(key)
    )
    if duplicate_ids.isEmpty():
        return docs
    keyed_docs = docs.withColumn(key, id_struct)
    unique_docs, candidates = (
        lookup(keyed_docs, duplicate_ids, key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.drop(key).union(
        candidates.withColumn(key, row_key()).dropDuplicates([key]).drop(key)
    )


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize rows in shared scratch storage and eagerly clean up upstream shuffle files."""
    spark = rows.sparkSession
    path = path or make_scratch_path(spark, "table")
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return write_table(rows, path)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_table(rows, path)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch tables are deleted on exit.

    Yields a function that stores one result table outside the scope, so that it survives cleanup.
    """
    store_result = partial(store, path=make_scratch_path(spark, "table"))
    with scratch_scope(spark):
        yield store_result


def materialize_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result, and return the final one.

    Each result is deleted once the next is written, so scratch storage holds at most two.
    """
    spark = rows.sparkSession
    parent_dir = make_scratch_path(spark, "steps")
    with ExitStack() as input_stack:
        for step in steps[:-1]:
            with ExitStack() as output_stack:
                step_dir = output_stack.enter_context(
                    files.temporary_folder(spark, parent_dir)
                )
                with scratch_scope(spark):
                    rows = store(step(rows), files.join(step_dir, "table"))
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        with working_tables(spark) as store_result:
            return store_result(steps[-1](rows))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total(rows: DataFrame, value: Column) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], weight: Column, max_weight: int
) -> DataFrame:
    """Return groups whose total weight exceeds `max_weight`, with their salt count in `salts`."""
    num_salts = F.ceil(F.sum(weight) / max_weight).alias("salts")
    return store(rows.groupBy(*keys).agg(num_salts).filter("salts > 1"))


def with_salt(rows: DataFrame, skewed_groups: DataFrame, *hash_cols: str) -> DataFrame:
    """Add `salts` and a `salt` in [0, salts) that splits skewed groups evenly by `hash_cols`."""
    num_salts = F.coalesce("salts", F.lit(1))
    joined = lookup(rows, skewed_groups, skewed_groups.drop("salts").columns)
    return joined.withColumns(
        {"salts": num_salts, "salt": F.pmod(F.xxhash64(*hash_cols), num_salts)}
    )


def explode_salts(rows: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Replicate each row once per `salt` value of its group."""
    joined = lookup(rows, skewed_groups, skewed_groups.drop("salts").columns)
    salts = F.sequence(F.lit(0).cast("long"), F.coalesce("salts", F.lit(1)) - 1)
    return joined.withColumn("salt", F.explode(salts))
