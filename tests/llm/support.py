"""Small test corpora and helpers. All prose is generated from random syllables."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

_SYLLABLES = "ba co di fu ge ha ji ko lu me ni ño pé ra si tu vö wa xe yo zu".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "start",
        "home",
        "salt",
        "salts",
        "part",
        "block",
        "rank",
        "lane",
        "draw",
        "count",
    ),
    *(
        "stratum",
        "cutoff",
        "rung",
        "quality",
        "digest",
        "line",
        "word",
        "label",
        "pack",
        "size",
    ),
    *(
        "kept",
        "score",
        "shard",
        "slot",
        "n_words",
        "n_lines",
        "component_id",
        "leaks",
        "secrets",
    ),
    *("original", "item_id", "ids", "c0", "a.b"),
)


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


LONG_TEXT = generate_text(99, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, generate_text(1, 60)),
    (5, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (7, generate_text(2, 60)),
    (7, generate_text(3, 60)),
    (None, generate_text(2, 60)),
    (None, None),
    (-(2**63), "İK ſ 😀 x\x00y z\x1cq " * 9),
    (2**63 - 1, generate_text(3, 60)),
    (8, LONG_TEXT),
    (9, replace_random_words(LONG_TEXT, 1, 20)),
    (10, "z" * 70_000),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with a null `lang` and extra columns to test name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    lang = F.lit(None).cast("string").alias("lang")
    return table(spark, rows, doc_id="int64", text="string").select(
        "*", lang, *extra_columns
    )


def table(spark: SparkSession, rows: Sequence[tuple], **columns: str) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(
        columns or ("doc_id", "text")
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_preserves_columns(result: DataFrame, *added: str) -> None:
    """Assert that input and added columns each appear once and extra columns keep their type."""
    assert sorted(result.columns) == sorted(
        {"doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES, *added}
    )
    assert {
        dict(result.dtypes)[name]
        for name in CONFLICTING_COLUMN_NAMES
        if name not in added
    } == {"string"}


def assert_native_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "InArrow", "InPandas", "NestedLoop")
    )
