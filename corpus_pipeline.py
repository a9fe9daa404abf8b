"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output, and texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.decontamination import drop_contaminated
from trastienda.llm.line_dedup import drop_common_lines
from trastienda.llm.near_duplicates import drop_near_duplicates
from trastienda.llm.quality_rules import drop_rejected
from trastienda.llm.queries import pack_for_training


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and documents that fail the per-language quality rules.

    Requires a `lang` column, which may be null. Duplicate rows are all kept or all dropped.
    """
    return drop_rejected(docs, corpus.read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and recompute `n_chars` for modified texts.

    All rows are kept, even if their text becomes empty. Null texts remain null.
    """
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("original"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the lowest-ID document per group. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item with at least six of its words unchanged.

    Null and empty texts are kept. Rows are evaluated independently, so duplicates are all kept or
    all dropped and no tie-breaking is needed.
    """
    return drop_contaminated(docs, corpus.read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token IDs.

    A null or empty text is encoded as just the EOS token. Duplicate rows are packed once per
    occurrence. Ties between sequences are broken as in `pack_documents`.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    return corpus.materialize_steps(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )
