"""Reports that run each corpus operator on a data directory with its production settings.

The directory holds `documents`, `labels`, `benchmark`, `embeddings` and `conversations` as
`.parquet`; only the tables a report reads are required. Reports return digests instead of texts and
token ids so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.corpus import read_corpus_table, text_or_empty
from trastienda.llm.decontamination import find_leaks, is_contaminated
from trastienda.llm.expressions import array_sum
from trastienda.llm.license_scan import scan_licenses
from trastienda.llm.line_dedup import drop_common_lines
from trastienda.llm.near_duplicates import find_near_duplicates
from trastienda.llm.packing import ID_BYTES, pack_documents
from trastienda.llm.phrase_dedup import remove_repeated_phrases
from trastienda.llm.prefix_trie import build_trie
from trastienda.llm.quality_classifier import QualityClassifier
from trastienda.llm.quality_rules import screen_documents
from trastienda.llm.secret_scan import (
    BASE_PATTERNS,
    fit_secret_model,
    extract_labelled_credentials,
    sample_examples,
    scan_secrets,
)
from trastienda.llm.sharding import shuffle_into_shards
from trastienda.llm.substring_dedup import remove_duplicate_substrings
from trastienda.llm.token_formats import generate_sample_tokens
from trastienda.llm.whitening import Whitening

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARDS = 24
FOLDS = 5
MIN_QUALITY_SCORE = 0.3
EXAMPLES_PER_FORMAT = 300
WHITENED_COMPONENTS = 8
_ROW_HEADER_BYTES = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _total_span_length(spans: str) -> Column:
    return array_sum(F.transform(spans, lambda span: span["end"] - span["start"]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of substrings of 50+ bytes that occur in an earlier document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the rules, calibrated per language."""
    screened = screen_documents(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return screened.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "limit_factor"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good, holding out one fold for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = QualityClassifier.fit(docs, labels).score(docs)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of lines that occur in 10 or more documents."""
    cleaned = drop_common_lines(_read_documents(spark, data_dir))
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document, learning formats from the corpus and sample tokens.

    A span covers the full match, so an assignment's span starts at its key name. `value_spans`
    lists the base spans with assignments narrowed to their values.
    """
    docs = _read_documents(spark, data_dir)
    examples = sample_examples(extract_labelled_credentials(docs), EXAMPLES_PER_FORMAT)
    scanned = scan_secrets(
        docs,
        fit_secret_model(docs, generate_sample_tokens(EXAMPLES_PER_FORMAT) | examples),
    )
    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]

    def to_full_match(span: Column, index: Column) -> Column:
        start = span["match_start"]
        end = span["end"]
        kind = span["kind"]
        return F.struct(
            start.alias("start"), index, end.alias("end"), kind.alias("kind")
        )

    def filter_by_kind(spans: str, *kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scanned.withColumn(
        "matches", F.sort_array(F.transform("secrets", to_full_match))
    ).select(
        "doc_id",
        *(
            _array_size(filter_by_kind("matches", kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind("matches", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("matches").alias("spans"),
        format_spans(filter_by_kind("matches", *base_kinds)).alias("whole_matches"),
        format_spans(filter_by_kind("secrets", *base_kinds)).alias("value_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (5-word shingles, similarity threshold 0.8)."""
    grouped = find_near_duplicates(_read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk with `ids` and a checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, END_ID).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return pack_for_training(_read_documents(spark, data_dir)).drop("ids")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position after a uniform shuffle into 24 shards of equal row count."""
    encoded_text = text_or_empty().cast("binary")
    return shuffle_into_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(encoded_text).cast("long") + _ROW_HEADER_BYTES).alias("size"),
        F.crc32(encoded_text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and their distances."""
    docs = find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    items = F.transform(
        "leaks", lambda leak: F.concat_ws(":", leak["item_id"], leak["distance"])
    )
    return docs.select(
        "doc_id",
        is_contaminated().alias("contaminated"),
        _array_size("leaks").alias("n_items"),
        F.array_min("leaks.distance").alias("min_distance"),
        F.array_join(items, ",").alias("items"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the score of its best match."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_labels = F.col("base_places.label")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size("base_places").alias("n_base"),
        F.array_min("base_places.word").alias("first_word"),
        F.array_max("base_places.word").alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(F.concat(base_labels, "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of phrases of 20+ words that duplicate an earlier occurrence."""
    return remove_repeated_phrases(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 8 principal components, scaled to unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return (
        Whitening.fit(embeddings, WHITENED_COMPONENTS)
        .apply(embeddings)
        .select("vec_id", "whitened")
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the number of words saved by sharing it."""
    return build_trie(read_corpus_table(spark, data_dir, "conversations")).nodes


REPORTS = {
    report.__name__: report
    for report in (
        benchmark_leaks,
        common_lines,
        conversation_prefixes,
        license_labels,
        near_duplicate_groups,
        packed_pieces,
        quality_scores,
        quality_verdicts,
        repeated_passages,
        repeated_phrases,
        secret_spans,
        shard_places,
        whitened_embeddings,
    )
}
