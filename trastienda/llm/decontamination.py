"""Benchmark contamination detection using approximate matching (see `edit_matching`)."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.arrays import Ragged, iter_text_slices
from trastienda.llm.edit_matching import PatternSet, hash_words
from trastienda.operators.frames import union_all

ERROR_PERCENT = 25
MIN_EXCERPT_WORDS = 8
MIN_EVIDENCE = 6

_BLOCK_BYTES = 8 << 20
_BLOCKS_PER_SCAN = 16
# With multiple blocks, a task buffers this many corpus words and indexes one block at a time.
_WORDS_PER_TURN = 1 << 23
_LEAK_FIELDS = (
    "item_id long, is_excerpt boolean, distance long, end_word long, evidence long"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_excerpt_words: int = MIN_EXCERPT_WORDS,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add a `leaks` column with the best match for each benchmark item found in a document.

    Each leak has the `item_id`, `is_excerpt` (whether only one line of the item matched), `distance`
    (word-level edit distance), the `end_word` of the match, and `evidence` (the pattern's word count
    minus the distance). An item's matches are ranked by highest evidence, then lowest distance, then
    earliest position.

    Matching covers the full text and ignores case, punctuation and whitespace. Texts and items that
    are null or have no words never match. Items with the same ID, including null, are treated as
    one item. Document IDs may be null or duplicated. Other columns pass through unless overwritten
    by a result column, and empty input produces empty output.

    Args:
        benchmark: Benchmark items, with `item_id` and `text` columns.
        error_percent: Maximum edits as a percentage of an item's or line's words, rounded down.
        min_excerpt_words: Minimum word count for a line of an item to also be matched on its own,
            since questions can leak without their answers.
        block_bytes: Size of the benchmark block that a task indexes at a time. Each corpus scan
            handles up to 16 blocks, which bounds the broadcast size.
    """
    leaks = _compute_leaks(
        docs, benchmark, error_percent, min_excerpt_words, block_bytes
    )
    empty_array = F.array().cast(leaks.schema["leaks"].dataType)
    return corpus.join_results(docs, leaks).withColumn(
        "leaks", F.coalesce("leaks", empty_array)
    )


def is_contaminated(min_evidence: int = MIN_EVIDENCE) -> Column:
    """Check whether any of a row's `leaks` reaches `min_evidence`.

    The threshold excludes very short items, which can match by chance.
    """
    return F.exists("leaks", lambda leak: leak["evidence"] >= min_evidence)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_evidence: int = MIN_EVIDENCE
) -> DataFrame:
    """Drop contaminated documents using the `find_leaks` defaults, leaving other rows unchanged."""
    leaks = _compute_leaks(
        docs, benchmark, ERROR_PERCENT, MIN_EXCERPT_WORDS, _BLOCK_BYTES
    )
    return corpus.without(docs, leaks.filter(is_contaminated(min_evidence)))


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int,
    min_excerpt_words: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    patterns = _build_patterns(benchmark)
    num_blocks = max(
        ceil(corpus.total(patterns, F.octet_length("text") + 16) / block_bytes), 1
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    texts = corpus.select_keyed_texts(docs)
    blocks = [patterns.filter(block_id == i) for i in range(num_blocks)]
    matches = union_all(
        _scan_texts(
            texts,
            blocks[start : start + _BLOCKS_PER_SCAN],
            error_percent,
            min_excerpt_words,
        )
        for start in range(0, num_blocks, _BLOCKS_PER_SCAN)
    )
    match = F.struct(*matches.drop("row").columns)
    leak = F.min_by(match, F.struct(-F.col("evidence"), "distance", match)).alias(
        "leak"
    )
    best_matches = matches.groupBy("row", "item_id").agg(leak)
    return best_matches.groupBy("row").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )


def _build_patterns(benchmark: DataFrame) -> DataFrame:
    """Build a search pattern for each item's full text and an excerpt pattern for each line."""
    items = benchmark.select(
        F.col("item_id").cast("long"), corpus.text_or_empty().alias("whole")
    )
    texts = F.explode(F.array_union(F.array("whole"), F.split("whole", "\n"))).alias(
        "text"
    )
    patterns = items.select("item_id", "whole", texts)
    is_excerpt = (F.col("text") != F.col("whole")).alias("is_excerpt")
    return corpus.store(patterns.select("item_id", is_excerpt, "text").distinct())


def _filter_short_patterns(block: pa.Table, min_excerpt_words: int) -> pa.Table:
    min_words = np.where(block["is_excerpt"].to_numpy(), max(min_excerpt_words, 1), 1)
    return block.filter(hash_words(block["text"]).sizes() >= min_words)


def _iter_hashed_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[tuple[pa.Array, Ragged]]]:
    """Yield chunks of (row keys, word hashes) pairs, buffering until words plus rows reach `size`."""
    chunk, buffered_size = [], 0
    for batch in batches:
        for start, texts in iter_text_slices(batch["text"]):
            # Copy with `take`, since a zero-copy slice would also keep the batch's texts in memory.
            row_keys = batch["row"].take(np.arange(len(texts)) + start)
            word_hashes = hash_words(texts)
            chunk.append((row_keys, word_hashes))
            buffered_size += len(word_hashes.values) + len(row_keys)
        if chunk and buffered_size >= size:
            yield chunk
            chunk, buffered_size = [], 0
    if chunk:
        yield chunk


def _scan_texts(
    texts: DataFrame,
    blocks: Sequence[DataFrame],
    error_percent: int,
    min_excerpt_words: int,
) -> DataFrame:
    """Match the pattern blocks against all texts, reading and hashing each text only once."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    broadcast_blocks = [
        broadcast(_filter_short_patterns(block.toArrow(), min_excerpt_words))
        for block in blocks
    ]
    words_per_chunk = _WORDS_PER_TURN if len(broadcast_blocks) > 1 else 0

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def build_index(block: int) -> tuple[pa.Table, np.ndarray, PatternSet]:
            word_hashes = hash_words(broadcast_blocks[block].value["text"])
            items = broadcast_blocks[block].value.select(["item_id", "is_excerpt"])
            word_counts = word_hashes.sizes()
            return (
                items,
                word_counts,
                PatternSet(word_hashes, word_counts * error_percent // 100),
            )

        for chunk in _iter_hashed_chunks(batches, words_per_chunk):
            for block in range(len(broadcast_blocks)):
                yield from _match_chunk(chunk, *build_index(block)).to_batches()

    matches = corpus.store(
        texts.mapInArrow(search_partition, f"{corpus.ROW_FIELD}, {_LEAK_FIELDS}")
    )
    for block in broadcast_blocks:
        block.destroy()
    return matches


def _match_chunk(
    turn: list[tuple[pa.Array, Ragged]],
    items: pa.Table,
    word_counts: np.ndarray,
    patterns: PatternSet,
) -> pa.Table:
    matched_keys, matches = [], []
    for row_keys, word_hashes in turn:
        matches.append(
            np.array(list(patterns.search(word_hashes)), np.int64).reshape(-1, 4)
        )
        matched_keys.append(row_keys.take(matches[-1][:, 0]))
    _, pattern_indices, distances, ends = np.concatenate(matches).T
    result = items.take(pattern_indices).add_column(
        0, "row", pa.concat_arrays(matched_keys)
    )
    result = result.append_column("distance", [distances]).append_column(
        "end_word", [ends]
    )
    return result.append_column("evidence", [word_counts[pattern_indices] - distances])
