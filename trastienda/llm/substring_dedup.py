"""Exact substring deduplication: use suffix arrays to remove text found in an earlier document.

A *window* is a substring of the minimum length. Identical windows must end up in the same suffix
array, but the corpus is too large for a single array:

1. A window's *anchor* (minimizer) is its lowest-hash substring, so identical windows have the same
   anchor. If no other text contains the anchor, none contains the window.
2. The remaining windows are routed to their anchor's partition, `home` (see `tally`). Adjacent
   windows usually share a partition and are shuffled as a single span of text.
3. Partitions are grouped into blocks. Interval expansion on a block's Burrows-Wheeler transform
   (see `bwt`) finds its identical windows and the earliest document containing each.
4. A partition too large for one block is salted across several. The first occurrences of windows
   within each block are then compared across blocks.

Hashes only select candidates. All removed text is verified by an exact byte comparison.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.arrays import (
    Ragged,
    Texts,
    to_binary_array,
    sizes_to_bounds,
    hash_windows,
    mix64,
    concat_ranges,
    find_run_bounds,
    text_bytes,
    iter_text_slices,
)
from trastienda.llm.bwt import min_by_substring
from trastienda.llm.expressions import let, make_struct
from trastienda.llm.tally import NO_PARTITION, KeyStatsLookup, map_with_key_stats
from trastienda.operators.lookups import lookup

_SEGMENT_WINDOWS = 1 << 15
_BLOCK_BYTES = 1 << 17
# Memory overhead per span in a task, excluding its text.
_ROW_BYTES = 128
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, home_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller id.

    Adds `removed`, the maximal removed spans as byte offsets `start` and `end`, and `kept`, the
    remaining bytes. `kept` is binary because a span boundary can split a multibyte character.
    Duplicates are detected on the original input and never cross document boundaries. Repeats
    within a document or between rows with the same id are ignored. Rows with a null id are excluded
    from matching. A null text gives an empty `kept`. Long texts are searched in overlapping
    segments, which does not affect the result.
    Input columns are preserved unless an output column replaces them. Empty input gives empty output.

    Args:
        home_bytes: Size above which a partition is split. Bounds the memory used per task.
    """
    result_col = corpus.temp_column_name()
    spans_col = corpus.temp_column_name()
    with corpus.working_tables(docs.sparkSession) as store_result:
        grouped_spans = find_duplicate_spans(docs, min_length, home_bytes).groupBy(
            "row"
        )
        row_spans_df = store_result(
            grouped_spans.agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
        )
    result = _remove_spans(
        corpus.text_or_empty().cast("binary"), F.sort_array(spans_col)
    )
    result_df = corpus.join_results(docs, row_spans_df).withColumn(result_col, result)
    columns = {name: F.col(result_col)[name] for name in ("removed", "kept")}
    return result_df.withColumns(columns).drop(result_col, spans_col)


def find_duplicate_spans(
    docs: DataFrame, min_length: int, home_bytes: int
) -> DataFrame:
    """Return possibly overlapping `(row, start, end)` spans covering exactly the bytes to remove."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    candidates_df = corpus.store(
        map_with_key_stats(
            _split_into_segments(docs, min_length),
            lambda pack: _compute_anchors(pack["text"], min_length)[0],
            lambda pack, lookup_stats: _extract_shared_spans(
                pack, lookup_stats, min_length
            ),
            f"{corpus.ROW_FIELD}, start long, home long, text binary, size long",
        )
    )
    skewed_groups = corpus.find_skewed_groups(
        candidates_df, ["home"], F.col("size") + _ROW_BYTES, home_bytes
    )
    num_blocks = max(
        ceil(
            corpus.total(candidates_df, F.col("size")) / min(_BLOCK_BYTES, home_bytes)
        ),
        1,
    )
    salted_df = corpus.with_salt(candidates_df, skewed_groups, "row", "start").select(
        F.pmod(F.xxhash64("home", "salt"), num_blocks).alias("block"),
        (F.col("salts") > 1).alias("is_split"),
        *("row", "start", "text"),
    )
    spans_df = corpus.store(
        salted_df.groupBy("block").applyInArrow(
            lambda block: _find_duplicates_in_block(block, min_length),
            f"{corpus.ROW_FIELD}, start long, end long, undecided binary",
        )
    )
    confirmed_df = spans_df.filter("undecided IS NULL").drop("undecided")
    return confirmed_df.unionByName(
        _find_cross_block_duplicates(
            spans_df.filter("undecided IS NOT NULL"), min_length
        )
    )


def _split_into_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping binary segments so that each window is in exactly one."""

    def split_document(doc: Column) -> Column:
        def build_segment(start: Column) -> Column:
            text = F.substring(
                doc["text"], start + 1, _SEGMENT_WINDOWS + window_size - 1
            )
            return make_struct(row=doc["row"], start=start, text=text)

        last_window_start = F.greatest(F.length(doc["text"]) - window_size, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_window_start, F.lit(_SEGMENT_WINDOWS)),
            build_segment,
        )

    eligible_df = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window_size)
    )
    binary_doc = make_struct(row=F.col("row"), text=F.col("text").cast("binary"))
    return corpus.select_keyed_texts(eligible_df).select(
        F.inline(let(binary_doc, split_document))
    )


def _compute_anchors(segments: Texts, window_size: int) -> tuple[Ragged, np.ndarray]:
    """Return the anchor and window count for each run of consecutive windows sharing an anchor."""
    anchor_size = max(window_size * 3 // 5, 1)
    keys, run_sizes, run_counts = [], [], []
    for _, texts in iter_text_slices(segments, 1 << 16):
        data, bounds = text_bytes(texts)
        min_hashes = _sliding_minimum(
            hash_windows(data, anchor_size), window_size - anchor_size + 1
        )
        window_ends = bounds[1:] - window_size + 1
        run_bounds = np.sort(
            np.concatenate([find_run_bounds(min_hashes), bounds[:-1], window_ends])
        )
        starts = run_bounds[:-1]
        sizes = np.diff(run_bounds)
        segment_indices = np.searchsorted(bounds[:-1], starts, "right") - 1
        is_valid = (starts < window_ends[segment_indices]) & (sizes > 0)
        keys.append(mix64(min_hashes[starts[is_valid]]))
        run_sizes.append(sizes[is_valid])
        run_counts.append(np.bincount(segment_indices[is_valid], minlength=len(texts)))
    anchors = Ragged(np.concatenate(keys), sizes_to_bounds(np.concatenate(run_counts)))
    return anchors, np.concatenate(run_sizes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_shared_spans(
    pack: pa.Table, lookup_stats: KeyStatsLookup, window_size: int
) -> pa.Table:
    """Extract the text of each maximal run of windows assigned to the same partition."""
    anchors, run_sizes = _compute_anchors(pack["text"], window_size)
    partitions = lookup_stats(anchors.values).homes
    anchor_segments = anchors.owners()
    window_bounds = sizes_to_bounds(run_sizes)
    run_bounds = find_run_bounds(partitions, anchor_segments)
    shared_runs = np.flatnonzero(partitions[run_bounds[:-1]] != NO_PARTITION)
    run_starts = run_bounds[shared_runs]
    run_ends = run_bounds[shared_runs + 1]
    segment_indices = anchor_segments[run_starts]
    offsets = window_bounds[run_starts] - window_bounds[anchors.bounds[segment_indices]]
    sizes = window_bounds[run_ends] - window_bounds[run_starts] + window_size - 1
    data, bounds = text_bytes(pack["text"])
    starts = bounds[segment_indices] + offsets
    return pa.table(
        {
            "row": pack["row"].take(segment_indices),
            "start": pack["start"].to_numpy()[segment_indices] + offsets,
            "home": partitions[run_starts],
            "text": to_binary_array(data, starts, starts + sizes),
            "size": sizes,
        }
    )


def _find_duplicates_in_block(block: pa.Table, window_size: int) -> pa.Table:
    """Return duplicate spans, plus the other spans of split partitions with text in `undecided`."""
    doc_ranks = np.unique(
        pc.struct_field(block["row"], "doc_id").to_numpy(), return_inverse=True
    )[1]
    # Deduplicate spans before building the suffix array, keeping the earliest document of each.
    encoded = block["text"].combine_chunks().dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    unique_texts = text_bytes(encoded.dictionary)
    num_spans = len(block)
    min_ranks = np.full(len(encoded.dictionary), num_spans, np.int32)
    np.minimum.at(min_ranks, text_indices, doc_ranks)
    byte_ranks = np.repeat(min_ranks, unique_texts.sizes())
    byte_ranks[(unique_texts.bounds[1:, None] - np.arange(1, window_size)).ravel()] = (
        num_spans
    )
    earliest_ranks = min_by_substring(unique_texts.values, byte_ranks, window_size)

    counts = unique_texts.sizes()[text_indices] - window_size + 1
    windows = concat_ranges(unique_texts.bounds[text_indices], counts)
    window_spans = np.repeat(np.arange(num_spans), counts)
    is_duplicate = earliest_ranks[windows] < doc_ranks[window_spans]
    run_bounds = find_run_bounds(is_duplicate, window_spans)
    output_runs = np.flatnonzero(
        is_duplicate[run_bounds[:-1]]
        | block["is_split"].to_numpy()[window_spans[run_bounds[:-1]]]
    )
    run_starts = run_bounds[output_runs]
    sizes = run_bounds[output_runs + 1] - run_bounds[output_runs] + window_size - 1
    span_indices = window_spans[run_starts]
    offsets = windows[run_starts]
    starts = (
        block["start"].to_numpy()[span_indices]
        + offsets
        - unique_texts.bounds[text_indices[span_indices]]
    )
    texts = to_binary_array(unique_texts.values, offsets, offsets + sizes)
    return pa.table(
        {
            "row": block["row"].take(span_indices),
            "start": starts,
            "end": starts + sizes,
            "undecided": pc.if_else(is_duplicate[run_starts], None, texts),
        }
    )


def _find_cross_block_duplicates(spans_df: DataFrame, window_size: int) -> DataFrame:
    """Find duplicate windows across the blocks of split partitions.

    For each window, a block contributes only the occurrences in its earliest document.
    """
    offsets = F.sequence(F.lit(0), F.length("undecided") - window_size)
    windows_df = spans_df.withColumn("offset", F.explode(offsets)).select(
        "row",
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("undecided", F.col("offset") + 1, window_size).alias("window"),
    )
    min_doc_id = F.min("row.doc_id").alias("first")
    max_doc_id = F.max("row.doc_id").alias("last")
    shared_windows_df = (
        windows_df.groupBy("window").agg(min_doc_id, max_doc_id).filter("first < last")
    )
    matches_df = lookup(windows_df, corpus.store(shared_windows_df), "window", "inner")
    end = (F.col("start") + window_size).alias("end")
    return matches_df.filter("first < row.doc_id").select("row", "start", end)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Merge sorted spans that overlap or touch, and return them with the remaining bytes."""

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def merge_and_remove(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, text_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            merged = []
            for span in text_spans or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            bounds = [
                0,
                *(offset for interval in merged for offset in interval.values()),
                len(text),
            ]
            kept.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
            removed.append(merged)
        columns = [pa.array(removed, _SPANS_TYPE), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])

    return merge_and_remove(data, spans)
