"""Passage-level deduplication using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. The set of repeated windows grows with the
corpus, so no single automaton can hold it, and no document can be scanned by every automaton:

1. Every window of every document is hashed and counted (see `tally`). Candidate duplicates are
   sharded by bucket (`home`), which identifies a text segment containing the window. Adjacent
   windows usually share a bucket and are shuffled together as one candidate passage.
2. Each shard *verifies*, word by word, which of its windows repeat and where they first occur.
3. Each shard compiles those windows into an automaton, and each candidate passage is scanned by
   the only automaton that can match it.

A shard's phrases come from a few segments, however often they repeat. A skewed shard can therefore
be salted: its salt groups are verified in passes, and each runs a copy of the same small automaton.

Hashes are only used for partitioning. Text is removed only after an exact automaton match.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.arrays import (
    WHITE_SPACE,
    Ragged,
    Texts,
    sizes_to_bounds,
    build_byte_classes,
    hash_ngrams,
    hash_tokens,
    find_run_bounds,
    iter_text_slices,
)
from trastienda.llm.expressions import let, make_struct, split_on_whitespace
from trastienda.llm.phrase_shards import (
    find_occurrences,
    deduplicate_passages,
    split_words,
    window_positions,
)
from trastienda.llm.tally import NO_PARTITION, KeyStatsLookup, map_with_key_stats
from trastienda.operators.frames import union_all

WINDOW_WORDS = 20
SHARD_BYTES = 1 << 18

_WORD_BYTE_CLASSES = build_byte_classes(WHITE_SPACE)
_SEGMENT_WINDOWS = 1 << 13
_PARTS_PER_MERGE = 32
# Per-row overhead of a candidate passage, in addition to its text.
_ROW_BYTES = 64
_PASSAGES_SCHEMA = "shard long, salt long, salts long, doc_id long, start long, text string, recurs boolean"
_OCCURRENCES_SCHEMA = (
    f"{corpus.ROW_FIELD}, start long, end long, first_doc_id long, is_repeat boolean"
)


def remove_repeated_phrases(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a run of `window` consecutive words that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Words are split on ASCII
    whitespace and compared without normalisation, and repeats are detected on the original input.
    Adds `n_words`, `removed` (the maximal removed spans, as word offsets `start` and `end`) and
    `kept` (the remaining words joined by single spaces).

    Null and empty texts have no words and an empty `kept`. Rows with the same id count as one
    document, in which occurrences at the same offset tie and are both retained, so duplicate rows
    remove nothing from each other. Rows with a null id are excluded from matching. Long texts are
    searched in full, in overlapping segments.
    Other columns pass through unless an output column replaces them. Empty input gives empty output.

    Args:
        shard_bytes: Bytes of text scanned by one automaton, which bounds task memory.
    """
    result_col = corpus.temp_column_name()
    spans_col = corpus.temp_column_name()
    with corpus.working_tables(docs.sparkSession) as persist:
        repeats = (
            locate_phrases(docs, window, shard_bytes).filter("is_repeat").groupBy("row")
        )
        spans_by_row = persist(
            repeats.agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
        )
    rows = corpus.join_results(docs, spans_by_row).withColumn(
        result_col, _remove_spans(corpus.text_or_empty(), spans_col)
    )
    columns = {name: F.col(result_col)[name] for name in ("n_words", "removed", "kept")}
    return rows.withColumns(columns).drop(result_col, spans_col)


def locate_phrases(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return every occurrence of every repeated passage, including the first.

    Each spans words `start` to `end` of a `row`. `first_doc_id` is the first document containing
    the passage, and `is_repeat` is false only for its first occurrence. Occurrences may overlap.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    candidates = corpus.store(
        map_with_key_stats(
            _split_into_segments(docs, window),
            lambda pack: _window_hashes(pack["text"], window),
            lambda pack, get_key_stats: _find_candidate_passages(
                pack, get_key_stats, window
            ),
            f"{corpus.ROW_FIELD}, start long, home int, text string, weight long",
            within_texts=True,
        )
    )
    # Size shards to be half full on average, so only those with a skewed bucket need salting.
    n_shards = max(ceil(2 * corpus.total(candidates, F.col("weight")) / shard_bytes), 1)
    candidates = candidates.withColumn("shard", F.pmod(F.xxhash64("home"), n_shards))
    skewed = corpus.find_skewed_groups(
        candidates, ["shard"], F.col("weight"), shard_bytes
    )
    salted = corpus.with_salt(candidates, skewed, "row", "start")

    verified = _verify_repeated_passages(
        salted, window, skewed.agg(F.max("salts")).first()[0] or 1
    )
    verified_groups = corpus.explode_salts(verified, skewed).groupBy("shard", "salt")
    candidate_groups = salted.select("shard", "salt", "row", "start", "text").groupBy(
        "shard", "salt"
    )
    return candidate_groups.cogroup(verified_groups).applyInArrow(
        lambda texts, passages: find_occurrences(texts, passages, window),
        _OCCURRENCES_SCHEMA,
    )


def _split_into_segments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into segments with a `start` word offset, so each window lies in exactly one."""
    text, zero = F.col("text"), F.lit(0).cast("long")

    def build_segments(words: Column) -> Column:
        def slice_segment(start: Column) -> Column:
            segment_words = F.slice(
                words, (start + 1).cast("int"), _SEGMENT_WINDOWS + window - 1
            )
            return make_struct(start=start, text=F.array_join(segment_words, " "))

        last_window = F.greatest(F.size(words) - window, zero)
        return F.transform(
            F.sequence(zero, last_window, zero + _SEGMENT_WINDOWS), slice_segment
        )

    # A word and its separator take at least two bytes, so most texts are known to fit unsplit.
    is_short = F.octet_length(text) <= 2 * _SEGMENT_WINDOWS
    single_segment = F.array(make_struct(start=zero, text=text))
    segments = F.when(is_short, single_segment).otherwise(
        let(split_on_whitespace(text), build_segments)
    )
    return corpus.select_keyed_texts(docs.filter(F.isnotnull("doc_id"))).select(
        "row", F.inline(segments)
    )


def _window_hashes(segments: Texts, window: int) -> Ragged:
    hashes, counts = [], []
    for _, texts in iter_text_slices(segments):
        tokens = hash_tokens(texts, _WORD_BYTE_CLASSES)
        positions, text_indices = window_positions(tokens.bounds, window)
        hashes.append(hash_ngrams(tokens.values, window)[positions])
        counts.append(np.bincount(text_indices, minlength=len(texts)))
    return Ragged(np.concatenate(hashes), sizes_to_bounds(np.concatenate(counts)))


def _find_candidate_passages(
    pack: pa.Table, get_key_stats: KeyStatsLookup, window: int
) -> pa.Table:
    """Return the text of each maximal run of potentially repeated windows in the same bucket."""
    buckets = get_key_stats(_window_hashes(pack["text"], window).values).homes
    words = split_words(pack["text"])
    positions, text_indices = window_positions(words.bounds, window)
    run_bounds = find_run_bounds(buckets, text_indices)
    candidate_runs = np.flatnonzero(buckets[run_bounds[:-1]] != NO_PARTITION)
    run_starts = run_bounds[candidate_runs]
    segments = text_indices[run_starts]
    texts = words.joined(
        positions[run_starts], run_bounds[candidate_runs + 1] - run_starts + window - 1
    )
    return pa.table(
        {
            "row": pack["row"].take(segments),
            "start": pack["start"].to_numpy()[segments]
            + positions[run_starts]
            - words.bounds[segments],
            "home": buckets[run_starts],
            "text": texts,
            "weight": pc.add(pc.binary_length(texts), _ROW_BYTES),
        }
    )


def _verify_repeated_passages(
    candidates: DataFrame, window: int, max_salts: int
) -> DataFrame:
    """Return the `text` of each `shard`'s repeated passages, with their first `doc_id` and `start`."""
    pending = candidates.select(
        "shard",
        "salt",
        "salts",
        "row.doc_id",
        "start",
        "text",
        F.lit(False).alias("recurs"),
    )
    merged_salts = {
        "salt": F.floor(F.col("salt") / _PARTS_PER_MERGE),
        "salts": F.ceil(F.col("salts") / _PARTS_PER_MERGE),
    }
    verified = []
    while True:
        groups = pending.groupBy("shard", "salt")
        deduplicated = groups.applyInArrow(
            lambda group: deduplicate_passages(group, window), _PASSAGES_SCHEMA
        )
        deduplicated = corpus.store(deduplicated.filter("salts > 1 OR recurs"))
        verified.append(
            deduplicated.filter("salts = 1").select("shard", "doc_id", "start", "text")
        )
        if max_salts == 1:
            return union_all(verified)
        pending = deduplicated.filter("salts > 1").withColumns(merged_salts)
        max_salts = ceil(max_salts / _PARTS_PER_MERGE)


def _remove_spans(text: Column, spans_col: str) -> Column:
    """Return a struct of the word count, the merged spans, and the words outside those spans."""

    @F.arrow_udf(
        "n_words long, removed array<struct<start: long, end: long>>, kept string"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        words, bounds = split_words(texts)
        spans = pc.list_flatten(span_lists)
        text_starts = np.repeat(
            bounds[:-1], pc.list_value_length(span_lists).fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(
                text_starts + spans.field(endpoint).to_numpy(), minlength=len(words) + 1
            )
            for endpoint in ("start", "end")
        )
        is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_words = pa.LargeListArray.from_arrays(
            sizes_to_bounds(is_kept)[bounds], words.filter(is_kept)
        )

        run_bounds = np.union1d(find_run_bounds(is_kept), bounds)
        removed_runs = np.flatnonzero(~is_kept[run_bounds[:-1]])
        text_starts = bounds[
            np.searchsorted(bounds, run_bounds[removed_runs], "right") - 1
        ]
        span_offsets = [
            run_bounds[removed_runs] - text_starts,
            run_bounds[removed_runs + 1] - text_starts,
        ]
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(run_bounds[removed_runs], bounds).astype(np.int32),
            pa.StructArray.from_arrays(span_offsets, ["start", "end"]),
        )
        columns = [
            pa.array(np.diff(bounds)),
            removed_spans,
            pc.binary_join(kept_words, " "),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "removed", "kept"])

    return remove_spans_udf(text, spans_col)
