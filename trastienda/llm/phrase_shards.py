"""Per-shard steps of passage deduplication: verify repeated passages and find their occurrences."""

from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from trastienda.llm.arrays import Texts, sizes_to_bounds, concat_ranges, find_run_bounds


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, with the offset at which each text starts."""

    values: pa.Array
    bounds: np.ndarray

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words, so two ids are equal if and only if the words are."""
        return self.values.dictionary_encode().indices.to_numpy()

    def joined(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words in each given range with single spaces."""
        words = self.values.take(concat_ranges(starts, sizes))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(sizes_to_bounds(sizes), words), " "
        )


def split_words(texts: Texts) -> TokenizedTexts:
    """Split texts into non-empty words on ASCII whitespace."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    tokens = pc.ascii_split_whitespace(combined.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return TokenizedTexts(
        tokens.values.filter(is_word),
        sizes_to_bounds(is_word)[tokens.offsets.to_numpy()],
    )


def window_positions(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start position in the flattened words, and the index of its text."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def deduplicate_passages(passages: pa.Table, window: int) -> pa.Table:
    """Reduce passages to the first occurrence of each window, setting `recurs` if it is repeated.

    Each passage has a `text`, `doc_id` and `start`, and a `recurs` flag for already known repeats.
    Windows are compared word by word. Partial results can be unioned and deduplicated again.
    """
    words = split_words(passages["text"])
    positions, text_indices = window_positions(words.bounds, window)
    window_buffer = pa.py_buffer(
        sliding_window_view(words.numbered(), window)[positions].tobytes()
    )
    window_type = pa.binary(window_buffer.size // len(positions))
    encoded = pa.Array.from_buffers(
        window_type, len(positions), [None, window_buffer]
    ).dictionary_encode()
    window_ids = encoded.indices.to_numpy()

    starts = (
        passages["start"].to_numpy()[text_indices]
        + positions
        - words.bounds[text_indices]
    )
    order = np.lexsort((starts, passages["doc_id"].to_numpy()[text_indices]))
    first_indices = np.sort(order[np.unique(window_ids[order], return_index=True)[1]])
    recurs = (
        np.bincount(window_ids, 1 + passages["recurs"].to_numpy()[text_indices])[
            window_ids[first_indices]
        ]
        > 1
    )

    run_bounds = find_run_bounds(
        first_indices - np.arange(len(first_indices)),
        text_indices[first_indices],
        recurs,
    )
    run_starts = first_indices[run_bounds[:-1]]
    return (
        passages.drop_columns(["start", "text", "recurs"])
        .take(text_indices[run_starts])
        .append_column("start", [starts[run_starts]])
        .append_column(
            "text",
            [words.joined(positions[run_starts], np.diff(run_bounds) + window - 1)],
        )
        .append_column("recurs", [recurs[run_bounds[:-1]]])
    )


def find_occurrences(candidates: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    """Compile the passages' windows into a word-level automaton and scan the candidates with it.

    Returns each maximal run of matches from one passage: the candidate's `row`, `start` and `end`,
    the passage's document as `first_doc_id`, and `is_repeat`, which is false for the passage itself.
    """
    words = split_words(
        pa.chunked_array([*passages["text"].chunks, *candidates["text"].chunks])
    )
    word_ids = tuple(words.numbered().tolist())
    candidates_start = int(words.bounds[len(passages)])
    pattern_starts, passage_indices = window_positions(
        words.bounds[: len(passages) + 1], window
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for pattern_id, start in enumerate(pattern_starts.tolist()):
        automaton.add_word(word_ids[start : start + window], pattern_id)
    automaton.make_automaton()
    matches = automaton.iter(word_ids[candidates_start:]) if len(pattern_starts) else ()
    match_ends, pattern_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )

    bounds = words.bounds[len(passages) :] - candidates_start
    text_indices = np.searchsorted(bounds, match_ends, "right") - 1
    offsets = match_ends - window + 1 - bounds[text_indices]
    # Discard matches that cross a text boundary.
    text_indices, offsets, pattern_ids = (
        values[offsets >= 0] for values in (text_indices, offsets, pattern_ids)
    )
    starts = candidates["start"].to_numpy()[text_indices] + offsets
    passage_indices = passage_indices[pattern_ids]

    first_doc_ids = passages["doc_id"].to_numpy()[passage_indices]
    first_starts = (
        passages["start"].to_numpy()[passage_indices]
        + pattern_starts[pattern_ids]
        - words.bounds[passage_indices]
    )
    doc_ids = pc.struct_field(candidates["row"], "doc_id").to_numpy()[text_indices]
    is_repeat = (first_doc_ids != doc_ids) | (first_starts != starts)

    run_bounds = find_run_bounds(
        starts - np.arange(len(starts)), text_indices, passage_indices, is_repeat
    )
    run_starts = run_bounds[:-1]
    return pa.table(
        {
            "row": candidates["row"].take(text_indices[run_starts]),
            "start": starts[run_starts],
            "end": starts[run_starts] + np.diff(run_bounds) + window - 1,
            "first_doc_id": first_doc_ids[run_starts],
            "is_repeat": is_repeat[run_starts],
        }
    )
