"""Approximate matching of word sequences in texts, bounded by edit distance.

A pattern that allows `k` edits is split into `k + 1` pieces, at least one of which must match
exactly. Only the region around such a hit is verified, using Myers' bit-parallel algorithm (1999).

A boilerplate phrase can be a piece of thousands of patterns and occur throughout the corpus, so
hits are prefiltered with Ukkonen's q-gram lemma. This has no false negatives: an edit affects at
most two of a pattern's word bigrams, and all the others must occur near the hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from trastienda.llm.arrays import (
    Ragged,
    Texts,
    sizes_to_bounds,
    build_byte_classes,
    hash_ngrams,
    hash_tokens,
    mix64,
    concat_ranges,
    find_run_bounds,
)

_WORD_BYTE_CLASSES = build_byte_classes(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_PREFILTER_BITS = 22
_PAIR_BITS = 24
_VALUES_AT_ONCE = 1 << 17


def hash_words(texts: Texts) -> Ragged:
    """Hash each lowercased alphanumeric token, or each character in scripts without spaces."""
    spaced = pc.replace_substring_regex(
        texts, f"{_UNSPACED_SCRIPTS}|{_OTHER_SEPARATORS}", r" \1 "
    )
    return hash_tokens(pc.utf8_lower(spaced), _WORD_BYTE_CLASSES)


def best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`."""
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class Match(NamedTuple):
    text: int
    pattern: int
    distance: int
    end: int


class PieceIndex(NamedTuple):
    """Index of equal-length pieces, sorted by hash, with each piece's pattern id and offset."""

    hashes: np.ndarray
    patterns: np.ndarray
    offsets: np.ndarray


class PatternSet:
    """Searchable patterns of word hashes. Each must allow fewer edits than it has words."""

    def __init__(self, words: Ragged, max_edits: np.ndarray):
        self._words, self._budgets = words, max_edits
        piece_counts = max_edits + 1
        pattern_ids = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_ids = concat_ranges(0, piece_counts)
        sizes = words.sizes()[pattern_ids]
        offsets = piece_ids * sizes // piece_counts[pattern_ids]
        lengths = (piece_ids + 1) * sizes // piece_counts[pattern_ids] - offsets

        self._pieces = {}
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            hashes = hash_ngrams(words.values, length)[
                words.bounds[pattern_ids[indices]] + offsets[indices]
            ]
            order = indices[np.argsort(hashes)]
            self._pieces[length] = PieceIndex(
                np.sort(hashes), pattern_ids[order], offsets[order]
            )
            self._screen[hashes >> 64 - _PREFILTER_BITS] = True
        self._has_pair = np.zeros(1 << _PAIR_BITS, bool)
        self._has_pair[
            _pair_slots(hash_ngrams(words.values, 2), words.owners()[:-1])
        ] = True

    def search(self, texts: Ragged) -> Iterator[Match]:
        """Yield the closest match of each pattern in each text, taking the earliest on ties."""
        for (text_id, pattern_id), starts in self._piece_hits(texts).items():
            pattern = self._words.of(pattern_id).tolist()
            max_edits = int(self._budgets[pattern_id])
            matches = []
            for first, last in _iter_clusters(
                sorted(starts), len(pattern) + 2 * max_edits
            ):
                start = max(first - max_edits, 0)
                region = texts.of(text_id)[start : last + len(pattern) + max_edits]
                distance, end = best_match(pattern, region.tolist())
                matches.append(Match(text_id, pattern_id, distance, start + end))
            if min(matches).distance <= max_edits:
                yield min(matches)

    def _piece_hits(self, texts: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map each (text id, pattern id) to the candidate starts that pass the q-gram filter."""
        hits = defaultdict(set)
        bigrams = hash_ngrams(texts.values, 2)
        for positions, pattern_ids, starts in self._find_pieces(texts.values):
            mask = self._may_match(bigrams, pattern_ids, starts)
            text_ids = np.searchsorted(texts.bounds, positions[mask], "right") - 1
            candidates = np.column_stack(
                [text_ids, pattern_ids[mask], starts[mask] - texts.bounds[text_ids]]
            )
            for text_id, pattern_id, start in candidates.tolist():
                hits[text_id, pattern_id].add(start)
        return hits

    def _find_pieces(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of piece hits as (positions, pattern ids, implied pattern starts)."""
        for length, pieces in self._pieces.items():
            ngrams = hash_ngrams(words, length)
            positions = np.flatnonzero(self._screen[ngrams >> 64 - _PREFILTER_BITS])
            left = np.searchsorted(pieces.hashes, ngrams[positions])
            counts = np.searchsorted(pieces.hashes, ngrams[positions], "right") - left
            for batch in _iter_batch_slices(counts):
                hit_pos = np.repeat(positions[batch], counts[batch])
                piece_idx = concat_ranges(left[batch], counts[batch])
                yield hit_pos, pieces.patterns[piece_idx], hit_pos - pieces.offsets[
                    piece_idx
                ]

    def _may_match(
        self, bigrams: np.ndarray, pattern_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether enough of a pattern's bigrams occur near each candidate start.

        Hash collisions can only cause false positives.
        """
        sizes = self._words.bounds[pattern_ids + 1] - self._words.bounds[pattern_ids]
        max_edits = self._budgets[pattern_ids]
        window_starts = np.clip(starts - max_edits, 0, len(bigrams))
        widths = (
            np.clip(starts + sizes + max_edits - 1, window_starts, len(bigrams))
            - window_starts
        )
        shared_counts = np.zeros(len(starts), np.int64)
        for batch in _iter_batch_slices(widths):
            nearby = bigrams[concat_ranges(window_starts[batch], widths[batch])]
            in_pattern = self._has_pair[
                _pair_slots(nearby, np.repeat(pattern_ids[batch], widths[batch]))
            ]
            shared_counts[batch] = np.diff(
                sizes_to_bounds(in_pattern)[sizes_to_bounds(widths[batch])]
            )
        return shared_counts >= sizes - 1 - 2 * max_edits


def _pair_slots(bigrams: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
    return (bigrams ^ mix64(pattern_ids)) >> 64 - _PAIR_BITS


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split the items into consecutive slices whose sizes sum to about `_VALUES_AT_ONCE`."""
    return starmap(
        slice,
        pairwise(
            find_run_bounds(sizes_to_bounds(sizes)[:-1] // _VALUES_AT_ONCE).tolist()
        ),
    )


def _iter_clusters(values: list[int], max_gap: int) -> Iterator[tuple[int, int]]:
    """Yield (first, last) for each run of sorted values with no gap larger than `max_gap`."""
    first = values[0]
    for previous, value in pairwise(values):
        if value - previous > max_gap:
            yield first, previous
            first = value
    yield first, values[-1]
