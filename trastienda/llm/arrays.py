"""Numpy steps over batches of texts, for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Texts = pa.Array | pa.ChunkedArray

WHITE_SPACE = b" \t\n\v\f\r"

# So much text keeps the arrays derived from it in the processor's cache.
_SLICE_BYTES = 1 << 17
_TOKENS_AT_ONCE = 1 << 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """One list per text: that of text `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each value, the text that it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of these starts and sizes, one after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last one ends."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of SplitMix64."""
    values = values.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def text_bytes(texts: Texts) -> Ragged:
    """The UTF-8 bytes of texts without nulls."""
    array = texts.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    whole = data.tobytes()
    return pa.array(
        [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def iter_text_slices(
    texts: Texts, limit: int = _SLICE_BYTES
) -> Iterator[tuple[int, Texts]]:
    """Consecutive whole texts of about `limit` bytes together, after the index of their first."""
    sizes = pc.binary_length(texts).to_numpy()
    for first, end in pairwise(
        find_run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist()
    ):
        yield first, texts.slice(first, end - first)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive bytes."""
    count = max(len(data) - width + 1, 0)
    parts = mix64(sliding_uint64(data) & _LOW_BYTE_MASKS[min(width, 8)])
    hashes = parts[max(width - 8, 0) :][:count].copy()
    for offset in range(0, width - 8, 8):
        hashes *= _HASH_MULTIPLIER
        hashes += parts[offset : offset + count]
    return hashes


def build_byte_classes(separators: bytes, marks: bytes = b"") -> np.ndarray:
    """A table for `hash_tokens`: separators part tokens, and runs of marks are tokens apart."""
    classes = np.ones(256, np.uint8)
    classes[list(marks)] = 2
    classes[list(separators)] = 0
    return classes


def hash_tokens(texts: Texts, classes: np.ndarray) -> Ragged:
    """A 64-bit hash of each token of each text."""
    data, text_bounds = text_bytes(texts)
    kinds = classes[data]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = kinds[1:] != kinds[:-1]
    is_cut[text_bounds] = True
    starts = np.flatnonzero(is_cut[:-1] & (kinds > 0))
    ends = np.flatnonzero(is_cut[1:] & (kinds > 0)) + 1
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), _TOKENS_AT_ONCE):
        some = slice(first, first + _TOKENS_AT_ONCE)
        origin = starts[first]
        stretch = data[origin : ends[some][-1]]
        hashes[some] = _hash_spans(
            stretch, starts[some] - origin, ends[some] - starts[some]
        )
    return Ragged(hashes, np.searchsorted(starts, text_bounds))


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each span's eight-byte parts, scrambled with their distance from its end and added up."""
    counts = (sizes + 7) >> 3
    offsets = 8 * concat_ranges(0, counts)
    left = np.repeat(sizes, counts) - offsets
    parts = (
        sliding_uint64(data)[np.repeat(starts, counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    )
    return np.add.reduceat(mix64(parts ^ mix64(left)), sizes_to_bounds(counts)[:-1])


def hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive token hashes."""
    count = max(len(tokens) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += tokens[offset : offset + count]
    return mix64(hashes)
