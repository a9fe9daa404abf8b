"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its 64-bit hash in a very long, sparse bit vector. Shared
shingles cancel in the XOR of two such vectors, so their Hamming distance is at most the size of the
sets' symmetric difference. The same bound holds for the two compact representations used here:

- *Blocks*: the vector is split into blocks, each digested as the XOR of its set bit positions. Sets
  that differ in `d` shingles differ in at most `d` blocks.
- *Folded* bits: the vector is XOR-folded down to a few bits per shingle for fast comparison.
  A *portable* sketch has a power-of-two length, so it can be folded again to match any shorter one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trastienda.llm.arrays import (
    WHITE_SPACE,
    Ragged,
    Texts,
    to_binary_array,
    sizes_to_bounds,
    build_byte_classes,
    hash_ngrams,
    hash_tokens,
    mix64,
    concat_ranges,
    text_bytes,
    iter_text_slices,
)

_WORD_BYTE_CLASSES = build_byte_classes(WHITE_SPACE)
_FOLDED_BITS_PER_SHINGLE = 4
_PORTABLE_BITS_PER_SHINGLE = 6


class SketchBlocks(NamedTuple):
    """Each sketch's block signatures (hashes of position and digest) and source set index."""

    signatures: Ragged
    owners: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of `percent` over shingles of `words` consecutive words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_sets(self, texts: Texts) -> Ragged:
        """Return the hashes of each text's distinct shingles."""
        shingle_sets = []
        for _, batch in iter_text_slices(texts):
            tokens = hash_tokens(pc.ascii_lower(batch), _WORD_BYTE_CLASSES)
            ngrams = hash_ngrams(tokens.values, self.words)
            bounds = tokens.bounds.tolist()
            for start, end in zip(bounds, bounds[1:]):
                if end - start >= self.words:
                    hashes = np.sort(ngrams[start : end - self.words + 1])
                    shingle_sets.append(
                        hashes[np.append(True, hashes[1:] != hashes[:-1])]
                    )
                else:
                    shingle_sets.append(
                        hash_ngrams(tokens.values[start:end], max(end - start, 1))
                    )
        return Ragged(
            np.concatenate(shingle_sets),
            sizes_to_bounds([len(hashes) for hashes in shingle_sets]),
        )

    def most_differing(self, size):
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def may_hold(
        self, distances: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets that differ in at least `distances` shingles can still be similar."""
        min_difference = np.maximum(distances, np.abs(other_sizes - size))
        return min_difference * (100 + self.percent) <= (size + other_sizes) * (
            100 - self.percent
        )

    def blocks(self, shingle_sets: Ragged) -> SketchBlocks:
        """Compute each set's block signatures for its size band and those of larger similar sets.

        Band `b` covers sizes below `2 ** b` and uses twice as many blocks as may differ in it.
        """
        sizes = shingle_sets.sizes()
        min_bands = np.frexp(sizes)[1]
        max_bands = np.frexp(sizes * 100 // self.percent)[1]
        n_bands = np.where(sizes > 0, max_bands - min_bands + 1, 0)
        set_indices = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(min_bands, n_bands)
        n_blocks = 2 * (self.most_differing(1 << bands) + 1)
        bounds = sizes_to_bounds(n_blocks)

        hashes = shingle_sets.values[
            concat_ranges(shingle_sets.bounds[set_indices], sizes[set_indices])
        ]
        block_indices = (hashes >> 33).astype(np.int64) * np.repeat(
            n_blocks, sizes[set_indices]
        ) >> 31
        digests = mix64(np.repeat(bands, n_blocks) << 40 | concat_ranges(0, n_blocks))
        np.bitwise_xor.at(
            digests, np.repeat(bounds[:-1], sizes[set_indices]) + block_indices, hashes
        )
        return SketchBlocks(Ragged(mix64(digests), bounds), set_indices)


def build_folded_sketches(shingle_sets: Ragged) -> np.ndarray:
    """Return a matrix of folded sketches with one row of 64-bit words per set."""
    n_sets = len(shingle_sets.sizes())
    width = _FOLDED_BITS_PER_SHINGLE * len(shingle_sets.values) // (64 * n_sets) + 1
    sketches = np.zeros(n_sets * width, np.uint64)
    word_indices = shingle_sets.owners() * width + (
        (shingle_sets.values >> 6) % width
    ).astype(np.int64)
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (shingle_sets.values & 63)
    )
    return sketches.reshape(n_sets, width)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)


def serialize_sketches(shingle_sets: Ragged, indices: np.ndarray) -> pa.Array:
    """Return portable sketches of the sets at `indices` as bytes, each sized to its own set."""
    sizes = shingle_sets.sizes()[indices]
    hashes = shingle_sets.values[concat_ranges(shingle_sets.bounds[indices], sizes)]
    widths = np.int64(1) << np.frexp(sizes * _PORTABLE_BITS_PER_SHINGLE // 64)[1]
    bounds = sizes_to_bounds(widths)
    sketches = np.zeros(bounds[-1], np.uint64)
    word_indices = (hashes >> 6).astype(np.int64) % np.repeat(widths, sizes)
    bits = np.uint64(1) << (hashes & 63)
    np.bitwise_xor.at(sketches, np.repeat(bounds[:-1], sizes) + word_indices, bits)
    return to_binary_array(sketches, 8 * bounds[:-1], 8 * bounds[1:])


class PortableSketches:
    """Variable-length sketches. Each pair is compared after folding to the shorter length."""

    def __init__(self, sketches: Texts):
        data, bounds = text_bytes(sketches)
        self._words = Ragged(data.view(np.uint64), bounds // 8)
        self._widths = self._words.sizes()
        self._foldings: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def distances(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        widths = np.minimum(self._widths[other_indices], self._widths[index])
        distances = np.empty(len(other_indices), np.int64)
        for width in np.unique(widths).tolist():
            (sketches, rows), mask = self._folded_to(width), widths == width
            distances[mask] = hamming_distances(
                sketches[rows[index]], sketches[rows[other_indices[mask]]]
            )
        return distances

    def _folded_to(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Fold all wide enough sketches to `width` words; return the matrix and each sketch's row."""
        if width not in self._foldings:
            is_wide = self._widths >= width
            chunks = self._words.values[np.repeat(is_wide, self._widths)].reshape(
                -1, width
            )
            starts = sizes_to_bounds(self._widths[is_wide] // width)[:-1]
            self._foldings[width] = (
                np.bitwise_xor.reduceat(chunks, starts),
                is_wide.cumsum() - 1,
            )
        return self._foldings[width]
