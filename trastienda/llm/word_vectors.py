"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every token has a fixed, sparse *index vector* derived from its hash. A token's word vector is the
sum of its neighbours' index vectors over the whole corpus. Tokens are hashed into a fixed number
of slots, so the table size is independent of the vocabulary. The sums are integers, so the result
does not depend on how the corpus is partitioned.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.arrays import (
    WHITE_SPACE,
    Ragged,
    Texts,
    build_byte_classes,
    hash_tokens,
    mix64,
    iter_text_slices,
)

# Preserve case and treat each run of punctuation as a token: both are strong quality signals.
_TOKENS = build_byte_classes(WHITE_SPACE, string.punctuation.encode())
# The non-zero entries of an index vector. Each position comes from 16 bits of the token's hash.
_SIGNS = (1, -1, 1, -1)
_LAGS = 2
_TOKENS_AT_ONCE = 4096


def learn_word_vectors(
    docs: DataFrame, slots: int = 1 << 15, dimensions: int = 64, window_size: int = 2
) -> np.ndarray:
    """Learn a `slots` by `dimensions` table of unit word vectors from all tokens in the corpus."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((slots, dimensions), np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                _add_contexts(sums, hash_tokens(texts, _TOKENS), window_size)
        used_slots = np.flatnonzero(sums.any(axis=1))
        offsets = np.arange(len(used_slots) + 1, dtype=np.int32) * dimensions
        vectors = pa.ListArray.from_arrays(offsets, sums[used_slots].ravel())
        yield pa.record_batch({"slot": used_slots, "sums": vectors})

    texts = corpus.select_keyed_texts(docs).select("text")
    partials = texts.mapInArrow(sum_partition, "slot long, sums array<long>")
    elementwise_sum = F.array(
        *(F.sum(F.col("sums")[i]).cast("float") for i in range(dimensions))
    )
    slot_totals = partials.groupBy("slot").agg(elementwise_sum.alias("sums")).toArrow()

    table = np.zeros((slots, dimensions), np.float32)
    contexts = pc.list_flatten(slot_totals["sums"]).to_numpy().reshape(-1, dimensions)
    table[slot_totals["slot"].to_numpy()] = contexts
    table, is_used = _l2_normalize(table), table.any(axis=1, keepdims=True)
    # Subtract the mean: frequent neighbours bias all vectors in the same direction.
    return _l2_normalize(
        table - is_used * table.sum(axis=0) / max(slot_totals.num_rows, 1)
    )


def _add_contexts(sums: np.ndarray, tokens: Ragged, window_size: int) -> None:
    slots, dimensions = sums.shape
    row_offsets = (tokens.values % slots).astype(np.int64) * dimensions
    nonzero_positions = (
        mix64(tokens.values).view(np.uint16).reshape(-1, len(_SIGNS)).T % dimensions
    )
    text_indices = tokens.owners()
    for distance in range(1, window_size + 1):
        left = np.flatnonzero(text_indices[:-distance] == text_indices[distance:])
        for words, neighbours in ((left, left + distance), (left + distance, left)):
            target_offsets = row_offsets[words]
            for positions, sign in zip(nonzero_positions, _SIGNS):
                np.add.at(sums.ravel(), target_offsets + positions[neighbours], sign)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(texts: Texts, table: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text. Texts with no tokens get all zeros.

    The features are the mean and standard deviation of the word vectors; their mean similarity
    at lag 1, at lag 2 and over all pairs; and log(1 + token count).
    """
    pooled = np.zeros((len(texts), pooled_width(table)), np.float32)
    for offset, text_slice in iter_text_slices(texts):
        tokens = hash_tokens(text_slice, _TOKENS)
        for text_index in np.flatnonzero(tokens.sizes()):
            slots = (tokens.of(text_index) % len(table)).astype(np.int64)
            pooled[offset + text_index] = _pool_text(slots, table)
    return pooled


def _pool_text(slots: np.ndarray, table: np.ndarray) -> np.ndarray:
    sums = np.zeros(table.shape[1])
    sum_squares = np.zeros(table.shape[1])
    lag_similarity = np.zeros(_LAGS)
    for start in range(0, len(slots), _TOKENS_AT_ONCE):
        vectors = table.take(slots[start : start + _TOKENS_AT_ONCE + _LAGS], axis=0)
        chunk = vectors[:_TOKENS_AT_ONCE]
        sums += chunk.sum(axis=0)
        sum_squares += np.einsum("ij,ij->j", chunk, chunk)
        for lag in range(_LAGS):
            shifted = vectors[lag + 1 :][:_TOKENS_AT_ONCE]
            lag_similarity[lag] += np.vdot(chunk[: len(shifted)], shifted)
    mean = sums / len(slots)
    std = np.sqrt(np.maximum(sum_squares / len(slots) - mean**2, 0))
    global_features = [mean @ mean, np.log1p(len(slots))]
    return np.concatenate([mean, std, lag_similarity / len(slots), global_features])


def pooled_width(table: np.ndarray) -> int:
    return 2 * table.shape[1] + _LAGS + 2


def pooled_feature_weights(table: np.ndarray) -> np.ndarray:
    """Return weights that make each pooled vector contribute as much as one scalar feature."""
    dimensions = table.shape[1]
    return np.concatenate(
        [np.full(2 * dimensions, dimensions**-0.5), np.ones(_LAGS + 2)]
    )
