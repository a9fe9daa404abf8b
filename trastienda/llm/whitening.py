"""PCA whitening of embeddings.

Spark aggregates the mean and then the centred covariance over all rows. The top of the covariance
spectrum is split into intervals, and one task per interval computes its eigenpairs (see
`contours`). The size of collected and broadcast data depends only on the number of dimensions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.contours import compute_eigenpairs, find_leading_intervals

# Caps the covariance matrix, which is collected and broadcast, at 128 MB.
MAX_DIMENSIONS = 4096

_INFINITY = float("inf")


class Moments(NamedTuple):
    """Mean and population covariance (divided by `count`, not `count - 1`) of `count` vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A transform that gives the fitted vectors zero mean and identity covariance.

    Attributes:
        variances: The leading eigenvalues of the covariance matrix, in descending order.
        components: The matching unit eigenvectors as rows, each signed so that its
            largest-magnitude entry is positive.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, max_components: int, column: str = "embedding"
    ) -> Self:
        """Fit up to `max_components` principal components on all valid vectors.

        A vector is valid if it is non-null, non-empty and finite, and has the most common length
        among such vectors (ties go to the longest). Duplicate rows are all counted. Zero-variance
        directions can't be whitened, so too few or identical rows yield fewer components, and
        zero or one row yields none. Components with equal variance form an arbitrary orthonormal
        basis of their eigenspace.
        """
        moments = measure(rows, column)
        variances, vectors = _leading_eigenpairs(
            rows.sparkSession, moments.covariance, max_components
        )
        signs = [np.sign(vector[np.argmax(np.abs(vector))]) for vector in vectors]
        return cls(moments, variances, vectors * np.reshape(signs, (-1, 1)))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` column with one coordinate per component, or null for invalid vectors.

        An existing `whitened` column is overwritten and all other columns are preserved. Empty
        input produces empty output.
        """
        mean = self.moments.mean
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            coordinates = (
                _to_matrix(vectors.drop_null(), len(mean)) - mean
            ) @ projection
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            return _to_list_array(coordinates).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )

        corpus.limit_arrow_batch_size(rows.sparkSession)
        vector = _finite_vector_or_null(column)
        return rows.withColumn(
            "whitened", whiten(F.when(F.size(column) == len(mean), vector))
        )


def measure(rows: DataFrame, column: str) -> Moments:
    """Compute the moments of the valid vectors, centring them first to avoid precision loss."""
    corpus.limit_arrow_batch_size(rows.sparkSession)
    vectors = rows.select(_finite_vector_or_null(column).alias("vector")).filter(
        "vector IS NOT NULL"
    )
    size_counts = vectors.groupBy(F.size("vector").alias("size")).count()
    count, size = size_counts.agg(F.max(F.struct("count", "size"))).first()[0] or (0, 0)
    if size > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} dimensions, not {size}")
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))

    vectors = vectors.filter(F.size("vector") == size)
    [mean] = (
        _sum_over_batches(vectors, size, lambda batch: batch.sum(axis=0, keepdims=True))
        / count
    )

    def compute_centred_sums(batch: np.ndarray) -> np.ndarray:
        centred = batch - mean
        return np.vstack([centred.T @ centred, centred.sum(axis=0)])

    # Correct for rounding error in the mean, which would appear as variance even in identical rows.
    sums = _sum_over_batches(vectors, size, compute_centred_sums) / count
    return Moments(count, mean + sums[-1], sums[:-1] - np.outer(sums[-1], sums[-1]))


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute entry of (covariance - identity), or 0 with no valid vectors."""
    covariance = measure(rows, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _finite_vector_or_null(column: str) -> Column:
    vector = F.col(column).cast("array<double>")
    # NaN sorts above infinity, and array_contains returns null on a miss if the array has a null.
    is_finite = (F.array_max(vector) < _INFINITY) & ~F.array_contains(
        vector, -_INFINITY
    )
    return F.when(is_finite, vector)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), size)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_over_batches(
    vectors: DataFrame, size: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrices from `batch_fn` over all batches, reducing each matrix row separately."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(batch_fn(_to_matrix(batch["vector"], size)) for batch in batches)
        if np.ndim(partial):
            yield pa.record_batch(
                {"line": np.arange(len(partial)), "sums": _to_list_array(partial)}
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_row: dict[int, np.ndarray] = {}
        for batch in batches:
            for row_index, sums in zip(
                batch["line"].to_pylist(), _to_matrix(batch["sums"], size)
            ):
                sums_by_row[row_index] = sums_by_row.get(row_index, 0.0) + sums
        if sums_by_row:
            totals = np.array(list(sums_by_row.values()))
            yield pa.record_batch(
                {"line": list(sums_by_row), "sums": _to_list_array(totals)}
            )

    schema = "line long, sums array<double>"
    partials = vectors.mapInArrow(sum_partition, schema).repartition("line")
    return _to_matrix(
        partials.mapInArrow(merge_partials, schema).toArrow().sort_by("line")["sums"],
        size,
    )


def _leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    norm = np.linalg.norm(covariance)
    if not np.isfinite(norm):
        raise ValueError(
            "the vectors are too large for their covariance to fit a double"
        )
    intervals = find_leading_intervals(covariance / norm, wanted) if norm else []
    if not intervals:
        return np.zeros(0), np.zeros((0, len(covariance)))
    broadcast_matrix = spark.sparkContext.broadcast(covariance / norm)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for interval_id in batch["id"].to_pylist():
                values, vectors = compute_eigenpairs(
                    broadcast_matrix.value, intervals[interval_id]
                )
                yield pa.record_batch(
                    {"value": values, "vector": _to_list_array(vectors)}
                )

    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = interval_ids.mapInArrow(
        solve_intervals, "value double, vector array<double>"
    ).toArrow()
    broadcast_matrix.destroy()
    leading = eigenpairs.sort_by([("value", "descending")])[:wanted]
    return leading["value"].to_numpy() * norm, _to_matrix(
        leading["vector"], len(covariance)
    )
