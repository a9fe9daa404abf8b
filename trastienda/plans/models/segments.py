"""Customer segmentation with k-means on RFM (recency, frequency, monetary) features."""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.errors import InputError
from trastienda.functions.draws import DEFAULT_SEED
from trastienda.plans.reports.customers import compute_rfm
from trastienda.schemas.stored import SALE_HEADERS
from trastienda.sources import files
from trastienda.sources.scratch import materialize, make_scratch_path
from trastienda.sources.tables import Tables

_RFM_COLUMNS = ("recency_days", "frequency", "spend")
_MODEL_FILE = "segments.json"
_CELLS_PER_DEVIATION = 20
_CELL_PARTITIONS = 4
# A standard deviation below this is just floating-point noise from a constant feature.
_MIN_DEVIATION = 1e-12


def _log_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Standardisation parameters for the log RFM features, and the centroid of each segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def features(self) -> Column:
        scaled = [
            (value - mean) / stddev if stddev > _MIN_DEVIATION else F.lit(0.0)
            for value, mean, stddev in zip(_log_features(), self.means, self.deviations)
        ]
        return F.array(*scaled)

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add each buyer's `features`, nearest `segment` and squared `distance` to its centroid."""
        point = [F.col("features")[axis] for axis in range(len(_RFM_COLUMNS))]
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid))
            for centroid in self.centres
        ]
        return (
            rfm.withColumn("features", self.features())
            .withColumn("distances", F.array(*distances))
            .withColumn("distance", F.array_min("distances"))
            .withColumn(
                "segment",
                F.expr("CAST(array_position(distances, distance) - 1 AS INT)"),
            )
            .drop("distances")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if not files.write_text_atomically(
            spark, model_dir, _MODEL_FILE, json.dumps(asdict(self))
        ):
            raise InputError(
                f"{model_dir} already exists; save the model in a new folder"
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            **json.loads(files.read_text(spark, files.join(model_dir, _MODEL_FILE)))
        )


def fit_segments(rfm: DataFrame, segments: int, seed: int) -> SegmentModel:
    """Fit k-means to a materialized RFM table.

    Buyers are first binned on a fine grid, and k-means runs on the cells weighted by buyer count.
    This makes iteration cost independent of the number of buyers, and the input of file layout.
    """
    moments = [
        F.array(*map(agg_func, _log_features())) for agg_func in (F.avg, F.stddev_pop)
    ]
    buyer_count, means, stddevs = rfm.agg(F.count("*"), *moments).first()
    if not buyer_count:
        origin = [0.0] * len(_RFM_COLUMNS)
        return SegmentModel(origin, origin, [origin])
    model = SegmentModel(means, stddevs, [])
    cell = F.transform(
        model.features(),
        lambda x: F.round(x * _CELLS_PER_DEVIATION) / _CELLS_PER_DEVIATION,
    )
    cells = materialize(
        rfm.groupBy(cell.alias("features")).agg(F.count("*").alias("buyers"))
    )
    centroids = [row.features for row in cells.take(segments + 1)]
    if len(centroids) > segments:
        points = (
            cells.repartition(_CELL_PARTITIONS, "features")
            .sortWithinPartitions("features")
            .withColumn("features", array_to_vector("features"))
        )
        # Use one initialisation step per centroid, so outliers can't leave too few candidates.
        kmeans = KMeans(
            k=segments, initSteps=segments, seed=seed, weightCol="buyers", tol=0.01
        )
        centroids = [
            centroid.tolist() for centroid in kmeans.fit(points).clusterCenters()
        ]
    return _reseed_empty_clusters(
        replace(model, centres=sorted(centroids)), rfm, segments
    )


def _reseed_empty_clusters(
    model: SegmentModel, rfm: DataFrame, segments: int
) -> SegmentModel:
    """Reseed empty clusters at the points farthest from their centroid, as KMeans doesn't."""
    while True:
        used_segments, (max_distance, farthest_point) = (
            model.assign(rfm)
            .agg(F.collect_set("segment"), F.max(F.struct("distance", "features")))
            .first()
        )
        if len(used_segments) == segments or max_distance == 0:
            return model
        model = replace(
            model,
            centres=[
                *(model.centres[i] for i in sorted(used_segments)),
                farthest_point,
            ],
        )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all buyers, and save the model in `output_dir` for scoring new ones."""
    rfm = materialize(compute_rfm(Tables(spark, data_dir).read(SALE_HEADERS)))
    model = fit_segments(rfm, segments, seed)
    model.save(spark, output_dir or make_scratch_path(spark, "segments"))
    return model.assign(rfm).select("customer_id", *_RFM_COLUMNS, "segment")
