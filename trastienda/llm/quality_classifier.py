"""Quality scoring with a small calibrated network over pooled, corpus-trained word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.network import Network, calibrate_temperature, train
from trastienda.llm.word_vectors import (
    learn_word_vectors,
    pool,
    pooled_feature_weights,
    pooled_width,
)

_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class QualityClassifier:
    """A document quality model made up of a fixed-size word vector table and a neural network."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        hidden_units: int = 32,
        seed: int = 0,
        num_buckets: int = 1 << 15,
    ) -> "QualityClassifier":
        """Learn word vectors from all of `docs` and train the network on the labelled ones.

        Args:
            labels: `doc_id` and `quality`, 1 for good and 0 for bad. Other values and unknown ids
                are ignored, and a document with conflicting labels counts as good. Duplicate rows
                count once. With no labels, every score is 0.5.
            max_examples: Maximum number of labelled documents, sampled by hash. One fifth is held
                out for temperature calibration, and the network is trained on the rest.
            num_buckets: Number of rows in the broadcast word vector table. Tokens that hash to the
                same bucket share a vector.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            learn_word_vectors(docs, num_buckets)
        )
        features, targets = _sample_training_examples(
            docs, labels, vectors, max_examples, seed
        )
        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_INTERVAL == 0
        feature_weights = pooled_feature_weights(vectors.value)
        network = train(
            features[~is_holdout],
            targets[~is_holdout],
            hidden_units,
            seed,
            feature_weights,
        )
        return cls(
            vectors,
            calibrate_temperature(network, features[is_holdout], targets[is_holdout]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is good, based only on its full text.

        Null or empty text is scored as the zero vector. Identical texts get the same score
        regardless of their ids.
        Other columns are preserved unless overwritten by the result. Empty input returns no rows.
        """
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            # Round away floating-point noise that depends on a row's position in a matrix product.
            return pa.array(network.probabilities(pool(texts, vectors.value)).round(9))

        corpus.limit_arrow_batch_size(docs.sparkSession)
        return docs.withColumn("score", predict_probability(corpus.text_or_empty()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: Broadcast, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for at most `limit` documents, in deterministic hash order."""
    n_features = pooled_width(vectors.value)

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_features
        return pa.ListArray.from_arrays(offsets, pool(texts, vectors.value).ravel())

    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    hashed = matched_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    sample = corpus.store(hashed.orderBy("draw").limit(limit))
    texts = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "features", extract_features("text")
    )
    deduplicated = examples.groupBy("draw", "quality").agg(
        F.min("features").alias("features")
    )
    table = deduplicated.toArrow().sort_by("draw")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, n_features)
    return features, table["quality"].to_numpy().astype(float)
