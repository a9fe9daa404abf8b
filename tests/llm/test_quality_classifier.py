from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm import network as networks
from trastienda.llm import word_vectors
from trastienda.llm.arrays import build_byte_classes, hash_tokens, mix64
from trastienda.llm.network import calibrate_temperature, train
from trastienda.llm.quality_classifier import QualityClassifier
from trastienda.llm.queries import quality_scores
from trastienda.llm.word_vectors import learn_word_vectors, pool


def test_network_learns_xor_and_label_noise_raises_temperature():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = train(features[:2000], labels[:2000], 16, 0)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95

    noisy_labels = np.abs(labels - (rng.random(4000) < 0.2))[2000:]
    calibrated = calibrate_temperature(network, features[2000:], noisy_labels)
    scores = calibrated.probabilities(features[2000:])
    assert calibrated.temperature > 2
    accuracy = ((scores > 0.5) == noisy_labels).mean()
    assert np.maximum(scores, 1 - scores).mean() == pytest.approx(accuracy, abs=0.1)


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = ["a cat sleeps", "a dog sleeps", "prices rose by four"]
    docs = documents(spark, list(enumerate(texts)))
    vectors = learn_word_vectors(docs)
    cat, dog, rose = pool(pa.array(["cat", "dog", "rose"]), vectors)[:, :64]
    assert cat @ dog == pytest.approx(1) and cat @ rose < 0.5
    assert np.array_equal(vectors, learn_word_vectors(docs.repartition(2)))


def test_vectors_and_pooling_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abcdefghijk"), size)) for size in (1, 2, 9, 40)]
    hashes = [
        hash_tokens(pa.array([text]), build_byte_classes(b" ")).values for text in texts
    ]
    sums = np.zeros((16, 8))
    for tokens in hashes:
        for i, j in np.ndindex(len(tokens), len(tokens)):
            for entry, sign in enumerate((1, -1, 1, -1) if 0 < abs(i - j) <= 2 else ()):
                sums[tokens[i] % 16, (int(mix64(tokens)[j]) >> 16 * entry) % 8] += sign
    is_used = sums.any(axis=1)
    used_vectors = sums[is_used] / np.linalg.norm(sums[is_used], axis=1, keepdims=True)
    used_vectors -= used_vectors.mean(axis=0)
    sums[is_used] = used_vectors / np.linalg.norm(used_vectors, axis=1, keepdims=True)
    learned_vectors = learn_word_vectors(
        documents(spark, list(enumerate(texts))), 16, 8
    )
    assert learned_vectors == pytest.approx(sums, abs=1e-6)

    monkeypatch.setattr(word_vectors, "_TOKENS_AT_ONCE", 7)
    for tokens, pooled in zip(hashes, pool(pa.array(texts), learned_vectors)):
        vectors, count = sums[tokens % 16], len(tokens)
        mean = vectors.mean(axis=0)
        lag_similarities = [np.vdot(vectors[:-n], vectors[n:]) / count for n in (1, 2)]
        expected = [
            *mean,
            *vectors.std(axis=0),
            *lag_similarities,
            mean @ mean,
            np.log1p(count),
        ]
        assert pooled == pytest.approx(expected, abs=1e-3)


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(networks, "_WEIGHT_DECAY", 0.0)
    rng = np.random.default_rng(2)
    weights = [rng.normal(size=shape) for shape in [(3, 4), 4, 4, 1]]
    network = networks.Network(np.zeros(3), np.ones(3), *weights)
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(features))).mean()

    for param, gradient in zip(
        weights, networks._compute_gradients(network, features, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    original = read_sample_rows(small_dir, "labels", "doc_id", "quality")
    flipped = [
        (doc_id, label ^ (crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in original
    ]
    labels = table(spark, flipped, doc_id="int64", quality="int32")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert flipped != original
    expected, actual = (
        collect_sorted_rows(quality_scores(spark, str(path)))
        for path in (small_dir, tmp_path)
    )
    assert expected == actual


def test_edge_case_rows_and_labels(spark, odd_docs):
    rows = [(5, 1), (5, 0), (7, 1), (1, 0), (6, None), (None, 1), (77, 0)]
    labels = table(spark, rows, doc_id="int64", quality="int32")
    result = QualityClassifier.fit(odd_docs, labels).score(odd_docs)
    assert_preserves_columns(result, "score")
    scores = collect_sorted_rows(result, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    by_id = dict(scores)
    assert by_id[1] == by_id[2] == by_id[3] < 0.5 < by_id[5] == by_id[6]


def test_score_defaults_to_one_half_without_training_data(spark, no_docs):
    classifier = QualityClassifier.fit(
        no_docs, table(spark, [], doc_id="int64", quality="int32")
    )
    assert classifier.score(no_docs).collect() == []
    assert collect_sorted_rows(
        classifier.score(documents(spark, [(1, "new")])), "score"
    ) == [(0.5,)]


def test_report_is_accurate_on_held_out_labels(spark, medium_dir):
    quality = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
