"""Tests for aggregating key counts across row batches (packs) and groups of batches (regions)."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from tests.llm.support import table
from trastienda.llm import tally
from trastienda.llm.arrays import WHITE_SPACE, build_byte_classes, hash_tokens

TEXTS = [f"everywhere own{i} own{i} pair{i // 2} tenth{i % 10}" for i in range(400)]


def word_counts(spark, within_texts: bool = False) -> list[list[tuple[int, int]]]:
    """Return a (count, home ID) pair for each word in each text."""
    byte_classes = build_byte_classes(WHITE_SPACE)

    def extract_keys(batch):
        return hash_tokens(batch["text"], byte_classes)

    def build_output(batch, lookup_stats):
        counts, homes = (
            values.reshape(len(batch), -1).tolist()
            for values in lookup_stats(extract_keys(batch)[0])
        )
        return pa.table({"id": batch["id"], "counts": counts, "homes": homes})

    df = table(spark, list(enumerate(TEXTS)), id="int64", text="string")
    schema = "id long, counts array<long>, homes array<long>"
    results = tally.map_with_key_stats(
        df, extract_keys, build_output, schema, within_texts
    ).collect()
    return [list(zip(counts, homes)) for _, counts, homes in sorted(results)]


@pytest.fixture
def small_packs(monkeypatch):
    monkeypatch.setattr(tally, "_PACK_BYTES", 600)


@pytest.mark.parametrize("within_texts", [False, True])
def test_region_size_does_not_affect_results(
    spark, small_packs, monkeypatch, within_texts
):
    results = word_counts(spark, within_texts)
    own_count = 1 + within_texts
    assert {tuple(count for count, _ in stats) for stats in results} == {
        (400, own_count, own_count, 2, 40)
    }
    assert Counter(stats[4][1] for stats in results).most_common()[0][1] == 40
    monkeypatch.setattr(tally, "_PACKS_PER_REGION", 8)
    assert word_counts(spark, within_texts) == results


def test_hot_key_is_preaggregated_per_region(spark, small_packs, monkeypatch):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_entries = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_aggregate = tally._added_up

    def aggregate_spy(messages):
        distinct_keys, key_indices, key_stats = original_aggregate(messages)
        max_entries.add(max(Counter(key_indices.tolist()).values()))
        return distinct_keys, key_indices, key_stats

    monkeypatch.setattr(tally, "_added_up", aggregate_spy)
    monkeypatch.setattr(tally, "_PACKS_PER_REGION", 9)
    word_counts(spark)
    assert max_entries.value <= 9
