from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    assert_native_plan,
    read_sample_rows,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.hypergeometric import (
    sample_count_matrix,
    hypergeometric,
    multivariate_hypergeometric,
)
from trastienda.llm.queries import shard_places
from trastienda.llm.sharding import shuffle_into_shards, write_shards


def assert_balanced_shards(assignments: list[tuple], n_shards: int) -> None:
    assert sorted(assignments) == sorted(
        (i % n_shards, i // n_shards) for i in range(len(assignments))
    )


def test_multivariate_hypergeometric_matches_exact_distribution(spark):
    draw = multivariate_hypergeometric(F.lit([3, 0, 4, 5]), F.lit(6), F.col("id"))
    observed = Counter(
        tuple(row[0]) for row in spark.range(6000).select(draw).collect()
    )
    assert len(observed) == 18
    for (k0, k1, k2, k3), count in observed.items():
        expected = (
            6000 * comb(3, k0) * comb(0, k1) * comb(4, k2) * comb(5, k3) / comb(12, 6)
        )
        assert abs(count - expected) < 4 * expected**0.5


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    draw = hypergeometric(
        F.lit(40 * 10**9), F.lit(4000), F.lit(20 * 10**9), F.col("id")
    )
    draws = np.array(spark.range(400).select(draw).collect())
    assert draws.mean() == pytest.approx(2000, abs=6)
    assert draws.std() == pytest.approx(1000**0.5, rel=0.15)


def test_hypergeometric_matches_exact_distribution_for_skewed_populations(spark):
    cases = [
        (2, 1, 1),
        (50, 1, 3),
        (60, 55, 9),
        (61, 20, 50),
        (400, 390, 380),
        (300, 150, 150),
    ]
    cases_array = F.array(*(F.struct(*map(F.lit, params)) for params in cases))
    trials = (
        spark.range(4000)
        .select("id", F.inline(cases_array))
        .toDF("seed", "all", "marked", "draws")
    )
    draw = hypergeometric(*map(F.col, ["all", "marked", "draws", "seed"]))
    observed = Counter(
        map(tuple, trials.select("all", "marked", "draws", draw).collect())
    )
    assert None not in {outcome[-1] for outcome in observed}
    for population, marked, draws in cases:
        for hits in range(draws + 1):
            probability = (
                comb(marked, hits)
                * comb(population - marked, draws - hits)
                / comb(population, draws)
            )
            stddev = (4000 * probability) ** 0.5
            assert (
                abs(observed[population, marked, draws, hits] - 4000 * probability)
                <= 4 * stddev + 1
            )


def test_count_matrix_variance_matches_uniform_permutation(spark):
    blocks, lanes = (
        spark.range(40).selectExpr(f"id {name}", "4000 size")
        for name in ("block", "lane")
    )
    counts = np.array(collect_sorted_rows(sample_count_matrix(blocks, lanes, 2)))[
        :, 2
    ].reshape(40, 40)
    assert set(counts.sum(axis=0)) == set(counts.sum(axis=1)) == {4000}
    assert counts.var() == pytest.approx(100 * (39 / 40) ** 2, rel=0.12)


def test_count_matrix_matches_row_and_column_totals(spark):
    blocks = spark.range(70).selectExpr("2 * id AS block", "id + 1 AS size")
    lanes = [2000, 0, 484, 1]
    block_totals = Counter()
    lane_totals = Counter()
    lane_sizes = spark.range(1).select(F.posexplode(F.lit(lanes)).alias("lane", "size"))
    for block, lane, count in sample_count_matrix(blocks, lane_sizes, 1).collect():
        block_totals[block] += count
        lane_totals[lane] += count
    assert block_totals == {2 * i: i + 1 for i in range(70)}
    assert lane_totals == Counter(dict(enumerate(lanes)))


def test_shuffle_is_balanced_random_and_deterministic_per_seed(spark):
    df = spark.range(20_000)
    result = shuffle_into_shards(df, 3)
    assert_native_plan(result)
    assignments = collect_sorted_rows(result)
    assert_balanced_shards([row[1:] for row in assignments], 3)
    assert abs(np.corrcoef(np.array(assignments).T)[0, 1:]).max() < 0.03
    assert collect_sorted_rows(shuffle_into_shards(df.repartition(7), 3)) == assignments
    assert (
        len(
            set(collect_sorted_rows(shuffle_into_shards(df, 3, seed=1)))
            & set(assignments)
        )
        < 10
    )


def test_duplicate_rows_spread_across_all_shards_and_slots(spark):
    df = spark.range(36_000).selectExpr("IF(id < 24000, NULL, id DIV 2) AS copies")
    result = shuffle_into_shards(df, 3)
    assert_native_plan(result)
    assignments = collect_sorted_rows(result)
    assert [row[:1] for row in assignments] == collect_sorted_rows(df)
    assert_balanced_shards([row[1:] for row in assignments], 3)
    bucket_counts = Counter(
        (shard, slot // 1200) for value, shard, slot in assignments if value is None
    )
    assert len(bucket_counts) == 30 and all(
        abs(count - 800) < 70 for count in bucket_counts.values()
    )
    assert collect_sorted_rows(shuffle_into_shards(df.repartition(7), 3)) == assignments


def test_edge_case_rows_with_more_shards_than_rows(odd_docs):
    result = shuffle_into_shards(
        odd_docs.withColumn("tags", F.create_map("row", "text")), 24
    )
    assert_preserves_columns(result, "tags", "shard", "slot")
    rows = collect_sorted_rows(result, "doc_id", "text", "shard", "slot")
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_balanced_shards([row[2:] for row in rows], 24)


def test_empty_input(no_docs):
    assert shuffle_into_shards(no_docs, 4).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(90), 3, block_bytes=30), str(tmp_path / "out")
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_report_assigns_every_document_to_a_shard(spark, small_dir):
    rows = collect_sorted_rows(shard_places(spark, small_dir))
    encoded_docs = [
        (doc_id, text.encode()) for doc_id, text in sorted(read_sample_rows(small_dir))
    ]
    expected = [
        (doc_id, len(text) + 8, crc32(text), "rows") for doc_id, text in encoded_docs
    ]
    assert [row[:4] for row in rows] == expected
    assert_balanced_shards([row[4:6] for row in rows], 24)
