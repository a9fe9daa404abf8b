from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm import near_duplicates
from trastienda.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from trastienda.llm.parity import (
    PortableSketches,
    Similarity,
    build_folded_sketches,
    hamming_distances,
    serialize_sketches,
)
from trastienda.llm.queries import near_duplicate_groups


def outcomes(result) -> Counter:
    return Counter(collect_sorted_rows(result, "doc_id", "n_shingles", "component_id"))


@pytest.fixture
def count_seats(spark, monkeypatch):
    """Spy on a tile function in `near_duplicates`, counting its input rows in an accumulator."""

    def spy_on(name: str):
        row_count = spark.sparkContext.accumulator(0)
        compare = getattr(near_duplicates, name)
        monkeypatch.setattr(
            near_duplicates,
            name,
            lambda tile, rule: row_count.add(len(tile)) or compare(tile, rule),
        )
        return row_count

    return spy_on


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 99), min_size=1), st.sets(st.integers(0, 99), max_size=12)
)
def test_sketch_distance_is_lower_bound_on_symmetric_difference(base, diff):
    similarity = Similarity(words=1)
    sets = similarity.hashed_sets(
        pa.array(" ".join(map(str, s)) for s in (base, base ^ diff))
    )
    sketches = build_folded_sketches(sets)
    assert hamming_distances(sketches[0], sketches[1:])[0] <= len(diff)
    if similarity.holds(base, base ^ diff):
        signatures, set_indices = similarity.blocks(sets)
        bands = [set(signatures.of(i)) for i in range(len(set_indices))]
        left_bands = bands[: sum(set_indices == 0)]
        right_bands = bands[sum(set_indices == 0) :]
        assert min(len(a - b) for a in left_bands for b in right_bands) <= len(diff)


def test_portable_sketch_distance_is_lower_bound_across_sizes():
    sets = [
        set(range(start, start + size))
        for start in (0, 3, 9)
        for size in (1, 10, 11, 85, 700)
    ]
    hashed = Similarity(words=1).hashed_sets(
        pa.array(" ".join(map(str, s)) for s in sets)
    )
    indices = np.arange(len(sets))
    sketches = PortableSketches(serialize_sketches(hashed, indices))
    distances = np.array([sketches.distances(i, indices) for i in indices])
    differences = np.array([[len(left ^ right) for right in sets] for left in sets])
    assert (distances == distances.T).all() and (distances <= differences).all()
    assert (distances % 2 == differences % 2).all()
    assert distances[4, 14] >= differences[4, 14] - 2


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = generate_text(1, 129).split()
    # Shingle counts are 63, 80, 100 and 125; the 80/100 and 100/125 pairs equal the threshold.
    rows = [
        (i, " ".join(words[: size + 4])) for i, size in enumerate((63, 125, 100, 80))
    ]
    rows += [(4, "Short ONE"), (5, "short\tone"), (6, "Short ÓNE"), (7, "short óne")]
    assert sorted(outcomes(find_near_duplicates(documents(spark, rows)))) == [
        *[(0, 63, 0), (1, 125, 1), (2, 100, 1), (3, 80, 1)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
    ]


@pytest.mark.parametrize("percent", [45, 80])
def test_dense_random_sets_match_brute_force(spark, percent):
    rng = Random(percent)
    vocabulary = [f"w{i}" for i in range(1300 // percent)]
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(3, 12)))) for i in range(150)
    ]
    result = find_near_duplicates(
        documents(spark, rows), Similarity(1, percent), tile_bytes=6000
    )
    assert outcomes(result) == Counter(brute_force.near_duplicates(rows, 1, percent))


def test_finds_all_duplicates_in_skewed_buckets(spark):
    original = generate_text(1, 100)
    passage = generate_text(2, 70)
    rows = [(i, replace_random_words(original, i, i % 4)) for i in range(120)]
    rows += [(i, f"{passage} {generate_text(i, 4 + i % 14)}") for i in range(120, 200)]
    result = find_near_duplicates(documents(spark, rows), tile_bytes=20_000)
    assert outcomes(result) == Counter(brute_force.near_duplicates(rows))


def test_sketches_prune_dissimilar_templated_pages_before_text_comparison(
    spark, count_seats
):
    sketch_row_count = count_seats("_close_groups")
    text_row_count = count_seats("_link")
    rows = [
        (i, f"{generate_text(0, 260)} {generate_text(i, 40)}") for i in range(1, 301)
    ]
    result = find_near_duplicates(documents(spark, rows), tile_bytes=100_000)
    assert result.filter("component_id != doc_id").isEmpty()
    assert text_row_count.value < 1.2 * len(rows) < sketch_row_count.value


def test_prunes_candidates_in_large_buckets_of_templated_pages(
    spark, count_seats, monkeypatch
):
    sketch_row_count = count_seats("_close_groups")
    template = generate_text(0, 260)
    rows = [(i, f"{template} {generate_text(i, 40)}") for i in range(1, 301)]
    rows += [
        (301, replace_random_words(rows[0][1], 1, 3)),
        (302, f"{template} {generate_text(302, 28)}"),
    ]
    rows += [
        (303, f"{template} {generate_text(303, 36)}"),
        (304, f"{template} {generate_text(304, 37)}"),
    ]
    expected = Counter(brute_force.near_duplicates(rows))
    assert (303, 292, 302) in expected and (304, 293, 304) in expected

    def count_compared_rows() -> int:
        initial_count = sketch_row_count.value
        assert (
            outcomes(find_near_duplicates(documents(spark, rows), tile_bytes=8000))
            == expected
        )
        return sketch_row_count.value - initial_count

    count_with_pruning = count_compared_rows()
    monkeypatch.setattr(near_duplicates, "_SIDES_WORTH_A_COUNT", len(rows))
    assert 5 * count_with_pruning < count_compared_rows()


def test_handles_edge_case_rows(odd_docs):
    result = find_near_duplicates(odd_docs)
    assert_preserves_columns(result, "n_shingles", "component_id")
    assert outcomes(result) == Counter(brute_force.near_duplicates(EDGE_CASE_ROWS))


def test_deduplicates_identical_rows_and_keeps_distinct_texts_with_same_id(spark):
    expected = [
        (1, "one"),
        (2, "two"),
        (2, "other"),
        (3, "three"),
        (None, "one"),
        (None, None),
    ]
    result = drop_near_duplicates(
        documents(spark, [*expected, (1, "one"), (4, "ONE"), (None, "one")])
    )
    assert_preserves_columns(result)
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_words(spark, rows):
    result = find_near_duplicates(documents(spark, rows))
    assert outcomes(result) == Counter(brute_force.near_duplicates(rows))


def test_report_matches_brute_force(spark, small_dir):
    expected = brute_force.near_duplicates(read_sample_rows(small_dir))
    assert collect_sorted_rows(near_duplicate_groups(spark, small_dir)) == sorted(
        expected
    )
