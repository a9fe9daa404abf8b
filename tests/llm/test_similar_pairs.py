from collections import Counter
from random import Random

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.parity import Similarity
from trastienda.llm.similar_pairs import SimilarityJoinResult, find_similar_pairs


def assert_matches(
    result: SimilarityJoinResult, members: list[tuple], pairs: list[tuple]
) -> None:
    assert Counter(
        collect_sorted_rows(result.members, "doc_id", "class_id", "n_links")
    ) == Counter(members)
    assert collect_sorted_rows(result.pairs) == sorted(pairs)


def test_exact_duplicates_count_as_links_but_are_paired_once(spark):
    words = generate_text(1, 129).split()
    # Use 80, 100 and 125 shingles so that adjacent sizes are exactly at the similarity threshold.
    short, medium, long = (" ".join(words[: size + 4]) for size in (80, 100, 125))
    result = find_similar_pairs(
        documents(spark, list(enumerate([long, medium, short, short, short])))
    )
    members = [(0, 0, 1), (1, 1, 4), (2, 2, 3), (3, 2, 3), (4, 2, 3)]
    assert_matches(result, members, [(0, 1, 100, 125), (1, 2, 80, 100)])


def test_skewed_buckets_emit_each_pair_once(spark):
    original = generate_text(1, 100)
    passage = generate_text(2, 70)
    rows = [(i, replace_random_words(original, i, i % 4)) for i in range(120)]
    rows += [(i, f"{passage} {generate_text(i, 4 + i % 14)}") for i in range(120, 200)]
    result = find_similar_pairs(documents(spark, rows), tile_bytes=20_000)
    assert_matches(result, *brute_force.similar_pairs(rows))


def test_dense_random_sets_match_brute_force(spark):
    rng = Random(0)
    vocabulary = [f"w{i}" for i in range(28)]
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(3, 12)))) for i in range(150)
    ]
    result = find_similar_pairs(
        documents(spark, rows), Similarity(1, 45), tile_bytes=40_000
    )
    assert_matches(result, *brute_force.similar_pairs(rows, 1, 45))


def test_edge_case_rows(odd_docs):
    result = find_similar_pairs(odd_docs)
    assert_preserves_columns(result.members, "class_id", "n_links")
    assert_matches(result, *brute_force.similar_pairs(EDGE_CASE_ROWS))


def test_empty_input(no_docs):
    assert_matches(find_similar_pairs(no_docs), [], [])
