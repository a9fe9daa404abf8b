from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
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
from trastienda.llm.bwt import build_lcp_array, build_suffix_array
from trastienda.llm.queries import repeated_passages
from trastienda.llm.substring_dedup import remove_duplicate_substrings


def outcomes(result) -> Counter:
    rows = result.select("doc_id", "removed", "kept").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept)) for doc_id, spans, kept in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 30)
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, limit):
    data = np.array(values, np.uint8)
    cyclic_bytes = bytes(values) * (limit + 1)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [cyclic_bytes[offset : offset + limit] for offset in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(commonprefix([previous, current]))
        for previous, current in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_removes_only_matches_reaching_min_length_from_later_documents(spark):
    rows = [(2, "..abcde--wxyz"), (1, "abcde+wxyz"), (3, "qrstuqrstu"), (4, "xyzqr")]
    assert sorted(outcomes(remove_duplicate_substrings(documents(spark, rows), 5))) == [
        (1, (), b"abcde+wxyz"),
        (2, ((2, 7),), b"..--wxyz"),
        (3, (), b"qrstuqrstu"),
        (4, (), b"xyzqr"),
    ]


@pytest.mark.parametrize("length", [1, 12])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = Random(length)
    rows = [(i, "".join(rng.choices("aé", k=rng.randrange(60)))) for i in range(60)]
    result = remove_duplicate_substrings(documents(spark, rows), length, home_bytes=200)
    assert outcomes(result) == Counter(
        brute_force.remove_repeated_substrings(rows, length)
    )


def test_splitting_hot_passage_and_large_group_preserves_results(spark):
    passage = generate_text(1, 60)
    original = generate_text(2, 80)
    rows = [
        (i, f"{generate_text(i // 2 + 10, 9)} {passage} {generate_text(i + 500, 9)}")
        for i in range(100)
    ]
    rows += [(i, replace_random_words(original, i // 2, 2)) for i in range(100, 200)]
    result = remove_duplicate_substrings(documents(spark, rows), home_bytes=4000)
    assert outcomes(result) == Counter(brute_force.remove_repeated_substrings(rows, 50))


def test_edge_case_rows(odd_docs):
    result = remove_duplicate_substrings(odd_docs)
    assert_preserves_columns(result, "removed", "kept")
    assert outcomes(result) == Counter(
        brute_force.remove_repeated_substrings(EDGE_CASE_ROWS, 50)
    )


def test_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []


def test_report_matches_brute_force(spark, small_dir):
    expected = []
    for doc_id, spans, kept in brute_force.remove_repeated_substrings(
        read_sample_rows(small_dir), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept) + n_removed,
                n_removed,
                len(spans),
                sha256(kept).hexdigest(),
            )
        )
    assert collect_sorted_rows(repeated_passages(spark, small_dir)) == sorted(expected)
