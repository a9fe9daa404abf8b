from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.cuckoo import CuckooFilter
from trastienda.llm.line_dedup import LineIndex, drop_common_lines
from trastienda.llm.queries import common_lines


def outcomes(result) -> Counter:
    return Counter(
        collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_dropped")
    )


def test_cuckoo_filter_lookup_deletion_and_false_positive_rate():
    keys = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    retained_keys = keys[:3000]
    deleted_keys = keys[3000:6000]
    absent_keys = keys[6000:]
    cuckoo = CuckooFilter(CuckooFilter.holding(keys[:6000]).to_bytes())
    assert (
        cuckoo.contains(keys[:6000]).all()
        and cuckoo.contains(absent_keys).mean() < 0.001
    )
    for key in deleted_keys.tolist():
        cuckoo.delete(key)
    assert (
        cuckoo.contains(retained_keys).all()
        and cuckoo.contains(deleted_keys).mean() < 0.002
    )
    with pytest.raises(KeyError):
        cuckoo.delete(int(absent_keys[0]))
    assert not all(map(cuckoo.insert, absent_keys.tolist()))


def test_normalizes_only_ascii_case_and_whitespace_and_counts_distinct_documents(spark):
    rows = [
        (1, "Menu\r\nÉ\n\nown\nown"),
        (2, "é\n \tMENU\n\nmenu"),
        (3, "menu"),
        (4, "menu "),
    ]
    assert sorted(outcomes(drop_common_lines(documents(spark, rows), 2))) == [
        *[(1, "É\n\nown\nown", 5, 1), (2, "é\n", 4, 2)],
        *[(3, "", 1, 1), (4, "menu ", 1, 0)],
    ]


def test_index_supports_idempotent_insert_save_and_delete(spark, tmp_path):
    initial_rows = [(i, f"banner\nown {i}\npair {i // 2}") for i in range(20)]
    # Add enough new common lines to exceed the capacity of the cuckoo filters.
    shared_text = "\n".join(f"pair {i}" for i in range(300))
    new_rows = [(i, shared_text) for i in range(20, 23)]
    all_docs = documents(spark, initial_rows + new_rows)

    initial_index = LineIndex.empty(spark, shards=2, min_documents=3).insert(
        documents(spark, initial_rows)
    )
    updated_index = initial_index.insert(all_docs).save(str(tmp_path / "index"))
    expected = brute_force.drop_common_lines(
        initial_rows + new_rows, initial_rows + new_rows, 3
    )
    assert outcomes(updated_index.clean(all_docs, probes_per_task=100)) == Counter(
        expected
    )

    ids_to_delete = [(doc_id,) for doc_id in (20, 21, 22, 22, 99, None)]
    reverted_index = updated_index.delete(table(spark, ids_to_delete, doc_id="int64"))
    assert collect_sorted_rows(reverted_index.counts) == collect_sorted_rows(
        initial_index.counts
    )
    assert collect_sorted_rows(reverted_index.references) == collect_sorted_rows(
        initial_index.references
    )
    slots = b"".join(row.slots for row in reverted_index.filters.collect())
    assert np.count_nonzero(np.frombuffer(slots, np.uint16)) == 1
    expected = brute_force.drop_common_lines(initial_rows, initial_rows + new_rows, 3)
    assert outcomes(reverted_index.clean(all_docs)) == Counter(expected)


def test_handles_edge_case_rows(odd_docs):
    result = drop_common_lines(odd_docs, 2)
    assert_preserves_columns(result, "n_lines", "n_dropped")
    assert outcomes(result) == Counter(
        brute_force.drop_common_lines(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 2)
    )


def test_handles_empty_input(no_docs):
    assert drop_common_lines(no_docs).collect() == []


def test_report_matches_brute_force(spark, medium_dir):
    rows = read_sample_rows(medium_dir)
    expected = [
        (doc_id, n_lines, n_dropped, sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in brute_force.drop_common_lines(
            rows, rows, 10
        )
    ]
    assert collect_sorted_rows(common_lines(spark, medium_dir)) == sorted(expected)
