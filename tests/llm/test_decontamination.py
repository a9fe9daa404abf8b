from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm import decontamination, edit_matching
from trastienda.llm.arrays import Ragged, sizes_to_bounds, mix64
from trastienda.llm.decontamination import drop_contaminated, find_leaks
from trastienda.llm.edit_matching import PatternSet, best_match
from trastienda.llm.queries import benchmark_leaks


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def make_token_hashes(token_lists: list[list[int]]) -> Ragged:
    return Ragged(
        mix64(np.concatenate(token_lists)), sizes_to_bounds(list(map(len, token_lists)))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert best_match(pattern, text) == brute_force.best_match(pattern, text)


def test_candidate_filter_keeps_all_matches_within_edit_budget():
    rng = Random(0)
    patterns = [rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(60)]
    texts = [rng.choices(range(4), k=rng.randint(0, 70)) for _ in range(60)]
    max_edits = np.array([len(pattern) // 4 for pattern in patterns])
    expected = [
        (text_idx, pattern_idx, *best)
        for text_idx, text in enumerate(texts)
        for pattern_idx, pattern in enumerate(patterns)
        if (best := brute_force.best_match(pattern, text))[0] <= max_edits[pattern_idx]
    ]
    assert (
        sorted(
            PatternSet(make_token_hashes(patterns), max_edits).search(
                make_token_hashes(texts)
            )
        )
        == expected
    )


def test_skips_common_phrase_but_verifies_worst_case_edit_distribution(monkeypatch):
    phrase = [1, 2, 3, 4]
    patterns = [phrase + list(range(100 * i, 100 * i + 16)) for i in range(1, 200)]

    def apply_edits(edit) -> list[int]:
        parts = (
            edit(word) if i % 4 == 2 else [word] for i, word in enumerate(patterns[0])
        )
        return [word for part in parts for word in part]

    edits = (lambda _: [], lambda _: [9], lambda word: [9, word])
    texts = [*map(apply_edits, edits), [8] * 30 + phrase + [8] * 30]
    verify_calls = []
    monkeypatch.setattr(edit_matching, "_VALUES_AT_ONCE", 50)
    monkeypatch.setattr(
        edit_matching,
        "best_match",
        lambda *args: verify_calls.append(args) or best_match(*args),
    )
    matches = PatternSet(make_token_hashes(patterns), np.full(len(patterns), 5)).search(
        make_token_hashes(texts)
    )
    assert sorted(match[:3] for match in matches) == [(0, 0, 5), (1, 0, 5), (2, 0, 5)]
    assert len(verify_calls) == 3


def test_finds_edited_recased_and_partial_items_across_blocks(spark):
    item = generate_text(1, 20)
    question = generate_text(2, 14)
    items = [
        (1, item),
        (2, f"{question}\n{generate_text(3, 12)}"),
        (3, "what is seven"),
        (4, "今天天气很好"),
    ]
    texts = [
        f"{generate_text(4, 5)} {item.upper().replace(' ', ', “')} {generate_text(5, 5)}",
        replace_random_words(item, 1, 5),
        replace_random_words(item, 1, 6),
        f"{question}. What is... SEVEN?",
        f"what is six {replace_random_words(generate_text(3, 12), 1, 1)}",
        "他说今天天气很好啊",
        generate_text(3, 12),
    ]
    docs = documents(spark, list(enumerate(texts)))
    result = find_leaks(docs, make_benchmark_df(spark, items), block_bytes=250)
    assert [
        list(map(tuple, leaks))
        for _, leaks in collect_sorted_rows(result, "doc_id", "leaks")
    ] == [
        [(1, False, 0, 25, 20)],
        [(1, False, 5, 20, 15)],
        [],
        [(2, True, 0, 14, 14), (3, False, 0, 17, 3)],
        [(2, True, 1, 15, 11)],
        [(4, False, 0, 8, 6)],
        [(2, True, 0, 12, 12)],
    ]


def test_find_leaks_matches_brute_force(spark):
    rng = Random(4)
    items = [rng.choices("abcde", k=rng.randint(1, 16)) for _ in range(40)]
    texts = [rng.choices("abcde", k=rng.randint(0, 90)) for _ in range(40)]
    expected = [
        (doc_id, item_id, False, *best, len(item) - best[0])
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best := brute_force.best_match(item, text))[0] <= len(item) // 4
    ]
    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, rows))) for rows in (texts, items)
    )
    result = find_leaks(
        documents(spark, doc_rows), make_benchmark_df(spark, benchmark_rows)
    )
    assert collect_sorted_rows(result.selectExpr("doc_id", "inline(leaks)")) == expected


@pytest.mark.parametrize(("blocks_per_scan", "scans"), [(16, 1), (3, 2)])
def test_processes_multiple_blocks_per_scan(
    spark, configure, monkeypatch, blocks_per_scan, scans
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(decontamination, "_BLOCKS_PER_SCAN", blocks_per_scan)
    monkeypatch.setattr(decontamination, "_WORDS_PER_TURN", 100)
    items = [(i, generate_text(i, 20)) for i in range(30)]
    rows = [
        (i, f"{generate_text(i + 100, 9)} {replace_random_words(item, i, 3)}")
        for i, item in items
    ]
    block_bytes = sum(len(item.encode()) + 16 for _, item in items) // 5 + 1

    rows_scanned = spark.sparkContext.accumulator(0)
    count_row = F.udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    docs = documents(spark, rows).filter(count_row())
    result = find_leaks(docs, make_benchmark_df(spark, items), block_bytes=block_bytes)
    assert rows_scanned.value == scans * len(rows)
    expected = [(i, i, False, 3) for i, _ in items]
    assert [
        leak[:4]
        for leak in collect_sorted_rows(result.selectExpr("doc_id", "inline(leaks)"))
    ] == expected


def test_drops_fuzzy_match_of_short_item_but_keeps_single_word_match(spark):
    docs = documents(
        spark,
        [
            (1, f"the {generate_text(2, 30)}"),
            (2, replace_random_words(generate_text(1, 7), 1, 1)),
        ],
    )
    benchmark = make_benchmark_df(spark, [(1, "The?"), (2, generate_text(1, 7))])
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [(1,)]


def test_handles_edge_case_rows_and_items(spark, odd_docs):
    tail = " ".join(LONG_TEXT.split()[-300:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(1, 30)),
        (4, tail),
        (4, tail),
    ]
    result = find_leaks(odd_docs, make_benchmark_df(spark, items))
    assert_preserves_columns(result, "leaks")
    rows = collect_sorted_rows(result, "doc_id", "leaks.item_id")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row for row in rows if row[1]] == [
        *[(5, [None])] * 2,
        (6, [None]),
        (8, [4]),
        (9, [4]),
    ]


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert find_leaks(no_docs, make_benchmark_df(spark, [(1, "one")])).collect() == []
    empty_benchmark_result = find_leaks(odd_docs, make_benchmark_df(spark, []))
    assert collect_sorted_rows(empty_benchmark_result, "leaks") == [([],)] * len(
        EDGE_CASE_ROWS
    )


def test_report_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    items = [
        text.upper() for (text,) in read_sample_rows(medium_dir, "benchmark", "text")
    ]
    texts = [(doc_id, text.upper()) for doc_id, text in read_sample_rows(medium_dir)]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )
