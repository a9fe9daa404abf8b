"""Removing repeated passages of words, against brute force."""

from collections import Counter
from random import Random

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
from trastienda.llm import phrase_dedup
from trastienda.llm.arrays import Ragged
from trastienda.llm.phrase_dedup import locate_phrases, remove_repeated_phrases
from trastienda.llm.phrase_shards import find_occurrences, deduplicate_passages


def assert_matches_brute_force(spark, rows, window=20, **options):
    result = remove_repeated_phrases(documents(spark, rows), window, **options)
    found = result.select("doc_id", "n_words", "removed", "kept").collect()
    found = [
        (doc_id, words, tuple(map(tuple, runs)), kept)
        for doc_id, words, runs, kept in found
    ]
    assert Counter(found) == Counter(brute_force.remove_repeated_phrases(rows, window))
    return result


def test_odd_rows(spark):
    assert_preserves_columns(
        assert_matches_brute_force(spark, EDGE_CASE_ROWS), "n_words", "removed", "kept"
    )


def test_no_rows(no_docs):
    assert remove_repeated_phrases(no_docs).collect() == []


def test_the_sample(spark, small_dir):
    assert_matches_brute_force(spark, read_sample_rows(small_dir))


def test_spacing_is_ignored_but_not_case_and_a_text_can_repeat_itself(spark):
    passage = generate_text(1, 20)
    rows = [
        (1, f"{passage} {generate_text(2, 5)} {passage}"),
        (2, "\t" + passage.replace(" ", " \r\n")),
        (3, passage.capitalize()),
        (4, passage.rpartition(" ")[0]),
        (5, "ja " * 50),
    ]
    kept = dict(
        assert_matches_brute_force(spark, rows).select("doc_id", "kept").collect()
    )
    assert kept == {
        1: f"{passage} {generate_text(2, 5)}",
        2: "",
        3: rows[2][1],
        4: rows[3][1],
        5: "ja",
    }


@pytest.mark.parametrize("window", [1, 4])
def test_crowded_shards_are_cut_and_confirm_in_passes(spark, monkeypatch, window):
    monkeypatch.setattr(phrase_dedup, "_PARTS_PER_MERGE", 4)
    monkeypatch.setattr(phrase_dedup, "_SEGMENT_WINDOWS", 16)
    ids = Random(1).sample(range(1000), 120)
    rows = [
        (
            doc_id,
            replace_random_words(generate_text(doc_id % 2, 40), doc_id, doc_id % 3),
        )
        for doc_id in ids
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=1500)


def test_clashing_hashes_change_nothing(spark, monkeypatch):
    hashes = phrase_dedup._window_hashes

    def few_hashes(segments, window):
        values, bounds = hashes(segments, window)
        return Ragged(values >> 61 << 61, bounds)

    few_hashes.__module__ = phrase_dedup.__name__
    monkeypatch.setattr(phrase_dedup, "_window_hashes", few_hashes)
    rows = [
        (at, replace_random_words(generate_text(at % 5, 50), at, 2)) for at in range(20)
    ]
    assert_matches_brute_force(spark, rows, 6)


def test_every_occurrence_is_located_with_its_first_document(spark):
    passage = generate_text(1, 30)
    rows = [
        (7, f"{generate_text(2, 3)} {passage}"),
        (4, f"{passage} {generate_text(3, 9)}"),
        (1, generate_text(4, 40)),
    ]
    found = locate_phrases(documents(spark, rows))
    found = found.select("row.doc_id", "start", "end", "first_doc_id", "is_repeat")
    assert sorted(map(tuple, found.collect())) == [
        (4, 0, 30, 4, False),
        (7, 3, 33, 4, True),
    ]


def test_an_automaton_tells_more_words_apart_than_sixteen_bits_can():
    words = [f"w{number}" for number in range(70_000)]
    passages = pa.table({"doc_id": [1], "start": [0], "text": ["w0 w1"]})
    stream = pa.table({"row": [{"doc_id": 2}], "start": [0], "text": [" ".join(words)]})
    assert find_occurrences(stream, passages, 2)["start"].to_pylist() == [0]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=3, max_size=12), min_size=2, max_size=6
    )
)
def test_confirming_in_parts_gives_each_window_s_first_place(texts):
    rows = [
        {"doc_id": -number, "start": 5, "text": " ".join(words), "recurs": False}
        for number, words in enumerate(texts)
    ]

    def windows(passages: list[dict]) -> list[tuple]:
        return sorted(
            (
                row["text"][2 * at : 2 * at + 5],
                row["doc_id"],
                row["start"] + at,
                row["recurs"],
            )
            for row in passages
            for at in range(len(row["text"].split()) - 2)
        )

    parts = [
        deduplicate_passages(pa.Table.from_pylist(rows[half::2]), 3) for half in (0, 1)
    ]
    times = Counter(window[0] for window in windows(rows))
    firsts = {
        window[0]: (*window[:3], times[window[0]] > 1) for window in windows(rows)[::-1]
    }
    merged = deduplicate_passages(pa.concat_tables(parts), 3)
    assert windows(merged.to_pylist()) == sorted(firsts.values())
