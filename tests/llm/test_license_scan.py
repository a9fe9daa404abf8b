import re
from math import log
from random import Random

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    assert_native_plan,
    documents,
    read_sample_rows,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.license_notices import BASE_PHRASES, TEMPLATES, Template
from trastienda.llm.license_scan import scan_licenses
from trastienda.llm.queries import license_labels

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"},
    "under the GNU General Public License, version 3.": {"gpl-3.0"},
    "the GNU General Public License (the GPL), version 2": {"gpl-2.0"},
    "under the GNU Lesser General Public License, version 3": {"lgpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "Permission is granted, free of charge, to any natural person obtaining a copy of this "
    "software and associated documentation files": {"mit"},
    # Matches most of the template but lacks the required phrase.
    "Permission is hereby granted, at a charge, to any person obtaining a copy of this "
    "software and associated documentation files": set(),
    "Er kam mit einer License. Apache ist ein Volk, Version 2 ist anders.": set(),
    f"{LONG_TEXT} MIT license, or else the Mozilla Public License version 2.0": {
        "mit",
        "mpl-2.0",
    },
}


def find_base_phrases(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    occurrences = [
        (i, label)
        for i in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.encode().split()
    ]
    return len(words), occurrences


def scan_license_labels(spark, texts, **options) -> list[set[str]]:
    result = scan_licenses(documents(spark, list(enumerate(texts))), **options)
    assert_native_plan(result)
    return [
        set(labels)
        for _, labels in collect_sorted_rows(result, "doc_id", "licenses.label")
    ]


def test_classifies_license_notices(spark):
    assert scan_license_labels(spark, NOTICES) == list(NOTICES.values())


def test_each_template_matches_its_own_text(spark):
    actual = scan_license_labels(spark, [template.text for template in TEMPLATES])
    assert all(template.label in labels for template, labels in zip(TEMPLATES, actual))


def test_rare_word_filter_has_no_false_negatives(spark):
    rng, words = Random(0), list("abcdefghij")
    # Append all words in reverse to every text so that they have equal IDF weights.
    word_subsets = [rng.sample(words, rng.randint(5, 9)) for _ in range(60)]
    texts = [
        " ".join(word if word in subset else "x" for word in words)
        for subset in word_subsets
    ]
    padded = [f"{text}{' x' * 12} {' '.join(reversed(words))}" for text in texts]
    actual = scan_license_labels(
        spark, padded, templates=[Template("own", " ".join(words), ())]
    )
    assert actual == [{"own"} if len(subset) >= 7 else set() for subset in word_subsets]


def test_reports_each_of_many_notices_exactly_once(spark):
    result = scan_licenses(
        documents(spark, [(1, "Released under the MIT License.\n" * 30_000)])
    )
    assert collect_sorted_rows(result, "licenses.word") == [
        (list(range(3, 150_000, 5)),)
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (11, "CC_BY cc cc-by é all\nRIGHTS reserved; général public license, cc"),
    ]
    result = scan_licenses(documents(spark, rows))
    assert_preserves_columns(result, "n_words", "base_places", "licenses")
    actual = collect_sorted_rows(result, "text", "n_words", "base_places", "licenses")
    assert len(actual) == len(rows)
    for text, n_words, occurrences, licenses in actual:
        assert (n_words, list(map(tuple, occurrences))) == find_base_phrases(text)
        assert [match.label for match in licenses] == (
            ["reserved"] if occurrences else []
        )


def test_handles_empty_input_and_rejects_short_template(no_docs):
    assert scan_licenses(no_docs).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(no_docs, [Template("short", "word", ())])


def test_report_matches_brute_force(spark, small_dir):
    texts = dict(read_sample_rows(small_dir))
    rows = license_labels(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, occurrences = find_base_phrases(texts[row.doc_id])
        starts = [i for i, _ in occurrences]
        labels = sorted({label for _, label in occurrences})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (n_words, len(occurrences), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert (row.score > 0) == bool(re.search("icense|rights", texts[row.doc_id]))


def test_scores_match_brute_force(spark):
    rng, vocabulary = Random(5), [*"abcdefgh", "É"]
    texts = [
        rng.choices(vocabulary, range(4, 13), k=rng.randint(0, 60)) for _ in range(150)
    ]
    templates = [
        Template("one", "a b É d e", ()),
        Template("two", "h g c a f", ("h g",)),
    ]
    doc_freqs = {word: sum(word in text for text in texts) for word in vocabulary}
    weights = {word: 1 + log(151 / (1 + doc_freqs[word])) for word in vocabulary}

    def score(text: list[str], template: Template, start: int) -> float:
        words = template.text.split()
        padded = [""] * 9 + text
        if not all(
            phrase in " ".join(padded[start : start + 6]) for phrase in template.phrases
        ):
            return 0.0
        matched_words = [
            word for i, word in enumerate(words, start) if word in padded[i : i + 2]
        ]
        return sum(map(weights.get, matched_words)) / sum(map(weights.get, words))

    expected = [
        (doc_id, template.label, pytest.approx(best))
        for doc_id, text in enumerate(texts)
        for template in templates
        if (best := max(score(text, template, start) for start in range(70))) >= 0.7
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    result = scan_licenses(docs, templates, slack=1).selectExpr(
        "doc_id", "inline(licenses)"
    )
    assert (
        len(expected) > 5
        and collect_sorted_rows(result.groupBy("doc_id", "label").max("score"))
        == expected
    )
