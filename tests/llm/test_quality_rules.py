from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    assert_native_plan,
    documents,
    read_sample_rows,
    table,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.quality_rules import (
    Rule,
    compute_binomial_critical_values,
    calibrate_cutoffs,
    add_text_metrics,
    screen_documents,
)
from trastienda.llm.queries import quality_verdicts

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def test_counts_match_brute_force_on_repetitive_texts(spark):
    rng, fragments = Random(1), ["a ", "a ", "a\n", "É#\t", "a\r\n", " \n"]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(90)]
    metrics_df = add_text_metrics(documents(spark, rows))
    assert_native_plan(metrics_df)
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert collect_sorted_rows(metrics_df, "doc_id", *COUNT_COLUMNS) == expected


def test_critical_values_match_exact_binomial_tail(spark):
    risk = Fraction(1, 20)
    expected = []
    sizes = (0, 1, 89, 90, 500, 6000)
    for n in sizes:
        terms = (
            comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n // 20 + 1)
        )
        if n_significant := sum(tail <= Fraction(1, 100) for tail in accumulate(terms)):
            expected.append((n, n_significant - 1))
    sizes_df = table(spark, [(n,) for n in sizes], n_good="int64")
    assert (
        collect_sorted_rows(compute_binomial_critical_values(sizes_df, 0.05, 0.01))
        == expected
    )


def test_cutoffs_respect_risk_per_stratum(spark):
    # Each group is (stratum, symbols per 100 words, quality label, document count).
    groups = [
        *[("prose", 0, 1, 300), ("prose", 100, 0, 50)],
        # Rejecting the 900 bad documents would improve accuracy but also reject 10% of the good ones.
        *[
            ("code", 0, 1, 270),
            ("code", 100, 1, 30),
            ("code", 100, 0, 900),
            ("code", 800, 0, 5),
        ],
        *[("thin", 0, 1, 50), ("slim", 0, 1, 50), ("slim", 100, 0, 3)],
    ]
    rows = list(enumerate(group for group in groups for _ in range(group[3])))
    metrics_df = table(
        spark,
        [(i, stratum, n_symbols, 100, 0) for i, (stratum, n_symbols, _, _) in rows],
        **dict(doc_id="int64", stratum="string"),
        **dict.fromkeys(["n_symbols", "n_words", "n_repeat_words"], "int64"),
    )
    labels = make_labels_df(spark, [(i, group[2]) for i, group in rows])
    cutoffs = calibrate_cutoffs(
        metrics_df, labels, [Rule("symbols", "n_symbols", "n_words", 0.1)]
    ).collect()
    limits = {row.stratum: 0.1 * 2 ** (row.cutoff / 4) for row in cutoffs}
    assert limits["prose"] < 1 <= limits["code"] < 8
    assert limits["thin"] == limits["slim"] < 1
    assert {row.stratum for row in cutoffs if row.is_pooled} == {"thin", "slim"}


def test_cutoff_is_median_of_lowest_error_levels_within_risk_bound(spark):
    rng = Random(2)
    rule = Rule("symbols", "n_symbols", "n_words", 0.1)
    counts = [round(rng.lognormvariate(5.2 if i % 3 else 6, 0.5)) for i in range(600)]
    metrics_df = table(
        spark,
        [(i, "all", n_symbols, 1001, 0) for i, n_symbols in enumerate(counts)],
        **dict(doc_id="int64", stratum="string"),
        **dict.fromkeys(["n_symbols", "n_words", "n_repeat_words"], "int64"),
    )
    errors = {}
    for level in range(16):
        rejected = [n_symbols > 1001 * 0.1 * 2 ** (level / 4) for n_symbols in counts]
        false_rejections = sum(
            is_rejected for i, is_rejected in enumerate(rejected) if i % 3
        )
        if (
            sum(
                comb(400, k) * 0.05**k * 0.95 ** (400 - k)
                for k in range(false_rejections + 1)
            )
            <= 0.05
        ):
            errors[level] = false_rejections + 200 - sum(rejected[::3])
    best_levels = [level for level in errors if errors[level] == min(errors.values())]
    labels = make_labels_df(spark, [(i, int(i % 3 > 0)) for i in range(600)])
    assert (
        calibrate_cutoffs(metrics_df, labels, [rule]).first().cutoff
        == best_levels[len(best_levels) // 2]
    )


def test_edge_case_rows_with_too_few_labels_use_only_base_rules(spark, odd_docs):
    result = screen_documents(
        odd_docs, make_labels_df(spark, [(5, 1), (5, 0), (6, None), (None, 1), (77, 0)])
    )
    verdict_columns = ("base_failed", "limit_factor", "failed_rules", "kept")
    assert_preserves_columns(
        result,
        *COUNT_COLUMNS,
        "n_lines",
        "n_capitals",
        "n_punctuation",
        *verdict_columns,
    )
    counts = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, None, row[1] >= 20 and 100 * row[5] <= 30 * row[1]) for row in counts
    ]
    assert Counter(
        collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS, "limit_factor", "kept")
    ) == Counter(expected)


def test_empty_input(spark, no_docs):
    assert screen_documents(no_docs, make_labels_df(spark, [])).collect() == []


def test_rejects_invalid_risk(spark, no_docs):
    with pytest.raises(ValueError):
        calibrate_cutoffs(no_docs, make_labels_df(spark, []), risk=0)


def test_report_rejects_low_quality_and_keeps_good_documents(spark, medium_dir):
    quality = dict(read_sample_rows(medium_dir, "labels", "doc_id", "quality"))
    verdicts = quality_verdicts(spark, medium_dir).collect()
    assert not any(row.kept for row in verdicts if row.base_failed)
    confusion_matrix = Counter(
        (quality.get(row.doc_id), row.kept) for row in verdicts if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
