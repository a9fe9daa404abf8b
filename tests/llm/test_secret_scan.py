"""Tests for secret scanning. All credentials are synthetic."""

import re
from hashlib import sha256
from itertools import product
from math import inf
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support.comparing import collect_sorted_rows
from trastienda.llm.automata import learn_automaton
from trastienda.llm.queries import secret_spans
from trastienda.llm.secret_scan import (
    fit_secret_model,
    extract_labelled_credentials,
    sample_examples,
    scan_secrets,
)
from trastienda.llm.token_formats import generate_sample_tokens

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(docs, examples) -> list[list[tuple]]:
    result = scan_secrets(docs, fit_secret_model(docs, examples)).orderBy("doc_id")
    return [
        [tuple(span[:3]) for span in row.secrets]
        for row in result.select("secrets").collect()
    ]


def test_state_merging_recovers_small_grammar_with_normalized_probabilities():
    rng = Random(0)
    examples = ["k" + "ab" * int(rng.expovariate(1)) + "z" for _ in range(2000)]
    automaton = learn_automaton(examples)
    assert len(automaton.moves) == 4
    assert automaton.log_likelihood("k" + "ab" * 40 + "z") > -inf
    assert automaton.log_likelihood("kaaz") == automaton.log_likelihood("kab") == -inf
    probabilities = (
        2 ** automaton.log_likelihood("k" + "ab" * repeats + "z")
        for repeats in range(60)
    )
    assert sum(probabilities) == pytest.approx(1)


def test_accepts_unseen_symbols_in_random_segments_but_not_fixed_segments():
    automaton = learn_automaton(generate_sample_tokens(300)["jwt"])
    unseen = generate_sample_tokens(2000, seed=5)["jwt"]
    assert sum(automaton.log_likelihood(token) == -inf for token in unseen) <= 2
    assert all(automaton.log_likelihood(f"x{token[1:]}") == -inf for token in unseen)
    for transitions in automaton.moves:
        assert sum(
            2**log_prob for log_prob, _ in transitions.values()
        ) == pytest.approx(1)


def test_base_spans_match_reference_regexes(spark):
    texts = [
        f"😀 API_KEY': '{'ab12' * 9}' é AKIA{'Z9' * 6} AKIA{'Z' * 11} {'f' * 31}",
        "token=secret = longenough1 paſſword=longenough1 toKen=longenough1 passwd:\tlongenough1",
        "secret=token=12345678 apikey   =   12345678",
    ]
    assert collect_secret_spans(documents(spark, list(enumerate(texts))), {}) == list(
        map(base_spans, texts)
    )


def test_detects_unseen_tokens_of_known_formats_and_ignores_long_words(spark):
    unseen = [
        (kind, token)
        for kind, tokens in generate_sample_tokens(10, seed=7).items()
        for token in tokens
    ]
    cases = list(product(unseen, ["use ", "https://example.com/hooks/"]))
    clean_texts = [
        generate_text(1, 3000),
        "internationalisation DONAUDAMPFSCHIFFFAHRT 1234567890123456 getElementsByClassName",
        "ghp_short npm_install_everything_now /usr/local/share/documentation/index.html",
    ]
    texts = [f"{prefix}{token}. Then" for (_, token), prefix in cases] + clean_texts
    actual = collect_secret_spans(
        documents(spark, list(enumerate(texts))), generate_sample_tokens(300)
    )
    expected = [
        [(f"format_{kind}", len(prefix), len(prefix + token))]
        for (kind, token), prefix in cases
    ]
    assert actual == expected + [[]] * len(clean_texts)


def test_learns_format_from_corpus_and_detects_unlabelled_token(spark):
    rng = Random(1)
    tokens = ["ZQ-" + "".join(rng.choices("GHJKMN23456789", k=20)) for _ in range(201)]
    texts = [
        f"{generate_text(0, 9)} {tokens[0]}",
        *(f"password: {token}" for token in tokens[1:]),
    ]
    docs = documents(spark, list(enumerate(texts + [generate_text(2, 2000).upper()])))
    examples = sample_examples(extract_labelled_credentials(docs), 150)
    assert len(examples["assign"]) == 150
    assert collect_secret_spans(docs, examples)[0] == [
        ("format_assign", len(texts[0]) - 23, len(texts[0]))
    ]


@pytest.mark.parametrize(
    ("size", "padding", "count"),
    [(1500, "", 20), (22, "==", 200), (9, "", 200), (30, "", 7)],
)
def test_detects_long_padded_short_and_rare_formats(spark, size, padding, count):
    rng = Random(size)
    payloads = ("".join(rng.choices("GhJkMn2468", k=size)) for _ in range(count + 10))
    tokens = [f"ZQ-{payload}{padding}" for payload in payloads]
    texts = [f"see {token} now" for token in tokens[:10]] + [
        f"token={token}" for token in tokens[10:]
    ]
    docs = documents(spark, list(enumerate(texts + [generate_text(1, 3000)])))
    examples = sample_examples(extract_labelled_credentials(docs))
    actual = collect_secret_spans(docs.filter("text NOT LIKE 'token%'"), examples)
    assert actual == [[("format_assign", 4, 4 + len(tokens[0]))]] * 10 + [[]]


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert sample_examples(extract_labelled_credentials(no_docs)) == {}
    assert collect_secret_spans(no_docs, {}) == []
    assert collect_secret_spans(odd_docs, generate_sample_tokens(50)) == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert_preserves_columns(
        scan_secrets(odd_docs, fit_secret_model(no_docs, {})), "secrets"
    )


def test_report_includes_base_spans_and_does_not_flag_prose(spark, medium_dir):
    texts = dict(read_sample_rows(medium_dir))
    rows = collect_sorted_rows(secret_spans(spark, medium_dir))
    assert len(rows) == len(texts)
    for (
        doc_id,
        n_assign,
        n_access,
        n_hex,
        digest,
        spans,
        whole_matches,
        value_spans,
    ) in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in base_spans(texts[doc_id], group=0)
        ]
        assert value_spans == ",".join(
            ":".join(map(str, span)) for span in base_spans(texts[doc_id])
        )
        assert n_assign + n_access + n_hex == len(expected_spans)
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        matches = [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, texts[doc_id])
            if len(match[2]) >= 8
        ]
        assert {f"assign:{m.start()}:{m.end()}" for m in matches} <= set(
            whole_matches.split(",")
        )
        for span in set(spans.split(",")) - {"", *expected_spans}:
            _, start, end = span.split(":")
            assert re.search(r"\d[a-fA-F]", texts[doc_id][int(start) : int(end)])


def test_report_orders_whole_matches_by_start_offset(spark, tmp_path):
    expected = {
        f"😀 token = '{'ab' * 16}'": "assign:2:43,hex:11:43",
        f"{'0' * 31}api_key={'AKIA' * 4}": "hex:0:32,assign:31:55,access:39:55",
        "token=short": "",
        None: "",
    }
    documents(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_sorted_rows(
        secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    )
    for (_, digest, spans), expected_spans in zip(rows, expected.values(), strict=True):
        assert digest == sha256(expected_spans.encode()).hexdigest()
        assert [
            span for span in spans.split(",") if not span.startswith("format_")
        ] == expected_spans.split(",")
