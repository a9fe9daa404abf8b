"""License notice detection with a positional index of rare words, using built-in Spark functions.

Template words are weighted by their inverse document frequency (IDF) in the corpus. A template
matches when most of its weight occurs near the expected positions and its key phrases occur
verbatim. Only its highest-weighted words are indexed, just enough that any match must contain two
of them. Each document's words are looked up in that index, and a template is verified only where
two postings agree on its start position.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.expressions import (
    array_sum,
    let,
    find_positions,
    make_struct,
    with_fields,
)
from trastienda.llm.license_notices import BASE_PHRASES, TEMPLATES, Template

_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, words: array<string>, shares: array<double>,"
    " phrases: array<string>>>"
)
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Scan each document's full text for license notices and add the results as columns.

    Words are case-insensitive runs of ASCII letters, digits and non-ASCII characters, and their
    positions are zero-based. The new columns are `n_words`; `base_places`, the `word` position and
    `label` of every base phrase; and `licenses`, the `label`, `score` and approximate starting
    `word` of every template match. Null or empty text yields zero words and empty arrays. Every row
    contributes to the IDF weights and is scanned independently, regardless of its id. Overlapping
    template matches are all returned, sorted by label, score and word.
    Other columns are preserved unless an output column has the same name. Empty input produces
    empty output.

    Args:
        templates: The templates to match. They are embedded in the query plan, which scales to
            hundreds but not to many thousands.
        min_score: The minimum fraction of a template's weight that a match must contain.
        slack: The maximum total number of words inserted into or missing from a notice.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if not all(len(words) >= 2 for words in template_words):
        raise ValueError("a template needs at least two words")
    doc_words = F.regexp_extract_all(
        F.lower(corpus.text_or_empty()), F.lit(_WORD_PATTERN), 0
    )
    weights = _compute_idf(
        docs, doc_words, {word for words in template_words for word in words}
    )
    entries = [
        _build_template_entry(template, words, weights)
        for template, words in zip(templates, template_words)
    ]
    postings = _build_postings(entries, min_score)

    def scan_words(words: Column) -> Column:
        candidates = _find_candidates(words, postings, slack)
        scored = F.transform(
            candidates,
            lambda candidate: _score_candidate(words, candidate, entries, slack),
        )
        matches = F.filter(
            scored, lambda match: match["score"] >= min_score - _ROUNDING_TOLERANCE
        )
        return make_struct(
            n_words=F.size(words).cast("long"),
            base_places=_find_base_phrases(words),
            licenses=F.sort_array(matches),
        )

    return with_fields(docs, let(doc_words, scan_words))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    matched_words = F.array_distinct(
        F.filter(words, lambda word: word.isin(*vocabulary))
    )
    doc_counts = (
        docs.select(F.explode(matched_words).alias("word")).groupBy("word").count()
    )
    doc_freqs = dict(doc_counts.collect())
    n_docs = docs.count()
    return {
        word: 1 + log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_template_entry(
    template: Template, words: list[str], weights: Mapping[str, float]
) -> dict:
    total_weight = sum(weights[word] for word in words)
    return {
        "label": template.label,
        "words": words,
        "shares": [weights[word] / total_weight for word in words],
        "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in template.phrases],
    }


def _build_postings(entries: list[dict], min_score: float) -> dict[str, list[dict]]:
    """Index each template's words by descending weight until any match must contain two of them."""
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        weights = entry["shares"]
        indexed_weight = -max(weights)
        for offset in sorted(range(len(weights)), key=lambda i: -weights[i]):
            postings[entry["words"][offset]].append(
                {"template": template_id, "offset": offset}
            )
            indexed_weight += weights[offset]
            if indexed_weight > 1 - min_score + _ROUNDING_TOLERANCE:
                break
    return postings


def _find_candidates(
    words: Column, postings: Mapping[str, list[dict]], slack: int
) -> Column:
    """Return each `template` and `start` on which two postings agree to within `slack` words."""
    index = _typed_literal(postings, _POSTINGS_TYPE)

    def lookup_hits(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda posting: make_struct(
                template=posting["template"], start=pos - posting["offset"]
            ),
        )

    def filter_hits(sorted_hits: Column) -> Column:
        def is_candidate(hit: Column, i: Column) -> Column:
            next_hit = F.get(sorted_hits, i + 1)
            is_near = next_hit["start"] - hit["start"] <= slack
            is_first = ~hit.eqNullSafe(F.get(sorted_hits, i - 1))
            return (next_hit["template"] == hit["template"]) & is_near & is_first

        return F.filter(sorted_hits, is_candidate)

    hit_positions = find_positions(words, lambda word, _: word.isin(*postings))
    return let(
        F.sort_array(F.flatten(F.transform(hit_positions, lookup_hits))), filter_hits
    )


def _score_candidate(
    words: Column, candidate: Column, entries: list[dict], slack: int
) -> Column:
    """Score a candidate by its best-matching window of the template's length plus `slack` words."""
    template = _typed_literal(entries, _TEMPLATES_TYPE)[candidate["template"]]

    def slice_words(start: Column, length: Column) -> Column:
        first = F.greatest(start, F.lit(0))
        return F.slice(words, first + 1, F.greatest(start + length - first, F.lit(0)))

    def score_window(start: Column) -> Column:
        def score_word(word: Column, offset: Column) -> Column:
            is_present = F.array_contains(
                slice_words(start + offset, F.lit(slack + 1)), word
            )
            return F.when(is_present, template["shares"][offset]).otherwise(0.0)

        window_words = slice_words(start, F.size(template["words"]) + slack)
        text = F.concat_ws(" ", F.lit(""), window_words, F.lit(""))
        has_phrases = F.forall(
            template["phrases"], lambda phrase: text.contains(phrase)
        )
        return F.when(
            has_phrases, array_sum(F.transform(template["words"], score_word), "double")
        )

    starts = F.sequence(candidate["start"] - slack, candidate["start"])
    return make_struct(
        label=template["label"],
        score=F.round(F.array_max(F.transform(starts, score_window)), 12),
        word=F.greatest(candidate["start"], F.lit(0)).cast("long"),
    )


def _find_base_phrases(words: Column) -> Column:
    phrases = {label: phrase.split() for phrase, label in BASE_PHRASES.items()}

    def match_phrases_at(pos: Column) -> Column:
        matches = (
            F.when(
                F.slice(words, pos + 1, len(phrase)) == F.lit(phrase),
                make_struct(word=pos.cast("long"), label=F.lit(label)),
            )
            for label, phrase in phrases.items()
        )
        return F.array_compact(F.array(*matches))

    starts = find_positions(
        words, lambda word, _: word.isin(*(phrase[0] for phrase in phrases.values()))
    )
    return F.flatten(F.transform(starts, match_phrases_at))
