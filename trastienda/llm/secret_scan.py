"""Credential detection using fixed patterns and formats learned from labelled examples.

Each kind of labelled credential is modelled as a probabilistic automaton (see `automata`). Every
run of token characters at least as long as the shortest example is a candidate. Its score is the
log-likelihood ratio, in bits, of its best format against a background model of the corpus.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trastienda.llm import corpus
from trastienda.llm.arrays import text_bytes
from trastienda.llm.automata import Automaton, learn_automaton

_TOKEN_CHARACTERS = "A-Za-z0-9+/_.-"
# A token may also be a path segment or, within that, one part of a dotted name.
_TOKEN_PART_PATTERNS = (re.compile("[^/]+"), re.compile("[^.]+"))
_ASCII_SIZE = 128
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "bits": "double",
        "match_start": "int64",
    }
)


class BasePattern(NamedTuple):
    """A regex whose `secret` group must reach `min_length`. Texts are prefiltered by `hint`."""

    kind: str
    pattern: re.Pattern
    min_length: int
    hint: str


_SECRET_KEYWORD_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"
_ASSIGNMENT_PATTERN = (
    _SECRET_KEYWORD_PATTERN + r"""["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)"""
)
BASE_PATTERNS = (
    BasePattern(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 8, _SECRET_KEYWORD_PATTERN
    ),
    BasePattern("access", re.compile("(?P<secret>AKIA[A-Z0-9]+)"), 16, "AKIA"),
    BasePattern("hex", re.compile("(?P<secret>[0-9a-f]{32,})"), 32, "[0-9a-f]{32}"),
)
# Exclude long tokens and assigned values so the background model does not learn to expect secrets.
_SECRET_CANDIDATE_PATTERN = f"[{_TOKEN_CHARACTERS}]{{16,}}|{_ASSIGNMENT_PATTERN}"
# Spans detected only by a learned format use this prefix plus the format name as their kind.
LEARNED_KIND_PREFIX = "format_"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float | None
    match_start: int


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Extract the `kind` and `secret` of every base pattern match, for use as training examples."""

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"kind": pa.string(), "secret": pa.string()})
        for batch in batches:
            matches = _find_base_matches(batch["text"])
            rows = [
                {"kind": kind, "secret": match["secret"]} for _, kind, match in matches
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        corpus.select_keyed_texts(docs)
        .select("text")
        .mapInArrow(extract_matches, "kind string, secret string")
    )


def sample_examples(
    credentials: DataFrame,
    max_rows_per_kind: int = 300,
    max_chars_per_kind: int = 300_000,
) -> dict[str, list[str]]:
    """Sample distinct, untruncated secrets of each `kind` for training, in hash order.

    Training holds the sample in memory, so both its row count and total characters are capped.
    """
    length = F.length("secret")
    is_valid = F.col("kind").isNotNull() & length.between(1, max_chars_per_kind)
    deduplicated = credentials.where(is_valid).select("kind", "secret").distinct()
    window = Window.partitionBy("kind").orderBy(F.xxhash64("secret"), "secret")
    ranked = deduplicated.withColumn("rank", F.row_number().over(window))
    top_ranked = ranked.where(F.col("rank") <= max_rows_per_kind).withColumn(
        "sum", F.sum(length).over(window)
    )
    sample = top_ranked.where(F.col("sum") <= max_chars_per_kind)
    return dict(sample.groupBy("kind").agg(F.collect_list("secret")).collect())


@dataclass(frozen=True)
class SecretModel:
    """Learned formats and a background bigram model, where `ordinary[a, b]` is log2 P(b | a)."""

    formats: dict[str, Automaton]
    ordinary: np.ndarray
    min_bits: float
    min_length: int

    def score(self, candidate: str) -> tuple[float, str | None]:
        """Return the best format's log-likelihood ratio to the background in bits, and its name."""
        log_likelihoods = (
            (model.log_likelihood(candidate), kind)
            for kind, model in self.formats.items()
        )
        bits, kind = max(log_likelihoods, default=(-inf, None))
        if bits == -inf:
            return bits, None
        codes = np.frombuffer(f" {candidate} ".encode(), np.uint8)
        return bits - float(self.ordinary[codes[:-1], codes[1:]].sum()), kind

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, kind, match in _find_base_matches(texts):
            bits, best_format = self.score(match["secret"])
            bits = bits if best_format else None
            spans_by_row[row].append(
                Span(kind, *match.span("secret"), bits, match.start())
            )

        token_pattern = (
            f"(?<![{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]{{{self.min_length},}}=*"
        )
        token_regex = re.compile(token_pattern)
        match_formats = cache(lambda text: self._judged(text.rstrip(".")))
        for spans, text in zip(spans_by_row, texts.to_pylist()):
            base_intervals = sorted(span[1:3] for span in spans)
            running_max_end = [0, *accumulate((end for _, end in base_intervals), max)]
            for candidate in token_regex.finditer(text) if self.formats else ():
                for kind, offset, length, bits in match_formats(candidate[0]):
                    start = candidate.start() + offset
                    if (
                        start + length
                        > running_max_end[bisect_right(base_intervals, (start, inf))]
                    ):
                        spans.append(
                            Span(
                                LEARNED_KIND_PREFIX + kind,
                                start,
                                start + length,
                                bits,
                                start,
                            )
                        )
            spans.sort(key=lambda span: span.start)
        return spans_by_row

    def _judged(
        self,
        candidate: str,
        offset: int = 0,
        part_patterns: Sequence[re.Pattern] = _TOKEN_PART_PATTERNS,
    ) -> list[tuple[str, int, int, float]]:
        """Return (format, offset, length, bits) matches for a candidate, or else for its parts."""
        for token in dict.fromkeys([candidate, candidate.rstrip("=")]):
            bits, kind = (
                self.score(token) if len(token) >= self.min_length else (-inf, None)
            )
            if bits >= self.min_bits:
                return [(kind, offset, len(token), bits)]
        if not part_patterns or candidate.isalnum():
            return []
        return [
            match
            for part in part_patterns[0].finditer(candidate)
            for match in self._judged(part[0], offset + part.start(), part_patterns[1:])
        ]


def fit_secret_model(
    docs: DataFrame, examples: Mapping[str, Sequence[str]], min_bits: float = 24.0
) -> SecretModel:
    """Fit the background model on all of `docs`, and a format for each kind that has examples.

    Fewer examples cause more states to merge; with only a few, little but the alphabet is learned.
    """
    formats = {
        kind: learn_automaton(secrets)
        for kind, secrets in sorted(examples.items())
        if secrets
    }
    lengths = [
        len(secret.rstrip("=")) for secrets in examples.values() for secret in secrets
    ]
    min_length = min(filter(None, lengths), default=1)
    return SecretModel(
        formats, _fit_background_model(_count_bigrams(docs)), min_bits, min_length
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add `secrets`: the `kind`, `start`, `end` and score in `bits` of each span, sorted by start.

    Offsets are in code points, and the end is exclusive. An assignment's span covers its value, and
    `match_start` points to its key name. Base spans of different kinds may overlap, and have a null
    score if no format matches. Candidates scoring at least the model's `min_bits` are added, with
    any `=` padding that also matches, unless contained in a base span. Spans with the same start
    follow `BASE_PATTERNS` order, learned ones last. If formats tie, the last by name is used.
    Null and empty texts have no spans. Each row is scanned in full and independently of other rows
    and of its id.
    Other columns are preserved unless overwritten by the result. Empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def detect_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(model.spans(texts), pa.list_(_SPAN_TYPE))

    corpus.limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("secrets", detect_secrets(corpus.text_or_empty()))


def _find_base_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, pattern, min_length, hint in BASE_PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, hint)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(match["secret"]) >= min_length:
                    yield row, kind, match


def _count_bigrams(docs: DataFrame) -> np.ndarray:
    """Count ASCII character bigrams in the corpus, excluding potential secrets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            data = text_bytes(
                pc.replace_substring_regex(batch["text"], _SECRET_CANDIDATE_PATTERN, "")
            ).values
            np.add.at(counts, data[:-1].astype(np.uint16) << 8 | data[1:], 1)
        bigrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {"first": bigrams >> 8, "second": bigrams & 255, "n": counts[bigrams]}
        )

    # Pad with spaces so that the start and end of a text count as word boundaries.
    texts = corpus.select_keyed_texts(docs).select(
        F.concat(F.lit(" "), "text", F.lit(" ")).alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "first long, second long, n long"
    )
    bigrams = partial_counts.where(F.greatest("first", "second") < _ASCII_SIZE).groupBy(
        "first", "second"
    )
    counts = np.zeros((_ASCII_SIZE, _ASCII_SIZE))
    for first, second, count in bigrams.sum("n").collect():
        counts[first, second] = count
    counts[ord(" "), ord(" ")] = 0
    return counts


def _fit_background_model(counts: np.ndarray) -> np.ndarray:
    """Mix corpus bigram probabilities 50/50 with a prior that makes any word or number plausible."""
    prior = np.full((_ASCII_SIZE, _ASCII_SIZE), 1 / _ASCII_SIZE)
    for alphabet in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        codes = list(alphabet.encode())
        prior[np.ix_(codes, codes)] += 4 / len(codes)
    uppercase = list(string.ascii_uppercase.encode())
    lowercase = list(string.ascii_lowercase.encode())
    prior[np.ix_(uppercase + list(b" _-./"), lowercase)] += 2 / len(lowercase)
    prior /= prior.sum(axis=1, keepdims=True)
    # Weight the prior as one pseudocount per next character to avoid overfitting to a few secrets.
    smoothed = (counts + _ASCII_SIZE * prior) / (
        counts.sum(axis=1, keepdims=True) + _ASCII_SIZE
    )
    return np.log2((smoothed + prior) / 2)
