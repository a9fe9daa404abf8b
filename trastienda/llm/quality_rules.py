"""Quality rules with statistically guaranteed cutoffs, using only built-in Spark functions.

Each rule limits a ratio, such as symbols per word. One factor per stratum scales all the limits,
and is selected from a fixed grid using *Learn then Test* (Angelopoulos et al., 2021):

- A cutoff is certified if an exact binomial test on held-out good documents rejects the hypothesis
  that its false rejection rate exceeds `risk`.
- Cutoffs are tested in a fixed sequence from lenient to strict, with a Bonferroni correction across
  strata, so all certified cutoffs hold simultaneously at the stated confidence.
- The certified cutoff that misclassifies the fewest labelled documents is used.
"""

from collections.abc import Sequence
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.llm import corpus
from trastienda.llm.expressions import (
    array_sum,
    let,
    find_positions,
    make_struct,
    with_fields,
)
from trastienda.operators.lookups import lookup

RISK = 0.05
CONFIDENCE = 0.95
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"
# Cutoff grid: index r (a "rung") multiplies every limit by 2 ** (r / 4), from 0.5 up to 256.
_RUNGS_PER_DOUBLING = 4
_STRICTEST = -4
_LAXEST = 32


class Rule(NamedTuple):
    """An upper limit, before calibration, on the ratio of two `add_text_metrics` columns."""

    name: str
    numerator: str
    denominator: str
    limit: float

    def rung(self) -> Column:
        """Return the strictest grid index at which a document passes, or `_LAXEST + 1` if none."""
        ratio_to_limit = F.try_divide(
            F.col(self.numerator), F.col(self.denominator) * self.limit
        )
        grid_index = F.ceil(F.log2(ratio_to_limit) * _RUNGS_PER_DOUBLING)
        return F.least(F.greatest(grid_index, F.lit(_STRICTEST)), F.lit(_LAXEST + 1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("punctuation", "n_punctuation", "word_chars", 0.15),
    Rule("long_words", "word_chars", "n_words", 10),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.2),
)


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute text metrics, calibrate on the labelled documents, and apply the rules to all.

    Adds the columns from `add_text_metrics` and `apply_quality_rules`. Null and empty texts fail
    the base rules. A null stratum is treated like any other. Rows with the same id and text are
    evaluated once, in the stratum that sorts first; rows with a null id are evaluated but have no
    label. Texts are not truncated. If certified cutoffs tie on errors, the middle one is used, or
    the more lenient of the middle two.
    Other columns are preserved unless overwritten by a result. Empty input returns no rows.
    """
    return corpus.join_results(
        docs, _compute_rule_results(docs, labels, stratum, rules, risk, confidence)
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the unmodified rows that pass `screen_documents` with its default settings."""
    results = _compute_rule_results(docs, labels, stratum, RULES, RISK, CONFIDENCE)
    return corpus.without(docs, results.filter("NOT kept"), are_many=True)


def _compute_rule_results(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Sequence[Rule],
    risk: float,
    confidence: float,
) -> DataFrame:
    stratum_key = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    metrics = add_text_metrics(
        docs.select(corpus.row_key().alias("row"), stratum_key, "text")
    ).drop("text")
    first_record = F.min(F.struct(*metrics.drop("row").columns)).alias("first")
    deduplicated = corpus.store(
        metrics.groupBy("row").agg(first_record).select("row", "first.*")
    )
    with_ids = deduplicated.withColumn("doc_id", F.col("row.doc_id"))
    cutoffs = calibrate_cutoffs(with_ids, labels, rules, risk, confidence)
    return apply_quality_rules(deduplicated, cutoffs, rules).drop("stratum")


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add counts computed over each full text, splitting words on ASCII whitespace.

    Adds `n_words`; `word_chars`, `n_symbols`, `n_capitals` and `n_punctuation` (in code points);
    `n_lines` (non-blank lines); `n_dup_lines` (non-blank lines that duplicate an earlier one); and
    `n_repeat_words` (words covered by any 8-gram that occurs more than once in the text).
    """
    text = corpus.text_or_empty()

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(_SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_punctuation": count_matches(r"\p{Punct}"),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in fields.items()}
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    metrics = let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )
    return with_fields(docs, metrics)


def _count_repeated_words(words: Column) -> Column:
    ngram_count = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), ngram_count)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.transform(
            find_positions(sorted_ngrams, is_duplicate),
            lambda i: sorted_ngrams[i]["start"],
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(sorted_starts, i - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(sorted_starts, count_new_words))

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: make_struct(text=F.concat_ws(" ", get_ngram(start)), start=start),
    )
    # If all hashes are distinct, no n-gram repeats, so most texts skip the sort.
    has_no_repeats = (ngram_count < 2) | (
        F.size(F.array_distinct(hashes)) == ngram_count
    )
    duplicate_starts = F.sort_array(let(F.sort_array(ngrams), find_duplicate_starts))
    return F.when(has_no_repeats, 0).otherwise(
        let(duplicate_starts, count_covered_words)
    )


def base_failed() -> Column:
    """Return whether a document is too short or too repetitive. These rules are not calibrated."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Select a `cutoff` grid index for each `stratum` where one can be certified.

    The guarantee covers good documents that pass the base rules. Strata with too few labels to
    certify any cutoff are pooled, in which case it holds for the pool as a whole.

    Args:
        metrics: The columns from `add_text_metrics`, plus `doc_id` and a non-null `stratum`.
        labels: `doc_id` and `quality`, 1 for good and 0 for bad. Other values are ignored, and a
            document with conflicting labels counts as good.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    histogram = corpus.store(_build_label_histogram(metrics, labels, rules))
    strata = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    alpha = (1 - confidence) / max(strata.count(), 1)
    needs_pooling = F.col("n_good") < ceil(log(alpha) / log(1 - risk))
    pool_key = make_struct(
        is_pooled=needs_pooling, name=F.when(~needs_pooling, F.col("stratum"))
    )
    pools = strata.select("stratum", pool_key.alias("pool"))

    is_rejected = F.col("rung") > F.col("cutoff")
    cutoff_grid = F.explode(F.sequence(F.lit(_STRICTEST), F.lit(_LAXEST)))
    trials = histogram.join(pools, "stratum").withColumn("cutoff", cutoff_grid)
    cutoff_stats = trials.groupBy("pool", "cutoff").agg(
        F.sum("good").alias("n_good"),
        F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias("good_rejected"),
        F.sum(F.when(is_rejected, F.col("good")).otherwise(F.col("bad"))).alias(
            "errors"
        ),
    )
    critical_values = compute_binomial_critical_values(
        cutoff_stats.select("n_good").distinct(), risk, alpha
    )
    # Rejections are monotonic along the sequence, so all passing cutoffs precede the first failure.
    certified = cutoff_stats.join(critical_values, "n_good").filter(
        "good_rejected <= allowance"
    )
    candidates = F.collect_list(
        F.struct("errors", "cutoff", "n_good", "good_rejected", "allowance")
    )
    selected = certified.groupBy("pool").agg(F.sort_array(candidates).alias("rungs"))
    # Break ties with the middle cutoff, which leaves the widest margin on both sides.
    n_ties = F.size(
        F.filter(
            "rungs",
            lambda candidate: candidate["errors"] == F.col("rungs")[0]["errors"],
        )
    )
    selected = selected.select(
        "pool", F.get("rungs", (n_ties / 2).cast("int")).alias("best")
    )
    return corpus.store(
        pools.join(selected, "pool").select("stratum", "pool.is_pooled", "best.*")
    )


def _build_label_histogram(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count `good` and `bad` documents by `stratum` and strictest passing grid index (`rung`)."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    grid_index = F.array_max(F.array(*(rule.rung() for rule in rules))).alias("rung")
    passing = metrics.filter(~base_failed()).select("doc_id", "stratum", grid_index)
    n_good = F.sum("quality").alias("good")
    n_bad = F.sum(1 - F.col("quality")).alias("bad")
    return (
        lookup(passing, doc_labels, "doc_id", "inner")
        .groupBy("stratum", "rung")
        .agg(n_good, n_bad)
    )


def compute_binomial_critical_values(
    sample_sizes: DataFrame, risk: float, alpha: float
) -> DataFrame:
    """For each distinct `n_good`, find the largest `allowance` with binomial CDF at most `alpha`.

    Terms are computed by recurrence. Those more than 12 standard deviations plus 40 from the mean
    are negligible at double precision, so a sample size of n needs only O(sqrt(n)) rows.
    """
    n, k = F.col("n_good"), F.col("k")
    half_width = 12 * F.sqrt(n * risk * (1 - risk)) + 40
    low = F.greatest(F.floor(n * risk - half_width), F.lit(0))
    high = F.least(F.ceil(n * risk + half_width), n)
    log_ratio = F.when(k > low, F.log((n - k + 1) / k * risk / (1 - risk))).otherwise(
        0.0
    )
    partition_window = Window.partitionBy("n_good")
    cumulative_window = partition_window.orderBy("k")
    terms = (
        sample_sizes.withColumn("k", F.explode(F.sequence(low, high)))
        .withColumn("log_term", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "term", F.exp(F.col("log_term") - F.max("log_term").over(partition_window))
        )
        .withColumn(
            "tail",
            F.sum("term").over(cumulative_window)
            / F.sum("term").over(partition_window),
        )
    )
    return (
        terms.filter(F.col("tail") <= alpha)
        .groupBy("n_good")
        .agg(F.max(k).alias("allowance"))
    )


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `base_failed`, the stratum's `limit_factor`, the names of `failed_rules`, and `kept`.

    If a stratum has no certified cutoff, the factor is null and only the base rules apply.
    """
    temp_column = corpus.temp_column_name()
    cutoff = F.col(temp_column)
    joined = lookup(
        metrics,
        cutoffs.select("stratum", F.col("cutoff").alias(temp_column)),
        "stratum",
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.rung() > cutoff, rule.name) for rule in rules))
    )
    result_columns = {
        "base_failed": base_failed(),
        "limit_factor": F.pow(2.0, cutoff / _RUNGS_PER_DOUBLING),
        "failed_rules": failed_rules,
        "kept": ~base_failed() & (F.size(failed_rules) == 0),
    }
    return joined.withColumns(result_columns).drop(temp_column)
