"""Fuzzy matching at edit distance 1, using equi-joins on deletion keys to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.lookups import lookup, force_shuffle_join

# A key with `place` >= 1 encodes a substitution there. These sentinels encode insertion/deletion.
_PROBE_IS_SHORTER = -1
_PROBE_IS_LONGER = -2
# Each string generates about two join keys per character.
_PROBE_CHARACTERS_PER_TASK = 250_000


def remove_character_at(text: Column, position: Column) -> Column:
    """Remove the code point at the given 1-based position."""
    return F.overlay(text, F.lit(""), position, 1)


def find_one_edit_matches(
    probes: DataFrame, words: DataFrame, column: str
) -> DataFrame:
    """Match each probe to the words one code point insertion, deletion or substitution away.

    Both inputs hold strings in `column`. Probes must be distinct and must not appear in `words`.
    Returns the matched probes, with the match count as `candidates` and the lexicographically
    smallest match as `suggestion`.

    A probe and a word share exactly one join key if they are one edit apart, and none otherwise.
    Words can therefore be pre-aggregated per key, without ever materializing the matching pairs.
    """
    keys = ["place", "rest"]
    probes_df = _filter_by_length(probes, words, column)
    words_df = _filter_by_length(words, probes, column)
    total_chars = probes_df.agg(F.sum("_length")).first()[0] or 0
    shuffle_partitions = int(
        probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tasks = max(shuffle_partitions, total_chars // _PROBE_CHARACTERS_PER_TASK)
    probe_keys = _build_edit_join_keys(probes_df, column, is_probe=True).repartition(
        tasks, *keys
    )
    word_keys = _build_edit_join_keys(words_df, column, is_probe=False).repartition(
        tasks, *keys
    )
    # Spark estimates the exploded keys at the input's row count and would broadcast them. Use a
    # shuffle hash join instead: probe keys are the build side, and word keys stream without a sort.
    matches_per_key = (
        word_keys.join(probe_keys.hint("shuffle_hash"), keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.count_distinct(column).alias("candidates"),
            F.min(column).alias("suggestion"),
        )
    )
    return (
        probe_keys.join(force_shuffle_join(matches_per_key), keys)
        .groupBy(column)
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("suggestion").alias("suggestion"),
        )
    )


def _filter_by_length(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Drop strings that are too long or short to match, before exploding them per character."""
    length = F.length(column)
    lengths = other.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("_length")
    ).distinct()
    return lookup(
        df.withColumn("_length", length), F.broadcast(lengths), "_length", "left_semi"
    )


def _build_edit_join_keys(df: DataFrame, column: str, is_probe: bool) -> DataFrame:
    text, position = F.col(column), F.col("place")
    shorter_marker = _PROBE_IS_SHORTER
    longer_marker = _PROBE_IS_LONGER
    if not is_probe:
        shorter_marker, longer_marker = longer_marker, shorter_marker
    # Deleting any character in a run of repeats yields the same string, so use only the last one.
    is_run_end = F.substring(text, position, 1) != F.substring(text, position + 1, 1)
    key_positions = (
        F.when(position == 0, F.array(F.lit(shorter_marker)))
        .when(is_run_end, F.array(position, F.lit(longer_marker)))
        .otherwise(F.array(position))
    )
    remainder = F.when(position == 0, text).otherwise(
        remove_character_at(text, position)
    )
    exploded = df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(text))))
    return exploded.select(
        column, remainder.alias("rest"), key_positions.alias("places")
    ).select(column, "rest", F.explode("places").alias("place"))
