"""Deterministic, hash-based random sampling.

Each value is a hash of the seed, a salt and the row key. Unlike `rand`, it is stable across
repartitioning and task retries. Different salts produce independent samples.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.functions.rules import first_matching_label

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a value in [0, 1), uniformly distributed across keys."""
    key_hash = F.xxhash64(F.lit(f"{salt}/{seed}"), key)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def random_choice(
    candidates: Column | str, key: Column | str, seed: int, salt: str
) -> Column:
    """Sample one array element uniformly, returning null if the array is empty or null."""
    return F.get(
        candidates, (uniform(key, seed, salt) * F.size(candidates)).cast("int")
    )


def assign_weighted(
    key: Column | str, weights: Mapping[str, float], seed: int, salt: str
) -> Column:
    """Sample a label with probability proportional to its weight."""
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError(f"weights must not be negative or all zero: {dict(weights)}")
    upper_bounds = list(accumulate(weights.values()))
    sample = uniform(key, seed, salt)
    return first_matching_label(
        {
            label: sample < bound / upper_bounds[-1]
            for label, bound in zip(weights, upper_bounds)
        }
    )
