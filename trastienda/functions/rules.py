"""Column validation rules and helpers for labelling the first rule a row fails."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive(value: Column) -> Column:
    return value > 0


def non_negative(value: Column) -> Column:
    return value >= 0


def one_of(*allowed: str) -> Callable[[Column], Column]:
    return lambda value: value.isin(*allowed)


def matches(pattern: str) -> Callable[[Column], Column]:
    """Build a full-match regex rule. Avoids `$`, which would accept a trailing newline."""
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def not_before(other_col: str) -> Callable[[Column], Column]:
    return lambda value: value >= F.col(other_col)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*values: Column | str) -> Column:
    return all_of(F.isnotnull(value) for value in values)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def first_failed_label(checks: Mapping[str, Column]) -> Column:
    """Return the label of the first check that is false or null, or null if all pass."""
    return first_matching_label(
        {label: ~check.eqNullSafe(True) for label, check in checks.items()}
    )
