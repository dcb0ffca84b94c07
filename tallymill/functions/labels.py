"""Map values to labels using rules defined as plain Python data."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, to_column


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN from ``(condition, result)`` pairs, falling back to ``default``."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(default) if expr is None else expr.otherwise(default)


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order; empty if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with ``default``. Empty and blank strings are preserved."""
    return F.coalesce(value, F.lit(default))


def recode(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches of the mapping's keys. Other values and null pass through."""
    value = to_column(value)
    return first_match(((value == old, new) for old, new in mapping.items()), value)


def assign_tier(
    amount: ColumnOrName, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the tier with the highest threshold that the amount meets, or ``default``.

    Null meets no threshold. NaN meets every threshold, because Spark orders it above all numbers.
    """
    amount = to_column(amount)
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_match(
        ((amount >= thresholds[tier], tier) for tier in tiers_desc), default
    )


def classify(
    value: ColumnOrName, groups: Mapping[str, Sequence[str]], default: object
) -> Column:
    """Return the first group containing the exact value, or ``default`` if unmatched or null."""
    value = to_column(value)
    return first_match(
        ((value.isin(*members), name) for name, members in groups.items()), default
    )
