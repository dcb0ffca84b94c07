"""Arithmetic on monetary amounts.

Decimal inputs stay decimal, so totals are exact and do not depend on how rows are partitioned.
Doubles, which schema inference produces for CSV amounts, are also accepted. No function here fails
on division by zero, regardless of ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, to_column

_EXACT_DECIMAL_TYPE = "decimal(28,6)"
_MAX_CENT_PRECISION_AMOUNT = 2.0**53 / 100


def round_half_up(amount: ColumnOrName, scale: int = 2) -> Column:
    """Round to ``scale`` decimal places, with ties rounded away from zero."""
    return F.round(amount, scale)


def profit(sales: ColumnOrName = "sales", cost: ColumnOrName = "cost") -> Column:
    """Return a line's sales minus cost, rounded to cents; null if either is null."""
    return round_half_up(to_column(sales) - to_column(cost))


def rounded_sum(amount: ColumnOrName, scale: int = 2) -> Column:
    """Sum the amounts and round the total; null if the group has no non-null values."""
    return round_half_up(F.sum(amount), scale)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with zero."""
    return F.coalesce(amount, F.lit(0))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts, returning zero if the group has no non-null values."""
    return zero_if_null(F.sum(amount))


def safe_divide(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as an unrounded double; null if ``whole`` is zero."""
    return F.try_divide(to_column(part).cast("double"), to_column(whole).cast("double"))


def mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of a group's values. Spark's ``avg`` would round a decimal."""
    return safe_divide(F.sum(amount), F.count(amount))


def percent_of(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole`` rounded HALF_UP to two places; null if ``whole`` is zero.

    Decimal division rounds its own result, which can turn a quotient just below a tie into a tie.
    Subtracting the remainder first makes the division exact at three decimal places, which
    avoids double rounding.
    """
    scaled = to_column(part).try_cast(_EXACT_DECIMAL_TYPE) * 100
    divisor = to_column(whole).try_cast(_EXACT_DECIMAL_TYPE)
    remainder = F.try_mod(scaled, divisor * Decimal("0.001"))
    return round_half_up(F.try_divide(scaled - remainder, divisor))


def target_variance(actual: ColumnOrName, target: ColumnOrName) -> Column:
    """Return ``actual - target``: positive above target and negative below it."""
    return to_column(actual) - to_column(target)


def finite(amount: ColumnOrName) -> Column:
    """Replace NaN and infinite amounts with null."""
    return F.when(F.abs(amount) < float("inf"), to_column(amount))


def finite_sum(amount: ColumnOrName) -> Column:
    """Sum a group's finite floating-point amounts; null if it has none.

    Whole cents and residuals are summed separately. Doubles represent integers exactly, so
    typical prices give the same total regardless of the order in which tasks and batches add them.
    """
    amount = finite(amount)
    cents = F.when(
        F.abs(amount) < _MAX_CENT_PRECISION_AMOUNT, F.rint(amount * 100)
    ).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def decompose_double(amount: ColumnOrName) -> tuple[Column, Column]:
    """Return integers ``(mantissa, exponent)`` with ``amount == mantissa * 2 ** exponent`` exactly.

    The amount must be finite. A double has 53 bits of precision, and its smallest positive value
    is ``2 ** -1074``.
    """
    exponent = F.greatest(F.floor(F.log2(F.abs(amount))) - 54, F.lit(-1074)).cast("int")
    return (to_column(amount) / F.pow(F.lit(2), exponent)).cast("long"), exponent


def log_amount(amount: ColumnOrName) -> Column:
    """Return the natural logarithm of a finite, positive amount; otherwise null."""
    return F.ln(finite(amount))
