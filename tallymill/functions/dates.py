"""Date arithmetic that does not depend on the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, to_column

# Sentinel values that the source systems use for unknown dates.
EARLY_PLACEHOLDER = date(1970, 1, 1)
LATE_PLACEHOLDER = date(2099, 12, 31)


def month_start(day: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month number that is continuous across years."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: ColumnOrName) -> Column:
    """Format the month as a partition label such as ``2025-03``, or ``undated`` for null."""
    date_str = to_column(day).cast("date").cast("string")
    return F.coalesce(
        F.left(date_str, F.length(date_str) - len("-31")), F.lit("undated")
    )


def load_date() -> Column:
    """Return the date on which a sales line's nightly file was loaded."""
    return F.col("loaded_at").cast("date")


def is_real_date(day: ColumnOrName) -> Column:
    """Check whether the date lies strictly between the two placeholder dates."""
    day = to_column(day)
    return (day > EARLY_PLACEHOLDER) & (day < LATE_PLACEHOLDER)


def is_date_in(day: str, days: Collection[date | None]) -> Column:
    """Check whether ``day`` is in ``days``, which may include null. Supports predicate pushdown."""
    date_literals = (
        ", ".join(f"DATE'{value}'" for value in days if value is not None) or "NULL"
    )
    return F.expr(f"{day} IN ({date_literals})") | (F.isnull(day) & F.lit(None in days))
