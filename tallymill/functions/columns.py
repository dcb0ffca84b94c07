"""Helpers for referencing and naming columns in expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, names))
