"""Top-N selection per group.

Spark applies a limit on ``row_number`` within each input partition before the shuffle, so even a
very large group sends only its top rows from each partition to the final task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, unique_column_name


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    rank_col = unique_column_name("_position", df)
    return top_per_group(df, group_cols, order, 1, rank_col).drop(rank_col)
