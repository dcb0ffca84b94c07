"""Operators for casting columns and for creating and unioning DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, after all exact arithmetic."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **schema: str
) -> DataFrame:
    """Create a small DataFrame from rows of strings and numbers.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in schema.items())
    rows_json = F.lit(json.dumps([dict(zip(schema, row)) for row in rows]))
    parsed = F.from_json(rows_json, f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
