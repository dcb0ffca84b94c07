"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(3)


def make_documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with a constant column per name in ``extra_columns``."""
    docs_df = table(spark, rows, "doc_id long, text string")
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words with a very low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(4, 9)))
        for _ in range(count)
    ]
