"""Incremental upserts of reseller exports into the reseller dimension."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.labels import first_match
from tallymill.operators.columns import union_by_name
from tallymill.sources.lake import Lake
from tallymill.sources.state import VersionedTable
from tallymill.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

MERGE_ACTIONS = ("inserted", "updated", "unchanged", "retained")

_DIMENSION_SCHEMA = {
    "resellerkey": "bigint",
    "reseller": "string",
    "previous_reseller": "string",
    "merge_action": "string",
}


def merge_names(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the current name, previous name and merge action per reseller key in either input.

    If an input has several names for a key, the minimum is used. A null name never overwrites an
    existing one, and keys are never deleted.
    """
    combined_df = union_by_name(
        [
            stored_df.selectExpr(
                "resellerkey", "reseller AS old_name", "true AS is_stored"
            ),
            incoming_df.selectExpr(
                "resellerkey", "reseller AS new_name", "false AS is_stored"
            ),
        ]
    )
    previous_name = F.min("old_name")
    current_name = F.coalesce(F.min("new_name"), previous_name)
    actions = [
        (~F.bool_or("is_stored"), "inserted"),
        (F.bool_and("is_stored"), "retained"),
        (current_name.eqNullSafe(previous_name), "unchanged"),
    ]
    return (
        combined_df.filter(all_not_null("resellerkey"))
        .groupBy("resellerkey")
        .agg(
            current_name.alias("reseller"),
            previous_name.alias("previous_reseller"),
            first_match(actions, "updated").alias("merge_action"),
        )
    )


def dimension_table(lake: Lake) -> VersionedTable:
    """Return the reseller dimension. Its last version stays readable if a merge is interrupted."""
    return VersionedTable(
        lake.spark, lake.path("silver/reseller_dimension"), _DIMENSION_SCHEMA
    )


def merge_export(
    table: VersionedTable, export_df: DataFrame, initial: DataFrame
) -> dict[str, int]:
    """Upsert an export and return row counts per action. A new table is seeded from ``initial``."""
    table.commit(merge_names(table.read() if table.versions() else initial, export_df))
    counts = dict(table.read().groupBy("merge_action").count().collect())
    return {action: counts.get(action, 0) for action in MERGE_ACTIONS}


def reseller_dimension_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the reseller export into the reseller dimension, recording what changed per key."""
    tables = open_tables(spark, source)
    table = dimension_table(Lake(spark, output))
    counts = merge_export(table, tables["reseller_csv"], initial=tables["dim_reseller"])
    for action, count in counts.items():
        log.info("%d resellers %s", count, action)
    return table.read()
