"""Backfill reseller names on stored sales from late-arriving dimension data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_label
from tallymill.jobs.job import validate_inputs
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.joins import lookup_join
from tallymill.operators.sizing import materialize_if_large
from tallymill.plans.star import FACT_COLUMNS
from tallymill.scratch import materialize
from tallymill.sources.lake import Lake
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.state import VersionedTable
from tallymill.sources.tables import Source, open_tables

CHANGE_LOG_FOLDER = "audit/reseller_name_changes"

_SALES_SCHEMA = {
    **{name: SCHEMAS["fact_sales"][name] for name in FACT_COLUMNS},
    "reseller": "string",
}
_CHANGE_LOG_COLUMNS = (
    "salesordernumber",
    "orderdate",
    "productkey",
    "resellerkey",
    "sales",
)


class ResellerSalesTable:
    """Silver sales lines with keys and reseller names, partitioned by month, with a change log.

    Version 0 is the initial load, and each later version is a backfill. A backfill writes its log
    under its version number before committing, and only logs of committed versions are read. This
    makes changes atomic: after a failure, a change is in both the table and the log, or in neither.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.table = VersionedTable(
            lake.spark,
            lake.path("silver/reseller_sales"),
            _SALES_SCHEMA,
            part=month_label("orderdate"),
        )

    def start(self, lines: DataFrame, resellers: DataFrame) -> None:
        """Run the initial load, writing each sales line once with its name from ``resellers``."""
        enriched = lookup_join(
            lines.select(*FACT_COLUMNS), _names(resellers), "resellerkey"
        )
        self.table.commit(enriched, version=0)

    def repair(self, resellers: DataFrame) -> int:
        """Backfill names from a newer reseller list and return the number of changed rows.

        Rows with no name in the list are unchanged. Only affected month partitions are rewritten.
        """
        current_names = self.table.read().select("resellerkey", "reseller").distinct()
        new_names = _names(resellers).withColumnRenamed("reseller", "newer")
        name_changed = ~F.col("reseller").eqNullSafe(F.col("newer"))
        # Join the sales only to the changed names, which are usually few enough to broadcast.
        outdated = current_names.join(new_names, "resellerkey").filter(name_changed)
        updates = materialize(outdated.select("resellerkey", "newer").distinct())
        if updates.isEmpty():
            return 0

        version = len(self.table.versions())
        changed = lookup_join(
            self.table.read(), updates, "resellerkey", "inner"
        ).filter(name_changed)
        log_result = self.lake.write_parquet(
            _build_change_log(changed), self._log_folder(version)
        )
        partition_rows = lookup_join(
            self.table.read_parts_of(log_result.read()), updates, "resellerkey"
        )
        self.table.commit(
            partition_rows.withColumn("reseller", F.coalesce("newer", "reseller")),
            version,
        )
        return log_result.row_count

    def changes(self) -> DataFrame:
        """Return one row for each line changed by a backfill, with its old and new names."""
        log_paths = [
            self.lake.path(self._log_folder(version))
            for version in self.table.versions()[1:]
        ]
        if not log_paths:
            return _build_change_log(
                self.table.read(parts=()).withColumn("newer", F.col("reseller"))
            )
        return self.lake.spark.read.parquet(*log_paths)

    def _log_folder(self, version: int) -> str:
        return f"{CHANGE_LOG_FOLDER}/version={version}"


def late_dimension_backfill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill missing and outdated reseller names from the reseller export, logging each change.

    The first run loads the sales with names from the reseller dimension. Later runs read only
    the reseller export. Returns the cumulative change log.
    """
    tables = open_tables(spark, source)
    sales = ResellerSalesTable(Lake(spark, output))
    reseller_columns = ("resellerkey", "reseller")
    validate_inputs(tables, {"reseller_csv": reseller_columns})
    if not sales.table.versions():
        validate_inputs(
            tables, {"fact_sales": FACT_COLUMNS, "dim_reseller": reseller_columns}
        )
        sales.start(tables["fact_sales"], tables["dim_reseller"])
    sales.repair(tables["reseller_csv"])
    return cast_decimals_to_double(sales.changes())


def _names(resellers: DataFrame) -> DataFrame:
    """Deduplicate resellers to the minimum non-null name per key."""
    valid = resellers.filter(all_not_null("resellerkey", "reseller"))
    return materialize_if_large(
        valid.groupBy("resellerkey").agg(F.min("reseller").alias("reseller"))
    )


def _build_change_log(changed: DataFrame) -> DataFrame:
    return changed.select(
        *_CHANGE_LOG_COLUMNS,
        F.col("reseller").alias("previous_reseller"),
        F.col("newer").alias("reseller"),
        F.when(F.isnull("reseller"), "filled")
        .otherwise("renamed")
        .alias("change_kind"),
    )
