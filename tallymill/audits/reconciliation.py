"""Reconciliation across the raw, silver and gold layers and between the two sales exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.labels import first_match
from tallymill.functions.money import sum_or_zero
from tallymill.jobs.gold import publish_summaries, store_enriched_sales, summary_folder
from tallymill.jobs.silver import ENRICHED_SALES_FOLDER
from tallymill.operators.columns import cast_decimals_to_double, union_by_name
from tallymill.plans.summaries import SUMMARY_GROUPS
from tallymill.scratch import materialize
from tallymill.sources.lake import Lake
from tallymill.sources.schemas import TOTAL
from tallymill.sources.tables import Source, open_tables


def layer_reconciliation(
    spark: SparkSession, source: Source, published: str | None = None
) -> DataFrame:
    """Compare line counts and sales totals across raw, silver and gold to expose join fan-out.

    ``published`` is the output root of an earlier run. If omitted, silver and gold are first
    published to scratch space.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, published)
    if published is None:
        store_enriched_sales(tables, lake)
        publish_summaries(lake)

    raw_df = materialize(
        _summarize_stage("raw", tables["fact_sales"], F.count("*"), "sales")
    )
    silver_df = _summarize_stage(
        "silver", lake.read_parquet(ENRICHED_SALES_FOLDER), F.count("*"), "Sales"
    )
    gold_dfs = (
        _summarize_stage(
            name, lake.read_parquet(summary_folder(name)), sum_or_zero("total_orders")
        )
        for name in SUMMARY_GROUPS
    )
    baseline = raw_df.first()
    differences = {
        "extra_lines": F.col("line_count") - baseline.line_count,
        "extra_sales": F.col("total_sales") - baseline.total_sales,
    }
    return cast_decimals_to_double(
        union_by_name([raw_df, silver_df, *gold_dfs]).withColumns(differences)
    )


def sales_export_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (order, product) pairs that differ between the two sales exports.

    The exports are unioned and aggregated once. Unlike an outer join, this treats null keys as
    equal and lets partial aggregation reduce hot keys before the shuffle.
    """
    tables = open_tables(spark, source)
    key_columns = ["salesordernumber", "productkey"]
    dfs_by_side = {"fact": tables["fact_sales"], "export": tables["sales_csv"]}
    combined_df = union_by_name(
        df.selectExpr(
            *key_columns,
            f"1 AS {side}_lines",
            f"sales AS {side}_amount",
            f"quantity AS {side}_quantity",
        )
        for side, df in dfs_by_side.items()
    )
    measures = {"lines": F.count, "amount": F.sum, "quantity": F.sum}
    aggregations = {
        f"{side}_{measure}": agg_func(f"{side}_{measure}")
        for measure, agg_func in measures.items()
        for side in dfs_by_side
    }
    match_condition = " AND ".join(
        f"fact_{measure} <=> export_{measure}" for measure in measures
    )
    unmatched_cases = [
        (F.col("export_lines") == 0, "only_fact"),
        (F.col("fact_lines") == 0, "only_export"),
    ]
    return cast_decimals_to_double(
        combined_df.groupBy(key_columns)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .filter(f"NOT ({match_condition})")
        .select(
            *key_columns,
            first_match(unmatched_cases, "different").alias("finding"),
            *aggregations,
        )
    )


def _summarize_stage(
    stage_name: str,
    df: DataFrame,
    line_count: Column,
    sales_column: str = "total_sales",
) -> DataFrame:
    return df.select(
        F.lit(stage_name).alias("stage"),
        line_count.alias("line_count"),
        sum_or_zero(sales_column).cast(TOTAL).alias("total_sales"),
    )
