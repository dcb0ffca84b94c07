"""Impute missing costs on sales lines."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import is_real_date
from tallymill.functions.labels import first_match
from tallymill.functions.money import safe_divide
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

# Measures that cost can be proportional to, ordered from best predictor to worst.
_COST_BASES = ("units", "revenue", "lines")


@dataclass(frozen=True)
class CostModel:
    """Models line cost as quantity times the product's unit cost times a yearly cost index.

    Falls back to the product's cost-to-sales ratio if the quantity is unusable, then to its cost
    per line if sales are too. ``overall`` holds the same three rates for unseen products.
    """

    products: DataFrame
    overall: dict[str, float | None]
    year_levels: dict[int, float]

    @classmethod
    def fit(cls, lines: DataFrame) -> "CostModel":
        """Fit the model to lines with a known cost, aggregating by product and year in one pass."""
        cost = F.abs(F.col("cost").cast("double"))
        agg_exprs = []
        for basis, basis_col in _cost_basis_columns().items():
            agg_exprs.append(F.sum(basis_col).alias(basis))
            agg_exprs.append(
                F.sum(F.when(basis_col.isNotNull(), cost)).alias(f"{basis}_cost")
            )
        totals = materialize(
            lines.groupBy("productkey", _order_year().alias("year")).agg(*agg_exprs)
        )

        rates = [
            safe_divide(F.sum(f"{basis}_cost"), F.sum(basis)).alias(f"per_{basis}")
            for basis in _COST_BASES
        ]
        product_rates = materialize(totals.groupBy("productkey").agg(*rates))
        cost_index = safe_divide(
            F.sum("units_cost"), F.sum(F.col("units") * F.col("per_units"))
        )
        yearly_index = (
            totals.join(product_rates, "productkey")
            .groupBy("year")
            .agg(cost_index.alias("level"))
        )
        return cls(
            product_rates,
            totals.agg(*rates).first().asDict(),
            dict(yearly_index.dropna().collect()),
        )

    def estimate(self, lines: DataFrame) -> DataFrame:
        """Add a non-null ``estimated_cost`` column, computed without the line's actual cost."""
        basis_cols = _cost_basis_columns()
        year = _order_year()
        latest_first = sorted(self.year_levels.items(), reverse=True)
        index_cases = (
            (year >= start_year, cost_index) for start_year, cost_index in latest_first
        )
        basis_cols["units"] *= first_match(index_cases, 1.0)
        product_costs = {
            basis: basis_cols[basis] * F.col(f"per_{basis}") for basis in _COST_BASES
        }
        overall_costs = {
            basis: basis_cols[basis] * F.lit(self.overall[f"per_{basis}"])
            for basis in _COST_BASES
        }
        abs_cost = F.coalesce(
            product_costs["units"],
            product_costs["revenue"],
            overall_costs["revenue"],
            product_costs["lines"],
            overall_costs["units"],
            overall_costs["lines"],
            F.lit(0.0),
        )
        # Quantities sometimes have the wrong sign, so prefer the sign of sales to detect returns.
        is_return = F.coalesce(F.nullifzero("sales"), "quantity") < 0
        estimated_cost = F.when(is_return, -abs_cost).otherwise(abs_cost)
        lines_with_rates = lookup_join(lines, self.products, "productkey")
        return lines_with_rates.select(
            *lines.columns, estimated_cost.alias("estimated_cost")
        )


def missing_cost_estimates(
    spark: SparkSession, source: Source, trained_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Estimate costs for lines that have none or were loaded on or after ``trained_before``.

    The later lines are held out of training, so their actual costs can be used for evaluation.
    """
    lines = open_tables(spark, source)["fact_sales"]
    is_training = F.isnotnull("cost") & (
        F.col("loaded_at").cast("date") < trained_before
    )
    estimates = CostModel.fit(lines.filter(is_training)).estimate(
        lines.filter(~is_training)
    )
    source_cols = (
        "salesordernumber",
        "orderdate",
        "productkey",
        "quantity",
        "sales",
        "cost",
    )
    return cast_decimals_to_double(estimates.select(*source_cols, "estimated_cost"))


def _cost_basis_columns() -> dict[str, Column]:
    """Return a line's absolute value for each cost basis, or null where it is missing or zero."""
    basis_cols = zip(
        _COST_BASES, (F.col("quantity"), F.col("sales"), F.lit(1)), strict=True
    )
    return {
        basis: F.nullifzero(F.abs(basis_col.cast("double")))
        for basis, basis_col in basis_cols
    }


def _order_year() -> Column:
    """Return the order year, or the load year if the order date is null or a placeholder."""
    return F.when(is_real_date("orderdate"), F.year("orderdate")).otherwise(
        F.year("loaded_at")
    )
