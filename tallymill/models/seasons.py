"""Company-wide sales trend and seasonality, with a sales level per territory or employee.

A single territory's or employee's monthly sales are too noisy to estimate seasonality from. They
all share the curve fitted to total sales and differ only in their level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_index

HORIZON_MONTHS = 12
# Half-life of the exponential decay that weights past months when estimating a level.
HALF_LIFE_MONTHS = 12
# Ridge penalties. One year of data cannot separate trend from seasonality; these favour the latter.
_GROWTH_PENALTY = 0.3
_SEASON_PENALTY = 0.05
# A month below this fraction of typical activity is treated as noise, such as misdated rows.
MIN_ACTIVITY_RATIO = 0.1
# Keeps a steep trend within the range of a double when extrapolated back over decades.
_MAX_LOG = 200.0


@dataclass(frozen=True)
class SalesCurve:
    """Relative sales by month, from the first month of history to a year from ``start``.

    Months are given as offsets: 0 is the month of ``start``, -1 the last month of history.
    """

    start: date
    values: dict[int, float]

    @classmethod
    def fit(cls, monthly_df: DataFrame, start: date) -> "SalesCurve":
        """Fit an exponential trend with multiplicative seasonality to the months before ``start``.

        ``monthly_df`` has ``month_start`` and ``sales`` and is summed per month in Spark.
        Low-activity months are kept but down-weighted in proportion to their sales.
        """
        totals = dict(
            _filter_history(monthly_df, start)
            .groupBy("offset")
            .agg(F.sum("sales"))
            .collect()
        )
        positive_totals = {
            offset: float(total)
            for offset, total in totals.items()
            if total and total > 0
        }
        coefs = np.zeros(len(_build_regressors(0)))
        if positive_totals:
            design = np.array([*map(_build_regressors, positive_totals)])
            sales = np.array([*positive_totals.values()])
            weighted_design = design.T * np.minimum(
                1, sales / (MIN_ACTIVITY_RATIO * weighted_median_amount(sales))
            )
            penalty = np.diag([0.0, _GROWTH_PENALTY, *[_SEASON_PENALTY] * 12])
            coefs = np.linalg.solve(
                weighted_design @ design + penalty, weighted_design @ np.log(sales)
            )
        offsets = range(min(totals, default=-1), HORIZON_MONTHS)
        log_values = np.clip(
            [coefs[1:] @ _build_regressors(n)[1:] for n in offsets], -_MAX_LOG, _MAX_LOG
        )
        return cls(start, dict(zip(offsets, np.exp(log_values).tolist())))

    def levels(self, monthly_df: DataFrame, key: str) -> DataFrame:
        """Compute ``level`` (a multiple of the curve) and ``history_months`` for each ``key``.

        Months before a key's first sale are ignored; later months without sales count as zero.
        """
        weights = {n: 0.5 ** (-n / HALF_LIFE_MONTHS) for n in self.values if n < 0}
        exposure_since = {
            first_offset: sum(
                weights[n] * self.values[n] for n in range(first_offset, 0)
            )
            for first_offset in weights
        }
        weighted_sales = F.sum(
            F.col("sales") * _value_at_offset(weights, F.col("offset"))
        )
        return (
            _filter_history(monthly_df, self.start)
            .groupBy(key)
            .agg(
                (
                    weighted_sales / _value_at_offset(exposure_since, F.min("offset"))
                ).alias("level"),
                (-F.min("offset")).alias("history_months"),
            )
        )

    def ahead(self, df: DataFrame, months: int) -> DataFrame:
        """Explode each row into one per forecast month, adding ``month_start`` and ``curve``."""
        if not 1 <= months <= HORIZON_MONTHS:
            raise ValueError(
                f"can look 1 to {HORIZON_MONTHS} months ahead, not {months}"
            )
        curve = F.lit([self.values[offset] for offset in range(months)])
        return (
            df.select("*", F.posexplode(curve).alias("offset", "curve"))
            .withColumn(
                "month_start", F.add_months(F.lit(self.start.replace(day=1)), "offset")
            )
            .drop("offset")
        )


def weighted_median_amount(amounts: Sequence[float]) -> float:
    """Return the amount-weighted median, which is robust to low-activity months."""
    sorted_amounts = np.sort(amounts)
    return sorted_amounts[
        np.searchsorted(np.cumsum(sorted_amounts), sorted_amounts.sum() / 2)
    ]


def month_offset(start: date) -> Column:
    """Return the number of calendar months from ``start`` to ``month_start``."""
    return month_index("month_start") - month_index(F.lit(start))


def _filter_history(monthly_df: DataFrame, start: date) -> DataFrame:
    with_offset = monthly_df.withColumn("offset", month_offset(start))
    return with_offset.filter("offset < 0")


def _build_regressors(offset: int) -> np.ndarray:
    """Build a design matrix row: intercept, time in years and one-hot encoded calendar month."""
    return np.concatenate([[1.0, offset / 12], np.eye(12)[offset % 12]])


def _value_at_offset(values: dict[int, float], offset: Column) -> Column:
    """Look up the value for a past month. Negative offsets index from the end of the array."""
    return F.element_at(F.lit([values[n] for n in sorted(values)]), offset)
