"""Clean web shop orders and derive each order's latest version and status history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.text import ascii_lower
from tallymill.functions.vocabulary import country_name, filled_category, value_tier
from tallymill.operators.ordered import collapse_value_runs
from tallymill.operators.ranking import first_per_group

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "category",
    "order_amount",
    "status",
    "country",
    "order_date",
)

# Tie-breakers for versions of an order with the same timestamp, in order of precedence.
_TIE_BREAKERS = (
    "status",
    "order_amount",
    "customer_id",
    "category",
    "country",
    "order_date",
)


def clean_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill missing categories, expand country codes and add a value tier to every order row.

    ``customer_segment`` is based on the row's own amount, not on the customer's history.
    Cleaning is idempotent. ``keep`` lists additional columns to pass through.
    """
    cleaned = orders.withColumns(
        {
            "category": filled_category("category"),
            "country": country_name("country"),
            "customer_segment": value_tier("order_amount"),
        }
    )
    return cleaned.select(*ORDER_COLUMNS, "customer_segment", *keep)


def get_latest_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, uncleaned. Rows with a null order ID are dropped.

    Every column is used to break ties, so the result does not depend on arrival order, and
    deduplicating incrementally selects the same row as deduplicating the full history.
    """
    sort_order = [
        F.desc_nulls_last("updated_at"),
        *map(F.asc_nulls_last, _TIE_BREAKERS),
    ]
    return first_per_group(
        versions.filter(all_not_null("order_id")), ["order_id"], sort_order
    )


def status_intervals(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval that an order spent in one status.

    Statuses are trimmed and lowercased. If several share a timestamp, the minimum is used.
    Returning to an earlier status starts a new interval.
    """
    status_events = (
        versions.filter(all_not_null("order_id", "updated_at", "status"))
        .groupBy("order_id", "updated_at")
        .agg(F.min(ascii_lower(F.trim("status"))).alias("status"))
    )
    return collapse_value_runs(
        status_events, "order_id", "updated_at", "status"
    ).selectExpr(
        "order_id",
        "CAST(run_no AS int) AS version_no",
        "status",
        "run_start AS valid_from",
        "run_end AS valid_to",
        "run_end IS NULL AS is_current",
    )
