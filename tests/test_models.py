"""Test that models beat naive baselines on holdout data, handle edge cases and avoid leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill.models import recommendations
from tallymill.models.cancellations import order_cancellation_risk
from tallymill.models.categories import (
    order_category_prediction,
    product_category_prediction,
)
from tallymill.models.costs import missing_cost_estimates
from tallymill.models.planning import sales_target_proposal, territory_sales_forecast
from tallymill.models.recommendations import reseller_product_recommendations
from tallymill.models.segments import customer_behavior_clusters
from tallymill.plans.orders import get_latest_orders
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import open_tables
from tests.support import (
    assert_dataframes_equal,
    connect_duckdb,
    make_df,
    largest_file,
    get_max_partition_size,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sample(samples):
    return str(samples / "sf0.1")


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def query_duckdb(source, query) -> pd.DataFrame:
    return connect_duckdb(source).sql(query).to_arrow_table().to_pandas()


def query_distinct_purchases(source, comparison_op) -> pd.DataFrame:
    return query_duckdb(
        source,
        f"""SELECT DISTINCT resellerkey, productkey FROM fact_sales
            WHERE quantity > 0 AND resellerkey IS NOT NULL AND productkey IS NOT NULL
              AND orderdate {comparison_op} DATE '2025-01-01'""",
    )


def test_cost_estimates_beat_constant_cost_ratio_baseline(spark, sample):
    labelled = table(missing_cost_estimates(spark, sample)).dropna(
        subset=["sales", "cost"]
    )
    baseline = labelled.sales * labelled.cost.sum() / labelled.sales.sum()
    assert len(labelled) > 1000
    assert (labelled.estimated_cost - labelled.cost).abs().sum() < 0.3 * (
        baseline - labelled.cost
    ).abs().sum()


def test_cost_estimates_are_finite_and_ignore_holdout_costs(spark, awkward):
    sales_df = open_tables(spark, awkward)["fact_sales"]
    is_holdout = F.col("loaded_at").cast("date") >= date(2025, 7, 1)
    altered_df = sales_df.withColumn(
        "cost", F.when(is_holdout, 12345).otherwise(F.col("cost"))
    )
    estimates = missing_cost_estimates(spark, awkward).drop("cost").toArrow()
    assert estimates.num_rows == sales_df.where(is_holdout | F.isnull("cost")).count()
    assert np.isfinite(estimates["estimated_cost"]).all()
    assert_dataframes_equal(
        missing_cost_estimates(spark, {"fact_sales": altered_df}).drop("cost"),
        estimates,
    )


def test_order_category_prediction_beats_majority_class_baseline(spark, sample):
    predictions = table(order_category_prediction(spark, sample))
    labelled = predictions[
        predictions.category.notna() & ~predictions.category.isin(["", " ", "Unknown"])
    ]
    baseline_accuracy = labelled.category.value_counts(normalize=True).max()
    assert predictions.predicted_category.notna().all()
    assert (
        labelled.predicted_category == labelled.category
    ).mean() > baseline_accuracy + 0.2


def test_orders_without_usable_features_fall_back_to_majority_class(spark, tables):
    train_rows = [
        {"category": name, "order_date": "2024-05-01"} for name in ("A", "B", "B", " ")
    ]
    test_rows = [
        {"category": "Later", "order_date": "2025-01-01"},
        {"order_amount": "nan"},
    ]
    predictions_df = order_category_prediction(
        spark, tables(customer_orders=train_rows + test_rows)
    )
    assert collect_sorted_rows(predictions_df, "predicted_category") == [("B",)] * 3
    untrained_df = order_category_prediction(spark, tables(customer_orders=test_rows))
    assert collect_sorted_rows(untrained_df, "predicted_category") == [(None,)] * 2


def test_product_category_prediction_is_accurate_on_holdout(spark, sample):
    predictions = table(product_category_prediction(spark, sample))
    holdout = predictions[~predictions.is_training].dropna(
        subset=["product", "category"]
    )
    assert len(holdout) > 200
    assert (holdout.predicted_category == holdout.category).mean() > 0.75


def test_product_category_prediction_depends_only_on_name(spark, tables):
    train_rows = [
        (1, "Oak Table", "Furniture"),
        (2, "Oak Bench", "Furniture"),
        (3, "Wok", "Cookware"),
    ]
    test_rows = [
        (5, "WOK", "Garden"),
        (None, "wok"),
        (10, "1234"),
        (15, None, "Garden"),
    ]
    predictions_df = product_category_prediction(
        spark, tables(dim_product=train_rows * 5 + test_rows)
    )
    assert collect_sorted_rows(
        predictions_df.where("NOT is_training"), "product", "predicted_category"
    ) == [
        (None, None),
        ("1234", "Furniture"),
        ("WOK", "Cookware"),
        ("wok", "Cookware"),
    ]


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, sample):
    predictions = table(order_cancellation_risk(spark, sample))
    closed = predictions.dropna(subset="cancelled").astype({"cancelled": bool})
    num_positive = closed.cancelled.sum()
    num_negative = (~closed.cancelled).sum()
    rank_sum = closed.cancel_probability.rank()[closed.cancelled].sum()
    roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert predictions.order_id.is_unique
    assert roc_auc > 0.68
    assert closed.cancel_probability.mean() == pytest.approx(
        closed.cancelled.mean(), abs=0.01
    )


def test_constant_feature_does_not_cause_target_leakage(spark, samples):
    """With a single country, leave-one-out target encoding would reveal each order's own label."""
    orders_df = open_tables(spark, samples / "sf0.01")["customer_orders"]
    single_country_source = {
        "customer_orders": orders_df.withColumn("country", F.lit("US"))
    }
    closed = table(order_cancellation_risk(spark, single_country_source)).dropna(
        subset="cancelled"
    )
    assert closed.cancel_probability.mean() == pytest.approx(
        closed.cancelled.mean(), abs=0.02
    )


def test_cancellation_probability_is_valid_for_edge_cases_and_single_class_training_data(
    spark, awkward, tables
):
    assert (
        table(order_cancellation_risk(spark, awkward))
        .cancel_probability.between(0, 1)
        .all()
    )
    never_cancelled = [
        {"order_id": 1, "status": "Completed", "order_date": "2024-01-01"},
        (2,),
    ]
    scored_df = order_cancellation_risk(spark, tables(customer_orders=never_cancelled))
    assert collect_sorted_rows(scored_df) == [(2, None, 0.0)]


def test_forecast_beats_prior_year_mean_baseline(spark, sample):
    forecast = table(territory_sales_forecast(spark, sample))
    errors = (
        forecast[["forecast_sales", "baseline_sales"]]
        .sub(forecast.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales < 0.6 * errors.baseline_sales


def test_forecast_reports_exact_actuals_without_leakage(spark, awkward):
    forecast = territory_sales_forecast(spark, awkward).toArrow()
    expected = connect_duckdb(awkward).sql("""
        SELECT salesterritorykey, month_start,
               coalesce(sum(sales) FILTER (date_trunc('month', orderdate) = month_start), 0)::DOUBLE
                   AS actual_sales,
               coalesce(sum(sales) FILTER (orderdate BETWEEN '2024-07-01' AND '2025-06-30'), 0) / 12
                   AS baseline_sales
        FROM (SELECT *, make_date(2025, unnest(range(7, 13)), 1) AS month_start FROM fact_sales)
        WHERE salesterritorykey IS NOT NULL AND sales IS NOT NULL
        GROUP BY ALL HAVING bool_or(orderdate BETWEEN '1970-01-02' AND '2025-06-30')
        """)
    assert_dataframes_equal(
        forecast.drop_columns("forecast_sales"), expected.to_arrow_table()
    )
    assert (np.asarray(forecast["forecast_sales"]) >= 0).all()
    history_df = open_tables(spark, awkward)["fact_sales"].where(
        "orderdate < '2025-07-01'"
    )
    history_only_forecast_df = territory_sales_forecast(
        spark, {"fact_sales": history_df}
    )
    assert_dataframes_equal(
        history_only_forecast_df.drop("actual_sales"),
        forecast.drop_columns("actual_sales"),
    )


def test_proposed_targets_beat_prior_year_baseline_on_holdout_year(spark, sample):
    proposal = table(sales_target_proposal(spark, sample, year=2025))
    actuals = query_duckdb(
        sample,
        """SELECT employeekey, make_date(2025, month(orderdate), 1) AS month_start,
                  (sum(sales) FILTER (year(orderdate) = 2025))::DOUBLE AS actual,
                  (sum(sales) FILTER (year(orderdate) = 2024))::DOUBLE AS year_before
           FROM sales_csv WHERE employeekey IS NOT NULL GROUP BY ALL""",
    )
    merged = proposal.merge(actuals, how="left").fillna({"actual": 0, "year_before": 0})
    errors = (
        merged[["expected_sales", "year_before"]].sub(merged.actual, axis=0).abs().sum()
    )
    assert errors.expected_sales < 0.85 * errors.year_before
    assert merged.proposed_target.sum() == pytest.approx(merged.actual.sum(), rel=0.15)
    assert (merged.proposed_target >= merged.expected_sales).all()
    monthly_mean = merged.groupby("month_start").expected_sales.transform("mean")
    seasonal_index = monthly_mean / merged.expected_sales.mean()
    upper_bound = np.fmax(
        merged.expected_sales * 1.1, merged.past_target * seasonal_index / 2
    )
    assert (merged.proposed_target <= upper_bound + 0.02).all()


def test_targets_reflect_attainment_peer_sales_and_lower_bound(spark, tables):
    """Employee 1 beat the target, 2 missed it, 3 is a new hire, and 5 had targets but no sales."""
    targets = {1: 500, 2: 1500, 5: 4000}
    months = [date(2024, month, 1) for month in range(1, 13)]
    titles = {1: "Agent", 2: "AGENT", 3: "agent", 4: "Lead"}
    source = tables(
        salesperson_csv=[
            {"employeekey": key, "title": title} for key, title in titles.items()
        ],
        sales_csv=[
            {"employeekey": key, "orderdate": month, "sales": amount}
            for key, amount in ((1, 1000), (2, 1000), (4, 9000))
            for month in months
        ],
        targets_csv=[
            (key, target, month) for key, target in targets.items() for month in months
        ],
    )
    proposal = table(sales_target_proposal(spark, source))
    assert set(proposal.month_start) == {month.replace(year=2025) for month in months}
    annual_targets = proposal.groupby("employeekey").proposed_target.sum()
    assert list(annual_targets[[1, 2, 3, 5]]) == pytest.approx(
        [13_200, 12_000, 12_600, 24_000]
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    history = query_distinct_purchases(sample, "<")
    holdout = query_distinct_purchases(sample, ">=")
    popular_products = list(history.productkey.value_counts().index)
    best_sellers = [
        (reseller, product)
        for reseller, purchases in history.groupby("resellerkey")
        .productkey.agg(set)
        .items()
        for product in [
            key
            for key in popular_products[: len(purchases) + 10]
            if key not in purchases
        ][:10]
    ]
    baseline_hits = len(
        pd.DataFrame(best_sellers, columns=holdout.columns).merge(holdout)
    )
    recs = table(reseller_product_recommendations(spark, sample))
    assert recs.merge(history).empty
    assert len(recs) == len(best_sellers)
    assert len(recs.merge(holdout)) > 2 * baseline_hits


def test_recommends_up_to_ten_unpurchased_products_per_reseller(spark, tables):
    purchases = {1: range(14), 2: range(11), 3: [0], 4: [99], 5: [*range(14), 99]}
    lines = [
        {
            "resellerkey": reseller,
            "productkey": key,
            "quantity": 1,
            "orderdate": "2024-06-01",
        }
        for reseller, keys in purchases.items()
        for key in keys
    ]
    lines.append(
        {"resellerkey": 6, "productkey": 50, "quantity": 1, "orderdate": "2025-01-01"}
    )
    recs = table(reseller_product_recommendations(spark, tables(fact_sales=lines)))
    assert recs.groupby("resellerkey").size().to_dict() == {1: 1, 2: 4, 3: 10, 4: 10}
    for reseller, reseller_recs in recs.sort_values("recommendation_rank").groupby(
        "resellerkey"
    ):
        assert list(reseller_recs.recommendation_rank) == list(
            range(1, len(reseller_recs) + 1)
        )
        assert (
            reseller_recs.score.is_monotonic_decreasing
            and reseller_recs.productkey.is_unique
        )
        assert set(reseller_recs.productkey) <= set(purchases[5]) - set(
            purchases[reseller]
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact(spark, samples, scale):
    clusters = table(customer_behavior_clusters(spark, samples / scale))
    features = np.column_stack(
        [np.log(clusters[["order_count", "mean_amount"]]), clusters.recency_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters.cluster_id) == set(range(5))
    centroids = pd.DataFrame(features).groupby(clusters.cluster_id).mean().to_numpy()
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters.cluster_id).mean() > 0.95
    assert (
        squared_distances[clusters.index, clusters.cluster_id].sum()
        < 0.45 * (features**2).sum()
    )


def test_customers_with_identical_features_share_one_cluster(spark, tables):
    orders = [(n, n, None, 0.1, None, None, "2025-12-30") for n in range(7)]
    orders += [orders[0], (9, 9, None, "nan", None, None, "2025-12-30")]
    clusters_df = customer_behavior_clusters(spark, tables(customer_orders=orders))
    assert collect_sorted_rows(clusters_df) == [(n, 1, 0.1, 2, 0) for n in range(7)]


@pytest.mark.parametrize("customers", [1, 2])
def test_fewer_customers_than_clusters_yields_singleton_clusters(
    spark, tables, customers
):
    orders = [(n, n, None, 10 + n, None, None, "2025-12-30") for n in range(customers)]
    clusters_df = customer_behavior_clusters(spark, tables(customer_orders=orders))
    assert len(set(collect_sorted_rows(clusters_df, "cluster_id"))) == customers


def test_category_models_predict_all_sixty_classes(spark, tables):
    """Products differ only in their model number."""
    products = [
        (key, f"Model {n}", f"Kind {n}") for n in range(60) for key in (1, 2, 5)
    ]
    orders = [
        {"customer_id": n, "category": f"Kind {n}", "order_date": day}
        for n in range(60)
        for day in ("2024-01-01", "2024-02-01", "2025-02-01")
    ]
    source = tables(dim_product=products, customer_orders=orders)
    for predict in (order_category_prediction, product_category_prediction):
        pairs = set(
            collect_sorted_rows(
                predict(spark, source), "category", "predicted_category"
            )
        )
        assert pairs == {(f"Kind {n}", f"Kind {n}") for n in range(60)}


def test_cancellation_risk_ignores_status_and_update_time_of_scored_orders(
    spark, samples
):
    orders_df = get_latest_orders(
        open_tables(spark, samples / "sf0.001")["customer_orders"]
    )
    is_scored = F.col("order_date") >= date(2025, 1, 1)
    overrides = {"status": F.lit("Cancelled"), "updated_at": F.lit(None)}
    altered_df = orders_df.withColumns(
        {
            name: F.when(is_scored, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    risk_dfs = (
        order_cancellation_risk(spark, {"customer_orders": df})
        for df in (orders_df, altered_df)
    )
    original_risks, altered_risks = (
        table(df).sort_values("order_id") for df in risk_dfs
    )
    assert altered_risks.cancelled.sum() > 2 * original_risks.cancelled.sum()
    assert list(altered_risks.cancel_probability) == pytest.approx(
        list(original_risks.cancel_probability)
    )


def test_sales_older_than_five_years_affect_forecast(spark, tables):
    days = [
        date(year, month, 1) for year in range(2015, 2020) for month in range(1, 13)
    ]
    territory_dates = [(key, day) for key in (1, 2) for day in days] + [
        (2, date(2018, 6, 1))
    ]
    lines = [
        {"salesterritorykey": key, "orderdate": day, "sales": 1000}
        for key, day in territory_dates
    ]
    forecast = table(territory_sales_forecast(spark, tables(fact_sales=lines)))
    totals = forecast.groupby("salesterritorykey").forecast_sales.sum()
    assert 0 < totals[1] < totals[2]


def test_proposed_targets_are_robust_to_outlier_dates(spark, samples):
    source = str(samples / "sf0.01")
    outlier_rows = [
        {"employeekey": 1, "orderdate": f"{n}-03-01", "sales": 10} for n in (1985, 2052)
    ]
    outliers_df = make_df(spark, outlier_rows, **SCHEMAS["sales_csv"])
    sales_df = open_tables(spark, source)["sales_csv"].union(outliers_df)
    baseline = table(sales_target_proposal(spark, source))
    with_outliers = table(
        sales_target_proposal(spark, [{"sales_csv": sales_df}, source])
    )
    assert {month.year for month in with_outliers.month_start} == {2026}
    assert with_outliers.proposed_target.sum() == pytest.approx(
        baseline.proposed_target.sum(), rel=0.01
    )


def test_least_ordered_product_affects_reseller_recommendations(spark, tables):
    """All resellers order products 0 to 7 most; 100 and 101 differ only in their ninth product."""
    purchases = {
        n: [*range(8), *range(8), *range(20 + n % 2, 26, 2)] for n in range(40)
    }
    purchases |= {100 + n: [*range(8), *range(8), 20 + n] for n in range(2)}
    lines = [
        {
            "resellerkey": reseller,
            "productkey": key,
            "quantity": 1,
            "orderdate": "2024-06-01",
        }
        for reseller, keys in purchases.items()
        for key in keys
    ]
    recs_df = reseller_product_recommendations(spark, tables(fact_sales=lines), count=2)
    actual = collect_sorted_rows(
        recs_df.where("resellerkey >= 100"), "resellerkey", "productkey"
    )
    assert actual == [(100, 22), (100, 24), (101, 23), (101, 25)]


def test_recommendation_filtering_and_ranking_limit_rows_per_task(
    spark, tables, task_rows, monkeypatch
):
    calls = {"materialize": [], "top_per_group": []}

    def spy_on(name):
        original = getattr(recommendations, name)

        def record_call(df, *args):
            result = original(df, *args)
            calls[name].append((df, result))
            return result

        monkeypatch.setattr(recommendations, name, record_call)

    for name in calls:
        spy_on(name)
    purchases = {
        (n, (n * 7 + step * step) % 90) for n in range(200) for step in range(6)
    }
    lines = [
        {
            "resellerkey": reseller,
            "productkey": key,
            "quantity": 1,
            "orderdate": "2024-06-01",
        }
        for reseller, key in purchases
    ]
    recs_df = reseller_product_recommendations(spark, tables(fact_sales=lines))
    assert (
        len(set(collect_sorted_rows(recs_df, "resellerkey", "productkey")) - purchases)
        == 2000
    )

    pair_dfs = [
        df
        for _, df in calls["materialize"]
        if {"resellerkey", "productkey"} <= set(df.columns)
    ]
    [(scored_df, _)] = calls["top_per_group"]
    assert (
        max(get_max_partition_size(scored_df), *map(largest_file, pair_dfs))
        < 2 * task_rows
    )
