"""Everything that can be run by name. Each takes a session and a source and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.audits import (
    keys,
    landed_files,
    prices,
    profile,
    reconciliation,
    timeliness,
)
from tallymill.extracts import columns, lookups, totals, transfers
from tallymill.jobs import (
    adhoc,
    backfill,
    channels,
    compaction,
    gold,
    landing,
    layered,
    lineage,
    order_book,
    quarantine,
    refresh,
    reseller_dimension,
    restatement,
    silver,
    status_history,
    transformed,
)
from tallymill.models import (
    cancellations,
    categories,
    costs,
    elasticity,
    planning,
    recommendations,
    segments,
)
from tallymill.reports import (
    attainment,
    baskets,
    bridges,
    customers,
    estimates,
    places,
    products,
    resellers,
    returns,
    sales,
)
from tallymill.streaming import orders as order_streams
from tallymill.streaming import sales as sales_streams
from tallymill.streaming import targets as target_streams

Command = Callable[..., DataFrame]

COMMAND_GROUPS: dict[str, tuple[Command, ...]] = {
    "datasets": (
        silver.enriched_sales,
        silver.cleaned_customer_orders,
        gold.sales_by_region,
        gold.sales_by_rep,
        gold.sales_by_category,
        transformed.sales_summary_by_product,
        transformed.reseller_geographic,
        transformed.employee_performance,
        layered.raw_to_gold_summaries,
        refresh.refresh_all_datasets,
        lineage.refresh_with_lineage,
        channels.all_channel_sales,
    ),
    "loading": (
        landing.landed_orders_to_silver,
        landing.landed_sales_csv_scan,
        landing.salesperson_tsv_scan,
        landing.money_text_product_summary,
        quarantine.sales_line_quarantine,
    ),
    "updates": (
        order_book.merge_customer_orders,
        reseller_dimension.reseller_dimension_merge,
        status_history.order_status_history,
        restatement.late_sales_restatement,
        backfill.late_dimension_backfill,
        compaction.sales_table_compaction,
    ),
    "streams": (
        sales_streams.update_product_summary,
        sales_streams.stream_enriched_sales,
        sales_streams.stream_daily_sales_by_region,
        sales_streams.stream_sales_deduplication,
        order_streams.stream_cleaned_customer_orders,
        order_streams.stream_order_status_totals,
        target_streams.stream_target_reached,
    ),
    "audits": (
        keys.orphan_key_audit,
        keys.dimension_fanout_audit,
        keys.territory_offset_audit,
        landed_files.landed_file_audit,
        landed_files.csv_schema_inference,
        prices.unit_price_outliers,
        timeliness.sales_arrival_lag,
        timeliness.nightly_load_monitor,
        profile.input_column_profile,
        profile.country_vocabulary_audit,
        reconciliation.layer_reconciliation,
        reconciliation.sales_export_reconciliation,
    ),
    "reports": (
        adhoc.sales_by_title,
        attainment.employee_total_target_performance,
        attainment.employee_monthly_attainment,
        attainment.target_miss_streaks,
        attainment.salesperson_leaderboard,
        attainment.team_performance_rollup,
        baskets.product_pair_affinity,
        baskets.frequent_product_sets,
        customers.customer_value_segments,
        customers.order_segment_crosstab,
        customers.customer_cohort_retention,
        customers.order_status_transitions,
        estimates.approx_distinct_by_territory,
        estimates.approx_order_amount_quantiles,
        estimates.approx_dominant_sales_keys,
        estimates.approx_active_customers,
        places.reseller_place_name_cleanup,
        products.product_order_metrics,
        products.product_margin_coverage,
        products.top_products_by_country,
        products.product_abc_classes,
        resellers.reseller_geographic_standardized,
        resellers.sales_by_reseller_group,
        resellers.reseller_trailing_sales,
        resellers.reseller_duplicate_clusters,
        returns.sales_return_matching,
        sales.sales_summary_cube,
        sales.monthly_sales_growth,
        sales.sales_order_totals,
        sales.enriched_sales_without_fanout,
        bridges.price_volume_bridge,
        bridges.reseller_revenue_bridge,
    ),
    "models": (
        cancellations.order_cancellation_risk,
        categories.order_category_prediction,
        categories.product_category_prediction,
        costs.missing_cost_estimates,
        elasticity.category_price_elasticity,
        planning.territory_sales_forecast,
        planning.sales_target_proposal,
        recommendations.reseller_product_recommendations,
        segments.customer_behavior_clusters,
    ),
    "extracts": (
        columns.line_amounts,
        columns.line_profits,
        columns.line_margins,
        columns.line_costs_in_cents,
        columns.published_product_names,
        columns.reseller_areas,
        columns.reseller_group_flags,
        columns.reseller_region_groups,
        columns.order_threshold_flags,
        columns.order_categories,
        columns.order_countries,
        columns.order_tiers,
        lookups.lines_with_products,
        lookups.lines_with_regions,
        lookups.lines_with_dimensions,
        lookups.targets_with_salespeople,
        lookups.resellers_with_territories,
        lookups.employee_actuals,
        lookups.monthly_achievement,
        lookups.monthly_variance,
        totals.totals_by_reseller,
        totals.totals_by_territory_and_employee,
        totals.products_by_sales,
        totals.lines_by_day,
        totals.numbered_lines_by_territory,
        totals.sales_by_day,
        totals.amounts_by_employee,
        totals.mean_price_by_product,
        transfers.raw_sales_lines,
        transfers.catalogued_targets,
        transfers.export_resellers,
        transfers.export_orders,
        transfers.export_products,
        transfers.written_order_counts,
    ),
}

COMMANDS = {
    command.__name__: command
    for section in COMMAND_GROUPS.values()
    for command in section
}
