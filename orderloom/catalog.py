"""Job registry and lookup of reference SQL for jobs that can be expressed in SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from orderloom.models import (
    clusters,
    customers,
    demand,
    margins,
    outliers,
    planning,
    response,
    shipping,
    tastes,
    unit_plan,
)
from orderloom.plans.accounts import groups, matching
from orderloom.plans.customers import activity, retention, value
from orderloom.plans.estimates import sketches
from orderloom.plans.finance import key_accounts, profitability, quotas
from orderloom.plans.offers import baskets, ranges, suggestions
from orderloom.plans.orderbook import book, fulfilment, history, open_orders
from orderloom.plans.outreach import campaigns, consent, contacts, handover, leads
from orderloom.plans.reports import breakdowns, changes, products, sellers, trends
from orderloom.plans.shop import journeys, markov
from orderloom.plans.warehouse import cleanup, daily_sales, intake, marts, quality
from orderloom.plans.warehouse.retention import retention_purge
from orderloom.streaming import follow_ups, order_totals, overstays, sales, sessions

Job = Callable[..., DataFrame]

AREAS: dict[str, list[Job]] = {
    "Order book": [
        open_orders.open_sales_summary,
        open_orders.order_aging,
        fulfilment.monthly_backlog,
        fulfilment.fulfilment_lead_times,
        fulfilment.stalled_orders,
        book.order_book_merge,
        history.order_status_history,
        history.order_stage_durations,
        history.daily_open_book,
    ],
    "Reports": [
        breakdowns.sales_rollup,
        breakdowns.sales_pivot,
        breakdowns.ticket_stats,
        trends.period_growth,
        trends.running_sales,
        trends.sales_anomalies,
        changes.sales_change_drivers,
        changes.sales_level_shifts,
        products.top_products,
        products.abc_classes,
        products.assortment_change,
        products.price_volume_bridge,
        sellers.seller_scorecard,
        sellers.team_rollup,
        sellers.discount_leakage,
    ],
    "Customers": [
        activity.active_customers,
        activity.rolling_active_customers,
        activity.customer_lifecycle,
        activity.monthly_customer_flows,
        retention.repurchase_due,
        retention.cohort_retention,
        retention.repurchase_survival,
        value.rfm_scores,
        value.customer_concentration,
        value.revenue_bridge,
    ],
    "Finance": [
        quotas.quota_attainment,
        quotas.commission_run,
        profitability.customer_profitability,
        key_accounts.unbeaten_customers,
    ],
    "Accounts": [
        groups.account_groups,
        groups.duplicate_accounts,
        matching.fuzzy_account_matching,
    ],
    "Offers": [
        baskets.basket_affinity,
        baskets.frequent_bundles,
        baskets.next_purchase_flows,
        ranges.product_communities,
        suggestions.cross_sell,
        suggestions.winback_offers,
        suggestions.replenishment_due,
    ],
    "Outreach": [
        leads.winback_list,
        leads.call_list_publish,
        leads.lead_assignment,
        handover.account_handover,
        leads.seller_coverage,
        campaigns.campaign_lift,
        campaigns.campaign_attribution,
        campaigns.holdout_sample,
        contacts.contact_yield,
        contacts.callback_follow_up,
        contacts.contact_pressure,
        consent.consent_breaches,
    ],
    "Web shop": [
        journeys.conversion_funnel,
        journeys.last_touch,
        journeys.multi_touch_attribution,
        markov.markov_attribution,
    ],
    "Warehouse": [
        intake.typed_table_load,
        intake.order_file_intake,
        quality.sales_audit,
        quality.duplicate_orders,
        quality.feed_delays,
        marts.sales_fact_build,
        marts.monthly_report_publish,
        marts.customer_profile,
        daily_sales.daily_sales_refresh,
        retention_purge,
        cleanup.superseded_data_cleanup,
    ],
    "Estimates": [
        sketches.approx_active_customers,
        sketches.approx_ticket_quantiles,
        sketches.approx_buyer_overlap,
        sketches.approx_popular_products,
    ],
    "Models": [
        customers.lapse_risk,
        customers.customer_value_forecast,
        clusters.customer_clusters,
        response.contact_response,
        response.campaign_uplift,
        tastes.product_recommendations,
        tastes.lookalike_accounts,
        demand.demand_forecast,
        unit_plan.reconciled_forecast,
        demand.discount_response,
        shipping.shipment_forecast,
        outliers.unusual_orders,
        planning.contact_plan,
        margins.contact_plan_margins,
    ],
    "Streams": [
        sales.live_sales,
        sales.live_sales_sliding,
        sales.live_top_products,
        sessions.shopping_sessions,
        order_totals.live_open_orders,
        overstays.live_overstay_alerts,
        follow_ups.live_abandoned_carts,
        follow_ups.live_contact_conversions,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query stored next to the job's module, or None if absent.

    Each query gives the job's expected result for its default parameters. The queries favour
    readability over scalability, and the tests validate the jobs against them.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
