"""Analytics jobs: read the shop's tables from a folder and build one result.

Keyword arguments carry each job's parameters; defaults are the shop's
standing choices (year-end cut-off 2024-12-31, a 90-day staleness window,
the change-feed snapshot at the end of June 2024).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import (
    activity,
    allocation,
    approx,
    changefeed,
    models,
    planning,
    procurement,
    receiving,
    resolution,
    sales,
)
from stockroom.operators.reports import LOW_STOCK
from stockroom.sources.tables import load_entities

YEAR_END = "2024-12-31"
NEXT_MONTH = "2025-01-01"
MID_YEAR = "2024-06-30 00:00:00"


def inventory_valuation_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.inventory_valuation(load_entities(spark, root))


def supplier_monthly_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_monthly_spend(load_entities(spark, root))


def purchase_cost_variance_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.purchase_cost_variance(load_entities(spark, root))


def supplier_lead_time_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_lead_time(load_entities(spark, root))


def open_order_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.open_order_backlog(load_entities(spark, root))


def reorder_suggestions_job(spark: SparkSession, root: str, low: int = LOW_STOCK) -> DataFrame:
    return procurement.reorder_suggestions(load_entities(spark, root), low)


def stale_stock_job(spark: SparkSession, root: str, as_of: str = YEAR_END, days: int = 90) -> DataFrame:
    return procurement.stale_stock(load_entities(spark, root), as_of, days)


def duplicate_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.duplicate_product_names(load_entities(spark, root))


def sourcing_link_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.sourcing_link_mismatch(load_entities(spark, root))


def orders_without_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.orders_without_lines(load_entities(spark, root))


def top_products_by_spend_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return procurement.top_products_by_spend(load_entities(spark, root), n)


def purchase_rollup_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.purchase_rollup_cube(load_entities(spark, root))


def category_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.category_price_stats(load_entities(spark, root))


def unit_cost_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.unit_cost_anomalies(load_entities(spark, root))


def late_arrivals_job(spark: SparkSession, root: str, as_of: str = YEAR_END) -> DataFrame:
    return procurement.late_arrivals(load_entities(spark, root), as_of)


def supplier_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_scorecard(load_entities(spark, root))


def daily_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.daily_sales_summary(load_entities(spark, root)["sale_receipt"])


def user_activity_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity_pivot(load_entities(spark, root)["activity_log"])


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_users(load_entities(spark, root)["activity_log"])


def stock_quantity_history_job(spark: SparkSession, root: str) -> DataFrame:
    return changefeed.stock_quantity_history(load_entities(spark, root)["stock_change"])


def stock_as_of_job(spark: SparkSession, root: str, at: str = MID_YEAR) -> DataFrame:
    return changefeed.stock_as_of(load_entities(spark, root)["stock_change"], at)


def approx_unit_cost_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unit_cost_quantiles(load_entities(spark, root)["purchase_order_item"])


def approx_heavy_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_products(load_entities(spark, root)["purchase_order_item"])


def approx_daily_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_users(load_entities(spark, root)["activity_log"])


def fill_with_depletion_job(spark: SparkSession, root: str) -> DataFrame:
    return allocation.fill_with_depletion(load_entities(spark, root))


def vendor_entity_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return resolution.vendor_entity_resolution(load_entities(spark, root)["vendor"])


def arrival_delay_model_job(spark: SparkSession, root: str) -> DataFrame:
    return models.arrival_delay_model(load_entities(spark, root))


def order_cancellation_model_job(spark: SparkSession, root: str) -> DataFrame:
    return models.order_cancellation_model(load_entities(spark, root))


def product_demand_forecast_job(spark: SparkSession, root: str, month: str = NEXT_MONTH) -> DataFrame:
    return models.product_demand_forecast(load_entities(spark, root), month)


def supplier_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_concentration(load_entities(spark, root))


def open_order_aging_job(spark: SparkSession, root: str, as_of: str = YEAR_END) -> DataFrame:
    return procurement.open_order_aging(load_entities(spark, root), as_of)


def supplier_price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.supplier_price_trend(load_entities(spark, root))


def abc_classification_job(spark: SparkSession, root: str, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    return procurement.abc_classification(load_entities(spark, root), a_pct, b_pct)


def stock_turnover_job(spark: SparkSession, root: str) -> DataFrame:
    return changefeed.stock_turnover(load_entities(spark, root))


def dead_stock_job(spark: SparkSession, root: str, as_of: str = YEAR_END, days: int = 180) -> DataFrame:
    return procurement.dead_stock(load_entities(spark, root), as_of, days)


def stock_cover_days_job(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00",
                         window_days: int = 30) -> DataFrame:
    return procurement.stock_cover_days(load_entities(spark, root), as_of, window_days)


def sell_through_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return planning.sell_through_rate(load_entities(spark, root))


def reorder_points_job(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00",
                       window_days: int = 90, service_level: float = 0.95) -> DataFrame:
    return planning.reorder_points(load_entities(spark, root), as_of, window_days, service_level)


def cheapest_supplier_savings_job(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00",
                                  days: int = 365) -> DataFrame:
    return procurement.cheapest_supplier_savings(load_entities(spark, root), as_of, days)


def sales_by_weekday_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.sales_by_weekday_hour(load_entities(spark, root)["sale_receipt"])


def stockout_days_job(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2025-01-01") -> DataFrame:
    return changefeed.stockout_days(load_entities(spark, root), start, end)


def order_quantities_job(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00", days: int = 365,
                         order_cost: float = 500.0, holding_rate: float = 0.25) -> DataFrame:
    return planning.order_quantities(load_entities(spark, root), as_of, days, order_cost, holding_rate)


def cash_flow_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.cash_flow_monthly(load_entities(spark, root))


def xyz_classification_job(spark: SparkSession, root: str, as_of: str = "2025-01-01", months: int = 12) -> DataFrame:
    return planning.xyz_classification(load_entities(spark, root), as_of, months)


def purchase_price_index_job(spark: SparkSession, root: str, base_year: int = 2023) -> DataFrame:
    return procurement.purchase_price_index(load_entities(spark, root), base_year)


def lead_time_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return planning.lead_time_distribution(load_entities(spark, root))


def category_inventory_health_job(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00",
                                  low: int = LOW_STOCK, dead_days: int = 180) -> DataFrame:
    return planning.category_inventory_health(load_entities(spark, root), as_of, low, dead_days)


def buyer_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.buyer_activity(load_entities(spark, root))


def inbound_schedule_job(spark: SparkSession, root: str, as_of: str = "2024-12-01", weeks: int = 8) -> DataFrame:
    return procurement.inbound_schedule(load_entities(spark, root), as_of, weeks)


def replenishment_plan_job(spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    return planning.replenishment_plan(load_entities(spark, root), as_of)


def sourcing_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return procurement.sourcing_coverage(load_entities(spark, root))


def fifo_gross_margin_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.fifo_gross_margin(load_entities(spark, root))


def frequently_bought_together_job(spark: SparkSession, root: str, min_receipts: int = 5) -> DataFrame:
    return sales.frequently_bought_together(load_entities(spark, root), min_receipts)


def sale_cost_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return sales.sale_cost_as_of(load_entities(spark, root))


def intermittent_demand_forecast_job(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    return sales.intermittent_demand_forecast(load_entities(spark, root), alpha)


def supplier_fill_rate_job(spark: SparkSession, root: str, as_of: str = YEAR_END) -> DataFrame:
    return receiving.supplier_fill_rate(load_entities(spark, root), as_of)


def supplier_delivery_survival_job(spark: SparkSession, root: str, as_of: str = YEAR_END) -> DataFrame:
    return receiving.supplier_delivery_survival(load_entities(spark, root), as_of)


def demand_change_points_job(spark: SparkSession, root: str, first: str = "2023-01", last: str = "2024-12", penalty: float = 15.0) -> DataFrame:
    return sales.demand_change_points(load_entities(spark, root), first, last, penalty)


def reorder_rule_backtest_job(spark: SparkSession, root: str, low: int = LOW_STOCK, refill: int = 20, lead_days: int = 14,
                              first: str = "2023-01-01", last: str = YEAR_END) -> DataFrame:
    return sales.reorder_rule_backtest(load_entities(spark, root), low, refill, lead_days, first, last)
