"""Runnable jobs: each takes a Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls; they read the tables with
declared schemas and run the job with the default business settings (run date
2026-06-28 and the rules in ``shelfwise.config``). Jobs that write (sinks, streams,
text exports) put their output in a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT
from shelfwise.plans import (
    balancing, dimensions, dispatch, evaluation, export, facts, features, forecasting, lifecycle, marts, move_effects, network_reports, planning, promotions, quality, reference_data, restatement, sales, sizes, stock, stock_audit, targets,
)
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import RetailTables
from shelfwise.streaming import sales_stream


def _t(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables(spark, data_dir)


def _scratch(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/shelfwise-jobs/{job}/{uuid.uuid4().hex}"


# facts
def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.load_sales_fact(_t(spark, data_dir))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published store days whose sales late and corrected lines have changed."""
    return restatement.restated_store_days(_t(spark, data_dir)).drop("lines_after")


def promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each promotion while it ran, against as many days before it."""
    return promotions.promotion_results(_t(spark, data_dir))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.rejected_sales_lines(_t(spark, data_dir))


def load_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.load_stock_ledger(_t(spark, data_dir))


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.load_shipments(_t(spark, data_dir))


def load_month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.load_month_end_stock(_t(spark, data_dir))


def load_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.load_model_outputs(_t(spark, data_dir))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.load_weather(_t(spark, data_dir))


# dimensions
def org_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.org_hierarchy(_t(spark, data_dir).org_units)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_store(_t(spark, data_dir).org_units)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_product(_t(spark, data_dir).sku_master, DEFAULT)


def dim_skc(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_skc(_t(spark, data_dir).sku_master)


def target_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dimensions.target_assortment(t.sku_master, t.org_units, DEFAULT)


def store_move_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dimensions.store_move_status(t.store_rules, t.org_units, DEFAULT)


def store_skc_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return dimensions.store_skc_blocklist(t.store_rules, t.sku_master, t.org_units, DEFAULT)


def replenish_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.replenish_calendar(_t(spark, data_dir).org_units, DEFAULT)


def franchise_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.franchise_credit(_t(spark, data_dir).org_units)


def store_display_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.store_display_rank(_t(spark, data_dir).org_units)


# quality and export status
def readiness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.readiness_status(_t(spark, data_dir))


def export_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_status_merge(_t(spark, data_dir))


def monitor_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monitor_row_counts(_t(spark, data_dir))


def monitor_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.monitor_duplicates(_t(spark, data_dir))


def failed_order_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.failed_order_retry(_t(spark, data_dir))


# stock
def stock_snapshot_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_snapshot_day_end(_t(spark, data_dir))


def stock_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_rollforward(_t(spark, data_dir))


def stock_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_backfill(_t(spark, data_dir))


def in_transit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.in_transit_as_of(_t(spark, data_dir))


def in_transit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.in_transit_snapshot(_t(spark, data_dir))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_on_hand(_t(spark, data_dir))


def available_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.available_stock(_t(spark, data_dir))


def network_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.network_stock(_t(spark, data_dir))


def projected_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.projected_stock(_t(spark, data_dir))


def stocked_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stocked_store_count(_t(spark, data_dir))


def first_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.first_distribution(_t(spark, data_dir))


def target_stock_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.target_stock_activation(_t(spark, data_dir))


def target_snapshot_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.target_snapshot_carry_forward(_t(spark, data_dir))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_reconciliation(_t(spark, data_dir))


# sales
def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(_t(spark, data_dir))


def sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_windows(_t(spark, data_dir))


def national_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.national_sales_trend(_t(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_rollup(_t(spark, data_dir))


def full_price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.full_price_sales(_t(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.best_sellers(_t(spark, data_dir))


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_affinity(_t(spark, data_dir))


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.comparable_store_growth(_t(spark, data_dir))


def class_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.class_sales_share(_t(spark, data_dir))


def selling_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.selling_store_count(_t(spark, data_dir))


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.demand_panel(_t(spark, data_dir))


def weekday_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_weights(_t(spark, data_dir))


# targets
def daily_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.daily_targets(_t(spark, data_dir))


def mtd_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.mtd_target(_t(spark, data_dir))


def mtd_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.mtd_actual(_t(spark, data_dir))


def store_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.store_attainment(_t(spark, data_dir))


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.completion_rate(_t(spark, data_dir))


# sizes
def full_size_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.full_size_flag(_t(spark, data_dir))


def broken_size_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.broken_size_rate(_t(spark, data_dir))


def best_seller_broken_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.best_seller_broken_rate(_t(spark, data_dir))


def size_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.size_health_history(_t(spark, data_dir))


def broken_size_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.broken_size_before_after(_t(spark, data_dir))


def store_state_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.store_state_matrix(_t(spark, data_dir))


def size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes.size_curve(_t(spark, data_dir))


# lifecycle and scorecards
def product_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.product_age(_t(spark, data_dir))


def weeks_on_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.weeks_on_sale(_t(spark, data_dir))


def sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.sell_through(_t(spark, data_dir)).select(
        "product_id", "color_code", "sold_qty", "inventory_qty", "sell_through", "shipped_sell_through"
    )


def pace_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.pace_classification(_t(spark, data_dir))


def pace_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.pace_class_counts(_t(spark, data_dir))


def pace_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.pace_exceptions(_t(spark, data_dir))


def reorder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reorder_status(_t(spark, data_dir))


def reorder_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reorder_arrivals(_t(spark, data_dir))


def reorder_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reorder_suggestion(_t(spark, data_dir))


def initial_buy_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.initial_buy_rank(_t(spark, data_dir))


def season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.season_overview(_t(spark, data_dir))


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.store_scorecard(_t(spark, data_dir))


def store_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.store_category_mix(_t(spark, data_dir))


def focus_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.focus_items(_t(spark, data_dir))


def city_stock_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.city_stock_depth(_t(spark, data_dir))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.segment_scorecard(_t(spark, data_dir))


def skc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.skc_summary(_t(spark, data_dir))


def city_kpi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.city_kpi_components(_t(spark, data_dir))


def city_reorder_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.city_reorder_view(_t(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.forecast_accuracy(_t(spark, data_dir))


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.forecast_bands(_t(spark, data_dir))


# planning and orders
def allocate_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.allocate_replenishment(_t(spark, data_dir))


def allocate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.allocate_transfers(_t(spark, data_dir))


def credit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.credit_check(_t(spark, data_dir))


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.replenishment_orders(_t(spark, data_dir))


def franchise_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.franchise_orders(_t(spark, data_dir))


def transfer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer orders of a Monday, as there are none on other days."""
    return planning.transfer_orders(_t(spark, data_dir), dispatch.MONDAY)


def nightly_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to do with each order document of a Monday night."""
    return dispatch.nightly_dispatch(_t(spark, data_dir))


def target_inventory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.target_inventory_feed(_t(spark, data_dir))


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.city_flows(_t(spark, data_dir))


def package_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.package_routes(_t(spark, data_dir))


def plan_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan_worksheet(_t(spark, data_dir))


def plan_worksheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan_worksheet_export(_t(spark, data_dir))


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.order_documents(_t(spark, data_dir)).drop("bill_date")


def store_rules_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.store_rules_text_export(_t(spark, data_dir), _scratch(spark, "store_rules_text_export"))


# plan evaluation
def replenishment_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.replenishment_vs_actual(_t(spark, data_dir))


def transfer_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.transfer_vs_actual(_t(spark, data_dir))


def plan_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.plan_evaluation_summary(_t(spark, data_dir))


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.plan_adherence(_t(spark, data_dir))


def sales_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return move_effects.sales_gain_loss(_t(spark, data_dir))


def plan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.plan_impact(_t(spark, data_dir))


def plan_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.plan_impact_rollup(_t(spark, data_dir))


# turnover features
def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.daily_turnover(_t(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.iqr_outliers(_t(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hourly_profile(_t(spark, data_dir))


def weighted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weighted_weather(_t(spark, data_dir))


def recent_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.recent_means(_t(spark, data_dir))


def turnover_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.turnover_features(_t(spark, data_dir))


# streams
def sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_stream.sales_stream_ingest(_t(spark, data_dir))


def store_day_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_stream.store_day_sales_stream(_t(spark, data_dir))


def ledger_stream_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_stream.ledger_stream_balances(_t(spark, data_dir))


def dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_data.dim_sku(_t(spark, data_dir))


def city_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_data.city_location(_t(spark, data_dir))


def prior_year_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_data.prior_year_calendar(_t(spark, data_dir))


def promotion_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_data.promotion_scope(_t(spark, data_dir))


def rule_based_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.rule_based_orders(_t(spark, data_dir))


# network reports and plan reviews
def city_target_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_reports.city_target_stock(_t(spark, data_dir))


def stock_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_reports.stock_by_class(_t(spark, data_dir))


def broken_size_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_reports.broken_size_groups(_t(spark, data_dir))


def skc_city_plan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_reports.skc_city_plan_effect(_t(spark, data_dir))


def skc_detail_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_reports.skc_detail_card(_t(spark, data_dir))


def replenishment_evaluation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.replenishment_evaluation_detail(_t(spark, data_dir))


def weekly_transfer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.weekly_transfer_review(_t(spark, data_dir))


# plans from stock targets, and where stock came from
def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that fill stores up to their targets, scarce SKUs shared fairly."""
    return balancing.replenishment_plan(_t(spark, data_dir))


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers of surplus stock to stores short of their targets, within the city first."""
    return balancing.transfer_plan(_t(spark, data_dir))


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand by the date it arrived."""
    return stock_audit.stock_ageing(_t(spark, data_dir))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months, orgs and SKUs whose ledger differs from the source documents."""
    return stock_audit.ledger_audit(_t(spark, data_dir))


# forecasts
def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of each SKC over the next one, two and four weeks, with bounds."""
    return forecasting.sales_forecast(_t(spark, data_dir))


def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover of each store on the next seven days."""
    return forecasting.turnover_forecast(_t(spark, data_dir))


def demand_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stores would have sold on days without stock."""
    return forecasting.demand_recovery(_t(spark, data_dir))


def rebuild_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and control totals of the daily marts after rebuilding the week up to the run date."""
    return marts.rebuild_daily_marts(_t(spark, data_dir), _scratch(spark, "daily_marts"))
