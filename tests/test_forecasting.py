"""Forecasts against what was sold later, and hidden demand against sales taken away for the test."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import Settings
from shelfwise.plans import features, forecasting, sales
from shelfwise.sources.tables import RetailTables
from tests.tables import org_tree, small_tables

FOUR_WEEKS = dt.timedelta(days=28)


@pytest.fixture(scope="module")
def t(spark, root):
    return RetailTables(spark, f"{root}/sf0.01")


def test_sales_forecast_beats_the_recent_average(t):
    missed = missed_by_average = held = rows = 0
    for day in (dt.date(2026, 3, 8), dt.date(2026, 4, 5), dt.date(2026, 5, 3), dt.date(2026, 5, 31)):
        root = t.org_units.where("org_type = 'root'").select("org_id")
        forecast = forecasting.sales_forecast(t, dataclasses.replace(forecasting.MONTH_END, as_of=day)).join(root, "org_id", "left_semi")
        actual = sales.sales_between(t, day + dt.timedelta(days=1), day + FOUR_WEEKS).groupBy(*forecasting.SKC).agg(F.sum("qty").alias("actual"))
        recent = sales.sales_between(t, day - 2 * FOUR_WEEKS + dt.timedelta(days=1), day).groupBy(*forecasting.SKC).agg((F.sum("qty") / 2).alias("average"))
        got = forecast.join(recent, forecasting.SKC).join(actual, forecasting.SKC, "left").fillna(0, "actual").collect()
        assert len(got) == recent.count() == forecast.count()
        missed += sum(abs(r.four_week_qty - r.actual) for r in got)
        missed_by_average += sum(abs(r.average - r.actual) for r in got)
        held += sum(r.four_week_low <= r.actual <= r.four_week_high for r in got)
        rows += len(got)
    assert missed < missed_by_average
    assert 0.6 <= held / rows <= 0.95


def test_sales_forecast_covers_every_region_in_order(t):
    rows = forecasting.sales_forecast(t).collect()
    orgs = t.org_units.where("org_type in ('root', 'region')").count()
    assert len(rows) == len({r[:3] for r in rows}) == orgs * len({r[:2] for r in rows}) > 0
    for r in rows:
        assert None not in r and 0 <= r.one_week_qty <= r.two_week_qty <= r.four_week_qty
        assert 0 <= r.two_week_low <= r.two_week_qty <= r.two_week_high and r.four_week_low <= r.four_week_qty <= r.four_week_high


def test_bulk_sale_and_launch(spark):
    """Invented sales: one SKC sells 7 a week and once 500; another came three weeks ago and sells 10 a week."""
    day = forecasting.MONTH_END.as_of
    sold = [(1, 7 * k, 7) for k in range(26)] + [(1, 30, 500)] + [(2, 7 * k + 6, 10) for k in range(3)]
    lines = [
        {"line_id": i, "receipt_id": i, "store_id": 5, "bill_date": f"{day - dt.timedelta(days=ago):%Y%m%d}", "sku_id": sku, "qty": qty, "unit_price": Decimal(1), "line_amount": Decimal(qty), "status": "submitted", "is_active": "Y", "loaded_at": dt.datetime(2026, 6, 1)}
        for i, (sku, ago, qty) in enumerate(sold)
    ]
    catalogue = [{"sku_id": k, "product_id": k, "color_code": "c", "tag_price": Decimal(1)} for k in (1, 2)]
    tables = small_tables(spark, org_units=org_tree([{"org_id": 5, "org_code": "S5"}]), sku_master=catalogue, receipt_lines=lines)
    got = {(r.product_id, r.org_id): r.one_week_qty for r in forecasting.sales_forecast(tables).collect()}
    assert got[1, 1] == got[1, 10] == pytest.approx(7, rel=0.2)
    assert got[2, 1] == pytest.approx(10) and got[2, 11] == 0


def test_turnover_forecast_is_no_worse_than_the_recent_mean(t):
    later = features.daily_turnover(t, Settings(as_of=dt.date(2026, 6, 28))).where("turnover is not null").select("store_id", F.col("day_date").alias("feature_date"), "turnover")
    missed = missed_by_mean = 0
    for day in (dt.date(2026, 5, 31), dt.date(2026, 6, 7), dt.date(2026, 6, 14), dt.date(2026, 6, 21)):
        run = Settings(as_of=day)
        forecast = forecasting.turnover_forecast(t, run)
        expected = features.feature_days(t, run).where("horizon_day > 0")
        rows = forecast.join(expected, ["store_id", "feature_date"]).join(later, ["store_id", "feature_date"], "left").collect()
        assert len(rows) == expected.count() == forecast.count() and all(r.forecast_turnover >= 0 for r in rows)
        sold = [r for r in rows if r.turnover is not None]
        missed += sum(abs(r.forecast_turnover - float(r.turnover)) for r in sold)
        missed_by_mean += sum(abs(r.mean_7 - float(r.turnover)) for r in sold)
    assert 0 < missed <= missed_by_mean


def test_hidden_demand_is_recovered(spark, root):
    """A tenth of the days of pairs that were always in stock is emptied, with its sales."""
    t = RetailTables(spark, f"{root}/sf0.1")
    panel = sales.demand_panel(t)
    always = panel.groupBy("store_id", "sku_id").agg(F.min("stock_qty").alias("least")).where("least > 0").drop("least")
    picked = panel.join(always, ["store_id", "sku_id"]).where(F.pmod(F.xxhash64("day_date", "store_id", "sku_id"), F.lit(10)) == 0).select("day_date", "store_id", "sku_id", F.col("sales_qty").alias("removed"))
    keys = picked.select(F.col("day_date").alias("snapshot_date"), F.col("store_id").alias("org_id"), "sku_id", F.lit(True).alias("emptied"))
    snapshots = t.stock_snapshots.join(keys, ["snapshot_date", "org_id", "sku_id"], "left")
    snapshots = snapshots.withColumn("on_hand_qty", F.when(F.col("emptied"), 0).otherwise(F.col("on_hand_qty"))).select(*t.stock_snapshots.columns)
    gone = picked.select(F.date_format("day_date", "yyyyMMdd").alias("bill_date"), "store_id", "sku_id")
    emptied = t.with_table("stock_snapshots", snapshots).with_table("receipt_lines", t.receipt_lines.join(gone, ["bill_date", "store_id", "sku_id"], "left_anti"))

    demand = forecasting.demand_recovery(emptied)
    rows = demand.join(picked, ["day_date", "store_id", "sku_id"], "left").toPandas()
    assert len(rows) == panel.count() and rows.demand_qty.notna().all()
    in_stock = rows.stock_qty > 0
    assert (rows.demand_qty == rows.sales_qty)[in_stock].all() and (rows.demand_qty >= rows.sales_qty.clip(lower=0))[~in_stock].all()
    hidden = rows[rows.removed.notna()]
    assert hidden.removed.sum() >= 500 and hidden.demand_qty.sum() == pytest.approx(hidden.removed.sum(), rel=0.3)
    pairs = always.toPandas().merge(rows[rows.removed.isna()].groupby(["store_id", "sku_id"], as_index=False).sales_qty.sum())
    best = hidden.merge(pairs.nlargest(len(pairs) // 5, "sales_qty")[["store_id", "sku_id"]])
    assert best.removed.sum() >= 500 and best.demand_qty.sum() == pytest.approx(best.removed.sum(), rel=0.3)
