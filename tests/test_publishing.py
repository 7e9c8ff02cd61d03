"""Published tables after late lines, reruns and dates that became empty."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from shelfwise.plans import facts, publish, restatement
from shelfwise.sources.tables import RetailTables
from tests.tables import org_tree, small_tables

DAY = dt.date(2026, 6, 10)
CUTOFF = dt.datetime(2026, 6, 12, tzinfo=dt.timezone.utc)
EARLY, LATE = dt.datetime(2026, 6, 11), dt.datetime(2026, 6, 13)
CATALOGUE = [{"sku_id": 1, "sku_code": "one", "product_id": 7, "color_code": "c", "brand": "Main line", "year_id": 2026, "quarter_id": "2", "is_active": "Y", "tag_price": Decimal(10)}]


def line(line_id, store, day, qty, loaded, status="submitted"):
    amount = Decimal(10 * qty)
    return {"line_id": line_id, "receipt_id": line_id, "store_id": store, "bill_date": f"{day:%Y%m%d}", "sku_id": 1, "qty": qty, "unit_price": Decimal(10), "line_amount": amount, "status": status, "is_active": "Y", "loaded_at": loaded}


def stores(*ids):
    return org_tree([{"org_id": i, "org_code": f"S{i}", "first_bill_date": dt.date(2025, 1, 1)} for i in ids])


@pytest.fixture
def late_lines():
    """Invented lines: one corrected, moved, voided, sent again, arriving late and cancelled out each."""
    before, after = DAY - dt.timedelta(days=1), dt.date(2026, 6, 12)
    known = [line(1, 5, DAY, 2, EARLY), line(2, 5, before, 1, EARLY), line(3, 6, before, 4, EARLY), line(4, 6, DAY, 3, EARLY), line(8, 8, DAY, 5, EARLY)]
    new = [
        line(1, 5, DAY, 3, LATE), line(2, 6, DAY, 1, LATE), line(3, 6, before, 4, LATE, "voided"), line(4, 6, DAY, 3, EARLY),
        line(5, 7, DAY, 2, LATE), line(6, 7, DAY, -2, LATE), line(7, 5, after, 9, LATE), line(9, 8, DAY, -5, LATE),
    ]
    return known, known + new


def test_restated_days(spark, late_lines):
    t = small_tables(spark, org_units=stores(5, 6, 7, 8), sku_master=CATALOGUE, receipt_lines=late_lines[1])
    got = {(r.sale_date.day, r.store_id): (r.qty_before, r.qty_after, r.lines_after) for r in restatement.restated_store_days(t, CUTOFF).collect()}
    # store 7 has two new lines that cancel out; line 7 belongs to a day that isn't published yet
    assert got == {(10, 5): (2, 3, 1), (9, 5): (1, 0, 0), (9, 6): (4, 0, 0), (10, 6): (3, 4, 2), (10, 8): (5, 0, 2)}


def test_fact_and_quarantine_follow_voided_lines(spark, late_lines, tmp_path):
    fact, rejected = str(tmp_path / "fact"), str(tmp_path / "rejected")
    for rows in late_lines:
        t = small_tables(spark, org_units=stores(5, 6, 7, 8), sku_master=CATALOGUE, receipt_lines=rows)
        publish.publish_sales_fact(t, fact, rejected)
        publish.publish_sales_fact(t, fact, rejected, DAY, DAY)
        assert spark.read.parquet(fact).count() == facts.load_sales_fact(t).count()
    assert [(r.line_id, r.reject_reason) for r in spark.read.parquet(rejected).collect()] == [(3, "status")]


def test_promotion_tables(spark, root, tmp_path):
    t = RetailTables(spark, f"{root}/odd")
    paths = [str(tmp_path / n) for n in ("headers", "products", "stores")]
    for _ in range(2):
        publish.publish_promotions(t, *paths)
    headers, products, listed = (spark.read.parquet(p) for p in paths)
    scope = {r.promo_id: r for r in publish.reference_data.promotion_scope(t).collect()}
    assert sorted(r.promo_id for r in headers.collect()) == sorted(scope)
    assert sorted(tuple(r) for r in products.collect()) == sorted((i, p) for i, r in scope.items() for p in r.product_ids)
    assert sorted(tuple(r) for r in listed.collect()) == sorted((i, s) for i, r in scope.items() for s in r.store_ids)


def test_order_table_holds_one_version_of_the_day(spark, root, tmp_path):
    t, path = RetailTables(spark, f"{root}/sf0.01"), str(tmp_path / "orders")
    publish.publish_rule_based_orders(t, path)
    first = spark.read.parquet(path).count()
    assert first > 0
    publish.publish_rule_based_orders(t, path)
    assert spark.read.parquet(path).count() == first
    none = t.with_table("delivery_proposals", t.read("delivery_proposals").limit(0))
    publish.publish_rule_based_orders(none, path)
    assert spark.read.parquet(path).count() == 0


def night(spark, log):
    """Invented orders of a Monday: replenishment of an owned and a franchise store, and two transfers."""
    monday, created = dt.date(2026, 6, 29), dt.datetime(2026, 6, 29, 1)
    move = {"run_date": monday, "sku_id": 1, "product_id": 7, "color_code": "c", "created_at": created}
    moves = [("replenish", 900, 5, 3), ("replenish", 900, 6, 9), ("transfer", 5, 7, 2), ("transfer", 7, 5, 1), ("transfer", 7, 4711, 1), ("transfer", None, 5, 1)]
    org = stores(5, 6, 7)
    next(o for o in org if o["org_id"] == 6)["store_kind"] = "franchise"
    snapshot = {"snapshot_date": monday, "snapshot_kind": "day_end", "sku_id": 1, "on_hand_qty": 1}
    return small_tables(
        spark, org_units=org, sku_master=CATALOGUE, ops_log=log,
        model_outputs=[move | {"output_id": i, "output_kind": k, "send_org_id": s, "receive_org_id": r, "qty": q} for i, (k, s, r, q) in enumerate(moves)],
        stock_snapshots=[snapshot | {"org_id": 5, "target_qty": 4, "target_active": "Y"}, snapshot | {"org_id": 6}],
    )


def logged(kind, subject, status, hour):
    return {"log_kind": kind, "subject": subject, "day_date": dt.date(2026, 6, 30), "status": status, "logged_at": dt.datetime(2026, 6, 29, hour)}
