"""Sales gained and lost by moves, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import move_effects
from tests.tables import org_tree, small_tables

MONDAY = dt.date(2026, 6, 22)


def day(k):
    return MONDAY + dt.timedelta(days=k)


@pytest.fixture
def t(spark):
    """Invented week: store 5 sends three of its four units to store 6, which holds one."""
    store = {"first_bill_date": dt.date(2025, 1, 1)}
    sold = [(5, -7, 28), (5, 0, 1), (6, 1, 1), (6, 3, 2), (6, 4, 5)]  # store 5 usually sells one a day
    held = [(5, -1, 4), (5, 0, 3), (6, -1, 1), (6, 0, 1), (6, 2, 3), (6, 3, 1)]
    shipment = {"line_id": 1, "doc_no": "d", "move_kind": "transfer", "sku_id": 1, "send_org_id": 5, "receive_org_id": 6, "send_qty": 3, "receive_qty": 3, "send_date": day(1), "receive_date": day(2), "status": "submitted"}
    return small_tables(
        spark,
        org_units=org_tree([{"org_id": 5, "org_code": "S5"} | store, {"org_id": 6, "org_code": "S6", "region": "R3"} | store]),
        sku_master=[{"sku_id": 1, "product_id": 7, "color_code": "c", "tag_price": Decimal(10), "size_code": "3", "size_name": "M"}],
        receipt_lines=[
            {"line_id": i, "receipt_id": i, "store_id": s, "bill_date": f"{day(k):%Y%m%d}", "sku_id": 1, "qty": q, "unit_price": Decimal(10), "line_amount": Decimal(10 * q), "status": "submitted", "is_active": "Y", "loaded_at": dt.datetime(2026, 6, 28)}
            for i, (s, k, q) in enumerate(sold)
        ],
        stock_snapshots=[{"snapshot_date": day(k), "snapshot_kind": "day_end", "org_id": s, "sku_id": 1, "on_hand_qty": q} for s, k, q in held],
        shipments=[shipment],
    )


def test_effects_per_day(t):
    got = {(r.store_id, (r.day - MONDAY).days): r.effect for r in move_effects.sales_effects(t, MONDAY, day(6)).collect()}
    # the receiver sells its own unit first, then the three that came; it can't sell more
    assert [got[6, k] for k in range(7)] == [0, 0, 0, 2, 1, 0, 0]
    # the sender has nothing left after Monday's sale and misses its usual unit on three days
    assert [got[5, k] for k in range(7)] == [0, -1, -1, -1, 0, 0, 0]


def test_gains_and_losses_per_city(t):
    rows = {r.city_id: r for r in move_effects.sales_gain_loss(t).collect()}
    assert {c: (r.actual_gain_qty, r.actual_loss_qty, r.actual_gain_value, r.actual_loss_value) for c, r in rows.items()} == {100: (0, 3, 0, 30), 101: (3, 0, 30, 0)}
    assert all(r.model_gain_qty == r.model_loss_qty == 0 and r.week_start == MONDAY for r in rows.values())


def test_effects_never_exceed_the_moved_units(spark, root):
    from shelfwise.sources.tables import RetailTables

    tables = RetailTables(spark, f"{root}/sf0.1")
    effects = move_effects.sales_effects(tables, MONDAY, day(6)).groupBy("side", "store_id", "sku_id").sum("effect")
    legs = move_effects.stock_legs(tables, MONDAY, day(6)).groupBy("side", "store_id", "sku_id").sum("came", "left")
    rows = effects.join(legs, ["side", "store_id", "sku_id"]).collect()
    assert rows and all(-r["sum(left)"] <= r["sum(effect)"] <= r["sum(came)"] for r in rows)
    assert any(r["sum(effect)"] > 0 for r in rows) and any(r["sum(effect)"] < 0 for r in rows)
