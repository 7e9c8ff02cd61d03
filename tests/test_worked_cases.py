"""Worked cases: small tables written here, with the results a planner expects."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from shelfwise.config import Settings
from shelfwise.functions.dates import date_trunc_unit, prior_year_same_weekday
from shelfwise.operators.quantiles import quartile_fences, within_fences
from shelfwise.plans import lifecycle, planning, sales, sizes, stock
from tests.tables import org_tree, small_tables

D = dt.date(2026, 6, 28)


def _sku(sku_id, product_id, color, size_code, size_name, **kw):
    row = {
        "sku_id": sku_id, "sku_code": f"B{sku_id}", "product_id": product_id, "product_code": f"P{product_id}",
        "product_name": "Item", "color_code": color, "color_name": color, "size_code": size_code, "size_name": size_name,
        "year_id": 2026, "quarter_id": "2", "big_class": "Tops", "tiny_class": "Tee", "brand": "Main line",
        "tag_price": Decimal("100.00"), "is_active": "Y", "launch_date": dt.date(2026, 1, 1),
    }
    row.update(kw)
    return row


def _line(line_id, store_id, sku_id, amount, day=D, qty=1, receipt=None):
    return {
        "line_id": line_id, "receipt_id": receipt or line_id, "line_no": 1, "store_id": store_id,
        "bill_date": day.strftime("%Y%m%d"), "sku_id": sku_id, "qty": qty, "unit_price": Decimal(str(amount)),
        "line_amount": Decimal(str(amount)), "status": "submitted", "is_active": "Y",
        "loaded_at": dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc),
    }


def test_week_truncation(spark):
    df = spark.createDataFrame([(dt.date(2018, 9, 13),), (dt.date(2017, 1, 1),)], "d date")
    got = [r[0] for r in df.select(date_trunc_unit("week", "d")).collect()]
    assert got == [dt.date(2018, 9, 10), dt.date(2016, 12, 26)]


def test_prior_year_same_iso_week():
    assert prior_year_same_weekday(dt.date(2026, 6, 28)) == dt.date(2025, 6, 29)
    # ISO week 53 of 2026 has no counterpart in 2025 (52 weeks): December maps to Dec 31
    assert prior_year_same_weekday(dt.date(2026, 12, 31)) == dt.date(2025, 12, 31)


def _best(spark, amounts):
    skus = [_sku(i + 1, i + 1, "01", "3", "M") for i in range(len(amounts))]
    lines = [_line(i + 1, 501, i + 1, a) for i, a in enumerate(amounts)]
    t = small_tables(spark, org_units=org_tree([{"org_id": 501, "org_code": "S1"}]), sku_master=skus, receipt_lines=lines)
    rows = sales.best_sellers(t).collect()
    return sorted((float(r["amount_14d"]), r["rank"]) for r in rows)


def test_best_sellers_ties_go_together(spark):
    assert _best(spark, [50, 20, 20, 10]) == [(50.0, 1)]
    assert _best(spark, [40, 30, 20, 10]) == [(30.0, 2), (40.0, 1)]
    assert _best(spark, [80, 20]) == []
    assert _best(spark, [0, 0]) == [(0.0, 1), (0.0, 1)]


def _flags(spark, sizes_stocked, region="R3"):
    names = {"2": "S", "3": "M", "4": "L", "5": "XL", "6": "XXL"}
    skus = [_sku(int(c), 7, "01", c, n) for c, n in names.items()]
    snaps = [
        {"snapshot_date": D, "snapshot_kind": "day_end", "org_id": 501, "sku_id": int(c), "on_hand_qty": 2 if n in sizes_stocked else 0}
        for c, n in names.items()
    ]
    t = small_tables(spark, org_units=org_tree([{"org_id": 501, "org_code": "S1", "region": region}]), sku_master=skus, stock_snapshots=snaps)
    return [(r["stocked_sizes"], r["is_full"]) for r in sizes.full_size_flag(t).collect()]


def test_full_size_runs(spark):
    assert _flags(spark, {"S", "M", "L"}) == [(3, True)]
    assert _flags(spark, {"S", "M", "L"}, region="R1") == [(3, False)]
    assert _flags(spark, {"S", "M", "XL"}) == [(3, False)]
    assert _flags(spark, set()) == []


def test_stock_rollforward_example(spark):
    d = dt.date(2018, 3, 15)
    utc = dt.timezone.utc
    moves = [
        {"move_id": i, "doc_no": "x", "org_id": 501, "sku_id": 1, "moved_at": dt.datetime(*day, 12, tzinfo=utc), "move_type": "adjust",
         "direction": 1 if q > 0 else -1, "qty": abs(q), "amount": Decimal("0"), "is_active": "Y"}
        for i, (day, q) in enumerate([((2018, 1, 31), 5), ((2018, 2, 10), -3), ((2018, 3, 15), 2), ((2018, 3, 16), 9)])
    ]
    snaps = [{"snapshot_date": dt.date(2018, 1, 31), "snapshot_kind": "month_end", "org_id": 501, "sku_id": 1, "on_hand_qty": 10}]
    t = small_tables(
        spark, org_units=org_tree([{"org_id": 501, "org_code": "S1"}]), sku_master=[_sku(1, 1, "01", "3", "M")],
        stock_moves=moves, stock_snapshots=snaps,
    )
    rows = stock.stock_rollforward(t, Settings(as_of=d)).collect()
    assert [(r["org_id"], r["stock_qty"]) for r in rows] == [(501, 9)]
    # the backfill law: each day equals the roll-forward run on that day
    back = {r["stock_date"]: r["stock_qty"] for r in stock.stock_backfill(t, dt.date(2018, 3, 14), dt.date(2018, 3, 16)).collect()}
    for day in (dt.date(2018, 3, 14), dt.date(2018, 3, 15), dt.date(2018, 3, 16)):
        fwd = stock.stock_rollforward(t, Settings(as_of=day)).collect()
        assert back[day] == fwd[0]["stock_qty"]


def test_in_transit_window(spark):
    def ship(i, sent, received):
        return {"line_id": i, "doc_no": "d", "move_kind": "replenish", "sku_id": i, "send_org_id": 900, "receive_org_id": 501,
                "send_qty": 1, "receive_qty": 1, "send_date": sent, "receive_date": received, "status": "submitted"}

    day = dt.timedelta(days=1)
    t = small_tables(spark, shipments=[ship(1, D - 14 * day, None), ship(2, D - 13 * day, D), ship(3, D - 13 * day, D + day)])
    assert [r["sku_id"] for r in stock.in_transit_as_of(t).collect()] == [3]


def test_allocate_replenishment_job(spark):
    skus = [_sku(1, 1, "01", "3", "M", substitutes=[{"sku_id": 2, "priority": 1}]), _sku(2, 1, "02", "3", "M"), _sku(3, 3, "01", "3", "M")]
    created = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)
    reqs = [
        {"output_id": 11, "run_date": D, "output_kind": "replenish", "sku_id": 1, "product_id": 1, "color_code": "01", "send_org_id": 900,
         "receive_org_id": 501, "qty": 4, "created_at": created},
        {"output_id": 12, "run_date": D, "output_kind": "replenish", "sku_id": 1, "product_id": 1, "color_code": "01", "send_org_id": 900,
         "receive_org_id": 502, "qty": 5, "created_at": created},
        {"output_id": 13, "run_date": D, "output_kind": "replenish", "sku_id": 3, "product_id": 3, "color_code": "01", "send_org_id": 900,
         "receive_org_id": 502, "qty": 7, "created_at": created},
    ]
    snaps = [
        {"snapshot_date": D, "snapshot_kind": "day_end", "org_id": 900, "sku_id": 1, "on_hand_qty": 50, "allocatable_qty": 3},
        {"snapshot_date": D, "snapshot_kind": "day_end", "org_id": 900, "sku_id": 2, "on_hand_qty": 50, "allocatable_qty": 4},
    ]
    orgs = org_tree([{"org_id": 501, "org_code": "S1"}, {"org_id": 502, "org_code": "S2"}])
    t = small_tables(spark, org_units=orgs, sku_master=skus, model_outputs=reqs, stock_snapshots=snaps)
    got = sorted((r["output_id"], r["sku_id"], r["priority"], r["alloc_qty"]) for r in planning.allocate_replenishment(t).collect())
    # SKU 3 has no substitutes and passes through whole
    assert got == [(11, 1, 0, 3), (11, 2, 1, 1), (12, 2, 1, 3), (13, 3, 0, 7)]


def test_credit_running_total(spark):
    bills = spark.createDataFrame(
        [(1, 7, Decimal("100"), Decimal("30")), (2, 7, Decimal("100"), Decimal("40")), (3, 7, Decimal("100"), Decimal("40"))],
        "store_id int, dealer_id int, available_credit decimal(18,2), bill decimal(18,2)",
    )
    got = sorted((r["store_id"], r["approved"], float(r["running"])) for r in planning.approve_bills(bills).collect())
    assert got == [(1, True, 30.0), (2, False, 110.0), (3, False, 110.0)]


def test_reorder_suggestion_and_accuracy(spark):
    df = spark.createDataFrame([(101, 40)], "f int, s bigint")
    sug, lost = lifecycle.suggestion(F.col("f"), F.col("s"))
    assert [tuple(r) for r in df.select(sug, lost).collect()] == [(61, 11)]
    acc = spark.createDataFrame([(80, 100), (200, 100), (5, 0), (5, None)], "f int, a bigint")
    got = [r[0] for r in acc.select(lifecycle.accuracy(F.col("f"), F.col("a"))).collect()]
    assert got[:3] == [0.8, 0.0, 0.0] and got[3] is None


def test_quartile_fences(spark):
    df = spark.createDataFrame([(1, Decimal(v)) for v in (1, 2, 3, 4, 100)], "g int, v decimal(28,2)")
    fences = quartile_fences(df, ["g"], "v", 3.0)
    f = fences.collect()[0]
    assert (float(f["q1"]), float(f["q3"]), float(f["lower_fence"]), float(f["upper_fence"])) == (2.0, 4.0, -4.0, 10.0)
    kept = sorted(float(r["v"]) for r in within_fences(df, fences, ["g"], "v").collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]


def test_prior_year_column_matches_python(spark):
    days = [dt.date(2026, 6, 28), dt.date(2026, 12, 31), dt.date(2027, 1, 1), dt.date(2021, 1, 3), dt.date(2020, 12, 31), dt.date(2016, 2, 29)]
    from shelfwise.functions.dates import prior_year_same_weekday_col

    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(prior_year_same_weekday_col("d")).collect()]
    assert got == [prior_year_same_weekday(d) for d in days]


def test_carry_forward_snapshot(spark):
    from shelfwise.operators.relational import carry_forward_snapshot

    df = spark.createDataFrame(
        [(dt.date(2026, 6, 20), 1), (dt.date(2026, 6, 25), 2), (dt.date(2026, 6, 25), 3), (dt.date(2026, 5, 31), 4)], "d date, v int"
    )
    got = sorted((r["d"], r["v"]) for r in carry_forward_snapshot(df, "d", D).collect())
    assert got == [(D, 2), (D, 3)]
    assert carry_forward_snapshot(df, "d", dt.date(2026, 7, 2)).count() == 0


def test_sales_quarantine_reasons(spark):
    lines = [_line(1, 501, 1, 10), _line(2, 501, 99, 10), _line(3, 900, 1, 10), dict(_line(4, 501, 1, 10), status="voided")]
    t = small_tables(spark, org_units=org_tree([{"org_id": 501, "org_code": "S1"}]), sku_master=[_sku(1, 1, "01", "3", "M")], receipt_lines=lines)
    from shelfwise.plans import facts

    got = sorted((r["line_id"], r["reject_reason"]) for r in facts.rejected_sales_lines(t).collect())
    assert got == [(2, "unknown sku"), (3, "non-store"), (4, "status")]
    assert [r["line_id"] for r in facts.load_sales_fact(t).collect()] == [1]


def test_connected_components(spark):
    from shelfwise.operators.graph import connected_components

    # a chain 1-2-3-4-5 (needs several rounds), a pair 10-11 and a star around 20
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (11, 10), (20, 21), (20, 22), (23, 20)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20, 23: 20}


def test_sql_with_run_dates_and_registered_function(spark):
    import pandas as pd

    from shelfwise.functions.sql import register_function, sql_with_params

    df = spark.createDataFrame([(D,), (D + dt.timedelta(days=1),), (dt.date(2026, 6, 22),)], "day date")
    got = sql_with_params(spark, "SELECT count(*) AS n FROM {t} WHERE day >= :week_start AND day <= :d", D, t=df).first()["n"]
    assert got == 2

    def doubled(s: pd.Series) -> pd.Series:
        return s * 2

    register_function(spark, "doubled_qty", doubled, "long")
    assert spark.sql("SELECT doubled_qty(CAST(21 AS BIGINT)) AS v").first()["v"] == 42
