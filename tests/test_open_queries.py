"""Queries without a fixed output, checked against brute-force versions and invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import evaluation, facts, lifecycle, planning, sizes, stock
from shelfwise.sources.tables import RetailTables

D = dt.date(2026, 6, 28)


@pytest.fixture(scope="module")
def t(spark, root):
    return RetailTables(spark, f"{root}/sf0.01")


def _brute_force_transfers(requests, stock_rows, substitutes, skc_of):
    """Sequential fill per sender in output_id order, candidates re-sorted by remaining SKC stock."""
    out = []
    senders = sorted({r["sender"] for r in requests})
    for sender in senders:
        pool = {r["sku_id"]: r["on_hand_qty"] for r in stock_rows if r["org_id"] == sender}
        skc_total = {}
        for sku, q in pool.items():
            skc_total[skc_of[sku]] = skc_total.get(skc_of[sku], 0) + max(q, 0)
        for r in sorted((x for x in requests if x["sender"] == sender), key=lambda x: x["output_id"]):
            need = r["qty"] or 0
            cands = [(r["sku_id"], 0)] + sorted(((s["sku_id"], s["priority"]) for s in (substitutes.get(r["sku_id"]) or [])), key=lambda c: (c[1], c[0]))
            cands.sort(key=lambda c: (skc_total.get(skc_of.get(c[0]), 0), c[1], c[0]))
            for sku, prio in cands:
                if need <= 0:
                    break
                have = pool.get(sku, 0)
                if have <= 0:
                    continue
                take = min(need, have)
                pool[sku] = have - take
                skc_total[skc_of[sku]] -= take
                need -= take
                out.append((r["output_id"], sender, sku, take))
    return sorted(out)


def test_allocate_transfers_matches_brute_force(t):
    run = D - dt.timedelta(days=D.weekday())
    got = sorted((r["output_id"], r["send_org_id"], r["sku_id"], r["alloc_qty"]) for r in planning.allocate_transfers(t).collect())
    reqs = [
        {"output_id": r["output_id"], "sender": r["send_org_id"], "sku_id": r["sku_id"], "qty": r["qty"]}
        for r in facts.model_rows(t, "transfer", run).collect()
    ]
    senders = {r["sender"] for r in reqs}
    rows = [r.asDict() for r in stock.day_end(t, run).where(F.col("org_id").isin(list(senders))).collect()] if senders else []
    cat = t.sku_master.select("sku_id", "product_id", "color_code", "substitutes").collect()
    skc_of = {r["sku_id"]: f"{r['product_id']}|{r['color_code']}" for r in cat}
    subs = {r["sku_id"]: r["substitutes"] for r in cat}
    assert got == _brute_force_transfers(reqs, rows, subs, skc_of)
    assert len(got) > 0


def test_replenishment_allocation_never_exceeds_stock_or_need(t):
    alloc = planning.allocate_replenishment(t)
    reqs = planning.replenish_requests(t).select("output_id", "need", "has_substitutes")
    per_req = alloc.groupBy("output_id").agg(F.sum("alloc_qty").alias("a")).join(reqs, "output_id")
    assert per_req.where(F.col("a") > F.col("need")).count() == 0
    wh = stock.day_end(t, D).join(t.org_units.where(F.col("org_code") == "WH01").select("org_id"), "org_id", "left_semi")
    split = alloc.join(reqs.where("has_substitutes"), "output_id", "left_semi")
    per_pool = split.groupBy("sku_id").agg(F.sum("alloc_qty").alias("a")).join(wh.select("sku_id", "allocatable_qty"), "sku_id", "left")
    assert per_pool.where(F.col("a") > F.greatest(F.coalesce("allocatable_qty", F.lit(0)), F.lit(0))).count() == 0


def test_state_matrix_covers_the_stores_with_available_stock(t):
    m = sizes.store_state_matrix(t).toPandas()
    pairs = stock.available_stock(t).join(t.sku_master.select("sku_id", "product_id", "color_code"), "sku_id")
    held = pairs.groupBy("store_id", "product_id", "color_code").agg(F.sum(F.greatest("available_qty", F.lit(0))).alias("q"))
    assert m["stores"].sum() == held.count()
    assert m["stocked"].sum() == held.where("q > 0").count() > 0
    assert (m["sold_broken"] + m["unsold_broken"] == m["broken"]).all()
    assert (m["unsold_full"] + m["unsold_broken"] == m["unsold_sized"]).all()
    assert m["sold_out"].sum() + m["unsold_out"].sum() <= (m["stores"] - m["stocked"]).sum()


def test_city_reports_have_one_row_per_key_and_one_set_of_stores(t):
    skc = ["product_id", "color_code", "city_id"]
    kpi = lifecycle.city_kpi_components(t).toPandas()
    view = lifecycle.city_reorder_view(t).toPandas()
    assert not kpi.duplicated([*skc, "is_toc"]).any() and not view.duplicated(skc).any()
    assert kpi["cover_num"].sum() == stock.available_stock(t).agg(F.sum("available_qty")).first()[0]
    assert kpi["cover_den"].sum() == view["last_week_qty"].sum()
    assert kpi["sell_through_num"].sum() == view["life_qty"].sum()
    cards = lifecycle.skc_summary(t).toPandas()
    assert not cards.duplicated(skc).any() and cards["last_week_qty"].sum() == view["last_week_qty"].sum() > 0


def test_worksheet_curves_agree_with_projected_totals(t):
    ws = planning.plan_worksheet(t).select("projected_curve", "projected_total").collect()
    for r in ws:
        total = sum(int(e.split("+")[1]) for e in r["projected_curve"].split(","))
        assert total == r["projected_total"]
    ex = planning.plan_worksheet_export(t).collect()
    for r in ex:
        assert sum(int(e.split("+")[1]) for e in r["move_curve"].split(",")) == r["move_qty"]


def test_worksheet_export_has_every_row_and_curve_of_the_worksheet(t):
    shared = ["store_id", "product_id", "color_code", *[f"{m}_curve" for m in ("stock", "transit", "sales_7d", "target", "on_order", "projected")]]
    worksheet = {tuple(r) for r in planning.plan_worksheet(t).select(shared).collect()}
    export = planning.plan_worksheet_export(t).select(*shared, "counterparty_id").collect()
    assert worksheet <= {tuple(r)[:-1] for r in export}
    assert any(r.counterparty_id is None for r in export) and any(r.counterparty_id is not None for r in export)


def test_adherence_and_kpi_parts_are_bounded(t):
    a = evaluation.plan_adherence(t).toPandas()
    for c in ("send_match", "receive_match", "route_score"):
        assert ((a[c].isna()) | ((a[c] >= 0) & (a[c] <= 1))).all()
    k = lifecycle.city_kpi_components(t).toPandas()
    for num, den in (("broken_num", "broken_den"), ("selling_broken_num", "selling_broken_den"), ("no_sale_num", "no_sale_den"), ("distribution_num", "distribution_den")):
        assert (k[num] <= k[den]).all()


def test_segment_scorecard_rates(t):
    s = lifecycle.segment_scorecard(t).toPandas()
    assert ((s["broken_rate"].isna()) | ((s["broken_rate"] >= 0) & (s["broken_rate"] <= 1))).all()
    assert (s["selling_stores"] >= 0).all()


def test_one_sender_splits_into_independent_transfers(spark):
    """Invented stock: SKUs 1 and 2 share a colour, 3 replaces 2, 4 stands alone; 99 is unknown."""
    sku = spark.createDataFrame([(1, "7|a"), (2, "7|a"), (3, "8|a"), (4, "9|a"), (5, "9|b")], "sku_id long, skc string")
    schema = "output_id long, sender long, requested_sku_id long, candidates array<struct<sku_id long, priority int>>"
    asked = [(10, 5, 1, [(1, 0)]), (11, 5, 2, [(2, 0), (3, 1)]), (12, 5, 3, [(3, 0), (99, 1)]), (13, 5, 4, [(4, 0)]), (14, 6, 4, [(4, 0)]), (15, None, 4, [(4, 0)]), (16, 5, 99, [(99, 0)])]
    pools = spark.createDataFrame([(s, k, 1) for s in (5, 6) for k in range(1, 6)], "sender long, sku_id long, stock int").join(sku, "sku_id")
    requests, stocked = planning.independent_transfers(spark.createDataFrame(asked, schema), pools, sku)
    groups, stocks = {}, {}
    for r in requests.collect():
        groups.setdefault(r.part, set()).add(r.output_id)
    for r in stocked.collect():
        stocks.setdefault(r.part, set()).add((r.sender, r.sku_id))
    assert sorted(map(sorted, groups.values())) == [[10, 11, 12], [13], [14]]
    assert sorted(map(sorted, stocks.values())) == [[(5, 1), (5, 2), (5, 3)], [(5, 4)], [(6, 4)]]
