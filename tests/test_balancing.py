"""Plans from stock targets: worked cases, and brute-force versions on the small table set."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shelfwise.operators.matching import pair_off
from shelfwise.plans import balancing, publish
from shelfwise.plans.dimensions import store_attributes
from shelfwise.plans.planning import target_inventory_feed
from shelfwise.sources.tables import RetailTables

NEEDS = "store_id long, sku_id long, target_qty int, position long, need_qty long, pool long"


@pytest.fixture(scope="module")
def t(spark, root):
    return RetailTables(spark, f"{root}/sf0.01")


def one_by_one(rows):
    """Hand out a pool unit by unit, comparing proportions as fractions."""
    got = Counter()
    for _ in range(min(rows[0][5], sum(r[4] for r in rows))):
        open_rows = [r for r in rows if got[r[0]] < r[4]]
        got[min(open_rows, key=lambda r: (Fraction(r[3] + got[r[0]], r[2]), r[0]))[0]] += 1
    return got


def test_scarce_units_go_to_the_emptiest_store(spark):
    scarce = [(1, 1, 4, 0, 4, 3), (2, 1, 2, 0, 2, 3)]
    ties = [(5, 2, 3, -2, 5, 7), (4, 2, 6, 1, 5, 7), (3, 2, 9, 3, 6, 7), (6, 2, 2000000000, 1999999999, 1, 7)]
    close = [(7, 3, 1999999999, 1999999997, 2, 1), (8, 3, 1999999998, 1999999996, 2, 1)]
    plenty, nothing = [(1, 4, 5, 0, 5, 9), (2, 4, 5, 1, 4, 9)], [(1, 5, 5, 0, 5, 0)]
    rows = balancing.fair_shares(spark.createDataFrame(scarce + ties + close + plenty + nothing, NEEDS)).collect()
    got = {(r.sku_id, r.store_id): r.plan_qty for r in rows}
    assert (got[1, 1], got[1, 2]) == (2, 1)
    for group in (scarce, ties, close, plenty, nothing):
        expected = one_by_one(group)
        assert {r[0]: got[r[1], r[0]] for r in group} == {r[0]: expected[r[0]] for r in group}


def test_pairs_hand_over_the_smaller_total(spark):
    rows = [("a", 1, 5, 0), ("a", 2, 3, 0), ("a", 3, 0, 5), ("a", 4, 0, 1), ("b", 1, 0, 2), ("b", 2, 2, 0), ("b", 3, 0, 0), ("c", 1, 4, 0)]
    got = {(r.g, r.giver, r.taker): r.qty for r in pair_off(spark.createDataFrame(rows, "g string, id long, s long, d long"), ["g"], "id", "s", "d").collect()}
    assert got == {("a", 1, 3): 5, ("a", 2, 4): 1, ("b", 2, 1): 2}


def test_replenishment_plan_keeps_to_pools_and_needs(t):
    rows = balancing.replenishment_plan(t).collect()
    feed = {(r.store_id, r.sku_id): r for r in target_inventory_feed(t).collect()}
    assert rows and len({(r.store_id, r.sku_id) for r in rows}) == len(rows)
    for r in rows:
        f = feed[r.store_id, r.sku_id]
        assert r.need_qty == f.target_qty - f.on_hand_qty - f.in_transit_qty > 0 and 0 <= r.plan_qty <= r.need_qty


def test_transfer_plan_settles_cities_first(t):
    """Without rules that close stores, the moved totals follow from the feed alone."""
    t = t.with_table("store_rules", t.store_rules.where("false"))
    rows = balancing.transfer_plan(t).collect()
    city = {r.store_id: r.city_id for r in store_attributes(t.org_units).collect()}
    surplus, need = Counter(), Counter()
    for r in target_inventory_feed(t, balancing.MONDAY).where("target_qty is not null").collect():
        short = max(r.target_qty - r.on_hand_qty - r.in_transit_qty, 0)
        need[r.sku_id, r.store_id] = short
        surplus[r.sku_id, r.store_id] = 0 if short else max(r.on_hand_qty - r.target_qty, 0)
    sent, received, moved = Counter(), Counter(), Counter()
    for r in rows:
        sent[r.sku_id, r.send_org_id] += r.qty
        received[r.sku_id, r.receive_org_id] += r.qty
        moved[r.sku_id] += r.qty
        if city[r.send_org_id] == city[r.receive_org_id]:
            moved[r.sku_id, city[r.send_org_id]] += r.qty
    assert rows and len({r[:3] for r in rows}) == len(rows)
    assert all(sent[k] <= surplus[k] for k in sent) and all(received[k] <= need[k] for k in received)
    totals = defaultdict(lambda: [0, 0])
    for side, amounts in enumerate((surplus, need)):
        for (sku, store), qty in amounts.items():
            totals[sku][side] += qty
            totals[sku, city[store]][side] += qty
    assert all(moved[k] == min(both) for k, both in totals.items())


def test_plans_are_replaced_by_run_date(spark, t, tmp_path):
    path = str(tmp_path / "plan")
    for _ in range(2):
        publish.publish_transfer_plan(t, path)
        publish.publish_replenishment_plan(t, str(tmp_path / "deliveries"))
    assert spark.read.parquet(path).count() == balancing.transfer_plan(t).count()
    dates = {r.run_date for r in spark.read.parquet(str(tmp_path / "deliveries")).select("run_date").distinct().collect()}
    assert dates == {dt.date(2026, 6, 28)}
