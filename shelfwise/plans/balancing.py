"""Plans made from stock targets alone: warehouse deliveries that fill stores up to their targets, and
transfers that move surplus stock to stores short of theirs."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.operators.matching import pair_off
from shelfwise.operators.relational import materialize
from shelfwise.plans import stock
from shelfwise.plans.dimensions import replenish_calendar, store_attributes, store_move_status, store_skc_blocklist
from shelfwise.plans.planning import SKC, target_inventory_feed
from shelfwise.sources.tables import RetailTables

# transfers are planned on Mondays
MONDAY = dataclasses.replace(DEFAULT, as_of=dt.date(2026, 6, 29))


def _may_receive(rows: DataFrame, t: RetailTables, settings: Settings) -> DataFrame:
    """Rows (store_id, sku_id, …) of stores and SKCs that no rule closes to incoming stock on D+1."""
    closed = store_move_status(t.store_rules, t.org_units, settings).where(F.col("not_in") == "1").select("store_id")
    paused = store_skc_blocklist(t.store_rules, t.sku_master, t.org_units, settings)
    skc = t.sku_master.select("sku_id", *SKC)
    return rows.join(closed, "store_id", "left_anti").join(skc, "sku_id").join(paused, ["store_id", *SKC], "left_anti").drop(*SKC)


def fair_shares(needs: DataFrame) -> DataFrame:
    """``plan_qty`` for rows (store_id, sku_id, target_qty, position, need_qty, pool).

    Where the pool of a SKU covers all its needs, everyone gets theirs. Otherwise each unit goes to the
    store that is filled least in proportion to its target, the smaller store_id first. A store's
    proportion only grows with each unit, so handing out units one by one takes the same units as
    sorting all of them by the proportion they are given at. Only scarce SKUs are spread into units,
    and a store into no more than the pool holds.
    """
    total = F.sum("need_qty").over(Window.partitionBy("sku_id"))
    rated = needs.withColumn("_scarce", total > F.col("pool"))
    # whole numbers of ten digits over each other differ in the first 20 decimals, or not at all
    filled = (F.col("position") + F.col("_unit")).cast("decimal(30,20)") / F.col("target_qty").cast("decimal(10,0)")
    units = (
        rated.where(F.col("_scarce") & (F.col("pool") > 0))
        .withColumn("_unit", F.explode(F.sequence(F.lit(0).cast("long"), F.least("need_qty", "pool") - 1)))
        .withColumn("_turn", F.row_number().over(Window.partitionBy("sku_id").orderBy(filled, "store_id")))
        .where(F.col("_turn") <= F.col("pool"))
    )
    given = units.groupBy("store_id", "sku_id").agg(F.count("*").alias("_given"))
    plan = F.when(F.col("_scarce"), F.coalesce("_given", F.lit(0))).otherwise(F.col("need_qty"))
    return rated.join(given, ["store_id", "sku_id"], "left").withColumn("plan_qty", plan.cast("long")).drop("_scarce", "_given")


def replenishment_plan(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Deliveries of D+1 from the central warehouse: what each store lacks, and what it gets.

    Stores that are served on D+1 and may receive the SKC take part, for SKUs with an active target.
    Goods on the road count as there. Rows that get nothing stay in the plan.
    """
    served = replenish_calendar(t.org_units, settings).select("store_id")
    feed = target_inventory_feed(t, settings).where((F.col("active") == "Y") & (F.col("target_qty") > 0))
    position = F.col("on_hand_qty").cast("long") + F.col("in_transit_qty")
    needs = (
        _may_receive(feed.join(served, "store_id", "left_semi"), t, settings)
        .withColumn("position", position)
        .withColumn("need_qty", F.col("target_qty") - F.col("position"))
        .where(F.col("need_qty") > 0)
    )
    warehouse = t.org_units.where(F.col("org_code") == settings.central_warehouse).select("org_id")
    pools = stock.day_end(t, settings.as_of).join(warehouse, "org_id", "left_semi").select("sku_id", F.greatest("allocatable_qty", F.lit(0)).cast("long").alias("_pool"))
    pooled = needs.join(pools, "sku_id", "left").withColumn("pool", F.coalesce("_pool", F.lit(0).cast("long")))
    return fair_shares(pooled).select("store_id", "sku_id", "need_qty", "plan_qty")


def transfer_plan(t: RetailTables, settings: Settings = MONDAY) -> DataFrame:
    """Transfers from stores above their targets to stores below theirs, within the city first.

    What a city can't settle among its own stores is paired off across the network.
    """
    feed = target_inventory_feed(t, settings).where(F.col("target_qty").isNotNull())
    target, on_hand = F.col("target_qty").cast("long"), F.col("on_hand_qty").cast("long")
    rows = feed.select("store_id", "sku_id", (target - on_hand - F.col("in_transit_qty")).alias("short"), (on_hand - target).alias("over"))
    staying = store_move_status(t.store_rules, t.org_units, settings).where(F.col("not_out") == "1").select("store_id")
    none = F.lit(0).cast("long")
    short = _may_receive(rows.where("short > 0"), t, settings).select("store_id", "sku_id", none.alias("surplus"), F.col("short").alias("need"))
    over = rows.where("short <= 0 and over > 0").join(staying, "store_id", "left_anti").select("store_id", "sku_id", F.col("over").alias("surplus"), none.alias("need"))
    cities = store_attributes(t.org_units).select("store_id", "city_id")
    # read by both steps and again for what the first one leaves
    open_rows = materialize(over.unionByName(short).join(cities, "store_id", "left"))

    local = pair_off(open_rows.where(F.col("city_id").isNotNull()), ["sku_id", "city_id"], "store_id", "surplus", "need").drop("city_id")
    settled = local.select("sku_id", F.explode(F.array("giver", "taker")).alias("store_id"), "qty").groupBy("store_id", "sku_id").agg(F.sum("qty").alias("_settled"))
    left = open_rows.join(settled, ["store_id", "sku_id"], "left")
    for side in ("surplus", "need"):
        left = left.withColumn(side, F.when(F.col(side) > 0, F.col(side) - F.coalesce("_settled", none)).otherwise(none))
    across = pair_off(left, ["sku_id"], "store_id", "surplus", "need")
    return local.unionByName(across).select(F.col("giver").alias("send_org_id"), F.col("taker").alias("receive_org_id"), "sku_id", "qty")
