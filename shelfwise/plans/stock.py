"""Stock positions: day-end snapshots, roll-forward and backfill from the ledger, in-transit,
on-hand, available, network and projected stock, distribution dates, targets, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import last_day_months_back, lit_date
from shelfwise.functions.ratios import safe_ratio
from shelfwise.operators.memo import memoized
from shelfwise.operators.relational import carry_forward_snapshot, merge_measures
from shelfwise.plans import facts
from shelfwise.plans.dimensions import in_season_skus, org_id_of, store_attributes
from shelfwise.sources.tables import RetailTables


@memoized
def day_end(t: RetailTables, day: dt.date) -> DataFrame:
    """Live day-end stock rows of one date (a partition-prunable equality on the date)."""
    s = t.stock_snapshots
    return s.where((F.col("snapshot_kind") == "day_end") & (F.col("snapshot_date") == lit_date(day)))


@memoized
def day_end_between(t: RetailTables, lo: dt.date, hi: dt.date) -> DataFrame:
    s = t.stock_snapshots
    return s.where(
        (F.col("snapshot_kind") == "day_end") & (F.col("snapshot_date") >= lit_date(lo)) & (F.col("snapshot_date") <= lit_date(hi))
    )


@memoized
def open_owned_stores(t: RetailTables) -> DataFrame:
    """Target stores: owned, opened and not closed."""
    return store_attributes(t.org_units).where((F.col("store_kind") == "owned") & F.col("is_open")).select("store_id")


@memoized
def open_stores(t: RetailTables) -> DataFrame:
    return store_attributes(t.org_units).where(F.col("is_open")).select("store_id")


def ledger_between(t: RetailTables, after: dt.date, upto: dt.date) -> DataFrame:
    """Signed ledger rows with after < move_date ≤ upto.

    The bound is also stated on the raw instant so that the scan can skip files and row
    groups; the UTC-date test keeps the exact semantics.
    """
    start = dt.datetime.combine(after + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    stop = dt.datetime.combine(upto + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    moves = t.stock_moves.where((F.col("moved_at") >= F.lit(start)) & (F.col("moved_at") < F.lit(stop)))
    ledger = facts.load_stock_ledger(t.with_table("stock_moves", moves))
    return ledger.where((F.col("move_date") > lit_date(after)) & (F.col("move_date") <= lit_date(upto)))


def stock_snapshot_day_end(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Day-end stock on D for in-season SKUs at stores and warehouses; the central warehouse
    reports its allocatable quantity."""
    orgs = t.org_units.where(F.col("org_type").isin("store", "warehouse")).select("org_id", "org_code")
    rows = day_end(t, settings.as_of).join(in_season_skus(t.sku_master, settings).select("sku_id"), "sku_id", "left_semi")
    rows = rows.join(F.broadcast(orgs), "org_id", "inner")
    qty = F.when(F.col("org_code") == settings.central_warehouse, F.coalesce("allocatable_qty", F.lit(0))).otherwise(
        F.col("on_hand_qty")
    )
    return rows.select(F.col("snapshot_date").alias("stock_date"), "org_id", "sku_id", qty.cast("int").alias("stock_qty"))


@memoized
def stock_rollforward(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Balance on D = booked month-end balance two months back + ledger since then."""
    d = settings.as_of
    anchor = last_day_months_back(d, 2)
    booked = t.stock_snapshots.where(
        (F.col("snapshot_kind") == "month_end") & (F.col("snapshot_date") == lit_date(anchor))
    ).select("org_id", "sku_id", F.col("on_hand_qty").alias("booked"))
    moves = ledger_between(t, anchor, d).select("org_id", "sku_id", F.col("signed_qty").alias("moved"))
    merged = merge_measures([booked, moves], ["org_id", "sku_id"], ["booked", "moved"])
    return merged.select(
        lit_date(d).alias("stock_date"), "org_id", "sku_id", (F.col("booked") + F.col("moved")).cast("long").alias("stock_qty")
    )


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _month_end(d: dt.date) -> dt.date:
    return last_day_months_back(d, 0)


def stock_backfill(t: RetailTables, lo: dt.date = dt.date(2026, 6, 1), hi: dt.date = dt.date(2026, 6, 28)) -> DataFrame:
    """Daily balances for every day of [lo, hi], each day re-anchored on its own month-end.

    A day d of month M is anchored at the end of M−2, so its balance is
    booked(end of M−2) + ledger over month M−1 + ledger of month M up to d. Per key and
    month the first two parts are one base value; the third is a running sum over the
    month's days. One plan covers the range: the month bases are aggregates, the days are
    a spine exploded per key and month, and the running sum is a window per key and month.
    """
    if hi < lo:
        raise ValueError("empty backfill range")
    months = []
    m = _month_start(lo)
    while m <= hi:
        months.append(m)
        m = _month_end(m) + dt.timedelta(days=1)
    anchors = {last_day_months_back(mm, 2): mm for mm in months}

    snaps = t.stock_snapshots.where(
        (F.col("snapshot_kind") == "month_end") & F.col("snapshot_date").isin([lit_date(a) for a in anchors])
    )
    month_of_anchor = F.add_months(F.date_add(F.col("snapshot_date"), 1), 1)
    booked = snaps.select("org_id", "sku_id", month_of_anchor.alias("month"), F.col("on_hand_qty").cast("long").alias("qty"))

    first_anchor = min(anchors)
    ledger = ledger_between(t, first_anchor, hi).select("org_id", "sku_id", "move_date", "signed_qty")
    move_month = F.trunc("move_date", "month")
    # a movement counts whole in the base of the next month, and by day within its own month
    prior = ledger.select("org_id", "sku_id", F.add_months(move_month, 1).alias("month"), F.col("signed_qty").cast("long").alias("qty"))
    month_lits = [lit_date(mm) for mm in months]
    base = (
        booked.unionByName(prior)
        .where(F.col("month").isin(month_lits))
        .groupBy("org_id", "sku_id", "month")
        .agg(F.sum("qty").alias("base"))
    )
    daily = (
        ledger.where(F.col("move_date") >= lit_date(lo))
        .groupBy("org_id", "sku_id", "move_date")
        .agg(F.sum("signed_qty").cast("long").alias("delta"))
        .withColumn("month", F.trunc("move_date", "month"))
    )
    first_move = daily.groupBy("org_id", "sku_id", "month").agg(F.min("move_date").alias("first_move"))
    # in-month movements before lo still belong to the running sum of days ≥ lo
    early = (
        ledger.where((F.col("move_date") < lit_date(lo)) & (move_month == F.trunc(lit_date(lo), "month")))
        .groupBy("org_id", "sku_id")
        .agg(F.sum("signed_qty").cast("long").alias("early"))
        .withColumn("month", F.trunc(lit_date(lo), "month"))
    )
    keys = (
        base.join(first_move, ["org_id", "sku_id", "month"], "full")
        .join(early, ["org_id", "sku_id", "month"], "full")
        .withColumn(
            "start",
            F.when(F.col("base").isNotNull() | F.col("early").isNotNull(), F.greatest(F.col("month"), lit_date(lo))).otherwise(
                F.col("first_move")
            ),
        )
        .withColumn("stop", F.least(F.last_day("month"), lit_date(hi)))
        .where(F.col("start") <= F.col("stop"))
    )
    grid = keys.select(
        "org_id",
        "sku_id",
        "month",
        (F.coalesce("base", F.lit(0)) + F.coalesce("early", F.lit(0))).alias("base"),
        F.explode(F.sequence("start", "stop")).alias("stock_date"),
    )
    with_delta = grid.join(
        daily.select("org_id", "sku_id", F.col("move_date").alias("stock_date"), "delta"),
        ["org_id", "sku_id", "stock_date"],
        "left",
    )
    w = Window.partitionBy("org_id", "sku_id", "month").orderBy("stock_date").rowsBetween(Window.unboundedPreceding, 0)
    return with_delta.select(
        "stock_date",
        "org_id",
        "sku_id",
        (F.col("base") + F.sum(F.coalesce("delta", F.lit(0))).over(w)).cast("long").alias("stock_qty"),
    )


def in_transit_lines(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    d = settings.as_of
    start = d - dt.timedelta(days=settings.in_transit_days)
    s = t.shipments
    return s.where(
        (F.col("status") == "submitted")
        & (F.col("send_date") > lit_date(start))
        & (F.col("send_date") <= lit_date(d))
        & (F.col("receive_date").isNull() | (F.col("receive_date") > lit_date(d)))
    )


@memoized
def in_transit_as_of(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Sent in the last 14 days and not received by D, per receiving org and SKU."""
    return (
        in_transit_lines(t, settings)
        .groupBy(F.col("receive_org_id").alias("org_id"), "sku_id")
        .agg(F.sum("send_qty").cast("long").alias("in_transit_qty"))
    )


def in_transit_snapshot(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Inbound, on-order and free quantities per org and SKC from the live table on D."""
    sku = t.sku_master.select("sku_id", "product_id", "color_code")
    rows = day_end(t, settings.as_of).join(sku, "sku_id", "inner")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return rows.groupBy("org_id", "product_id", "color_code").agg(
        F.sum(z("in_transit_qty")).cast("long").alias("in_transit_qty"),
        F.sum(z("on_order_qty")).cast("long").alias("on_order_qty"),
        F.sum(z("allocatable_qty")).cast("long").alias("free_qty"),
    )


@memoized
def stock_on_hand(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """On-hand stock per open owned store and in-season SKC on D."""
    sku = in_season_skus(t.sku_master, settings).select("sku_id", "product_id", "color_code")
    rows = (
        day_end(t, settings.as_of)
        .join(open_owned_stores(t), F.col("org_id") == F.col("store_id"), "inner")
        .join(sku, "sku_id", "inner")
    )
    return rows.groupBy("store_id", "product_id", "color_code").agg(
        F.sum("on_hand_qty").cast("long").alias("stock_qty"), F.count(F.lit(1)).cast("int").alias("sku_rows")
    )


@memoized
def available_stock(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """On hand + in transit per open owned store and in-season SKU; either side may be missing."""
    sku = in_season_skus(t.sku_master, settings).select("sku_id")
    stores = open_owned_stores(t)
    on_hand = (
        day_end(t, settings.as_of)
        .select(F.col("org_id").alias("store_id"), "sku_id", F.col("on_hand_qty"))
        .join(stores, "store_id", "left_semi")
        .join(sku, "sku_id", "left_semi")
    )
    transit = (
        in_transit_as_of(t, settings)
        .withColumnRenamed("org_id", "store_id")
        .join(stores, "store_id", "left_semi")
        .join(sku, "sku_id", "left_semi")
    )
    merged = merge_measures([on_hand, transit], ["store_id", "sku_id"], ["on_hand_qty", "in_transit_qty"])
    return merged.withColumn("available_qty", F.col("on_hand_qty") + F.col("in_transit_qty"))


@memoized
def network_stock(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per in-season SKC: central warehouse, all-store and in-transit-to-store quantities."""
    sku = in_season_skus(t.sku_master, settings).select("sku_id", "product_id", "color_code")
    orgs = t.org_units.select("org_id", "org_code", "org_type")
    rows = day_end(t, settings.as_of).join(F.broadcast(orgs), "org_id", "inner")
    wh = rows.where(F.col("org_code") == settings.central_warehouse).select("sku_id", F.col("on_hand_qty").alias("warehouse_qty"))
    st = rows.where(F.col("org_type") == "store").select("sku_id", F.col("on_hand_qty").alias("store_qty"))
    stores = orgs.where(F.col("org_type") == "store").select("org_id")
    tr = in_transit_as_of(t, settings).join(stores, "org_id", "left_semi").select("sku_id", F.col("in_transit_qty").alias("transit_qty"))
    parts = [f.join(sku, "sku_id", "inner").drop("sku_id") for f in (wh, st, tr)]
    merged = merge_measures(parts, ["product_id", "color_code"], ["warehouse_qty", "store_qty", "transit_qty"])
    return merged.withColumn("total_qty", F.col("warehouse_qty") + F.col("store_qty") + F.col("transit_qty"))


@memoized
def plan_legs(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """D's current plan as signed store legs: replenish in, transfer in and out, return out."""
    plan = facts.current_model_outputs(
        t.model_outputs.where(
            (F.col("run_date") == lit_date(settings.as_of)) & F.col("output_kind").isin("replenish", "transfer", "return")
        )
    )
    qty = F.coalesce(F.col("qty"), F.lit(0)).cast("long")
    legs = plan.select(
        "sku_id",
        F.explode(
            F.array(
                F.struct(F.col("receive_org_id").alias("store_id"), F.concat(F.col("output_kind"), F.lit("_in")).alias("leg")),
                F.struct(F.col("send_org_id").alias("store_id"), F.concat(F.col("output_kind"), F.lit("_out")).alias("leg")),
            )
        ).alias("l"),
        qty.alias("qty"),
    ).select(F.col("l.store_id").alias("store_id"), "sku_id", F.col("l.leg").alias("leg"), "qty")
    return legs.where(F.col("leg").isin("replenish_in", "transfer_in", "transfer_out", "return_out"))


@memoized
def projected_stock(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Available stock plus D+1's planned moves per store and SKU."""
    avail = available_stock(t, settings).select("store_id", "sku_id", "available_qty")
    legs = plan_legs(t, settings)
    stores = t.org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    legs = legs.join(stores, "store_id", "left_semi")
    pivoted = [
        legs.where(F.col("leg") == leg).select("store_id", "sku_id", F.col("qty").alias(leg))
        for leg in ("replenish_in", "transfer_in", "transfer_out", "return_out")
    ]
    measures = ["available_qty", "replenish_in", "transfer_in", "transfer_out", "return_out"]
    merged = merge_measures([avail, *pivoted], ["store_id", "sku_id"], measures)
    return merged.withColumn(
        "projected_qty",
        F.col("available_qty") + F.col("replenish_in") + F.col("transfer_in") - F.col("transfer_out") - F.col("return_out"),
    )


@memoized
def stocked_store_count(t: RetailTables, lo: dt.date = dt.date(2026, 6, 3), hi: dt.date = dt.date(2026, 6, 28)) -> DataFrame:
    """Per SKC and day, owned stores whose stock summed over sizes is positive."""
    owned = store_attributes(t.org_units).where(F.col("store_kind") == "owned").select(F.col("store_id").alias("org_id"))
    sku = t.sku_master.select("sku_id", "product_id", "color_code")
    rows = day_end_between(t, lo, hi).join(owned, "org_id", "left_semi").join(sku, "sku_id", "inner")
    per_store = rows.groupBy("snapshot_date", "org_id", "product_id", "color_code").agg(F.sum("on_hand_qty").alias("q"))
    return per_store.groupBy(F.col("snapshot_date").alias("stock_date"), "product_id", "color_code").agg(
        F.count(F.when(F.col("q") > 0, 1)).cast("int").alias("stocked_stores")
    )


@memoized
def first_distribution(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """First send and first receive date of each SKC at each store from the central warehouse."""
    d = lit_date(settings.as_of)
    wh = org_id_of(t.org_units, settings.central_warehouse).withColumnRenamed("org_id", "send_org_id")
    lines = (
        t.shipments.where((F.col("status") == "submitted") & (F.col("move_kind") == "replenish") & (F.col("send_date") <= d))
        .join(F.broadcast(wh), "send_org_id", "left_semi")
        .join(t.sku_master.select("sku_id", "product_id", "color_code"), "sku_id", "inner")
    )
    return lines.groupBy(F.col("receive_org_id").alias("store_id"), "product_id", "color_code").agg(
        F.min("send_date").alias("first_send_date"),
        F.min(F.when(F.col("receive_date") <= d, F.col("receive_date"))).alias("first_receive_date"),
    )


@memoized
def target_stock_activation(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Current stock targets on D: blank flags dropped, positive targets forced active."""
    rows = day_end(t, settings.as_of).where(
        F.col("target_qty").isNotNull() & F.col("target_active").isNotNull() & (F.trim("target_active") != "")
    )
    return rows.select(
        F.col("snapshot_date").alias("stock_date"),
        "org_id",
        "sku_id",
        "target_qty",
        F.when(F.col("target_qty") > 0, F.lit("Y")).otherwise(F.col("target_active")).alias("active"),
    )


def target_snapshot_carry_forward(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Current stock targets on D; when D has no target rows, the month's latest snapshot re-dated to D."""
    rows = t.stock_snapshots.where(
        (F.col("snapshot_kind") == "day_end") & F.col("target_qty").isNotNull() & (F.col("snapshot_date") <= lit_date(settings.as_of))
    ).select("snapshot_date", "org_id", "sku_id", "target_qty", "target_active")
    return carry_forward_snapshot(rows, "snapshot_date", settings.as_of).withColumnRenamed("snapshot_date", "stock_date")


def stock_reconciliation(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per location: rolled-forward rows against live day-end rows on D."""
    computed = stock_rollforward(t, settings).select("org_id", "sku_id", "stock_qty")
    booked = day_end(t, settings.as_of).select("org_id", "sku_id", "on_hand_qty", F.lit(True).alias("_booked"))
    joined = computed.join(booked, ["org_id", "sku_id"], "left")
    matched = F.col("_booked").isNotNull()
    agg = joined.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("computed_rows"),
        F.count(F.when(matched, 1)).alias("matched_rows"),
        F.count(F.when(matched & (F.col("stock_qty") == F.col("on_hand_qty")), 1)).alias("equal_rows"),
        F.count(F.when(~matched & (F.col("stock_qty") == 0), 1)).alias("unmatched_zero_rows"),
    )
    agg = agg.withColumn("unmatched_rows", F.col("computed_rows") - F.col("matched_rows"))
    return agg.select(
        "org_id",
        "computed_rows",
        "matched_rows",
        "equal_rows",
        safe_ratio(F.col("equal_rows"), F.col("matched_rows")).alias("equal_ratio"),
        "unmatched_rows",
        "unmatched_zero_rows",
        safe_ratio(F.col("unmatched_zero_rows"), F.col("unmatched_rows")).alias("unmatched_zero_ratio"),
    )
