"""Plan and forecast evaluation: planned against actual replenishment and transfers, daily
summaries, weekly plan adherence, sales gains and losses of moves, and the before/after
impact of the day's plan per store and category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.functions.ratios import safe_ratio
from shelfwise.operators.relational import materialize, merge_measures, union_all
from shelfwise.plans import facts, stock
from shelfwise.plans.dimensions import in_season_skus, org_id_of, org_id_value, skus, store_attributes, store_display_rank
from shelfwise.plans.sales import best_sellers, sales_between
from shelfwise.plans.sizes import before_after_flags, size_flags
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

SKC = ["product_id", "color_code"]
LO, HI = dt.date(2026, 6, 3), dt.date(2026, 6, 28)


def _model_moves(t: RetailTables, kinds: list[str], lo: dt.date, hi: dt.date) -> DataFrame:
    """Current model rows sent in a range of dates.

    The batch is chosen before the dates, as a newer batch may send the same goods on another day.
    """
    current = facts.current_model_outputs(t.model_outputs.where(F.col("output_kind").isin(kinds)))
    return current.where(F.col("send_date").between(lit_date(lo), lit_date(hi)))


def _actual_moves(t: RetailTables, kind: str, lo: dt.date, hi: dt.date) -> DataFrame:
    sku = t.sku_master.select("sku_id", *SKC)
    lines = facts.load_shipments(t).where(
        (F.col("move_kind") == kind) & (F.col("send_date") >= lit_date(lo)) & (F.col("send_date") <= lit_date(hi))
    )
    return lines.join(sku, "sku_id", "inner")


def replenishment_vs_actual(t: RetailTables, lo: dt.date = LO, hi: dt.date = HI, settings: Settings = DEFAULT) -> DataFrame:
    """Per day, store and SKC: planned against actual warehouse-to-store quantity, zero-filled."""
    open_stores = stock.open_stores(t)
    wh = org_id_of(t.org_units, settings.central_warehouse).withColumnRenamed("org_id", "send_org_id")
    keys = ["day_date", "store_id", *SKC]
    model = (
        _model_moves(t, ["replenish"], lo, hi)
        .select(F.col("send_date").alias("day_date"), F.col("receive_org_id").alias("store_id"), *SKC, F.col("qty").alias("model_qty"))
        .join(open_stores, "store_id", "left_semi")
    )
    actual = (
        _actual_moves(t, "replenish", lo, hi)
        .join(F.broadcast(wh), "send_org_id", "left_semi")
        .select(F.col("send_date").alias("day_date"), F.col("receive_org_id").alias("store_id"), *SKC, F.col("send_qty").alias("actual_qty"))
        .join(open_stores, "store_id", "left_semi")
    )
    return merge_measures([model, actual], keys, ["model_qty", "actual_qty"])


def transfer_vs_actual(t: RetailTables, lo: dt.date = LO, hi: dt.date = HI) -> DataFrame:
    """Per day, route and SKC: planned against actual store-to-store transfers between open stores."""
    open_ids = stock.open_stores(t)
    snd = open_ids.select(F.col("store_id").alias("send_org_id"))
    rcv = open_ids.select(F.col("store_id").alias("receive_org_id"))
    keys = ["day_date", "send_org_id", "receive_org_id", *SKC]
    model = (
        _model_moves(t, ["transfer"], lo, hi)
        .select(F.col("send_date").alias("day_date"), "send_org_id", "receive_org_id", *SKC, F.col("qty").alias("model_qty"))
        .join(snd, "send_org_id", "left_semi")
        .join(rcv, "receive_org_id", "left_semi")
    )
    actual = (
        _actual_moves(t, "transfer", lo, hi)
        .where(F.col("send_qty") > 0)
        .select(F.col("send_date").alias("day_date"), "send_org_id", "receive_org_id", *SKC, F.col("send_qty").alias("actual_qty"))
        .join(snd, "send_org_id", "left_semi")
        .join(rcv, "receive_org_id", "left_semi")
    )
    return merge_measures([model, actual], keys, ["model_qty", "actual_qty"])


def replenishment_evaluation_detail(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and in-season SKU, what the plan and what the warehouse sent on D, beside the stock the
    day before, the model's stock target and the sales of the two weeks before."""
    d, key = settings.as_of, ["store_id", "sku_id"]
    open_stores, season = stock.open_stores(t), in_season_skus(t.sku_master, settings).select("sku_id")
    wh = org_id_of(t.org_units, settings.central_warehouse).withColumnRenamed("org_id", "send_org_id")
    sides = [
        _model_moves(t, ["replenish"], d, d).select("send_org_id", F.col("receive_org_id").alias("store_id"), "sku_id", F.col("qty").alias("model_qty")),
        _actual_moves(t, "replenish", d, d).select("send_org_id", F.col("receive_org_id").alias("store_id"), "sku_id", F.col("send_qty").alias("actual_qty")),
    ]
    sent = merge_measures([s.join(F.broadcast(wh), "send_org_id", "left_semi").join(open_stores, "store_id", "left_semi").join(season, "sku_id", "left_semi") for s in sides], key, ["model_qty", "actual_qty"])
    held = stock.day_end(t, d - dt.timedelta(days=1)).select(F.col("org_id").alias("store_id"), "sku_id", F.col("on_hand_qty").alias("stock_qty"))
    target = facts.model_rows(t, "stock_target", d).groupBy(F.col("receive_org_id").alias("store_id"), "sku_id").agg(F.max("qty").alias("target_qty"))
    recent = F.col("sale_date") >= lit_date(d - dt.timedelta(days=7))
    sales = sales_between(t, d - dt.timedelta(days=14), d - dt.timedelta(days=1)).groupBy(*key).agg(
        *[F.coalesce(F.sum(F.when(week, F.col("qty"))), F.lit(0)).alias(name) for name, week in (("sales_week_1", recent), ("sales_week_2", ~recent))]
    )
    return sent.join(held, key, "left").join(target, key, "left").join(sales, key, "left")


def weekly_transfer_review(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per route between open owned stores and in-season SKU, the planned and the shipped transfers of
    D's week up to D, with the first day of each."""
    monday, key = settings.week_start, ["send_org_id", "receive_org_id", "sku_id"]
    shipped = _actual_moves(t, "transfer", monday, settings.as_of).where(F.col("send_qty") != 0)
    planned = _model_moves(t, ["transfer"], monday, settings.as_of)
    rows = planned.select(*key, "send_date", F.col("qty").alias("q"), F.lit(True).alias("planned")).unionByName(shipped.select(*key, "send_date", F.col("send_qty").alias("q"), F.lit(False).alias("planned")))
    for end in key[:2]:
        rows = rows.join(stock.open_owned_stores(t).select(F.col("store_id").alias(end)), end, "left_semi")
    measures = []
    for side, mine in (("model", F.col("planned")), ("actual", ~F.col("planned"))):
        measures += [F.coalesce(F.sum(F.when(mine, F.col("q"))), F.lit(0)).alias(f"{side}_qty"), F.min(F.when(mine, F.col("send_date"))).alias(f"{side}_first_date")]
    reviewed = rows.join(in_season_skus(t.sku_master, settings).select("sku_id"), "sku_id", "left_semi").groupBy(*key).agg(*measures)
    return reviewed.select(lit_date(monday).alias("week_date"), *reviewed.columns)


def plan_evaluation_summary(t: RetailTables, lo: dt.date = LO, hi: dt.date = HI, settings: Settings = DEFAULT) -> DataFrame:
    """Per day, move type and side: quantity, routes, SKCs, senders and receivers."""
    rep = (
        replenishment_vs_actual(t, lo, hi, settings)
        .withColumn("send_org_id", org_id_value(t.org_units, code=settings.central_warehouse))
        .withColumnRenamed("store_id", "receive_org_id")
    )
    rep = rep.withColumn("move_type", F.lit("replenish"))
    tra = transfer_vs_actual(t, lo, hi).withColumn("move_type", F.lit("transfer"))
    both = rep.unionByName(tra)
    sides = [
        both.where(F.col(f"{side}_qty") > 0).select("day_date", "move_type", F.lit(side).alias("side"), F.col(f"{side}_qty").alias("qty"), "send_org_id", "receive_org_id", *SKC)
        for side in ("model", "actual")
    ]
    rows = union_all(sides)
    return rows.groupBy("day_date", "move_type", "side").agg(
        F.sum("qty").cast("long").alias("qty"),
        F.countDistinct("send_org_id", "receive_org_id").alias("packages"),
        F.countDistinct(*SKC).alias("skcs"),
        F.countDistinct("send_org_id").alias("senders"),
        F.countDistinct("receive_org_id").alias("receivers"),
    )


def plan_adherence(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per season and city, how closely last week's actual moves followed the plan.

    Over the previous Monday-to-Sunday week, per SKU and store on each side of a move:
    send (receive) match = SKU-stores with an actual move whose planned and actual sums are
    both positive, over SKU-stores with an actual move. The route score sums
    min ÷ max of planned and actual quantity over routes (sender, receiver, SKU) with an
    actual quantity, credited to the sender's city, over the number of such routes.
    """
    mon = settings.week_start - dt.timedelta(days=7)
    sun = mon + dt.timedelta(days=6)
    sku = t.sku_master.select("sku_id", "year_id", "quarter_id")
    model = _model_moves(t, ["replenish", "transfer"], mon, sun).select("send_org_id", "receive_org_id", "sku_id", F.coalesce("qty", F.lit(0)).alias("model_qty"))
    actual = facts.load_shipments(t).where(
        F.col("move_kind").isin("replenish", "transfer") & (F.col("send_date") >= lit_date(mon)) & (F.col("send_date") <= lit_date(sun))
    ).select("send_org_id", "receive_org_id", "sku_id", F.col("send_qty").alias("actual_qty"))
    routes = (
        model.select("*", F.lit(None).cast("int").alias("actual_qty"))
        .unionByName(actual.select("*", F.lit(None).cast("int").alias("model_qty")))
        .groupBy("send_org_id", "receive_org_id", "sku_id")
        .agg(F.sum("model_qty").alias("model_qty"), F.sum("actual_qty").alias("actual_qty"))
        .join(sku, "sku_id", "inner")
    )
    cities = store_attributes(t.org_units).select("store_id", "city_id")

    def side(col: str, name: str) -> DataFrame:
        per = routes.groupBy(F.col(col).alias("store_id"), "sku_id", "year_id", "quarter_id").agg(
            F.sum("model_qty").alias("m"), F.sum("actual_qty").alias("a")
        )
        per = per.where(F.col("a").isNotNull() & (F.col("a") >= 0)).join(cities, "store_id", "inner")
        return per.groupBy("year_id", "quarter_id", "city_id").agg(
            F.count(F.when((F.coalesce("m", F.lit(0)) > 0) & (F.col("a") > 0), 1)).alias(f"{name}_match_num"),
            F.count(F.lit(1)).alias(f"{name}_match_den"),
        )

    scored = routes.where(F.col("actual_qty") > 0).join(cities.withColumnRenamed("store_id", "send_org_id"), "send_org_id", "inner")
    m, a = F.coalesce("model_qty", F.lit(0)).cast("double"), F.col("actual_qty").cast("double")
    route = scored.groupBy("year_id", "quarter_id", "city_id").agg(
        F.sum(F.least(m, a) / F.greatest(m, a)).alias("route_score_num"), F.count(F.lit(1)).alias("route_score_den")
    )
    keys = ["year_id", "quarter_id", "city_id"]
    df = side("send_org_id", "send").join(side("receive_org_id", "receive"), keys, "full").join(route, keys, "full")
    return df.select(
        *keys,
        lit_date(mon).alias("week_start"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("send_match_num", "send_match_den", "receive_match_num", "receive_match_den")],
        F.coalesce("route_score_num", F.lit(0.0)).alias("route_score_num"),
        F.coalesce("route_score_den", F.lit(0)).alias("route_score_den"),
        safe_ratio(F.col("send_match_num"), F.col("send_match_den")).alias("send_match"),
        safe_ratio(F.col("receive_match_num"), F.col("receive_match_den")).alias("receive_match"),
        safe_ratio(F.col("route_score_num"), F.col("route_score_den")).alias("route_score"),
    )


IMPACT_KEYS = ["store_id", "year_id", "quarter_id", "micro_class"]


def plan_impact(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store, season and micro class: 7-day sales, planned moves, and SKC count, stock and
    broken-size parts before (available stock) and after (projected stock) the plan, for all
    items and for the store's best sellers. Every stocked SKC with a broken run counts as
    broken, best seller or not."""
    d = settings.as_of
    attrs = skus(t.sku_master).select("sku_id", *SKC, "year_id", "quarter_id", "micro_class")
    skc_attrs = attrs.drop("sku_id").distinct()
    proj = stock.projected_stock(t, settings).join(attrs, "sku_id", "inner")
    moves = proj.groupBy(*IMPACT_KEYS).agg(
        F.sum(F.col("replenish_in") + F.col("transfer_in")).alias("moved_in"),
        F.sum(F.col("transfer_out") + F.col("return_out")).alias("moved_out"),
        F.sum("available_qty").alias("before_stock"),
        F.sum("projected_qty").alias("after_stock"),
    )
    sales = sales_between(t, d - dt.timedelta(days=6), d).groupBy("store_id", "year_id", "quarter_id", "micro_class").agg(
        F.sum("qty").alias("qty_7d"), F.sum("line_amount").alias("amount_7d")
    )
    best = best_sellers(t, settings).select("store_id", *SKC, F.lit(True).alias("is_best"))
    before, after = before_after_flags(t, settings)

    def counts(flags: DataFrame, prefix: str) -> DataFrame:
        f = flags.join(skc_attrs, SKC, "inner").join(best, ["store_id", *SKC], "left")
        b = F.coalesce(F.col("is_best"), F.lit(False))
        return f.groupBy(*IMPACT_KEYS).agg(
            F.count(F.lit(1)).alias(f"{prefix}_skcs"),
            F.count(F.when(~F.col("is_full"), 1)).alias(f"{prefix}_broken"),
            F.count(F.when(b, 1)).alias(f"{prefix}_best_skcs"),
            F.count(F.when(b & ~F.col("is_full"), 1)).alias(f"{prefix}_best_broken"),
        )

    measures = [
        "moved_in",
        "moved_out",
        "before_stock",
        "after_stock",
        "qty_7d",
        "before_skcs",
        "before_broken",
        "before_best_skcs",
        "before_best_broken",
        "after_skcs",
        "after_broken",
        "after_best_skcs",
        "after_best_broken",
    ]
    merged = merge_measures([moves, sales.drop("amount_7d"), counts(before, "before"), counts(after, "after")], IMPACT_KEYS, measures)
    amount = sales.select(*IMPACT_KEYS, "amount_7d")
    cond = [merged[k].eqNullSafe(amount[k]) for k in IMPACT_KEYS]
    return merged.join(amount, cond, "left").select(
        *[merged[k] for k in IMPACT_KEYS], *measures, F.coalesce("amount_7d", F.lit(0)).cast(SUM_MONEY).alias("amount_7d")
    )


def plan_impact_rollup(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Plan impact re-summed to micro, tiny and big class and to the store, broken rates as
    ratios of sums, with a display rank per level (store display order, then class)."""
    impact = plan_impact(t, settings)
    classes = skus(t.sku_master).select("micro_class", "tiny_class", "big_class").distinct()
    # a micro class belongs to one tiny and one big class; take one mapping per micro class
    mapping = classes.groupBy("micro_class").agg(F.min("tiny_class").alias("tiny_class"), F.min("big_class").alias("big_class"))
    df = impact.join(mapping, "micro_class", "left")
    sums = [c for c in impact.columns if c not in IMPACT_KEYS and c != "amount_7d"]
    levels = [("micro", "micro_class"), ("tiny", "tiny_class"), ("big", "big_class")]
    sets = [["store_id", col] for _, col in levels] + [["store_id"]]
    grouped = df.groupingSets(sets, "store_id", *[col for _, col in levels]).agg(
        *[F.sum(c).alias(c) for c in sums], F.sum("amount_7d").alias("amount_7d"), *[F.grouping(col).alias(f"_g_{col}") for _, col in levels]
    )
    level = F.lit("store")
    name = F.lit(None).cast("string")
    for lvl, col in reversed(levels):
        hit = F.col(f"_g_{col}") == 0
        level = F.when(hit, F.lit(lvl)).otherwise(level)
        name = F.when(hit, F.col(col)).otherwise(name)
    # the rolled-up report is small (stores × classes); materialise it so the ranking below
    # does not recompute the impact plan for each of its uses
    rolled = materialize(grouped.select("store_id", name.alias("class_name"), *sums, "amount_7d", level.alias("level")))
    rank = store_display_rank(t.org_units).select("store_id", F.col("display_rank").alias("store_rank"))
    rolled = rolled.join(rank, "store_id", "left")
    # display rank per level without a window over the whole level: per-store row counts are
    # a small table (one row per level and store) whose exclusive running sum gives each
    # store's offset; the rank within a store then orders its classes
    per_store = rolled.groupBy("level", "store_id", "store_rank").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("level").orderBy(F.col("store_rank").asc_nulls_last(), F.col("store_id"))
    offsets = per_store.select(
        "level", "store_id", (F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset")
    )
    within = Window.partitionBy("level", "store_id").orderBy(F.col("class_name").asc_nulls_last())
    rolled = rolled.join(offsets, ["level", "store_id"], "left").withColumn(
        "display_rank", (F.col("_offset") + F.rank().over(within)).cast("int")
    )
    return rolled.select(
        "level",
        "store_id",
        "class_name",
        *sums,
        "amount_7d",
        safe_ratio(F.col("before_broken"), F.col("before_skcs")).alias("before_broken_rate"),
        safe_ratio(F.col("after_broken"), F.col("after_skcs")).alias("after_broken_rate"),
        safe_ratio(F.col("before_best_broken"), F.col("before_best_skcs")).alias("before_best_broken_rate"),
        safe_ratio(F.col("after_best_broken"), F.col("after_best_skcs")).alias("after_best_broken_rate"),
        "display_rank",
    )
