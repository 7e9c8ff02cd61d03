"""What moving goods between stores did for sales: units sold that the store didn't hold before, and
units missed because they had left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.plans import facts, stock
from shelfwise.plans.dimensions import store_attributes
from shelfwise.plans.sizes import size_flags
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

SKC = ["product_id", "color_code"]
PAIR = ["store_id", "sku_id"]
# days before the week that tell how much a store usually sells of a SKU
USUAL_DAYS = 28


def stock_legs(t: RetailTables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Units that came into and left each store by planned and by actual moves sent from ``lo`` to ``hi``.

    Units leave when they are sent and count at the receiver from their day of arrival.
    """
    plan = facts.current_model_outputs(t.model_outputs.where(F.col("output_kind").isin("replenish", "transfer", "return")))
    planned = plan.select(F.lit("model").alias("side"), "sku_id", "send_org_id", "receive_org_id", "send_date", F.col("arrive_date").alias("arrival"), F.col("qty").alias("sent"), F.col("qty").alias("received"))
    shipped = facts.load_shipments(t).select(
        F.lit("actual").alias("side"), "sku_id", "send_org_id", "receive_org_id", "send_date", F.col("receive_date").alias("arrival"), F.col("send_qty").alias("sent"), F.coalesce("receive_qty", "send_qty").alias("received")
    )
    moves = planned.unionByName(shipped).where(F.col("send_date").between(lit_date(lo), lit_date(hi)))
    ends = F.array(
        F.struct(F.col("send_org_id").alias("store_id"), F.col("send_date").alias("day"), F.lit(0).alias("came"), F.coalesce("sent", F.lit(0)).alias("left")),
        F.struct(F.col("receive_org_id").alias("store_id"), F.col("arrival").alias("day"), F.coalesce("received", F.lit(0)).alias("came"), F.lit(0).alias("left")),
    )
    return moves.select("side", "sku_id", F.inline(ends)).groupBy("side", *PAIR, "day").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))


def sales_effects(t: RetailTables, lo: dt.date, hi: dt.date) -> DataFrame:
    """For each store, SKU and day from ``lo`` to ``hi``, the units sold more or fewer because of moves.

    By each day, a store could have sold what was asked for, at most what it held when the range
    began. With the moves it could sell at most that stock plus what came minus what left. The
    difference, less that of the day before, is the day's effect. What was asked for is what was
    sold; on days that ended without stock it is at least the usual daily sales.
    """
    stores = store_attributes(t.org_units).select("store_id")
    legs = stock_legs(t, lo, hi).join(stores, "store_id", "left_semi").join(t.sku_master.select("sku_id"), "sku_id", "left_semi")
    pairs = legs.select(*PAIR).distinct()
    before = lo - dt.timedelta(days=1)
    lines = facts.sales_lines_between(t, lo - dt.timedelta(days=USUAL_DAYS), hi).join(pairs, PAIR, "left_semi")
    sold = lines.groupBy(*PAIR, F.col("sale_date").alias("day")).agg(F.sum("qty").alias("sold"))
    usual = sold.where(F.col("day") < lit_date(lo)).groupBy(*PAIR).agg((F.greatest(F.sum("sold"), F.lit(0)) / USUAL_DAYS).alias("usual"))
    held = stock.day_end_between(t, before, hi).select(F.col("org_id").alias("store_id"), "sku_id", F.col("snapshot_date").alias("day"), F.greatest("on_hand_qty", F.lit(0)).alias("held"))
    opening = held.where(F.col("day") == lit_date(before)).select(*PAIR, F.col("held").alias("opening"))

    day = F.explode(F.sequence(lit_date(lo), lit_date(hi))).alias("day")
    asked = F.when(F.coalesce("held", F.lit(0)) > 0, F.greatest("sold", F.lit(0))).otherwise(F.greatest("sold", "usual", F.lit(0)))
    demand = (
        pairs.select(*PAIR, day).join(sold, [*PAIR, "day"], "left").join(held, [*PAIR, "day"], "left").join(usual, PAIR, "left").join(opening, PAIR, "left")
        .select(*PAIR, "day", F.coalesce("opening", F.lit(0)).alias("opening"), F.coalesce(asked, F.lit(0)).cast("double").alias("asked"))
    )
    sides = legs.select("side", *PAIR).distinct()
    daily = demand.join(sides, PAIR).join(legs, ["side", *PAIR, "day"], "left")
    so_far = Window.partitionBy("side", *PAIR).orderBy("day")
    total = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("asked", "came", "left")}
    could = F.greatest(F.col("opening") + F.col("all_came") - F.col("all_left"), F.lit(0))
    effect = F.least("all_asked", could) - F.least("all_asked", "opening")
    summed = daily.select("side", *PAIR, "day", "opening", *[x.alias(f"all_{c}") for c, x in total.items()]).withColumn("effect", effect)
    return summed.select("side", *PAIR, "day", (F.col("effect") - F.lag("effect", 1, 0.0).over(so_far)).alias("effect"))


def sales_gain_loss(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC and city, what planned and actual moves of D's week gained and lost in sales up to D.

    The effects of a city's stores are netted day by day; days above zero are gains, days below it
    losses. Both are given in units and at tag price, beside the stores that held the SKC when the
    week began to run, and how many of them had broken sizes.
    """
    monday = settings.week_start
    cities = store_attributes(t.org_units).select("store_id", "city_id")
    priced = sales_effects(t, monday, settings.as_of).join(cities, "store_id").join(t.sku_master.select("sku_id", *SKC, "tag_price"), "sku_id")
    key = [*SKC, "city_id"]
    daily = priced.groupBy(*key, "side", "day").agg(F.sum("effect").alias("qty"), F.sum(F.col("effect") * F.col("tag_price")).alias("value"))
    sums = [
        F.sum(F.when(F.col("side") == side, F.greatest(F.col(measure) * sign, F.lit(0.0))).otherwise(0.0)).cast("double" if measure == "qty" else SUM_MONEY).alias(f"{side}_{name}_{measure}")
        for side in ("model", "actual")
        for name, sign in (("gain", 1), ("loss", -1))
        for measure in ("qty", "value")
    ]
    week = daily.groupBy(*key).agg(*sums)
    rows = stock.day_end(t, monday).select(F.col("org_id").alias("store_id"), "sku_id", "on_hand_qty").join(cities, "store_id", "left_semi")
    flags = size_flags(t, rows, "on_hand_qty", settings).join(cities, "store_id")
    spread = flags.groupBy(*key).agg(F.count("*").alias("stocked_stores"), F.count_if(~F.col("is_full")).alias("broken_stores"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("stocked_stores", "broken_stores")]
    return week.join(spread, key, "left").select(lit_date(monday).alias("week_start"), *week.columns, *counts)
