"""Size availability: full-size flags on any stock measure, broken-size rates, size-health
history, before/after plan comparison, the store state matrix and size curves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.ratios import safe_ratio
from shelfwise.functions.text import packed_curve, size_order
from shelfwise.operators.memo import memoized
from shelfwise.plans import stock
from shelfwise.plans.dimensions import store_attributes
from shelfwise.plans.sales import best_sellers, sales_between
from shelfwise.sources.tables import RetailTables


def _runs_match(names: F.Column, runs: tuple[tuple[str, ...], ...]) -> F.Column:
    """True when some run appears as consecutive entries of the name list.

    Entries are wrapped as ',a,b,c,', so a run occurs as consecutive entries exactly when
    ',S,M,L,' is a substring.
    """
    text = F.concat(F.lit(","), F.array_join(names, ","), F.lit(","))
    cond = F.lit(False)
    for run in runs:
        cond = cond | F.contains(text, F.lit("," + ",".join(run) + ","))
    return cond


def size_flags(
    t: RetailTables,
    stock_rows: DataFrame,
    qty_col: str,
    settings: Settings = DEFAULT,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per store (and extra keys) and SKC with some positive size: stocked size count and is_full.

    ``stock_rows`` has store_id, sku_id, the quantity column and the extra keys. Only SKCs
    with at least n catalogue sizes are judged; each store's positive sizes are ordered by
    size code and tested against the accepted runs of its region.
    """
    n = settings.size_run_length
    catalogue = t.sku_master.select("sku_id", "product_id", "color_code", "size_code", "size_name")
    eligible = (
        catalogue.groupBy("product_id", "color_code")
        .agg(F.countDistinct("size_code").alias("_sizes"))
        .where(F.col("_sizes") >= n)
        .drop("_sizes")
    )
    region_codes = t.org_units.select(F.col("org_id").alias("region_id"), F.col("org_code").alias("region_code"))
    stores = store_attributes(t.org_units).select("store_id", "region_id").join(region_codes, "region_id", "left")
    keys = ["store_id", *extra_keys, "sku_id"]
    qty = stock_rows.groupBy(*keys).agg(F.sum(qty_col).alias("_q")).where(F.col("_q") > 0)
    rows = qty.join(catalogue, "sku_id", "inner").join(eligible, ["product_id", "color_code"], "left_semi")
    grouped = rows.groupBy("store_id", *extra_keys, "product_id", "color_code").agg(
        F.count(F.lit(1)).cast("int").alias("stocked_sizes"),
        F.array_sort(F.collect_list(F.struct(size_order("size_code").alias("o"), F.col("size_name").alias("n")))).alias("_sizes"),
    )
    names = F.transform(F.col("_sizes"), lambda e: e["n"])
    north = F.col("region_code").isin(list(settings.northern_regions))
    is_full = F.when(north, _runs_match(names, settings.northern_size_runs)).otherwise(_runs_match(names, settings.size_runs))
    flagged = grouped.join(F.broadcast(stores), "store_id", "left")
    return flagged.select("store_id", *extra_keys, "product_id", "color_code", "stocked_sizes", F.coalesce(is_full, F.lit(False)).alias("is_full"))


def store_day_end(t: RetailTables, day: dt.date) -> DataFrame:
    """Day-end on-hand rows at stores, keyed by store_id."""
    stores = t.org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    rows = stock.day_end(t, day).select(F.col("org_id").alias("store_id"), "sku_id", "on_hand_qty", "snapshot_date")
    return rows.join(stores, "store_id", "left_semi")


@memoized
def full_size_flag(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and SKC, whether the store holds an accepted run of adjacent core sizes on D."""
    return size_flags(t, store_day_end(t, settings.as_of), "on_hand_qty", settings)


@memoized
def broken_size_rate(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store: stocked SKCs, broken ones and the share."""
    flags = full_size_flag(t, settings)
    agg = flags.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("stocked_skcs"), F.count(F.when(~F.col("is_full"), 1)).alias("broken_skcs")
    )
    return agg.withColumn("broken_rate", safe_ratio(F.col("broken_skcs"), F.col("stocked_skcs")))


@memoized
def best_seller_broken_rate(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store, the broken-size rate over its best sellers only."""
    best = best_sellers(t, settings).select("store_id", "product_id", "color_code")
    flags = full_size_flag(t, settings).join(best, ["store_id", "product_id", "color_code"], "left_semi")
    agg = flags.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("best_stocked"), F.count(F.when(~F.col("is_full"), 1)).alias("best_broken")
    )
    return agg.withColumn("best_broken_rate", safe_ratio(F.col("best_broken"), F.col("best_stocked")))


def skc_broken_rate(flags: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per SKC (and keys): broken ÷ flagged store rows."""
    agg = flags.groupBy(*keys, "product_id", "color_code").agg(
        F.count(F.lit(1)).alias("flagged"), F.count(F.when(~F.col("is_full"), 1)).alias("broken")
    )
    return agg.withColumn("broken_rate", safe_ratio(F.col("broken"), F.col("flagged")))


def size_health_history(t: RetailTables, lo: dt.date = dt.date(2026, 6, 3), hi: dt.date = dt.date(2026, 6, 28), settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC and day, stocked-store count beside the national broken-size rate."""
    stores = t.org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    rows = (
        stock.day_end_between(t, lo, hi)
        .select(F.col("org_id").alias("store_id"), "sku_id", "on_hand_qty", F.col("snapshot_date").alias("stock_date"))
        .join(stores, "store_id", "left_semi")
    )
    flags = size_flags(t, rows, "on_hand_qty", settings, extra_keys=("stock_date",))
    rates = skc_broken_rate(flags, ("stock_date",)).select("stock_date", "product_id", "color_code", "broken_rate")
    counts = stock.stocked_store_count(t, lo, hi)
    return counts.join(rates, ["stock_date", "product_id", "color_code"], "full").select(
        "stock_date", "product_id", "color_code", "stocked_stores", "broken_rate"
    )


@memoized
def before_after_flags(t: RetailTables, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Size flags on available stock (before the plan) and on projected stock (after it)."""
    before = size_flags(t, stock.available_stock(t, settings), "available_qty", settings)
    after = size_flags(t, stock.projected_stock(t, settings), "projected_qty", settings)
    return before, after


def broken_size_before_after(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per city: broken and total SKC-store counts before and after D+1's planned moves."""
    before, after = before_after_flags(t, settings)
    cities = store_attributes(t.org_units).select("store_id", "city_id")

    def per_city(flags: DataFrame, prefix: str) -> DataFrame:
        return (
            flags.join(cities, "store_id", "left")
            .groupBy("city_id")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_total"), F.count(F.when(~F.col("is_full"), 1)).alias(f"{prefix}_broken"))
        )

    a, b = per_city(after, "after"), per_city(before, "before")
    joined = a.join(b, a["city_id"].eqNullSafe(b["city_id"]), "left").select(a["city_id"], "before_total", "before_broken", "after_total", "after_broken")
    return joined.select(
        "city_id",
        F.coalesce("before_total", F.lit(0)).alias("before_total"),
        F.coalesce("before_broken", F.lit(0)).alias("before_broken"),
        "after_total",
        "after_broken",
    )


def store_states() -> dict[str, Column]:
    """The twelve states by name, as conditions on a (store, SKC) pair."""
    sold, stocked, full, full_on_hand = F.col("qty_14d") > 0, F.col("available_qty") > 0, F.col("full_available"), F.col("full_on_hand")
    return {
        "sold_out": sold & ~stocked,
        "unsold_out": ~sold & ~stocked & F.col("distributed"),
        "sold_full": sold & full,
        "sold_broken": sold & ~full,
        "unsold_full": ~sold & full,
        "unsold_broken": ~sold & ~full,
        "unsold_sized": ~sold & full.isNotNull(),
        "stocked": stocked,
        "broken": ~full,
        "stocked_on_hand": full_on_hand.isNotNull(),
        "broken_on_hand": ~full_on_hand,
        "sold_full_on_hand": sold & full_on_hand,
    }


@memoized
def store_state_matrix(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC, city and target flag: counts of open owned stores in each of twelve states.

    The stores are those with an available-stock row for the SKC, so sales, stock and sizes
    cover the same ones. ``sold`` means a positive quantity in the last 14 days, ``stocked``
    a positive available quantity (negative sizes count 0), ``full`` and ``broken`` the sizes
    of available stock, or of stock on hand where the name says so. SKCs with too few sizes
    have no size status. ``unsold_out`` counts only stores that were given the SKC before.
    Counts are additive, so reports sum them to coarser levels.
    """
    d, k = settings.as_of, ["store_id", "product_id", "color_code"]
    stores = store_attributes(t.org_units).select("store_id", "city_id", "is_toc")
    sku = t.sku_master.select("sku_id", "product_id", "color_code")
    clamped = stock.available_stock(t, settings).select("store_id", "sku_id", F.greatest("available_qty", F.lit(0)).alias("q"))
    held = clamped.join(sku, "sku_id").groupBy(*k).agg(F.sum("q").alias("available_qty"))
    sold = sales_between(t, d - dt.timedelta(days=13), d).groupBy(*k).agg(F.sum("qty").alias("qty_14d"))
    pairs = (
        held.join(sold, k, "left")
        .join(size_flags(t, clamped, "q", settings).select(*k, F.col("is_full").alias("full_available")), k, "left")
        .join(full_size_flag(t, settings).select(*k, F.col("is_full").alias("full_on_hand")), k, "left")
        .join(stock.first_distribution(t, settings).select(*k, F.lit(True).alias("distributed")), k, "left")
        .join(stores, "store_id")
        .fillna(0, ["qty_14d"])
    )
    return pairs.groupBy("product_id", "color_code", "city_id", "is_toc").agg(
        F.count(F.lit(1)).alias("stores"), *[F.count_if(state).alias(name) for name, state in store_states().items()]
    )


def size_curve(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and SKC, the on-hand size curve 'name+qty+code,…' in size order, with the total."""
    rows = store_day_end(t, settings.as_of).join(
        t.sku_master.select("sku_id", "product_id", "color_code", "size_code", "size_name"), "sku_id", "inner"
    )
    return rows.groupBy("store_id", "product_id", "color_code").agg(
        packed_curve(size_order("size_code"), F.col("size_name"), F.col("on_hand_qty"), F.col("size_code")).alias("curve"),
        F.sum("on_hand_qty").cast("long").alias("total_qty"),
    )
