"""Product lifecycle and scorecards: age, weeks on sale, sell-through, pace classes, reorders,
initial-buy ranks, season, store, category, segment, city and SKC scorecards, forecast checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date, week_on_sale
from shelfwise.functions.ratios import safe_ratio
from shelfwise.operators.memo import memoized
from shelfwise.operators.relational import merge_measures
from shelfwise.plans import facts, stock
from shelfwise.plans.dimensions import in_season_products, in_season_skus, org_id_of, skus, store_attributes
from shelfwise.plans.sales import (
    best_sellers,
    comparable_store_growth,
    national_sales_trend,
    sales_between,
    store_days,
    skc_lifetime_qty,
)
from shelfwise.plans.sizes import (
    best_seller_broken_rate,
    broken_size_rate,
    full_size_flag,
    skc_broken_rate,
    store_state_matrix,
)
from shelfwise.plans.targets import store_attainment
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

SKC = ["product_id", "color_code"]


@memoized
def product_age(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Days and weeks on sale per SKC from its first store sale or delivery in the ledger."""
    d = settings.as_of
    stores = t.org_units.where(F.col("org_type") == "store").select("org_id")
    ledger = (
        facts.load_stock_ledger(t)
        .where(F.col("move_type").isin("retail", "replenish_in", "transfer_in") & (F.col("move_date") <= lit_date(d)))
        .join(stores, "org_id", "left_semi")
        .join(t.sku_master.select("sku_id", *SKC), "sku_id", "inner")
    )
    first = ledger.groupBy(*SKC).agg(F.min("move_date").alias("first_date"))
    return first.select(
        *SKC,
        "first_date",
        (F.datediff(lit_date(d), F.col("first_date")) + 1).cast("int").alias("days_on_sale"),
        week_on_sale("first_date", d).alias("week_on_sale"),
    )


def weeks_on_sale(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Week number on sale per SKC from its first sale at an owned store."""
    owned = store_attributes(t.org_units).where(F.col("store_kind") == "owned").select("store_id")
    lines = sales_between(t, None, settings.as_of).join(owned, "store_id", "left_semi")
    first = lines.groupBy(*SKC).agg(F.min("sale_date").alias("first_sale_date"))
    return first.withColumn("week_on_sale", week_on_sale("first_sale_date", settings.as_of))


@memoized
def sell_through(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC with network stock: sold, inventory, sell-through and shipped sell-through."""
    net = stock.network_stock(t, settings)
    sold = skc_lifetime_qty(t, settings).withColumnRenamed("qty_life", "sold_qty")
    df = net.join(sold, SKC, "left").withColumn("sold_qty", F.coalesce("sold_qty", F.lit(0)).cast("long"))
    inventory = F.col("store_qty") + F.col("transit_qty") + F.col("warehouse_qty")
    shipped = F.col("store_qty") + F.col("transit_qty")
    return df.select(
        *SKC,
        "sold_qty",
        inventory.alias("inventory_qty"),
        safe_ratio(F.col("sold_qty"), F.col("sold_qty") + inventory, 0.0).alias("sell_through"),
        safe_ratio(F.col("sold_qty"), F.col("sold_qty") + shipped, 0.0).alias("shipped_sell_through"),
        "store_qty",
        "transit_qty",
        "warehouse_qty",
    )


@memoized
def pace_classification(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Selling pace (sell-through per day on sale) against the season's slopes: high, conform or low."""
    st = sell_through(t, settings)
    age = product_age(t, settings).select(*SKC, "days_on_sale")
    attrs = skus(t.sku_master).select("product_id", "year_id", "quarter_id", "tiny_class").distinct()
    slopes = [(y, q, c, f) for (y, q), (c, f) in settings.pace_slopes]
    df = st.join(age, SKC, "inner").join(attrs, "product_id", "left")
    ceiling, floor = F.lit(settings.default_pace_slope[0]), F.lit(settings.default_pace_slope[1])
    for y, q, c, f in slopes:
        hit = (F.col("year_id") == y) & (F.col("quarter_id") == q)
        ceiling = F.when(hit, F.lit(c)).otherwise(ceiling)
        floor = F.when(hit, F.lit(f)).otherwise(floor)
    pace = F.col("sell_through") / F.col("days_on_sale")
    no_supply = (F.col("sold_qty") + F.col("inventory_qty")) == 0
    cls = F.when(no_supply, "low").when(pace > ceiling, "high").when(pace >= floor, "conform").otherwise("low")
    return df.select(
        *SKC,
        "year_id",
        "quarter_id",
        "tiny_class",
        pace.alias("pace"),
        F.least(F.greatest(F.col("sell_through"), F.lit(0.0)), F.lit(1.0)).alias("published_sell_through"),
        cls.alias("pace_class"),
    )


def pace_class_counts(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """SKC counts per season and tiny class for every observed pace class, zero-filled."""
    classes = pace_classification(t, settings)
    keys = ["year_id", "quarter_id", "tiny_class"]
    # one column per observed class (a handful), then back to one row per group and class
    wide = classes.groupBy(*keys).pivot("pace_class").agg(F.count(F.lit(1)))
    observed = [c for c in wide.columns if c not in keys]
    if not observed:
        return classes.select(*keys, "pace_class", F.lit(0).cast("long").alias("skc_count")).where(F.lit(False))
    long = wide.unpivot(keys, observed, "pace_class", "skc_count")
    return long.select(*keys, "pace_class", F.coalesce("skc_count", F.lit(0)).cast("long").alias("skc_count"))


def pace_exceptions(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Non-conforming SKCs as +1 (high) or −1 (low) with sell-through and broken-size rate."""
    classes = pace_classification(t, settings).where(F.col("pace_class").isin("high", "low"))
    st = sell_through(t, settings).select(*SKC, "sell_through", "shipped_sell_through")
    broken = skc_broken_rate(full_size_flag(t, settings)).select(*SKC, "broken_rate")
    return classes.join(st, SKC, "left").join(broken, SKC, "left").select(
        *SKC,
        F.when(F.col("pace_class") == "high", 1).otherwise(-1).cast("int").alias("flag"),
        "sell_through",
        "broken_rate",
        "shipped_sell_through",
    )


def order_lines(reorder_lines: DataFrame) -> DataFrame:
    """One row per order line (order and arrived quantities repeat on its arrival rows)."""
    return reorder_lines.groupBy("order_line_id").agg(
        F.first("sku_id").alias("sku_id"),
        F.first("order_date").alias("order_date"),
        F.max("order_qty").alias("order_qty"),
        F.max("arrived_qty").alias("arrived_qty"),
    )


@memoized
def reorder_status(t: RetailTables) -> DataFrame:
    """Ordered, arrived and outstanding reorder quantity per SKU and order date."""
    lines = order_lines(t.reorder_lines)
    agg = lines.groupBy("sku_id", "order_date").agg(
        F.sum("order_qty").cast("long").alias("ordered_qty"), F.sum("arrived_qty").cast("long").alias("arrived_qty")
    )
    return agg.withColumn("outstanding_qty", F.col("ordered_qty") - F.col("arrived_qty"))


def reorder_arrivals(t: RetailTables) -> DataFrame:
    """Expected and actual arrivals per SKC and expected date, each order line's quantity once."""
    rows = t.reorder_lines.where(F.col("expected_arrive_date").isNotNull()).join(
        t.sku_master.select("sku_id", *SKC), "sku_id", "inner"
    )
    keys = [*SKC, "expected_arrive_date"]
    arrivals = rows.groupBy(*keys).agg(
        F.sum("expected_arrive_qty").cast("long").alias("expected_qty"),
        F.coalesce(F.sum("actual_arrive_qty"), F.lit(0)).cast("long").alias("actual_qty"),
        F.min("order_date").alias("first_order_date"),
    )
    ordered = (
        rows.groupBy(*keys, "order_line_id")
        .agg(F.max("order_qty").alias("q"))
        .groupBy(*keys)
        .agg(F.sum("q").cast("long").alias("order_qty"))
    )
    return arrivals.join(ordered, keys, "inner").select(*keys, "expected_qty", "actual_qty", "order_qty", "first_order_date")


def root_forecast(t: RetailTables, run_date: dt.date) -> DataFrame:
    """Current-batch national (root) forecast rows of one run, one per SKC."""
    root = t.org_units.where(F.col("org_type") == "root").select(F.col("org_id").alias("receive_org_id"))
    rows = facts.model_rows(t, "forecast", run_date).join(F.broadcast(root), "receive_org_id", "left_semi")
    return rows.groupBy(*SKC).agg(F.max("qty").alias("forecast_qty"))


def reorder_suggestion(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Suggested extra order and expected lost sales per SKC from the 4-week forecast and supply."""
    fc = root_forecast(t, settings.week_start)
    net = stock.network_stock(t, settings).select(*SKC, (F.col("warehouse_qty") + F.col("store_qty") + F.col("transit_qty")).alias("stock_qty"))
    outstanding = (
        reorder_status(t)
        .join(t.sku_master.select("sku_id", *SKC), "sku_id", "inner")
        .groupBy(*SKC)
        .agg(F.sum("outstanding_qty").alias("outstanding"))
    )
    df = fc.join(net, SKC, "left").join(outstanding, SKC, "left")
    supply = F.coalesce("stock_qty", F.lit(0)) + F.greatest(F.coalesce("outstanding", F.lit(0)), F.lit(0))
    defined = F.col("forecast_qty").isNotNull() & F.col("outstanding").isNotNull()
    suggested, lost = suggestion(F.col("forecast_qty"), supply)
    return df.select(
        *SKC,
        "forecast_qty",
        supply.cast("long").alias("supply_qty"),
        F.when(defined, suggested).cast("long").alias("suggested_qty"),
        F.when(defined, lost).cast("long").alias("lost_sales_qty"),
    )


@memoized
def initial_buy_rank(t: RetailTables) -> DataFrame:
    """SKCs ranked by their product's initial buy within season and within season and tiny class."""
    skc = t.sku_master.where(F.col("otb_qty").isNotNull()).groupBy(*SKC).agg(
        F.first("otb_qty").alias("otb_qty"),
        F.first("year_id").alias("year_id"),
        F.first("quarter_id").alias("quarter_id"),
        F.first("tiny_class").alias("tiny_class"),
    )
    season = Window.partitionBy("year_id", "quarter_id").orderBy(F.col("otb_qty").desc())
    cls = Window.partitionBy("year_id", "quarter_id", "tiny_class").orderBy(F.col("otb_qty").desc())
    return skc.select(
        *SKC, "otb_qty", F.rank().over(season).cast("int").alias("season_rank"), F.rank().over(cls).cast("int").alias("class_rank")
    )


def season_overview(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per in-season season: sales, stock by location, sell-through, broken rate, comparable growth."""
    attrs = t.sku_master.select("product_id", "year_id", "quarter_id").distinct().join(
        in_season_products(t.sku_master, settings), "product_id", "left_semi"
    )
    sold = skc_lifetime_qty(t, settings).join(attrs, "product_id", "inner").groupBy("year_id", "quarter_id").agg(
        F.sum("qty_life").alias("sold_qty")
    )
    net = stock.network_stock(t, settings).join(attrs, "product_id", "inner").groupBy("year_id", "quarter_id").agg(
        F.sum("store_qty").alias("store_qty"), F.sum("transit_qty").alias("transit_qty"), F.sum("warehouse_qty").alias("warehouse_qty")
    )
    flags = full_size_flag(t, settings).join(attrs, "product_id", "inner").groupBy("year_id", "quarter_id").agg(
        F.count(F.lit(1)).alias("flagged"), F.count(F.when(~F.col("is_full"), 1)).alias("broken")
    )
    seasons = attrs.select("year_id", "quarter_id").distinct()
    comp = comparable_store_growth(t, settings).agg(
        safe_ratio(F.sum("amount_ytd") - F.sum("amount_prior"), F.sum("amount_prior")).alias("comp_growth")
    )
    df = seasons.join(sold, ["year_id", "quarter_id"], "left").join(net, ["year_id", "quarter_id"], "left").join(
        flags, ["year_id", "quarter_id"], "left"
    )
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("sold_qty", "store_qty", "transit_qty", "warehouse_qty")}
    total = z["sold_qty"] + z["store_qty"] + z["transit_qty"] + z["warehouse_qty"]
    out = df.select(
        "year_id",
        "quarter_id",
        *[v.alias(k) for k, v in z.items()],
        safe_ratio(z["sold_qty"], total, 0.0).alias("sell_through"),
        safe_ratio(F.col("broken"), F.col("flagged"), 0.0).alias("broken_rate"),
    )
    return out.withColumn("comp_growth", comp.scalar())


def store_scorecard(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per rated store with stock on D: stock, broken rates, 14-day sales and weeks of cover."""
    d, mon = settings.as_of, settings.week_start
    rated = store_attainment(t, settings).select("store_id", "rating")
    stock_d = (
        stock.day_end(t, d).groupBy(F.col("org_id").alias("store_id")).agg(F.sum("on_hand_qty").cast("long").alias("stock_qty"))
    )
    two_weeks, last_monday = d - dt.timedelta(days=13), mon - dt.timedelta(days=7)
    sales = store_days(t, min(two_weeks, last_monday), d).groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(F.col("sale_date") >= lit_date(two_weeks), F.col("qty"))), F.lit(0))
        .cast("long")
        .alias("qty_14d"),
        F.coalesce(F.sum(F.when(F.col("sale_date").between(lit_date(last_monday), lit_date(mon - dt.timedelta(days=1))), F.col("qty"))), F.lit(0))
        .cast("long")
        .alias("last_week_qty"),
    )
    br = broken_size_rate(t, settings).select("store_id", "broken_rate")
    bb = best_seller_broken_rate(t, settings).select("store_id", "best_broken_rate")
    df = rated.join(stock_d, "store_id", "inner").join(br, "store_id", "left").join(bb, "store_id", "left").join(sales, "store_id", "left")
    last = F.coalesce(F.col("last_week_qty"), F.lit(0))
    return df.select(
        "store_id",
        "rating",
        "stock_qty",
        "broken_rate",
        "best_broken_rate",
        F.coalesce("qty_14d", F.lit(0)).cast("long").alias("qty_14d"),
        F.when(last > 0, F.col("stock_qty") / last).alias("weeks_of_cover"),
    )


def store_category_mix(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store, season and micro class: stock quantity and tag value against 7-day sales."""
    d = settings.as_of
    attrs = skus(t.sku_master).select("sku_id", "year_id", "quarter_id", "micro_class", "tag_price")
    keys = ["store_id", "year_id", "quarter_id", "micro_class"]
    stores = t.org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    st = (
        stock.day_end(t, d)
        .select(F.col("org_id").alias("store_id"), "sku_id", "on_hand_qty")
        .join(stores, "store_id", "left_semi")
        .join(attrs, "sku_id", "inner")
        .groupBy(*keys)
        .agg(
            F.sum("on_hand_qty").cast("long").alias("stock_qty"),
            F.sum(F.col("on_hand_qty") * F.col("tag_price")).cast(SUM_MONEY).alias("stock_tag_value"),
        )
    )
    sales = (
        sales_between(t, d - dt.timedelta(days=6), d)
        .groupBy(*keys)
        .agg(F.sum("qty").cast("long").alias("qty_7d"), F.sum("line_amount").cast(SUM_MONEY).alias("amount_7d"))
    )
    cond = [st[k].eqNullSafe(sales[k]) for k in keys]
    return st.join(sales, cond, "left").select(
        *[st[k] for k in keys],
        "stock_qty",
        "stock_tag_value",
        F.coalesce("qty_7d", F.lit(0)).cast("long").alias("qty_7d"),
        F.coalesce("amount_7d", F.lit(0)).cast(SUM_MONEY).alias("amount_7d"),
    )


def focus_items(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Best sellers of stores rated 1 or −1 with store and national metrics."""
    d = settings.as_of
    k = ["store_id", *SKC]
    rated = store_attainment(t, settings).where(F.col("rating") != 0).select("store_id", "rating")
    best = best_sellers(t, settings).select(*k, "rank").join(rated, "store_id", "inner")
    qty = sales_between(t, d - dt.timedelta(days=13), d).groupBy(*k).agg(F.sum("qty").cast("long").alias("qty_14d"))
    on_hand = stock.stock_on_hand(t, settings).select(*k, "stock_qty")
    flags = full_size_flag(t, settings)
    st = sell_through(t, settings).select(*SKC, "sell_through")
    broken = skc_broken_rate(flags).select(*SKC, "broken_rate")
    df = (
        best.join(qty, k, "left")
        .join(on_hand, k, "left")
        .join(flags.select(*k, "is_full"), k, "left")
        .join(st, SKC, "left")
        .join(broken, SKC, "left")
    )
    return df.select(
        *k, "rating", "rank", F.coalesce("qty_14d", F.lit(0)).cast("long").alias("qty_14d"), "stock_qty", "is_full", "sell_through", "broken_rate"
    )


@memoized
def store_skc_available(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Available stock per store and SKC, negative sizes clamped to 0, with the store's city."""
    avail = stock.available_stock(t, settings)
    sku = t.sku_master.select("sku_id", *SKC)
    per = (
        avail.join(sku, "sku_id", "inner")
        .groupBy("store_id", *SKC)
        .agg(F.sum(F.greatest(F.col("available_qty"), F.lit(0))).alias("available_qty"))
    )
    cities = store_attributes(t.org_units).select("store_id", "city_id", "is_toc", "is_open")
    return per.join(cities, "store_id", "left")


def city_stock_depth(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC and city: available stock, stocked stores and stock per stocked store."""
    per = store_skc_available(t, settings)
    agg = per.groupBy(*SKC, "city_id").agg(
        F.sum("available_qty").cast("long").alias("available_qty"),
        F.count(F.when(F.col("available_qty") > 0, 1)).alias("stocked_stores"),
    )
    return agg.withColumn("depth", safe_ratio(F.col("available_qty"), F.col("stocked_stores")))


def accuracy(f: F.Column, a: F.Column) -> F.Column:
    """Forecast accuracy: NULL without actuals, 0 if A ≤ 0 or F ≥ 2A, else 1 − |F − A| ÷ A."""
    return F.when(a.isNull(), F.lit(None)).when((a <= 0) | (f >= 2 * a), F.lit(0.0)).otherwise(1 - F.abs(f - a) / a).cast("double")


def suggestion(forecast: F.Column, supply: F.Column) -> tuple[F.Column, F.Column]:
    """Suggested order max(0, ⌈F − supply⌉) and lost sales max(0, ⌈F ÷ 2 − supply⌉)."""
    f = forecast.cast("decimal(20,1)")
    return F.greatest(F.lit(0), F.ceil(f - supply)), F.greatest(F.lit(0), F.ceil(f / 2 - supply))


def forecast_accuracy(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Back-test of the 4-week forecast made 27 days before D against 28 days of sales in stocked stores."""
    d = settings.as_of
    fc = root_forecast(t, d - dt.timedelta(days=27)).where(F.col("forecast_qty").isNotNull())
    sku = t.sku_master.select("sku_id", *SKC)
    stocked = (
        stock.day_end(t, d - dt.timedelta(days=28))
        .join(t.org_units.where(F.col("org_type") == "store").select("org_id"), "org_id", "left_semi")
        .join(sku, "sku_id", "inner")
        .groupBy(F.col("org_id").alias("store_id"), *SKC)
        .agg(F.sum("on_hand_qty").alias("q"))
        .where(F.col("q") > 0)
        .drop("q")
    )
    actual = (
        sales_between(t, d - dt.timedelta(days=27), d)
        .join(stocked, ["store_id", *SKC], "left_semi")
        .groupBy(*SKC)
        .agg(F.sum("qty").cast("long").alias("actual_qty"))
    )
    df = fc.join(actual, SKC, "left")
    return df.select(*SKC, "forecast_qty", "actual_qty", accuracy(F.col("forecast_qty"), F.col("actual_qty")).alias("accuracy"))


def forecast_bands(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Forecast bounds per SKC and org beside national 7-day and lifetime sales."""
    rows = facts.model_rows(t, "forecast", settings.week_start)
    trend = national_sales_trend(t, settings).select(*SKC, "qty_7d", "qty_life")
    bands = rows.select(*SKC, F.col("receive_org_id").alias("org_id"), *[F.col("forecast")[f].alias(f) for f in facts.FORECAST_FIELDS])
    out = bands.join(trend, SKC, "left")
    return out.select(
        *SKC,
        "org_id",
        *facts.FORECAST_FIELDS,
        F.coalesce("qty_7d", F.lit(0)).cast("long").alias("qty_7d"),
        F.coalesce("qty_life", F.lit(0)).cast("long").alias("qty_life"),
    )


def segment_scorecard(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per product segment (season, tiny class, band): sell-through with warehouse inbound,
    7-day sales per selling store, mean daily sell rate of its SKCs and broken-size rate.

    Warehouse inbound is the central warehouse's in-transit quantity on D; an SKC without a
    known age counts 0 towards the mean daily rate.
    """
    d = settings.as_of
    seg = ["year_id", "quarter_id", "tiny_class", "band"]
    attrs = skus(t.sku_master).select("product_id", "color_code", *seg).distinct()
    st = sell_through(t, settings).join(attrs, SKC, "inner")
    wh = org_id_of(t.org_units, settings.central_warehouse)
    inbound = (
        stock.day_end(t, d)
        .join(F.broadcast(wh), "org_id", "left_semi")
        .join(t.sku_master.select("sku_id", *SKC), "sku_id")
        .groupBy(*SKC)
        .agg(F.sum(F.coalesce("in_transit_qty", F.lit(0))).alias("wh_inbound"))
    )
    age = product_age(t, settings).select(*SKC, "days_on_sale")
    skc = st.join(inbound, SKC, "left").join(age, SKC, "left")
    daily_rate = F.coalesce(F.try_divide(F.col("sold_qty").cast("double"), F.col("days_on_sale").cast("double")), F.lit(0.0))
    per_seg = skc.groupBy(*seg).agg(
        F.sum("sold_qty").alias("sold_qty"),
        F.sum(F.col("inventory_qty") + F.coalesce("wh_inbound", F.lit(0))).alias("supply_qty"),
        F.avg(daily_rate).alias("mean_daily_sales"),
    )
    lines = sales_between(t, d - dt.timedelta(days=6), d).groupBy(*seg, "store_id").agg(F.sum("qty").alias("q"))
    selling = lines.groupBy(*seg).agg(F.sum("q").alias("qty_7d"), F.count(F.when(F.col("q") > 0, 1)).alias("selling_stores"))
    flags = full_size_flag(t, settings).join(attrs, SKC, "inner").groupBy(*seg).agg(
        F.count(F.lit(1)).alias("flagged"), F.count(F.when(~F.col("is_full"), 1)).alias("broken")
    )

    def j(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, [a[k].eqNullSafe(b[k]) for k in seg], "left").select(a["*"], *[b[c] for c in b.columns if c not in seg])

    df = j(j(per_seg, selling), flags)
    return df.select(
        *seg,
        "sold_qty",
        safe_ratio(F.col("sold_qty"), F.col("sold_qty") + F.col("supply_qty"), 0.0).alias("sell_through"),
        F.coalesce("qty_7d", F.lit(0)).cast("long").alias("qty_7d"),
        F.coalesce("selling_stores", F.lit(0)).cast("long").alias("selling_stores"),
        safe_ratio(F.col("qty_7d"), F.col("selling_stores")).alias("qty_per_selling_store"),
        "mean_daily_sales",
        safe_ratio(F.col("broken"), F.col("flagged")).alias("broken_rate"),
    )


def skc_summary(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC and city: the summary card.

    Trend label '(wtd)-w1-…-w5' of national weekly quantities, weeks of cover of the city's
    store and transit stock over last week's city sales, central-warehouse stock and inbound,
    returns-warehouse stock, initial-buy ranks, and for the SKC and its tiny class the
    shipped sell-through, amount ÷ tag value and full-price share of amount.
    """
    d = settings.as_of
    trend = national_sales_trend(t, settings)
    label = F.concat(
        F.lit("("), F.col("qty_wtd").cast("string"), F.lit(")-"), F.concat_ws("-", *[F.col(f"qty_w{i}").cast("string") for i in range(1, 6)])
    )
    lines = sales_between(t, None, d)
    attrs = skus(t.sku_master).select("product_id", "color_code", "tiny_class").distinct()
    city_sales = city_sales_weeks(t, settings, [*SKC, "city_id"])
    per_store = store_skc_available(t, settings)
    city_stock = per_store.groupBy(*SKC, "city_id").agg(F.sum("available_qty").alias("city_stock"))
    orgs = t.org_units.select("org_id", "org_code")
    wh_rows = stock.day_end(t, d).join(orgs, "org_id").join(t.sku_master.select("sku_id", *SKC), "sku_id")
    wh = wh_rows.groupBy(*SKC).agg(
        F.sum(F.when(F.col("org_code") == settings.central_warehouse, F.col("on_hand_qty") + F.coalesce("in_transit_qty", F.lit(0)))).alias(
            "warehouse_qty"
        ),
        F.sum(F.when(F.col("org_code") == settings.returns_warehouse, F.col("on_hand_qty"))).alias("returns_qty"),
    )
    ranks = initial_buy_rank(t).select(*SKC, "season_rank", "class_rank")
    st = sell_through(t, settings).select(*SKC, "sold_qty", "store_qty", "transit_qty")
    money = lines.groupBy(*SKC).agg(
        F.sum("line_amount").alias("amount"),
        F.sum(F.col("qty") * F.col("tag_price")).alias("tag_value"),
    )
    full = trend.select(*SKC, "full_price_amount")
    skc_level = st.join(money, SKC, "full").join(full, SKC, "left").join(attrs, SKC, "left")
    cls = skc_level.groupBy("tiny_class").agg(
        safe_ratio(F.sum("sold_qty"), F.sum(F.col("sold_qty") + F.col("store_qty") + F.col("transit_qty"))).alias("class_shipped_sell_through"),
        safe_ratio(F.sum("amount"), F.sum("tag_value")).alias("class_price_ratio"),
        safe_ratio(F.sum("full_price_amount"), F.sum("amount")).alias("class_full_price_share"),
    )
    skc_ratios = skc_level.select(
        *SKC,
        "tiny_class",
        safe_ratio(F.col("sold_qty"), F.col("sold_qty") + F.col("store_qty") + F.col("transit_qty")).alias("shipped_sell_through"),
        safe_ratio(F.col("amount"), F.col("tag_value")).alias("price_ratio"),
        safe_ratio(F.col("full_price_amount"), F.col("amount")).alias("full_price_share"),
    )
    base = city_stock.join(city_sales, [*SKC, "city_id"], "full")
    df = (
        base.join(trend.select(*SKC, label.alias("trend_label")), SKC, "left")
        .join(wh, SKC, "left")
        .join(ranks, SKC, "left")
        .join(skc_ratios, SKC, "left")
        .join(cls, "tiny_class", "left")
    )
    last = F.coalesce(F.col("last_week_qty"), F.lit(0))
    return df.select(
        *SKC,
        "city_id",
        "trend_label",
        F.coalesce("city_stock", F.lit(0)).cast("long").alias("city_stock"),
        last.cast("long").alias("last_week_qty"),
        F.when(last > 0, F.coalesce("city_stock", F.lit(0)) / last).alias("weeks_of_cover"),
        F.coalesce("warehouse_qty", F.lit(0)).cast("long").alias("warehouse_qty"),
        F.coalesce("returns_qty", F.lit(0)).cast("long").alias("returns_qty"),
        "season_rank",
        "class_rank",
        "shipped_sell_through",
        "price_ratio",
        "full_price_share",
        "class_shipped_sell_through",
        "class_price_ratio",
        "class_full_price_share",
    )


def city_sales_weeks(t: RetailTables, settings: Settings, keys: list[str]) -> DataFrame:
    """Last week's, this week's and lifetime quantities of in-season SKCs at open owned stores,
    the stores and SKCs that available stock covers."""
    d, mon = settings.as_of, settings.week_start
    stores = store_attributes(t.org_units).join(stock.open_owned_stores(t), "store_id", "left_semi").select("store_id", "city_id", "is_toc")
    lines = sales_between(t, None, d).join(in_season_skus(t.sku_master, settings).select("sku_id"), "sku_id", "left_semi").join(stores, "store_id")
    this_week = F.col("sale_date") >= lit_date(mon)
    last_week = (F.col("sale_date") >= lit_date(mon - dt.timedelta(days=7))) & ~this_week
    return lines.groupBy(*keys).agg(
        F.sum(F.when(last_week, F.col("qty")).otherwise(0)).alias("last_week_qty"),
        F.sum(F.when(this_week, F.col("qty")).otherwise(0)).alias("this_week_qty"),
        F.sum("qty").alias("life_qty"),
    )


def city_kpi_components(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Additive numerator / denominator pairs per SKC, city and target flag.

    Pairs: broken-size (broken ÷ stocked stores), shipped sell-through (sold ÷ sold + stock +
    transit), broken among selling stores, weeks of cover (stock ÷ last-week sales), no-sale
    share (stocked stores without 14-day sales ÷ stocked stores) and distribution (stocked
    stores ÷ open stores of the city and flag). Summing each part before dividing gives the
    rate at any level. Sales and stock cover the same stores and SKCs: open owned ones and those
    in season. A NULL flag is a group of its own.
    """
    k = [*SKC, "city_id", "is_toc"]
    states = store_state_matrix(t, settings).select(
        *k, "stocked", "broken", "sold_broken", (F.col("sold_full") + F.col("sold_broken")).alias("sold_sized"), "unsold_sized"
    )
    sold = city_sales_weeks(t, settings, k).drop("this_week_qty")
    stores = store_attributes(t.org_units).join(stock.open_owned_stores(t), "store_id", "left_semi").select("store_id", "city_id", "is_toc")
    held = (
        stock.available_stock(t, settings)
        .join(t.sku_master.select("sku_id", *SKC), "sku_id")
        .join(stores, "store_id")
        .groupBy(*k)
        .agg(F.sum("available_qty").alias("available_qty"))
    )
    measures = [c for frame in (states, sold, held) for c in frame.columns if c not in k]
    parts = merge_measures([states, sold, held], k, measures)
    open_stores = stores.groupBy(F.col("city_id").alias("_city"), F.col("is_toc").alias("_toc")).agg(F.count("*").alias("open_stores"))
    parts = parts.join(open_stores, F.col("city_id").eqNullSafe(F.col("_city")) & F.col("is_toc").eqNullSafe(F.col("_toc")), "left")
    pairs = {
        "broken": (F.col("broken"), F.col("stocked")),
        "selling_broken": (F.col("sold_broken"), F.col("sold_sized")),
        "no_sale": (F.col("unsold_sized"), F.col("stocked")),
        "distribution": (F.col("stocked"), F.col("open_stores")),
        "sell_through": (F.col("life_qty"), F.col("life_qty") + F.col("available_qty")),
        "cover": (F.col("available_qty"), F.col("last_week_qty")),
    }
    return parts.select(
        *k, *[part.cast("long").alias(f"{name}_{side}") for name, both in pairs.items() for side, part in zip(("num", "den"), both, strict=True)]
    )


def city_reorder_view(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC and city: broken-size parts beside last-week, this-week and lifetime sales.

    SKC-cities with sales but no stocked store stay in the view, and so do those with stock but
    no sales. All columns cover open owned stores and SKCs in season.
    """
    k = [*SKC, "city_id"]
    states = store_state_matrix(t, settings).groupBy(*k).agg(F.sum("broken").alias("broken_stores"), F.sum("stocked").alias("stocked_stores"))
    measures = ["broken_stores", "stocked_stores", "last_week_qty", "this_week_qty", "life_qty"]
    view = merge_measures([states, city_sales_weeks(t, settings, k)], k, measures)
    return view.select(*k, *[F.col(c).cast("long").alias(c) for c in measures])
