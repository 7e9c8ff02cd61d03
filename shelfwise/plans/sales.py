"""Sales measures: daily SKC sales, standard windows, national trend, roll-ups, full-price
sales, best sellers, basket affinity, comparable growth, class shares, demand panel and
weekday weights."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import iso_weekday, lit_date, prior_year_same_weekday
from shelfwise.functions.ratios import safe_ratio
from shelfwise.operators.memo import memoized
from shelfwise.plans import facts
from shelfwise.plans.dimensions import in_season_products, org_id_value, store_attributes
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables


# up to this many days, finding the lines of the range first costs less than sorting out all lines
SHORT_RANGE_DAYS = 31


def clean_sales(t: RetailTables) -> DataFrame:
    """The clean sales lines with product attributes (see ``facts.sales_lines``)."""
    return facts.sales_lines(t)


@memoized
def sales_between(t: RetailTables, lo: dt.date | None, hi: dt.date) -> DataFrame:
    """Clean sales of a range of dates, both included (``lo`` None = from the start)."""
    if lo is not None and (hi - lo).days < SHORT_RANGE_DAYS:
        return facts.sales_lines_between(t, lo, hi)
    s = clean_sales(t)
    cond = F.col("sale_date") <= lit_date(hi)
    if lo is not None:
        cond = cond & (F.col("sale_date") >= lit_date(lo))
    return s.where(cond)


STORE_DAY = ["sale_date", "store_id"]
# name of the table of sales per store and day in a catalogue that has it published
STORE_DAYS = "store_days"


def store_day_totals(lines: DataFrame) -> DataFrame:
    """Quantity, amount and number of lines per store and day."""
    return lines.groupBy(*STORE_DAY).agg(F.sum("qty").alias("qty"), F.sum("line_amount").cast(SUM_MONEY).alias("amount"), F.count("*").alias("lines"))


def store_days(t: RetailTables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Clean sales per store and day, from the published table where the catalogue has one."""
    if t.has(STORE_DAYS):
        return t.read(STORE_DAYS).where(F.col("sale_date").between(lit_date(lo), lit_date(hi)))
    return store_day_totals(sales_between(t, lo, hi))


def with_published_store_days(t: RetailTables, path: str) -> RetailTables:
    """A catalogue whose jobs read sales per store and day from a published table."""
    return t.with_table(STORE_DAYS, t.spark.read.parquet(path))


def _in(lo: dt.date | None, hi: dt.date):
    """sale_date in [lo, hi] (lo None = unbounded)."""
    cond = F.col("sale_date") <= lit_date(hi)
    if lo is not None:
        cond = cond & (F.col("sale_date") >= lit_date(lo))
    return cond


def _sum_if(cond, col: str, dtype: str = "long"):
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast(dtype)


def daily_sales(t: RetailTables, lo: dt.date = dt.date(2026, 6, 28), hi: dt.date = dt.date(2026, 6, 28)) -> DataFrame:
    """Quantity and amount per SKC, store and day for non-franchise stores."""
    franchise = store_attributes(t.org_units).where(F.col("store_kind") == "franchise").select("store_id")
    lines = sales_between(t, lo, hi).join(franchise, "store_id", "left_anti")
    return lines.groupBy("sale_date", "store_id", "product_id", "color_code").agg(
        F.sum("qty").cast("long").alias("qty"), F.sum("line_amount").cast(SUM_MONEY).alias("amount")
    )


def window_bounds(settings: Settings) -> dict[str, tuple[dt.date | None, dt.date]]:
    """The standard sales windows ending D as inclusive date ranges."""
    d, mon = settings.as_of, settings.week_start
    day = dt.timedelta(days=1)
    return {
        "day": (d, d),
        "7d": (d - 6 * day, d),
        "14d": (d - 13 * day, d),
        "30d": (d - 29 * day, d),
        "prev_7d": (d - 13 * day, d - 7 * day),
        "wtd": (mon, d),
        "last_week": (mon - 7 * day, mon - day),
        "his": (mon - 14 * day, d),
        "life": (None, d),
    }


def sales_windows(t: RetailTables, settings: Settings = DEFAULT, grain: tuple[str, ...] = ("store_id", "sku_id")) -> DataFrame:
    """Per grain, quantity over every standard window and amount over 7d, 14d and life, in one pass."""
    b = window_bounds(settings)
    lines = sales_between(t, None, settings.as_of)
    aggs = [_sum_if(_in(*b[w]), "qty").alias(f"qty_{w}") for w in b]
    aggs += [_sum_if(_in(*b[w]), "line_amount", "decimal(28,2)").alias(f"amount_{w}") for w in ("7d", "14d", "life")]
    return lines.groupBy(*grain).agg(*aggs)


@memoized
def national_sales_trend(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC across all stores: first sale, recent and weekly quantities, tag value, full-price amount."""
    b = window_bounds(settings)
    mon = settings.week_start
    rate = Decimal(settings.full_price_rate)
    lines = sales_between(t, None, settings.as_of)
    weeks = []
    for i in range(1, 6):
        start = mon - dt.timedelta(days=7 * i)
        weeks.append(_sum_if(_in(start, start + dt.timedelta(days=6)), "qty").alias(f"qty_w{i}"))
    full_price = (F.col("tag_price") > 0) & (F.col("unit_price") >= F.lit(rate) * F.col("tag_price"))
    return lines.groupBy("product_id", "color_code").agg(
        F.min("sale_date").alias("first_sale_date"),
        _sum_if(_in(*b["day"]), "qty").alias("qty_day"),
        _sum_if(F.lit(True), "qty").alias("qty_life"),
        _sum_if(_in(*b["7d"]), "qty").alias("qty_7d"),
        _sum_if(_in(*b["wtd"]), "qty").alias("qty_wtd"),
        *weeks,
        F.coalesce(F.sum(F.col("qty") * F.col("tag_price")), F.lit(0)).cast(SUM_MONEY).alias("tag_value_life"),
        _sum_if(full_price, "line_amount", "decimal(28,2)").alias("full_price_amount"),
    )


def sales_rollup(t: RetailTables, settings: Settings = DEFAULT, grain: tuple[str, ...] = ("year_id", "quarter_id", "tiny_class")) -> DataFrame:
    """Sales re-summed to season and tiny class (or another product grain)."""
    b = window_bounds(settings)
    lines = sales_between(t, None, settings.as_of)
    return lines.groupBy(*grain).agg(
        _sum_if(_in(*b["7d"]), "qty").alias("qty_7d"),
        _sum_if(_in(*b["7d"]), "line_amount", "decimal(28,2)").alias("amount_7d"),
        _sum_if(F.lit(True), "qty").alias("qty_life"),
        _sum_if(F.lit(True), "line_amount", "decimal(28,2)").alias("amount_life"),
        F.coalesce(F.sum(F.col("qty") * F.col("tag_price")), F.lit(0)).cast(SUM_MONEY).alias("tag_value_life"),
    )


def is_full_price_line(rate: Decimal):
    """line_amount ÷ (qty × tag_price) ≥ rate, decided exactly in decimals; qty 0 never is."""
    den = F.col("qty") * F.col("tag_price")
    lhs = F.col("line_amount")
    return ((den > 0) & (lhs >= F.lit(rate) * den)) | ((den < 0) & (lhs <= F.lit(rate) * den))


def full_price_sales(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and SKC, day and lifetime quantity of lines sold at or above the full-price rate."""
    rate = Decimal(settings.full_price_rate)
    lines = sales_between(t, None, settings.as_of).where(is_full_price_line(rate))
    return lines.groupBy("store_id", "product_id", "color_code").agg(
        _sum_if(F.col("sale_date") == lit_date(settings.as_of), "qty").alias("full_price_qty_day"),
        F.sum("qty").cast("long").alias("full_price_qty_life"),
    )


@memoized
def best_sellers(t: RetailTables, settings: Settings = DEFAULT, days: int | None = None) -> DataFrame:
    """Per store, the SKCs whose inclusive running amount stays within the share of the total.

    Amounts are aggregated per store and SKC first, so each store's window holds at most its
    assortment, however many lines a flagship store sells. The running total uses a RANGE
    frame, so tied SKCs share one total and stay or go together.
    """
    days = days or settings.best_seller_days
    d = settings.as_of
    share = Decimal(settings.best_seller_share)
    lines = sales_between(t, d - dt.timedelta(days=days - 1), d)
    amounts = lines.groupBy("store_id", "product_id", "color_code").agg(F.sum("line_amount").cast(SUM_MONEY).alias("amount_14d"))
    by_amount = Window.partitionBy("store_id").orderBy(F.col("amount_14d").desc())
    running = by_amount.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("store_id")
    ranked = amounts.select(
        "*",
        F.sum("amount_14d").over(running).alias("_running"),
        F.sum("amount_14d").over(whole).alias("_total"),
        F.bool_and(F.col("amount_14d") == 0).over(whole).alias("_all_zero"),
        F.rank().over(by_amount).cast("int").alias("rank"),
    )
    kept = ranked.where((F.col("_running") <= F.lit(share) * F.col("_total")) | F.col("_all_zero"))
    return kept.select("store_id", "product_id", "color_code", "amount_14d", "rank")


def basket_affinity(t: RetailTables, settings: Settings = DEFAULT, days: int = 14) -> DataFrame:
    """Per in-season SKC and partner SKC, the number of recent baskets holding both.

    Baskets are first reduced to distinct (receipt, SKC) pairs; the co-occurrence is a join
    of that table with itself on the receipt, restricted on one side to in-season SKCs, and
    counted with a partial (map-side) aggregate. A very large receipt is a skewed join key,
    which adaptive execution splits.
    """
    d = settings.as_of
    lines = sales_between(t, d - dt.timedelta(days=days - 1), d).where(F.col("qty") > 0)
    baskets = lines.select("receipt_id", "product_id", "color_code").distinct()
    season = in_season_products(t.sku_master, settings)
    a = baskets.join(season, "product_id", "left_semi")
    b = baskets.select(
        "receipt_id", F.col("product_id").alias("partner_product_id"), F.col("color_code").alias("partner_color_code")
    )
    pairs = a.join(b, "receipt_id").where(
        (F.col("product_id") != F.col("partner_product_id")) | (F.col("color_code") != F.col("partner_color_code"))
    )
    counts = pairs.groupBy("product_id", "color_code", "partner_product_id", "partner_color_code").agg(
        F.count(F.lit(1)).alias("shared_orders")
    )
    w = Window.partitionBy("product_id", "color_code")
    return counts.withColumn("partner_total", F.sum("shared_orders").over(w))


@memoized
def comparable_store_growth(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Year-to-date amount of comparable stores against last year up to the same ISO week and weekday."""
    d = settings.as_of
    prior = prior_year_same_weekday(d)
    jan1, prior_jan1 = dt.date(d.year, 1, 1), dt.date(d.year - 1, 1, 1)
    stores = store_attributes(t.org_units).where(
        (F.col("comp_since") <= lit_date(d)) & F.col("first_bill_date").isNotNull() & F.col("last_bill_date").isNull()
    )
    lines = sales_between(t, prior_jan1, d).join(stores.select("store_id"), "store_id", "left_semi")
    per_store = lines.groupBy("store_id").agg(
        _sum_if(_in(jan1, d), "line_amount", "decimal(28,2)").alias("amount_ytd"),
        _sum_if(_in(prior_jan1, prior), "line_amount", "decimal(28,2)").alias("amount_prior"),
    )
    out = stores.select("store_id").join(per_store, "store_id", "left")
    return out.select(
        "store_id",
        lit_date(prior).alias("prior_date"),
        F.coalesce("amount_ytd", F.lit(Decimal("0.00"))).cast(SUM_MONEY).alias("amount_ytd"),
        F.coalesce("amount_prior", F.lit(Decimal("0.00"))).cast(SUM_MONEY).alias("amount_prior"),
    ).withColumn("growth", safe_ratio(F.col("amount_ytd") - F.col("amount_prior"), F.col("amount_prior")))


@memoized
def skc_lifetime_qty(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    return (
        sales_between(t, None, settings.as_of)
        .groupBy("product_id", "color_code")
        .agg(F.sum("qty").cast("long").alias("qty_life"))
    )


def skc_classes(t: RetailTables, run_date: dt.date) -> DataFrame:
    """Current-batch SKC classes (label, stage) of one model run."""
    return facts.model_rows(t, "skc_class", run_date).select("product_id", "color_code", "label", "stage").distinct()


def class_sales_share(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Lifetime quantity per season, class label and stage, and its share of the season."""
    classes = skc_classes(t, settings.week_start)
    season = t.sku_master.select("product_id", "year_id", "quarter_id").distinct()
    skc = classes.join(season, "product_id", "inner").join(skc_lifetime_qty(t, settings), ["product_id", "color_code"], "left")
    grouped = skc.groupBy("year_id", "quarter_id", "label", "stage").agg(
        F.count(F.lit(1)).alias("skc_count"), F.coalesce(F.sum("qty_life"), F.lit(0)).cast("long").alias("qty_life")
    )
    season_total = F.sum("qty_life").over(Window.partitionBy("year_id", "quarter_id"))
    return grouped.withColumn("share", safe_ratio(F.col("qty_life"), season_total))


def selling_store_count(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per product segment, stores with positive net quantity over the last 7 days."""
    d = settings.as_of
    lines = sales_between(t, d - dt.timedelta(days=6), d)
    seg = ["year_id", "quarter_id", "tiny_class", "band"]
    per_store = lines.groupBy(*seg, "store_id").agg(F.sum("qty").alias("net"))
    return per_store.groupBy(*seg).agg(F.count(F.when(F.col("net") > 0, 1)).alias("selling_stores"))


def demand_panel(
    t: RetailTables,
    lo: dt.date = dt.date(2026, 6, 3),
    hi: dt.date = dt.date(2026, 6, 29),
    holidays: tuple[dt.date, ...] = DEFAULT.holidays,
) -> DataFrame:
    """One row per store, SKU and day with a stock record in [lo, hi): stock, sales, weekday, holiday."""
    stores = t.org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    snaps = t.stock_snapshots.where(
        (F.col("snapshot_kind") == "day_end") & (F.col("snapshot_date") >= lit_date(lo)) & (F.col("snapshot_date") < lit_date(hi))
    ).select(F.col("snapshot_date").alias("day_date"), F.col("org_id").alias("store_id"), "sku_id", F.col("on_hand_qty").alias("stock_qty"))
    snaps = snaps.join(stores, "store_id", "left_semi")
    sales = (
        sales_between(t, lo, hi - dt.timedelta(days=1))
        .groupBy(F.col("sale_date").alias("day_date"), "store_id", "sku_id")
        .agg(F.sum("qty").cast("long").alias("sales_qty"))
    )
    panel = snaps.join(sales, ["day_date", "store_id", "sku_id"], "left")
    return panel.select(
        "day_date",
        "store_id",
        "sku_id",
        "stock_qty",
        F.coalesce("sales_qty", F.lit(0)).cast("long").alias("sales_qty"),
        iso_weekday("day_date").alias("weekday"),
        F.col("day_date").isin([lit_date(h) for h in holidays]).alias("is_holiday"),
    )


@memoized
def weekday_weights(t: RetailTables, year: int = 2025) -> DataFrame:
    """Share of a year's sales falling on each ISO weekday for stores, cities, regions and the root.

    Cities and regions weigh their stores by amount (Σ weekday amount ÷ Σ annual over stores
    that sold on that weekday); the root is the plain mean of the store weights.
    """
    owned = store_attributes(t.org_units).where(F.col("store_kind") == "owned").select("store_id", "city_id", "region_id")
    days = store_days(t, dt.date(year, 1, 1), dt.date(year, 12, 31)).join(owned.select("store_id"), "store_id", "left_semi")
    by_day = days.groupBy("store_id", iso_weekday("sale_date").alias("weekday")).agg(F.sum("amount").alias("day_amount"), F.sum("lines").alias("n"))
    annual = by_day.groupBy("store_id").agg(F.sum("day_amount").alias("annual"))
    grid = annual.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    store_w = (
        grid.join(by_day, ["store_id", "weekday"], "left")
        .join(owned, "store_id", "left")
        .withColumn("weight", F.try_divide(F.coalesce("day_amount", F.lit(0)).cast("double"), F.col("annual").cast("double")))
    )
    stores_out = store_w.where(F.col("annual") != 0).select(F.col("store_id").alias("org_id"), F.lit("store").alias("org_level"), "weekday", "weight")
    sold = store_w.where(F.coalesce(F.col("n"), F.lit(0)) > 0)

    # cities and regions in one grouping-sets aggregate over the stores that sold on the weekday
    areas = (
        sold.groupingSets([["city_id", "weekday"], ["region_id", "weekday"]], "city_id", "region_id", "weekday")
        .agg(F.sum("day_amount").alias("num"), F.sum("annual").alias("den"), F.grouping("city_id").alias("_gc"))
        .select(
            F.when(F.col("_gc") == 0, F.col("city_id")).otherwise(F.col("region_id")).alias("org_id"),
            F.when(F.col("_gc") == 0, F.lit("city")).otherwise(F.lit("region")).alias("org_level"),
            "weekday",
            "num",
            "den",
        )
        .where(F.col("org_id").isNotNull() & (F.col("den") != 0))
        .select("org_id", "org_level", "weekday", (F.col("num").cast("double") / F.col("den").cast("double")).alias("weight"))
    )
    root = (
        store_w.groupBy("weekday")
        .agg(F.avg("weight").alias("weight"))
        .select(org_id_value(t.org_units, org_type="root").alias("org_id"), F.lit("root").alias("org_level"), "weekday", "weight")
    )
    return stores_out.unionByName(areas).unionByName(root)
