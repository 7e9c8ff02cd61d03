"""Forecasts learned from the sales themselves: SKC quantities, store turnover, and the demand that
empty shelves hid."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.operators.relational import materialize
from shelfwise.plans import facts
from shelfwise.plans.dimensions import store_attributes
from shelfwise.plans.features import daily_turnover, day_type, feature_days
from shelfwise.plans.sales import demand_panel, sales_between
from shelfwise.sources.tables import RetailTables

SKC = ["product_id", "color_code"]

MONTH_END = dataclasses.replace(DEFAULT, as_of=dt.date(2026, 5, 31))
WEEKS = 26
# a week counts half as much as the one eight weeks after it
HALF_LIFE = 8
# the weights of all weeks add up to those of this many full ones
EFFECTIVE_WEEKS = 11
# weeks above the median by more than this many deviations are one-off bulk sales
BULK_DEVIATIONS = 5
# bounds that hold four of five normally distributed outcomes
BOUND_DEVIATIONS = 1.28
RECENT_DAYS = 56

LAST_SUNDAY = dataclasses.replace(DEFAULT, as_of=dt.date(2026, 6, 21))
# store-days that a kind of weather needs for half of its measured effect to count
WEATHER_PRIOR = 200


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def weekly_sales(lines: DataFrame, t: RetailTables, day: dt.date) -> DataFrame:
    """Quantities per SKC, scope (``all`` or a region's id) and week before ``day``, the newest first,
    with the days since the first and the last line."""
    ago = F.datediff(lit_date(day), "sale_date")
    week = F.floor(ago / 7)
    sums = [F.sum(F.when(week == i, F.col("qty")).otherwise(0)).alias(f"w{i}") for i in range(WEEKS)]
    regions = store_attributes(t.org_units).select("store_id", "region_id")
    by_region = lines.join(regions, "store_id", "left").groupBy(*SKC, "region_id").agg(*sums, F.max(ago).alias("first_ago"), F.min(ago).alias("last_ago"))
    scoped = by_region.withColumn("scope", F.explode(F.array(F.lit("all"), F.col("region_id").cast("string")))).where("scope is not null")
    totals = scoped.groupBy(*SKC, "scope").agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in range(WEEKS)], F.max("first_ago").alias("first_ago"), F.min("last_ago").alias("last_ago"))
    return totals.select(*SKC, "scope", F.array(*[F.col(f"w{i}").cast("double") for i in range(WEEKS)]).alias("weeks"), "first_ago", "last_ago")


def sales_forecast(t: RetailTables, settings: Settings = MONTH_END) -> DataFrame:
    """Quantities that each recently sold SKC will sell in the 1, 2 and 4 weeks after D, for the whole
    network and each region, with bounds for the longer spans.

    The forecast continues a mean of the last half year's weeks that trusts newer weeks more. Weeks
    before the SKC's first sale don't count. One-off bulk sales are cut to what a busy week brings.
    The bounds follow from how much the weeks vary.
    """
    d = settings.as_of
    series = weekly_sales(sales_between(t, d - dt.timedelta(days=7 * WEEKS - 1), d), t, d)
    selling = series.where((F.col("scope") == "all") & (F.col("last_ago") < RECENT_DAYS)).select(*SKC, ((F.col("first_ago") + 1) / 7).alias("age"))
    is_root = F.col("org_type") == "root"
    orgs = t.org_units.where(F.col("org_type").isin("root", "region")).select("org_id", F.when(is_root, "all").otherwise(F.col("org_id").cast("string")).alias("scope"))
    # by definition every SKC with the root and each of the few regions
    rows = selling.crossJoin(F.broadcast(orgs)).join(series.select(*SKC, "scope", "weeks"), [*SKC, "scope"], "left")
    rows = rows.withColumn("weeks", F.coalesce("weeks", F.array_repeat(F.lit(0.0), WEEKS)))

    count = F.least(F.ceil("age"), F.lit(WEEKS)).cast("int")
    ordered = F.col("ordered")
    middle = (F.get(ordered, F.floor((count - 1) / 2).cast("int")) + F.get(ordered, F.floor(count / 2).cast("int"))) / 2
    rows = rows.withColumn("ordered", F.array_sort(F.slice("weeks", 1, count))).withColumn("median", middle)
    busiest = F.col("median") + BULK_DEVIATIONS * F.sqrt(F.greatest("median", F.lit(0.0)) + 1)
    rows = rows.withColumn("busiest", busiest).withColumn("usual", F.transform("weeks", lambda q: F.least(q, F.col("busiest"))))

    def decay(i: Column) -> Column:
        return F.pow(F.lit(0.5), i / HALF_LIFE)

    # the week of the first sale counts by the part of it that the SKC was on sale
    trust = F.transform("weeks", lambda _, i: decay(i) * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("age") - i)))
    rows = rows.withColumn("trust", trust).withColumn("total_trust", F.greatest(_sum(F.col("trust")), F.lit(0.5)))
    level = F.greatest(_sum(F.transform("usual", lambda q, i: q * decay(i))) / F.col("total_trust"), F.lit(0.0))
    rows = rows.withColumn("level", level)
    squares = F.zip_with("usual", "trust", lambda q, w: w * F.pow(q - F.col("level"), 2))
    rows = rows.withColumn("variance", F.greatest(_sum(squares) / F.col("total_trust"), F.col("level")))

    def bound(weeks: int, sign: int) -> Column:
        # the weeks themselves vary, and so does the mean that they are forecast from
        deviation = F.sqrt(F.col("variance") * (weeks + weeks * weeks / EFFECTIVE_WEEKS))
        return F.greatest(weeks * F.col("level") + sign * BOUND_DEVIATIONS * deviation, F.lit(0.0))

    return rows.select(
        *SKC,
        "org_id",
        F.col("level").alias("one_week_qty"),
        (2 * F.col("level")).alias("two_week_qty"),
        (4 * F.col("level")).alias("four_week_qty"),
        bound(2, -1).alias("two_week_low"),
        bound(2, 1).alias("two_week_high"),
        bound(4, -1).alias("four_week_low"),
        bound(4, 1).alias("four_week_high"),
    )


def weather_kinds(t: RetailTables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Kind of weather per city and day: dry or wet, and cold, mild or warm; unknown parts are NULL."""
    hours = facts.load_weather(t).where(F.col("weather_date").between(lit_date(lo), lit_date(hi)))
    days = hours.groupBy("city_id", "weather_date").agg(F.avg("temperature").alias("temperature"), F.avg("precipitation").alias("rain"))
    warmth = F.when(F.col("temperature") < 5, "cold").when(F.col("temperature") < 22, "mild").when(F.col("temperature") >= 22, "warm")
    wetness = F.when(F.col("rain") < 0.2, "dry").when(F.col("rain") >= 0.2, "wet")
    return days.select("city_id", F.col("weather_date").alias("day_date"), F.concat(wetness, F.lit(" "), warmth).alias("weather"))


def turnover_forecast(t: RetailTables, settings: Settings = LAST_SUNDAY) -> DataFrame:
    """Turnover to expect per store on each of the seven days after D, if the store sells at all.

    The store's median of the past year for the type of day, so that rare bulk sales don't raise it,
    times the effect that the day's kind of weather had on all stores. Days without known weather take
    the median as it is.
    """
    d = settings.as_of
    past = daily_turnover(t, settings).where(F.col("turnover").isNotNull()).withColumn("turnover", F.col("turnover").cast("double"))
    usual = past.groupBy("store_id", "day_type").agg(F.greatest(F.percentile_approx("turnover", 0.5, settings.quantile_accuracy), F.lit(0.0)).alias("usual"))
    cities = store_attributes(t.org_units).select("store_id", "city_id")
    weather = weather_kinds(t, d - dt.timedelta(days=365), d + dt.timedelta(days=7))

    ratios = past.join(usual.where("usual > 0"), ["store_id", "day_type"]).join(cities, "store_id").join(weather, ["city_id", "day_date"]).where("weather is not null")
    measured = ratios.groupBy("weather").agg(F.percentile_approx(F.col("turnover") / F.col("usual"), 0.5, settings.quantile_accuracy).alias("ratio"), F.count("*").alias("days"))
    effects = measured.select("weather", ((F.col("ratio") * F.col("days") + WEATHER_PRIOR) / (F.col("days") + WEATHER_PRIOR)).alias("effect"))

    days = feature_days(t, settings).where("horizon_day > 0").select("store_id", F.col("feature_date").alias("day_date"), day_type(F.col("feature_date")).alias("day_type"))
    known = days.join(usual, ["store_id", "day_type"]).join(cities, "store_id", "left").join(weather, ["city_id", "day_date"], "left")
    # six kinds of weather at most
    expected = known.join(F.broadcast(effects), "weather", "left")
    forecast = F.greatest(F.col("usual") * F.coalesce("effect", F.lit(1.0)), F.lit(0.0))
    return expected.select("store_id", F.col("day_date").alias("feature_date"), forecast.alias("forecast_turnover"))


# days of average sales that a SKU's own sales are weighed against
SKU_PRIOR_DAYS = 5


def demand_recovery(t: RetailTables, lo: dt.date = dt.date(2026, 6, 3), hi: dt.date = dt.date(2026, 6, 29)) -> DataFrame:
    """The demand panel of [lo, hi) with the demand of each day, also of those without stock.

    On days in stock, demand is what was sold. For the others it is what the store would have sold of
    the SKU: its own sales on the days in stock, weighed against what the store's and the SKU's sales
    elsewhere let expect. The more such expectations miss, the more the own sales count. Days on which
    the whole network sells more count for more. Demand is never below the day's sales.
    """
    panel = materialize(demand_panel(t, lo, hi).select("day_date", "store_id", "sku_id", "stock_qty", "sales_qty"))
    stocked = panel.where("stock_qty > 0")
    overall = stocked.agg(F.avg("sales_qty")).first()[0] or 0.0
    if overall <= 0:
        return panel.withColumn("demand_qty", F.when(F.col("stock_qty") > 0, F.col("sales_qty")).otherwise(F.greatest("sales_qty", F.lit(0))).cast("double"))
    days = stocked.groupBy("day_date").agg((F.greatest(F.avg("sales_qty"), F.lit(0.0)) / overall).alias("pull"))
    own = stocked.join(F.broadcast(days), "day_date").groupBy("store_id", "sku_id").agg(F.sum("sales_qty").alias("sold"), F.sum("pull").alias("exposure"))
    own = materialize(own)
    stores = own.groupBy("store_id").agg((F.sum("sold") / F.sum("exposure")).alias("store_rate"))
    skus = own.groupBy("sku_id").agg(((F.sum("sold") + SKU_PRIOR_DAYS * overall) / (F.sum("exposure") + SKU_PRIOR_DAYS)).alias("sku_rate"))
    mean = F.greatest(F.coalesce("store_rate", F.lit(overall)) * F.coalesce("sku_rate", F.lit(overall)) / overall, F.lit(0.0))

    # gamma-distributed rates: how far the pairs' sales lie from their expectation, beyond chance
    expected = own.join(stores, "store_id").join(skus, "sku_id").withColumn("expected", mean * F.col("exposure"))
    chance = F.greatest("sold", F.lit(0))
    excess, square = expected.agg(F.sum(F.pow(F.col("sold") - F.col("expected"), 2) - chance), F.sum(F.pow("expected", 2))).first()
    shape = min(max(square / excess, 0.1), 100.0) if excess and excess > 0 else 100.0

    missing = panel.where("stock_qty <= 0 or stock_qty is null").join(own, ["store_id", "sku_id"], "left").join(stores, "store_id", "left").join(skus, "sku_id", "left").join(F.broadcast(days), "day_date", "left")
    rate = mean * (F.greatest(F.coalesce("sold", F.lit(0)), F.lit(0)) + shape) / (mean * F.coalesce("exposure", F.lit(0.0)) + shape)
    demand = F.greatest(rate * F.coalesce("pull", F.lit(1.0)), F.col("sales_qty").cast("double"), F.lit(0.0))
    return stocked.withColumn("demand_qty", F.col("sales_qty").cast("double")).unionByName(missing.select(*panel.columns, demand.alias("demand_qty")))
