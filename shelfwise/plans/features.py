"""Store turnover features: daily turnover with day types, interquartile outlier removal,
hourly turnover profiles, turnover-weighted weather, recent means and the feature rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import iso_weekday, lit_date, utc_hour
from shelfwise.operators.memo import memoized
from shelfwise.operators.quantiles import null_outside_fences, quartile_fences, within_fences
from shelfwise.plans import facts
from shelfwise.plans.dimensions import store_attributes
from shelfwise.plans.sales import sales_between
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

HORIZON_DAYS = 8


def day_type(day: F.Column) -> F.Column:
    return F.when(iso_weekday(day) >= 6, F.lit("weekend")).otherwise(F.lit("weekday"))


@memoized
def daily_turnover(t: RetailTables, settings: Settings = DEFAULT, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Turnover per trading store and date of [lo, hi] with its day type; NULL on days without sales.

    The store-day spine comes from each store's trading span (a per-store date sequence),
    then the day's amount is left-joined; no store × calendar product is formed.
    """
    hi = hi or settings.as_of
    lo = lo or hi - dt.timedelta(days=365)
    stores = store_attributes(t.org_units).where(
        (F.col("first_bill_date") <= lit_date(hi)) & (F.col("last_bill_date").isNull() | (F.col("last_bill_date") >= lit_date(lo)))
    )
    start = F.greatest(F.col("first_bill_date"), lit_date(lo))
    stop = F.least(F.coalesce(F.col("last_bill_date"), lit_date(hi)), lit_date(hi))
    spine = stores.where(start <= stop).select("store_id", F.explode(F.sequence(start, stop)).alias("day_date"))
    amounts = (
        sales_between(t, lo, hi)
        .groupBy("store_id", F.col("sale_date").alias("day_date"))
        .agg(F.sum("line_amount").cast(SUM_MONEY).alias("turnover"))
    )
    return spine.join(amounts, ["store_id", "day_date"], "left").select(
        "store_id", "day_date", day_type(F.col("day_date")).alias("day_type"), "turnover"
    )


def iqr_outliers(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Daily turnover without values outside the per-(store, day type) fences Q1 − k·IQR, Q3 + k·IQR."""
    daily = daily_turnover(t, settings).where(F.col("turnover").isNotNull())
    keys = ["store_id", "day_type"]
    fences = quartile_fences(daily, keys, "turnover", settings.iqr_k, settings.quantile_accuracy)
    kept = within_fences(daily, fences, keys, "turnover")
    return kept.select("store_id", "day_type", "day_date", "turnover", F.col("q1").cast(SUM_MONEY).alias("q1"), F.col("q3").cast(SUM_MONEY).alias("q3"))


@memoized
def hourly_profile(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and hour, the share of a typical trading day's turnover over the past year.

    Each trading day contributes a value for all 24 hours (0 when nothing sold); values
    outside the store-hour fences become NULL before averaging. Shares divide by the sum of
    the 24 averages (1 when that is 0); one undefined hour leaves the whole store undefined.
    """
    d = settings.as_of
    lines = sales_between(t, d - dt.timedelta(days=365), d).where(F.col("sold_at").isNotNull())
    by_hour = lines.groupBy("store_id", F.col("sale_date").alias("day_date"), utc_hour("sold_at").alias("hour")).agg(
        F.sum("line_amount").alias("amount")
    )
    days = by_hour.select("store_id", "day_date").distinct()
    grid = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    values = grid.join(by_hour, ["store_id", "day_date", "hour"], "left").select(
        "store_id", "day_date", "hour", F.coalesce("amount", F.lit(0)).cast(SUM_MONEY).alias("value")
    )
    keys = ["store_id", "hour"]
    fences = quartile_fences(values, keys, "value", settings.iqr_k, settings.quantile_accuracy)
    cleaned = null_outside_fences(values, fences, keys, "value")
    avg = cleaned.groupBy("store_id", "hour").agg(F.avg(F.col("value").cast("double")).alias("avg_turnover"))
    store = Window.partitionBy("store_id")
    total = F.sum("avg_turnover").over(store)
    any_null = F.max(F.col("avg_turnover").isNull().cast("int")).over(store) == 1
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return avg.select("store_id", "hour", "avg_turnover", F.when(any_null, F.lit(None)).otherwise(F.col("avg_turnover") / denom).alias("share"))


@memoized
def weighted_weather(t: RetailTables, settings: Settings = DEFAULT, days: int = 8) -> DataFrame:
    """Per store and day of D…D+7, temperature and precipitation weighted by hourly turnover shares."""
    d = settings.as_of
    profile = hourly_profile(t, settings).select("store_id", "hour", "share")
    stores = store_attributes(t.org_units).select("store_id", "city_id")
    weather = facts.load_weather(t).where(
        (F.col("weather_date") >= lit_date(d)) & (F.col("weather_date") <= lit_date(d + dt.timedelta(days=days - 1)))
    )
    prof = profile.join(stores, "store_id", "inner")
    cells = prof.join(weather, ["city_id", "hour"], "left")
    dated = prof.select("store_id", "city_id").distinct().join(weather.select("city_id", "weather_date").distinct(), "city_id", "inner")
    per_hour = cells.where(F.col("weather_date").isNotNull())
    agg = per_hour.groupBy("store_id", "weather_date").agg(
        F.sum(F.col("share") * F.col("temperature")).alias("t"),
        F.sum(F.col("share") * F.col("precipitation")).alias("p"),
        F.count(F.when(F.col("share").isNotNull() & F.col("temperature").isNotNull(), 1)).alias("nt"),
        F.count(F.when(F.col("share").isNotNull() & F.col("precipitation").isNotNull(), 1)).alias("np"),
    )
    out = dated.select("store_id", "weather_date").distinct().join(agg, ["store_id", "weather_date"], "left")
    return out.select(
        "store_id",
        "weather_date",
        F.when(F.col("nt") == 24, F.col("t")).alias("temp_weighted"),
        F.when(F.col("np") == 24, F.col("p")).alias("precip_weighted"),
    )


@memoized
def recent_means(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and day type: mean turnover of the newest 3 and 7 clean days before D."""
    d = settings.as_of
    daily = daily_turnover(t, settings).where(F.col("turnover").isNotNull() & (F.col("day_date") < lit_date(d)))
    keys = ["store_id", "day_type"]
    newest = Window.partitionBy(*keys).orderBy(F.col("day_date").desc())
    last30 = daily.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= 30).drop("_rn")
    fences = quartile_fences(last30, keys, "turnover", settings.iqr_k, settings.quantile_accuracy)
    kept = within_fences(last30, fences, keys, "turnover")
    ranked = kept.withColumn("_rn", F.row_number().over(newest))
    v = F.col("turnover").cast("double")
    return ranked.groupBy(*keys).agg(
        F.avg(F.when(F.col("_rn") <= 3, v)).alias("mean_3"), F.avg(F.when(F.col("_rn") <= 7, v)).alias("mean_7")
    )


def feature_days(t: RetailTables, settings: Settings = DEFAULT, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The days D…D+horizon−1 of each store with recent means for their day type."""
    means = recent_means(t, settings).where((F.col("mean_3") >= 0) & (F.col("mean_7") >= 0))
    dates = t.spark.range(horizon).select(F.col("id").cast("int").alias("horizon_day"), F.date_add(lit_date(settings.as_of), F.col("id").cast("int")).alias("feature_date"))
    dates = dates.withColumn("day_type", day_type(F.col("feature_date")))
    return means.join(F.broadcast(dates), "day_type", "inner")


def turnover_features(t: RetailTables, settings: Settings = DEFAULT, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Feature rows per store for D…D+horizon−1: day type, known turnover, weighted weather, recent means."""
    d = settings.as_of
    rows = feature_days(t, settings, horizon)
    turnover = daily_turnover(t, settings).select("store_id", F.col("day_date").alias("feature_date"), "turnover")
    weather = weighted_weather(t, settings, horizon).withColumnRenamed("weather_date", "feature_date")
    out = rows.join(turnover, ["store_id", "feature_date"], "left").join(weather, ["store_id", "feature_date"], "left")
    return out.select(
        "store_id",
        "feature_date",
        "horizon_day",
        "day_type",
        F.when(F.col("feature_date") <= lit_date(d), F.col("turnover")).cast(SUM_MONEY).alias("turnover"),
        "temp_weighted",
        "precip_weighted",
        "mean_3",
        "mean_7",
    )
