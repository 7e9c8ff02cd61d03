"""Reports and dimensions taken from reference tables: SKUs, weather cities, calendar, promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.plans.dimensions import dim_product, dim_store
from shelfwise.sources.tables import RetailTables


def dim_sku(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Every SKU of the planned brand with its barcode, colour, size and product attributes."""
    scoped = t.sku_master.where((F.col("brand") == settings.brand) & (F.col("year_id") >= settings.min_year))
    names = "sku_id sku_code product_id product_code product_name color_code color_name size_code size_name year_id quarter_id big_class tiny_class"
    return scoped.select(
        *names.split(), F.coalesce("mictiny_class", "tiny_class").alias("mictiny_class"), "brand", "band", "cost_price", "tag_price", "launch_date"
    )


def city_location(t: RetailTables) -> DataFrame:
    """The places of the weather feed, each once although every delivery repeats them."""
    columns = ["city_id", "place_name", "parent_city", "province", "country", "lat", "lon"]
    return t.read("weather_places").select(*columns).dropDuplicates(["city_id"])


def prior_year_calendar(t: RetailTables) -> DataFrame:
    """Each date with the same ISO week and weekday of the year before.

    Where the year before has no such date, days in January map to its 1 January and days in
    December to its 31 December.
    """
    day = F.col("day_date")
    iso_year = F.year(F.date_add(day, 3 - F.weekday(day)))
    days = t.read("calendar_days").select("day_date", iso_year.alias("y"), F.weekofyear(day).alias("w"), F.weekday(day).alias("d"))
    prior = days.select(F.col("day_date").alias("same_day"), (F.col("y") + 1).alias("y"), "w", "d").distinct()
    last_year = F.year(day) - 1
    edge = F.when(F.month(day) == 1, F.make_date(last_year, F.lit(1), F.lit(1))).when(F.month(day) == 12, F.make_date(last_year, F.lit(12), F.lit(31)))
    return days.join(prior, ["y", "w", "d"], "left").select("day_date", F.coalesce("same_day", edge).alias("prior_date"))


def strict_date(text: Column) -> Column:
    """A yyyyMMdd text as a date; NULL unless it is eight digits that form a real day."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def _known_entries(promotions: DataFrame, column: str, known: DataFrame, name: str) -> DataFrame:
    """Each distinct list of ``column`` with its known entries, ascending."""
    entries = promotions.select(column).distinct().withColumn("_id", F.explode(column))
    kept = entries.join(known, "_id", "left_semi").groupBy(column).agg(F.sort_array(F.collect_set("_id")).alias(name))
    return kept.withColumnRenamed(column, f"_{column}")


def promotion_scope(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Promotions with real dates and with the products and stores that the chain knows."""
    promotions = t.read("promotions")
    products = _known_entries(promotions, "product_list", dim_product(t.sku_master, settings).select(F.col("product_id").alias("_id")), "product_ids")
    stores = _known_entries(promotions, "store_list", dim_store(t.org_units).select(F.col("org_id").alias("_id")), "store_ids")
    joined = promotions.join(products, F.col("product_list") == F.col("_product_list"), "left").join(stores, F.col("store_list") == F.col("_store_list"), "left")
    none = F.array().cast("array<bigint>")
    return joined.select(
        "promo_id", "promo_code", "promo_name", "promo_type", strict_date(F.col("begin_date")).alias("begin_date"), strict_date(F.col("end_date")).alias("end_date"),
        "all_stores", "status", "is_active", F.coalesce("product_ids", none).alias("product_ids"), F.coalesce("store_ids", none).alias("store_ids"),
    )
