"""Stock and sizes of the whole network by city, class and product segment, and the card of each SKC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.ratios import safe_ratio
from shelfwise.functions.text import packed_curve
from shelfwise.operators.relational import latest_per_key, union_all
from shelfwise.plans import facts, stock
from shelfwise.plans.dimensions import dim_product, dim_skc, in_season_skus, store_attributes
from shelfwise.plans.lifecycle import product_age
from shelfwise.plans.sizes import before_after_flags
from shelfwise.sources.tables import RetailTables

SKC = ["product_id", "color_code"]
SEGMENT = ["label", "stage", "year_id", "quarter_id", "band"]
SIZE_CODES = ["2", "3", "4", "5", "6", "7"]
SIZE_NAMES = ["S", "M", "L", "XL", "XXL", "XXXL"]


def skc_class(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Each SKC's class by the model run of D's week, once."""
    rows = facts.model_rows(t, "skc_class", settings.week_start)
    return latest_per_key(rows, SKC, [F.col("output_id").desc()]).select(*SKC, "label", "stage")


def city_target_stock(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Available stock per SKC and city, apart for stores with and without stock targets."""
    stores = store_attributes(t.org_units).select("store_id", "city_id", "is_toc")
    rows = stock.available_stock(t, settings).join(stores, "store_id").join(t.sku_master.select("sku_id", *SKC), "sku_id")
    return rows.groupBy(*SKC, "city_id", "is_toc").agg(F.sum("available_qty").alias("available_qty"))


def stock_by_class(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Stock in the warehouse, in stores and on the road per tiny class of a season, and per product segment."""
    product = dim_product(t.sku_master, settings).select("product_id", "year_id", "quarter_id", "tiny_class", "band")
    rows = stock.network_stock(t, settings).join(product, "product_id", "left")
    sums = [F.sum(c).alias(c) for c in ("warehouse_qty", "store_qty", "transit_qty")]
    classes = rows.groupBy("year_id", "quarter_id", "tiny_class").agg(*sums).withColumn("level", F.lit("class"))
    segments = rows.join(skc_class(t, settings), SKC).groupBy(*SEGMENT).agg(*sums).withColumn("level", F.lit("segment"))
    columns = ["level", "year_id", "quarter_id", "tiny_class", "label", "stage", "band", "warehouse_qty", "store_qty", "transit_qty"]
    return union_all([classes, segments]).select(*columns)


def broken_size_groups(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Stores with broken sizes among those that hold an SKC, per SKC, SKC and city, and product segment."""
    before, _ = before_after_flags(t, settings)
    flags = before.join(store_attributes(t.org_units).select("store_id", "city_id"), "store_id", "left")
    counts = [F.count("*").alias("stocked_count"), F.count_if(~F.col("is_full")).alias("broken_count")]
    cities = flags.groupBy(*SKC, "city_id").agg(*counts)
    sums = [F.sum(c).alias(c) for c in ("stocked_count", "broken_count")]
    skcs = cities.groupBy(*SKC).agg(*sums)
    product = dim_product(t.sku_master, settings).select("product_id", "year_id", "quarter_id", "band")
    segments = skcs.join(skc_class(t, settings), SKC).join(product, "product_id", "left").groupBy(*SEGMENT).agg(*sums)
    levels = [f.withColumn("level", F.lit(name)) for name, f in (("skc", skcs), ("skc_city", cities), ("segment", segments))]
    rate = safe_ratio(F.col("broken_count"), F.col("stocked_count")).alias("broken_rate")
    return union_all(levels).select("level", *SKC, "city_id", *SEGMENT, "stocked_count", "broken_count", rate)


def skc_city_plan_effect(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per SKC and city, the stores that hold it and those with broken sizes, before and after the moves of D+1."""
    cities = store_attributes(t.org_units).select("store_id", "city_id")
    before, after = (f.join(cities, "store_id", "left").withColumn("after", F.lit(late)) for f, late in zip(before_after_flags(t, settings), (False, True), strict=True))
    counts = [
        F.count_if(when & broken).alias(f"{name}_{kind}")
        for name, when in (("before", ~F.col("after")), ("after", F.col("after")))
        for kind, broken in (("total", F.lit(True)), ("broken", ~F.col("is_full")))
    ]
    return before.unionByName(after).groupBy(*SKC, "city_id").agg(*counts).where("after_total > 0")


def skc_detail_card(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per in-season SKC in stock: its names, season and class, its days on sale, and the size curves of
    the warehouse and of all stores, with sizes outside the usual run folded together."""
    orgs = t.org_units.where((F.col("org_code") == settings.central_warehouse) | (F.col("org_type") == "store"))
    sku = in_season_skus(t.sku_master, settings).select("sku_id")
    names = [n for name in SIZE_NAMES for n in (name, name.lower())]
    sized = t.sku_master.join(sku, "sku_id", "left_semi").select(
        "sku_id", *SKC, F.when(F.col("size_code").isin(SIZE_CODES), F.col("size_code")).otherwise("100").alias("code"), F.when(F.col("size_name").isin(names), F.col("size_name")).otherwise("other").alias("name")
    )
    rows = stock.day_end(t, settings.as_of).join(orgs.select("org_id", (F.col("org_type") == "store").alias("store")), "org_id").join(sized, "sku_id")
    sides = {"warehouse": ~F.col("store"), "store": F.col("store")}
    sizes = rows.groupBy(*SKC, "code", "name").agg(*[F.coalesce(F.sum(F.when(mine, F.col("on_hand_qty"))), F.lit(0)).alias(side) for side, mine in sides.items()])
    curves = [x for side in sides for x in (packed_curve(F.col("code").cast("int"), F.col("name"), F.col(side), F.col("code")).alias(f"{side}_curve"), F.sum(side).alias(f"{side}_qty"))]
    cards = sizes.groupBy(*SKC).agg(*curves)
    product = dim_product(t.sku_master, settings).select("product_id", "product_name", "year_id", "quarter_id", "band", "tiny_class")
    joined = cards.join(product, "product_id", "left").join(dim_skc(t.sku_master).select(*SKC, "color_name"), SKC, "left")
    joined = joined.join(skc_class(t, settings), SKC, "left").join(product_age(t, settings).select(*SKC, "days_on_sale"), SKC, "left")
    return joined.select(
        *SKC, "product_name", "color_name", "year_id", "quarter_id", "band", "tiny_class", "label", "warehouse_curve", "warehouse_qty", "store_curve", "store_qty", "days_on_sale"
    )
