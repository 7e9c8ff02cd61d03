"""Dimensions: org tree, stores, products, colours, assortment, rules, calendars, credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.functions.text import size_order
from shelfwise.operators.broadcast import small_dimension
from shelfwise.operators.memo import memoized

LEVELS = {"store": 1, "city": 2, "region": 3, "root": 4, "warehouse": 0}


@memoized
def org_hierarchy(org_units: DataFrame) -> DataFrame:
    """Each org's level, ':'-joined code and name paths from the region down, and ancestors.

    The tree has a fixed depth (root → region → city → store), so the ancestors come from
    three self-joins on the small org table instead of a recursive walk. An org's own id
    counts as its city or region when it is of that type.
    """
    base = org_units.select("org_id", "org_code", "org_name", "org_type", "parent_id")
    node = F.struct("org_id", "org_code", "org_name", "org_type")
    p1 = base.select(F.col("org_id").alias("p1_id"), F.col("parent_id").alias("p1_parent"), node.alias("p1"))
    p2 = base.select(F.col("org_id").alias("p2_id"), F.col("parent_id").alias("p2_parent"), node.alias("p2"))
    p3 = base.select(F.col("org_id").alias("p3_id"), node.alias("p3"))
    tree = (
        base.withColumn("self", node)
        .join(p1, F.col("parent_id") == F.col("p1_id"), "left")
        .join(p2, F.col("p1_parent") == F.col("p2_id"), "left")
        .join(p3, F.col("p2_parent") == F.col("p3_id"), "left")
    )
    chain = F.filter(
        F.array(F.col("p3"), F.col("p2"), F.col("p1"), F.col("self")),
        lambda n: n.isNotNull() & (n["org_type"] != F.lit("root")),
    )
    chain = F.when(F.col("org_type") == "warehouse", F.array(F.col("self"))).otherwise(chain)
    is_root = F.col("org_type") == "root"

    def ancestor(kind: str):
        found = F.filter(chain, lambda n: n["org_type"] == F.lit(kind))
        return F.when(F.size(found) > 0, found[0]["org_id"])

    level = F.create_map(*[x for k, v in LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return small_dimension(tree.select(
        "org_id",
        "org_type",
        level[F.col("org_type")].cast("int").alias("level"),
        F.when(~is_root, F.array_join(F.transform(chain, lambda n: n["org_code"]), ":")).alias("code_path"),
        F.when(~is_root, F.array_join(F.transform(chain, lambda n: n["org_name"]), ":")).alias("name_path"),
        ancestor("region").alias("region_id"),
        ancestor("city").alias("city_id"),
    ))


@memoized
def dim_store(org_units: DataFrame) -> DataFrame:
    """Stores and warehouses flattened with city, region, kind, open state, zone and flags."""
    tree = org_hierarchy(org_units).select("org_id", "region_id", F.col("city_id").alias("tree_city_id"))
    orgs = org_units.where(F.col("org_type").isin("store", "warehouse")).join(tree, "org_id", "left")
    is_store = F.col("org_type") == "store"
    is_franchise = F.coalesce(F.col("store_kind") == "franchise", F.lit(False))
    return orgs.select(
        "org_id",
        "org_code",
        is_store.alias("is_store"),
        F.when(is_store, F.col("first_bill_date").isNotNull() & F.col("last_bill_date").isNull())
        .otherwise(F.lit(True))
        .alias("is_open"),
        F.when(is_store, F.coalesce("tree_city_id", "city_id")).alias("city_id"),
        F.when(is_store, F.col("region_id")).alias("region_id"),
        is_franchise.alias("is_franchise"),
        (is_store & ~is_franchise).alias("is_target_store"),
        F.when(is_store & (F.col("store_kind") == "owned"), F.col("zone_name")).alias("zone_name"),
        "is_toc",
        "dealer_id",
    )


@memoized
def store_attributes(org_units: DataFrame) -> DataFrame:
    """Stores with raw attributes plus tree ancestors, for jobs that filter on them."""
    tree = org_hierarchy(org_units).select("org_id", "region_id", F.col("city_id").alias("tree_city_id"))
    stores = org_units.where(F.col("org_type") == "store").join(tree, "org_id", "left")
    return small_dimension(stores.select(
        F.col("org_id").alias("store_id"),
        F.col("org_code").alias("store_code"),
        "store_kind",
        F.coalesce("tree_city_id", "city_id").alias("city_id"),
        "region_id",
        "first_bill_date",
        "last_bill_date",
        (F.col("first_bill_date").isNotNull() & F.col("last_bill_date").isNull()).alias("is_open"),
        "is_toc",
        "zone_name",
        "dealer_id",
        "dealer_discount",
        "credit_threshold",
        "available_credit",
        "delivery_mask",
        "comp_since",
    ))


def org_id_of(org_units: DataFrame, code: str) -> DataFrame:
    """The one-row frame holding the id of the org with this code."""
    return org_units.where(F.col("org_code") == code).select("org_id")


def org_id_value(org_units: DataFrame, code: str | None = None, org_type: str | None = None):
    """The id of the org with this code (or of the one org of this type) as a scalar
    subquery column, for attaching a single id to every row without a join."""
    cond = F.lit(True)
    if code is not None:
        cond = cond & (F.col("org_code") == code)
    if org_type is not None:
        cond = cond & (F.col("org_type") == org_type)
    return org_units.where(cond).agg(F.max("org_id")).scalar()


@memoized
def skus(sku_master: DataFrame) -> DataFrame:
    """SKUs with the derived fields most jobs need (micro class fallback, numeric size order)."""
    return small_dimension(sku_master.select(
        "sku_id",
        "sku_code",
        "product_id",
        "color_code",
        "color_name",
        "size_code",
        "size_name",
        size_order("size_code").alias("size_order"),
        "year_id",
        "quarter_id",
        "big_class",
        "tiny_class",
        F.coalesce("mictiny_class", "tiny_class").alias("micro_class"),
        "band",
        "brand",
        "tag_price",
        "otb_qty",
        "is_active",
        "substitutes",
    ))


def dim_product(sku_master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per in-scope product: season, classes (micro falls back to tiny), band, prices.

    Product attributes repeat on every SKU; the largest non-NULL value is taken so the
    result does not depend on row order when a SKU carries a gap.
    """
    scoped = sku_master.where((F.col("brand") == settings.brand) & (F.col("year_id") >= settings.min_year))
    return scoped.groupBy("product_id").agg(
        F.max("product_code").alias("product_code"),
        F.max("product_name").alias("product_name"),
        F.max("year_id").alias("year_id"),
        F.max("quarter_id").alias("quarter_id"),
        F.max("big_class").alias("big_class"),
        F.max("tiny_class").alias("tiny_class"),
        F.max(F.coalesce("mictiny_class", "tiny_class")).alias("mictiny_class"),
        F.max("band").alias("band"),
        F.max("tag_price").alias("tag_price"),
        F.max("otb_qty").alias("otb_qty"),
        F.count(F.lit(1)).cast("int").alias("sku_count"),
        F.countDistinct("color_code").cast("int").alias("skc_count"),
    )


def dim_skc(sku_master: DataFrame) -> DataFrame:
    """One row per product and colour: colour name, size count and size list in size order."""
    sized = sku_master.select(
        "product_id", "color_code", "color_name", "size_code", "size_name", "is_active", size_order("size_code").alias("o")
    )
    return sized.groupBy("product_id", "color_code").agg(
        F.max("color_name").alias("color_name"),
        F.countDistinct("size_code").cast("int").alias("size_count"),
        F.array_join(
            F.transform(F.array_sort(F.collect_set(F.struct("o", "size_name"))), lambda e: e["size_name"]), ","
        ).alias("size_list"),
        F.count(F.when(F.col("is_active") == "Y", 1)).cast("int").alias("active_sizes"),
    )


@memoized
def in_season_products(sku_master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Products of the active seasons, in brand, with at least one active SKU."""
    seasons = None
    for year, quarter in settings.active_seasons:
        cond = (F.col("year_id") == year) & (F.col("quarter_id") == quarter)
        seasons = cond if seasons is None else seasons | cond
    if seasons is None:
        seasons = F.lit(False)
    return small_dimension(
        sku_master.where(seasons & (F.col("brand") == settings.brand) & (F.col("is_active") == "Y")).select("product_id").distinct()
    )


@memoized
def in_season_skus(sku_master: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """SKUs (with SKC and class attributes) of in-season products."""
    return skus(sku_master).join(in_season_products(sku_master, settings), "product_id", "left_semi")


def target_assortment(sku_master: DataFrame, org_units: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """In-season products once per region, dated D.

    The result is by definition every in-season product paired with every region; regions
    are a handful of rows of the org table, broadcast to the product rows.
    """
    regions = org_units.where(F.col("org_type") == "region").select(F.col("org_id").alias("region_id"))
    return (
        in_season_products(sku_master, settings)
        .crossJoin(F.broadcast(regions))
        .select(lit_date(settings.as_of).alias("day_date"), "product_id", "region_id")
    )


@memoized
def store_move_status(store_rules: DataFrame, org_units: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Move rules in force on D+1 decoded to not-in / not-out flags, one row per distinct pair."""
    d1, d = lit_date(settings.decision_date), lit_date(settings.as_of)
    stores = org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    status = F.col("store_status")
    rules = store_rules.where(
        (F.col("rule_kind") == "move")
        & (F.col("effective") == "true")
        & status.isin("in_only", "out_only", "no_move")
        & (F.col("start_date") <= d1)
        & (F.col("end_date").isNull() | (F.col("end_date") > d))
    ).join(stores, "store_id", "left_semi")
    return (
        rules.select(
            "store_id",
            F.when(status == "in_only", "0").otherwise("1").alias("not_in"),
            F.when(status == "out_only", "0").otherwise("1").alias("not_out"),
        )
        .distinct()
        .withColumn("decision_date", d1)
    )


@memoized
def store_skc_blocklist(store_rules: DataFrame, sku_master: DataFrame, org_units: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Approved, active pauses expanded to the (store, SKC) pairs that receive nothing on D+1.

    A store-wide pause expands to every SKC of the catalogue and a product pause to its
    colours; a pause of one SKC holds even if the catalogue lacks it. The catalogue's SKC list is joined, never a store × SKU grid of the facts.
    """
    today = lit_date(settings.decision_date)
    pauses = store_rules.where(
        (F.col("rule_kind") == "pause")
        & (F.col("effective") == "true")
        & (F.col("approved") == "Y")
        & (F.col("is_closed") == "N")
        & (F.col("start_date") < today)
        & (F.col("end_date").isNull() | (today < F.col("end_date")))
    ).select("store_id", "product_id", "color_code")
    skcs = sku_master.select("product_id", "color_code").distinct()
    # one equi-join per pause scope instead of one join on an OR condition, which Spark could
    # only run as a nested loop over pauses × SKCs
    store_wide = pauses.where(F.col("product_id").isNull()).select("store_id").distinct().crossJoin(skcs)
    whole_product = pauses.where(F.col("product_id").isNotNull() & F.col("color_code").isNull()).select("store_id", "product_id").join(
        skcs, "product_id"
    )
    one_skc = pauses.where(F.col("product_id").isNotNull() & F.col("color_code").isNotNull())
    cols = ["store_id", "product_id", "color_code"]
    return store_wide.select(*cols).unionByName(whole_product.select(*cols)).unionByName(one_skc.select(*cols)).distinct()


def franchise_credit(org_units: DataFrame) -> DataFrame:
    """Franchise stores with their dealer's discount, threshold, available credit and qualification."""
    return org_units.where((F.col("org_type") == "store") & (F.col("store_kind") == "franchise")).select(
        F.col("org_id").alias("store_id"),
        "dealer_id",
        "dealer_discount",
        "credit_threshold",
        "available_credit",
        (F.col("available_credit") >= F.col("credit_threshold")).alias("qualifies"),
    )


def delivery_day_char(settings: Settings = DEFAULT):
    """The delivery-mask character for D+1's ISO weekday (NULL when the mask is too short)."""
    w = settings.decision_date.isoweekday()
    mask = F.col("delivery_mask")
    return F.when(F.length(mask) >= w, F.substring(mask, w, 1))


def replenish_calendar(org_units: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stores served on D+1: owned on mask 'N', franchise on 'Y' with qualifying credit."""
    c = delivery_day_char(settings)
    owned = (F.col("store_kind") == "owned") & (c == "N")
    franchise = (
        (F.col("store_kind") == "franchise")
        & (c == "Y")
        & F.coalesce(F.col("available_credit") >= F.col("credit_threshold"), F.lit(False))
    )
    return org_units.where((F.col("org_type") == "store") & F.coalesce(owned | franchise, F.lit(False))).select(
        lit_date(settings.decision_date).alias("day_date"), F.col("org_id").alias("store_id"), "store_kind"
    )


@memoized
def store_display_rank(org_units: DataFrame) -> DataFrame:
    """A display order of stores by region code, zone, city code and store code.

    Stores are a reference table (thousands of rows), so one ordered window over them is a
    single small task; NULL zones sort last.
    """
    stores = store_attributes(org_units)
    codes = org_units.select("org_id", "org_code")
    region = codes.select(F.col("org_id").alias("region_id"), F.col("org_code").alias("region_code"))
    city = codes.select(F.col("org_id").alias("city_id"), F.col("org_code").alias("city_code"))
    df = stores.join(region, "region_id", "left").join(city, "city_id", "left")
    w = Window.orderBy(
        F.col("region_code").asc_nulls_last(),
        F.col("zone_name").asc_nulls_last(),
        F.col("city_code").asc_nulls_last(),
        F.col("store_code").asc_nulls_last(),
    )
    return df.select(
        "store_id", "region_code", "zone_name", "city_code", "store_code", F.rank().over(w).cast("int").alias("display_rank")
    )
