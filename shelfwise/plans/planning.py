"""Replenishment and transfer planning: stock allocation with substitutes, the franchise
credit check, capped order lines, transfer orders, the target-inventory feed, city flows,
package routes and the planner's worksheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.functions.text import packed_curve, route_refno, size_order
from shelfwise.operators.allocation import fill_by_remaining_skc_stock, fill_in_order
from shelfwise.operators.graph import connected_components
from shelfwise.operators.memo import memoized
from shelfwise.operators.relational import materialize
from shelfwise.plans import facts, stock
from shelfwise.plans.dimensions import (
    dim_store,
    delivery_day_char,
    franchise_credit,
    org_hierarchy,
    org_id_of,
    store_attributes,
    store_move_status,
    store_skc_blocklist,
)
from shelfwise.plans.sales import sales_between
from shelfwise.session import checkpoint_dir
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

SKC = ["product_id", "color_code"]

ALLOCATION_SCHEMA = StructType(
    [
        StructField("output_id", LongType()),
        StructField("store_id", LongType()),
        StructField("requested_sku_id", LongType()),
        StructField("sku_id", LongType()),
        StructField("priority", IntegerType()),
        StructField("alloc_qty", IntegerType()),
    ]
)


def candidate_list(main: Column, substitutes: Column) -> Column:
    """The main SKU (priority 0) followed by its substitutes by priority, then SKU id."""
    ordered = F.array_sort(F.transform(F.coalesce(substitutes, F.array()), lambda s: F.struct(s["priority"].alias("p"), s["sku_id"].alias("s"))))
    subs = F.transform(ordered, lambda s: F.struct(s["s"].alias("sku_id"), s["p"].alias("priority")))
    first = F.array(F.struct(main.alias("sku_id"), F.lit(0).alias("priority")))
    return F.concat(first, subs)


@memoized
def replenish_requests(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """D's current replenishment requests with their candidate SKUs."""
    rows = facts.model_rows(t, "replenish", settings.as_of)
    subs = t.sku_master.select(F.col("sku_id").alias("requested_sku_id"), "substitutes")
    reqs = rows.select(
        "output_id",
        F.col("send_org_id"),
        F.col("receive_org_id").alias("store_id"),
        F.col("sku_id").alias("requested_sku_id"),
        F.coalesce("qty", F.lit(0)).alias("need"),
    ).join(subs, "requested_sku_id", "left")
    return reqs.withColumn("has_substitutes", F.coalesce(F.size("substitutes") > 0, F.lit(False))).withColumn(
        "candidates", candidate_list(F.col("requested_sku_id"), F.col("substitutes"))
    )


def _grouped_allocation(requests: DataFrame, pools: DataFrame, group: str, fill) -> DataFrame:
    """Run a pandas fill per independent group (requests and pools cogrouped on ``group``)."""
    req_cols = [F.col(c) for c in ("output_id", "store_id", "requested_sku_id", "need", "candidates")]
    pool_cols = [F.col(c) for c in pools.columns if c != group]

    def run(reqs, pls):
        if len(reqs) == 0:
            import pandas as pd

            return pd.DataFrame(columns=[f.name for f in ALLOCATION_SCHEMA.fields])
        out = fill(reqs, pls)
        return out.astype({"output_id": "int64", "store_id": "int64", "requested_sku_id": "int64", "sku_id": "int64", "priority": "int32", "alloc_qty": "int32"})

    left = requests.select(*req_cols, F.col(group).alias("_req_group"))
    right = pools.select(*pool_cols, F.col(group).alias("_pool_group"))
    return left.groupBy("_req_group").cogroup(right.groupBy("_pool_group")).applyInPandas(run, ALLOCATION_SCHEMA)


@memoized
def allocate_replenishment(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Fill D+1 replenishment requests from central-warehouse stock, main SKU first, then substitutes.

    Requests whose SKU has no substitutes pass through whole. The others draw on shared
    per-SKU pools in output_id order, so requests coupled through a common SKU must be
    filled in sequence: the SKU graph of requests and candidates is split into connected
    components, and each component is filled independently, in parallel, by one pandas
    group. Components are substitute families, so a group never holds more than the
    requests of one family.
    """
    reqs = replenish_requests(t, settings)
    passthrough = reqs.where(~F.col("has_substitutes") & (F.col("need") > 0)).select(
        "output_id",
        "store_id",
        "requested_sku_id",
        F.col("requested_sku_id").alias("sku_id"),
        F.lit(0).cast("int").alias("priority"),
        F.col("need").cast("int").alias("alloc_qty"),
    )
    split = reqs.where(F.col("has_substitutes"))
    cands = split.select("requested_sku_id", F.explode("candidates").alias("c")).select(
        F.col("requested_sku_id").alias("src"), F.col("c.sku_id").alias("dst")
    )
    checkpoint_dir(t.spark)
    comps = connected_components(cands)
    wh = org_id_of(t.org_units, settings.central_warehouse)
    wh_stock = (
        stock.day_end(t, settings.as_of)
        .join(F.broadcast(wh), "org_id", "left_semi")
        .groupBy("sku_id")
        .agg(F.sum(F.coalesce("allocatable_qty", F.lit(0))).alias("stock"))
    )
    pools = comps.select(F.col("node").alias("sku_id"), "component").join(wh_stock, "sku_id", "left").select(
        "sku_id", F.coalesce("stock", F.lit(0)).alias("stock"), "component"
    )
    split = split.join(comps.select(F.col("node").alias("requested_sku_id"), "component"), "requested_sku_id", "inner")
    filled = _grouped_allocation(split, pools, "component", fill_in_order)
    # the allocation feeds the credit check and both order jobs: materialise it once in the
    # shared checkpoint folder so the pandas stage runs once and later stages survive
    # executor loss without recomputing it
    return materialize(passthrough.unionByName(filled))


def independent_transfers(reqs: DataFrame, pools: DataFrame, sku: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each sender's requests and stock into groups that share no SKC.

    A request depends on the stock of its candidates and on what is left of their SKCs, so requests
    that reach a common SKC, directly or through others, must be filled in sequence. All others are
    independent, also at the same sender. Adds ``part`` to both frames. Left out are requests without
    a sender or for SKUs outside the catalogue, which get nothing, and stock that nobody asks for.
    """
    reqs = reqs.where("sender is not null")
    node = F.concat_ws("|", F.col("sender").cast("string"), "skc")
    wanted = reqs.select("sender", "requested_sku_id", "candidates").distinct()
    reached = wanted.select("sender", "requested_sku_id", F.explode("candidates.sku_id").alias("sku_id")).join(sku, "sku_id")
    asked = sku.select(F.col("sku_id").alias("requested_sku_id"), F.col("skc").alias("_asked"))
    links = reached.join(asked, "requested_sku_id").select(F.concat_ws("|", F.col("sender").cast("string"), "_asked").alias("src"), node.alias("dst"))
    parts = connected_components(links.distinct()).select(F.col("node").alias("_node"), F.col("component").alias("part"))
    of_requests = reqs.join(sku.withColumnRenamed("sku_id", "requested_sku_id"), "requested_sku_id").withColumn("_node", node)
    return of_requests.join(parts, "_node").drop("_node", "skc"), pools.withColumn("_node", node).join(parts, "_node").drop("_node")


def allocate_transfers(t: RetailTables, settings: Settings = DEFAULT, run_date: dt.date | None = None) -> DataFrame:
    """Fill store-to-store transfer requests per sending store from its own stock and substitutes.

    Transfer models run weekly, so the run date defaults to the Monday of D's week. A sender's
    requests (output_id order) draw on its own day-end stock, and before every request the
    candidates are re-sorted by the remaining stock of their SKC, smallest first. Requests of a
    sender that share no SKC are filled in parallel.
    """
    run = run_date or settings.week_start
    rows = facts.model_rows(t, "transfer", run)
    subs = t.sku_master.select(F.col("sku_id").alias("requested_sku_id"), "substitutes")
    reqs = rows.select(
        "output_id",
        F.col("send_org_id").alias("sender"),
        F.col("receive_org_id").alias("store_id"),
        F.col("sku_id").alias("requested_sku_id"),
        F.coalesce("qty", F.lit(0)).alias("need"),
    ).join(subs, "requested_sku_id", "left").withColumn("candidates", candidate_list(F.col("requested_sku_id"), F.col("substitutes")))
    sku = t.sku_master.select("sku_id", F.concat_ws("|", F.col("product_id").cast("string"), "color_code").alias("skc"))
    senders = reqs.select(F.col("sender").alias("org_id")).distinct()
    pools = (
        stock.day_end(t, run)
        .join(senders, "org_id", "left_semi")
        .select(F.col("org_id").alias("sender"), "sku_id", F.col("on_hand_qty").alias("stock"))
        .join(sku, "sku_id", "inner")
    )
    checkpoint_dir(t.spark)
    split, stocked = independent_transfers(reqs, pools, sku)
    filled = _grouped_allocation(split, stocked.select("sku_id", "skc", "stock", "part"), "part", fill_by_remaining_skc_stock)
    senders_of = reqs.select("output_id", F.col("sender").alias("send_org_id"))
    return filled.join(senders_of, "output_id", "left").select("output_id", "send_org_id", *[c for c in ALLOCATION_SCHEMA.fieldNames() if c != "output_id"])


def approve_bills(bills: DataFrame) -> DataFrame:
    """Per dealer, approve bills from the smallest up while the running total fits the credit.

    ``bills`` has store_id, dealer_id, available_credit and bill. The running total uses a
    RANGE frame, so equal bills are approved or refused together: credit 100 and bills 30,
    40, 40 approve 30 and refuse both 40s at 110.
    """
    by_bill = Window.partitionBy("dealer_id").orderBy("bill").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return bills.withColumn("running", F.sum("bill").over(by_bill)).withColumn(
        "approved", F.coalesce(F.col("running") <= F.col("available_credit"), F.lit(False))
    )


@memoized
def credit_check(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per dealer, approve franchise bills from the smallest up while the running total fits the credit.

    Bills are summed per store first, so each dealer's window holds one row per store. The
    running total uses a RANGE frame: equal bills are approved or refused together.
    """
    alloc = allocate_replenishment(t, settings)
    credit = franchise_credit(t.org_units)
    price = t.sku_master.select("sku_id", "tag_price")
    bills = (
        alloc.join(credit, "store_id", "inner")
        .join(price, "sku_id", "inner")
        .groupBy("store_id", "dealer_id", "available_credit")
        .agg(F.sum(F.col("alloc_qty") * F.col("tag_price") * F.col("dealer_discount")).alias("bill"))
    )
    ranked = approve_bills(bills)
    refused_dealer = F.bool_or(~F.col("approved")).over(Window.partitionBy("dealer_id"))
    billed = ranked.withColumn("_refused_dealer", refused_dealer).where(F.col("_refused_dealer")).select(
        "store_id",
        "dealer_id",
        F.col("bill").cast(SUM_MONEY).alias("bill_amount"),
        F.col("running").cast(SUM_MONEY).alias("running_total"),
        "approved",
    )
    c = delivery_day_char(settings)
    under = (
        t.org_units.where(
            (F.col("org_type") == "store")
            & (F.col("store_kind") == "franchise")
            & F.coalesce(c == "Y", F.lit(False))
            & F.coalesce(F.col("available_credit") < F.col("credit_threshold"), F.lit(False))
        )
        .select(
            F.col("org_id").alias("store_id"),
            "dealer_id",
            F.lit(Decimal("0.00")).cast(SUM_MONEY).alias("bill_amount"),
            F.lit(None).cast(SUM_MONEY).alias("running_total"),
            F.lit(False).alias("approved"),
        )
        .join(billed.select("store_id"), "store_id", "left_anti")
    )
    return billed.unionByName(under)


def _order_lines(t: RetailTables, settings: Settings, kind: str, alloc: DataFrame | None = None) -> DataFrame:
    alloc = alloc if alloc is not None else allocate_replenishment(t, settings)
    stores = store_attributes(t.org_units).where(F.col("store_kind") == kind).select("store_id", F.col("store_code").alias("recv_code"))
    senders = replenish_requests(t, settings).select("output_id", "send_org_id")
    codes = t.org_units.select(F.col("org_id").alias("send_org_id"), F.col("org_code").alias("send_code"))
    sku = t.sku_master.select("sku_id", *SKC)
    lines = alloc.join(stores, "store_id", "inner").join(senders, "output_id", "left").join(codes, "send_org_id", "left").join(sku, "sku_id", "left")
    blocked_stores = store_move_status(t.store_rules, t.org_units, settings).where(F.col("not_in") == "1").select("store_id")
    lines = lines.join(blocked_stores, "store_id", "left_anti").join(
        store_skc_blocklist(t.store_rules, t.sku_master, t.org_units, settings), ["store_id", *SKC], "left_anti"
    )
    if settings.excluded_products:
        lines = lines.where(~F.col("product_id").isin(list(settings.excluded_products)))
    targets = (
        stock.target_stock_activation(t, settings)
        .where((F.col("active") == "Y") & (F.col("target_qty") > 0))
        .select(F.col("org_id").alias("store_id"), "sku_id", F.lit(True).alias("_targeted"))
    )
    # franchise stores without any stock targets need none; owned stores always do
    needs_target = F.lit(True)
    if kind == "franchise":
        managed = stock.day_end(t, settings.as_of).where(F.col("target_qty").isNotNull()).select(F.col("org_id").alias("store_id")).distinct()
        lines = lines.join(managed.withColumn("_managed", F.lit(True)), "store_id", "left")
        needs_target = F.col("_managed").isNotNull()
    lines = lines.join(targets, ["store_id", "sku_id"], "left").where(
        (F.col("sku_id") != F.col("requested_sku_id")) | F.col("_targeted").isNotNull() | ~needs_target
    )
    d1 = lit_date(settings.decision_date)
    return lines.withColumn("refno", route_refno(F.col("send_code"), F.col("recv_code"), d1))


def _capped(lines: DataFrame, settings: Settings) -> DataFrame:
    d1 = lit_date(settings.decision_date)
    per = lines.groupBy("refno", "send_org_id", "store_id", "sku_id").agg(F.sum("alloc_qty").alias("q"))
    capped = per.withColumn("qty", F.least(F.col("q"), F.lit(settings.order_line_cap)).cast("int"))
    return capped.select(
        "refno",
        "send_org_id",
        "store_id",
        "sku_id",
        "qty",
        F.sum("qty").over(Window.partitionBy("refno")).cast("long").alias("route_qty"),
        F.lit(0).alias("store_limit"),
        d1.alias("bill_date"),
    )


def replenishment_orders(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Capped order lines for owned stores, without blocked stores, paused SKCs and untargeted main SKUs."""
    return _capped(_order_lines(t, settings, "owned"), settings)


def franchise_orders(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """The same capped order lines for franchise stores, minus stores whose bill was refused."""
    alloc = allocate_replenishment(t, settings)
    refused = credit_check(t, settings).where(~F.col("approved") & (F.col("bill_amount") > 0)).select("store_id")
    lines = _order_lines(t, settings, "franchise", alloc).join(refused, "store_id", "left_anti")
    return _capped(lines, settings)


def transfer_orders(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """D's current transfer rows as D+1 transfer lines with document numbers.

    Transfers are planned on Mondays; on other days there are none. Rows whose sender, receiver or
    SKU is missing or unknown are left out.
    """
    rows = facts.model_rows(t, "transfer", settings.as_of)
    codes = t.org_units.select("org_id", "org_code")
    snd = codes.select(F.col("org_id").alias("send_org_id"), F.col("org_code").alias("send_code"))
    rcv = codes.select(F.col("org_id").alias("receive_org_id"), F.col("org_code").alias("recv_code"))
    d1 = lit_date(settings.decision_date)
    lines = rows.join(snd, "send_org_id").join(rcv, "receive_org_id").join(t.sku_master.select("sku_id", "sku_code"), "sku_id")
    lines = lines.withColumn("refno", route_refno(F.col("send_code"), F.col("recv_code"), d1, "+"))
    return lines.groupBy("refno", "send_org_id", "receive_org_id", "sku_code").agg(F.sum("qty").cast("long").alias("qty")).withColumn(
        "bill_date", d1
    )


def target_inventory_feed(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Target stock per target-managed store and SKU, the model target overriding a positive current one.

    The grid is every SKU of each product a store holds on D, built by joining the store's
    products to the catalogue, not by a store × catalogue product.
    """
    d = settings.as_of
    toc = store_attributes(t.org_units).where(F.coalesce(F.col("is_toc"), F.lit(False))).select(F.col("store_id").alias("org_id"))
    rows = stock.day_end(t, d).join(toc, "org_id", "left_semi")
    sku = t.sku_master.select("sku_id", "product_id")
    products = rows.join(sku, "sku_id").select(F.col("org_id").alias("store_id"), "product_id").distinct()
    grid = products.join(sku, "product_id").select("store_id", "sku_id")
    current = stock.target_stock_activation(t, settings).select(F.col("org_id").alias("store_id"), "sku_id", "target_qty", "active")
    model = (
        facts.model_rows(t, "stock_target", d)
        .groupBy(F.col("receive_org_id").alias("store_id"), "sku_id")
        .agg(F.max("qty").alias("model_qty"))
    )
    live = rows.select(F.col("org_id").alias("store_id"), "sku_id", "on_hand_qty", "in_transit_qty")
    df = grid.join(current, ["store_id", "sku_id"], "left").join(model, ["store_id", "sku_id"], "left").join(live, ["store_id", "sku_id"], "left")
    has_current = F.col("active").isNotNull()
    target = F.when(~has_current, F.lit(None)).when((F.col("target_qty") > 0) & F.col("model_qty").isNotNull(), F.col("model_qty")).otherwise(
        F.col("target_qty")
    )
    return df.select(
        "store_id",
        "sku_id",
        target.cast("int").alias("target_qty"),
        F.when(has_current, F.col("active")).otherwise(F.lit("N")).alias("active"),
        F.coalesce("on_hand_qty", F.lit(0)).cast("int").alias("on_hand_qty"),
        F.coalesce("in_transit_qty", F.lit(0)).cast("int").alias("in_transit_qty"),
    )


@memoized
def planned_moves(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """D's current replenish and transfer rows."""
    rows = t.model_outputs.where((F.col("run_date") == lit_date(settings.as_of)) & F.col("output_kind").isin("replenish", "transfer"))
    return facts.current_model_outputs(rows)


def _org_places(t: RetailTables) -> DataFrame:
    tree = org_hierarchy(t.org_units).select("org_id", "org_type", "city_id")
    return tree.join(t.org_units.select("org_id", "zone_name"), "org_id").select(
        "org_id", F.when(F.col("org_type") == "store", F.col("city_id")).alias("city_id"), "zone_name"
    )


def city_flows(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Planned D+1 quantity per SKC from sending city to receiving city (NULL city for warehouses)."""
    places = _org_places(t)
    snd = places.select(F.col("org_id").alias("send_org_id"), F.col("city_id").alias("send_city_id"))
    rcv = places.select(F.col("org_id").alias("receive_org_id"), F.col("city_id").alias("receive_city_id"))
    moves = planned_moves(t, settings).join(F.broadcast(snd), "send_org_id", "left").join(F.broadcast(rcv), "receive_org_id", "left")
    return moves.groupBy(*SKC, F.col("output_kind").alias("move_kind"), "send_city_id", "receive_city_id").agg(
        F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("qty")
    )


def package_routes(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct SKC routes planned for D+1 with each side's city and zone."""
    places = _org_places(t)
    snd = places.select(F.col("org_id").alias("send_org_id"), F.col("city_id").alias("send_city_id"), F.col("zone_name").alias("send_zone"))
    rcv = places.select(
        F.col("org_id").alias("receive_org_id"), F.col("city_id").alias("receive_city_id"), F.col("zone_name").alias("receive_zone")
    )
    routes = planned_moves(t, settings).select(*SKC, F.col("output_kind").alias("move_kind"), "send_org_id", "receive_org_id").distinct()
    return routes.join(F.broadcast(snd), "send_org_id", "left").join(F.broadcast(rcv), "receive_org_id", "left").select(
        *SKC, "move_kind", "send_org_id", "receive_org_id", "send_city_id", "receive_city_id", "send_zone", "receive_zone"
    )


def _sku_frame(t: RetailTables, settings: Settings) -> DataFrame:
    """One wide row per store and SKU: stock, transit, sales, target, on-order and planned legs."""
    d = settings.as_of
    stores = t.org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("store_id"))
    live = stock.day_end(t, d).select(
        F.col("org_id").alias("store_id"),
        "sku_id",
        F.col("on_hand_qty").alias("stock"),
        F.coalesce("in_transit_qty", F.lit(0)).alias("transit"),
        F.coalesce("on_order_qty", F.lit(0)).alias("on_order"),
        F.coalesce("target_qty", F.lit(0)).alias("target"),
    )
    sales = sales_between(t, d - dt.timedelta(days=29), d).groupBy("store_id", "sku_id").agg(
        F.sum(F.when(F.col("sale_date") > lit_date(d - dt.timedelta(days=7)), F.col("qty"))).alias("sales_7d"),
        F.sum(F.when(F.col("sale_date") <= lit_date(d - dt.timedelta(days=7)), F.when(F.col("sale_date") > lit_date(d - dt.timedelta(days=14)), F.col("qty")))).alias(
            "sales_prev_7d"
        ),
        F.sum("qty").alias("sales_30d"),
    )
    legs = stock.plan_legs(t, settings)
    pivot = legs.groupBy("store_id", "sku_id").pivot("leg", ["replenish_in", "transfer_in", "transfer_out", "return_out"]).agg(F.sum("qty"))
    frame = live.join(sales, ["store_id", "sku_id"], "full").join(pivot, ["store_id", "sku_id"], "full").join(stores, "store_id", "left_semi")
    cols = ["stock", "transit", "on_order", "target", "sales_7d", "sales_prev_7d", "sales_30d", "replenish_in", "transfer_in", "transfer_out", "return_out"]
    frame = frame.select("store_id", "sku_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    frame = frame.withColumn(
        "projected",
        F.col("stock") + F.col("transit") + F.col("replenish_in") + F.col("transfer_in") - F.col("transfer_out") - F.col("return_out"),
    )
    sku = t.sku_master.select("sku_id", *SKC, "size_code", "size_name")
    return frame.join(sku, "sku_id", "inner")


def _curve(measure: str) -> Column:
    return packed_curve(size_order("size_code"), F.col("size_name"), F.col(measure), F.col("size_code"))


WORKSHEET_CURVES = ["stock", "transit", "sales_7d", "target", "on_order", "replenish_in", "transfer_in", "transfer_out", "return_out", "projected"]


def plan_worksheet(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Per store and SKC, the planner's worksheet: size curves of stock, transit, 7-day sales,
    target, on-order, each planned move and projected stock; one row per transfer destination
    (NULL destination when the SKC is not transferred out)."""
    frame = _sku_frame(t, settings)
    base = frame.groupBy("store_id", *SKC).agg(*[_curve(m).alias(f"{m}_curve") for m in WORKSHEET_CURVES], F.sum("projected").alias("projected_total"))
    plan = facts.current_model_outputs(
        t.model_outputs.where((F.col("run_date") == lit_date(settings.as_of)) & (F.col("output_kind") == "transfer"))
    )
    sku = t.sku_master.select("sku_id", "size_code", "size_name")
    dest = (
        plan.select(F.col("send_org_id").alias("store_id"), F.col("receive_org_id").alias("destination_id"), "sku_id", *SKC, F.coalesce("qty", F.lit(0)).alias("q"))
        .join(sku, "sku_id")
        .groupBy("store_id", *SKC, "destination_id")
        .agg(_curve("q").alias("destination_curve"), F.sum("q").cast("long").alias("destination_qty"))
    )
    return base.join(dest, ["store_id", *SKC], "left")


def plan_worksheet_export(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Export form of the worksheet: one row per store, SKC and counterparty, with every move in
    one signed curve (inbound positive, outbound negative; a replenishment is listed from the
    store's side with the warehouse as counterparty), returns flagged, the worksheet's other
    curves, and previous-7-day and 30-day sales curves. A store's SKC without moves has one row
    with no counterparty and a move curve of zeros."""
    frame = _sku_frame(t, settings).withColumn("no_move", F.lit(0))
    measures = [m for m in WORKSHEET_CURVES if not m.endswith(("_in", "_out"))] + ["sales_prev_7d", "sales_30d", "no_move"]
    base = frame.groupBy("store_id", *SKC).agg(*[_curve(m).alias(f"{m}_curve") for m in measures])
    plan = facts.current_model_outputs(
        t.model_outputs.where((F.col("run_date") == lit_date(settings.as_of)) & F.col("output_kind").isin("replenish", "transfer", "return"))
    )
    q = F.coalesce("qty", F.lit(0)).cast("long")
    inbound = plan.where(F.col("output_kind") != "return").select(
        F.col("receive_org_id").alias("store_id"), F.col("send_org_id").alias("counterparty_id"), "output_kind", "sku_id", q.alias("q")
    )
    outbound = plan.where(F.col("output_kind") != "replenish").select(
        F.col("send_org_id").alias("store_id"), F.col("receive_org_id").alias("counterparty_id"), "output_kind", "sku_id", (-q).alias("q")
    )
    sku = t.sku_master.select("sku_id", *SKC, "size_code", "size_name")
    moves = (
        inbound.unionByName(outbound)
        .join(sku, "sku_id")
        .groupBy("store_id", *SKC, "counterparty_id", "output_kind")
        .agg(_curve("q").alias("move_curve"), F.sum("q").alias("move_qty"))
    )
    return (
        moves.join(base, ["store_id", *SKC], "full")
        .withColumn("move_curve", F.coalesce("move_curve", "no_move_curve"))
        .withColumn("move_qty", F.coalesce("move_qty", F.lit(0)))
        .withColumn("is_return", F.coalesce(F.col("output_kind") == "return", F.lit(False)))
        .drop("no_move_curve")
    )


def rule_based_orders(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Order lines from the source system's own delivery proposals of D, where the store has an
    active positive stock target. Quantities are as proposed, without a cap."""
    d1 = lit_date(settings.decision_date)
    orgs = dim_store(t.org_units).select("org_id", "org_code")
    senders = orgs.select(F.col("org_id").alias("send_org_id"), F.col("org_code").alias("send_code"))
    receivers = orgs.select(F.col("org_id").alias("store_id"), F.col("org_code").alias("recv_code"))
    targets = stock.target_stock_activation(t, settings).where((F.col("active") == "Y") & (F.col("target_qty") > 0))
    lines = (
        t.read("delivery_proposals")
        .where(F.col("proposal_date") == lit_date(settings.as_of))
        .withColumnRenamed("receive_org_id", "store_id")
        .join(senders, "send_org_id")
        .join(receivers, "store_id")
        .join(t.sku_master.select("sku_id"), "sku_id", "left_semi")
        .join(targets.select(F.col("org_id").alias("store_id"), "sku_id"), ["store_id", "sku_id"], "left_semi")
        .withColumn("refno", F.concat("send_code", F.lit("_"), "recv_code", F.lit("_"), F.date_format(d1, "yyyyMMdd")))
    )
    route_qty = F.sum("qty").over(Window.partitionBy("refno")).cast("long").alias("route_qty")
    limit = F.coalesce("store_limit", F.lit(3)).alias("store_limit")
    return lines.select("proposal_id", "refno", "send_org_id", "store_id", "sku_id", "qty", route_qty, limit, d1.alias("bill_date"))
