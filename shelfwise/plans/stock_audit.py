"""Where stock came from: its age by arrival date, and the ledger against its source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.operators.relational import merge_measures
from shelfwise.plans import facts, stock
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.sinks import FIRST_DATE
from shelfwise.sources.tables import RetailTables

ARRIVALS = ("replenish_in", "transfer_in", "return_in", "purchase_in")
# the ledger's movement types that each kind of document books
FLOWS = {
    "sold": ("retail", "retail_return"),
    "received": ("replenish_in", "transfer_in", "return_in"),
    "sent": ("replenish_out", "transfer_out", "return_out"),
}


def stock_ageing(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Stock of D by the date it arrived, the oldest goods having left first.

    Stock that no arrival in the ledger covers has neither date nor age.
    """
    held = stock.day_end(t, settings.as_of).where(F.col("on_hand_qty") > 0).select("org_id", "sku_id", F.col("on_hand_qty").cast("long").alias("held"))
    ledger = stock.ledger_between(t, FIRST_DATE, settings.as_of).where(F.col("move_type").isin(*ARRIVALS) & (F.col("signed_qty") > 0))
    arrived = ledger.groupBy("org_id", "sku_id", F.col("move_date").alias("arrival_date")).agg(F.sum("signed_qty").alias("arrived"))
    # an undated arrival of the whole stock, older than all others, takes what they leave
    undated = held.select("*", F.lit(None).cast("date").alias("arrival_date"), F.col("held").alias("arrived"))
    layers = held.join(arrived, ["org_id", "sku_id"]).unionByName(undated)
    newest_first = Window.partitionBy("org_id", "sku_id").orderBy(F.col("arrival_date").desc_nulls_last())
    newer = F.sum("arrived").over(newest_first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("arrived")
    aged = layers.withColumn("qty", F.least("arrived", F.col("held") - newer)).where("qty > 0")
    return aged.join(t.sku_master.select("sku_id", "tag_price"), "sku_id", "left").select(
        "org_id",
        "sku_id",
        "arrival_date",
        F.datediff(lit_date(settings.as_of), "arrival_date").alias("age_days"),
        "qty",
        (F.col("qty") * F.col("tag_price")).cast(SUM_MONEY).alias("tag_value"),
    )


def ledger_audit(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Months, orgs and SKUs whose ledger differs from the sales, receipts or dispatches up to D.

    Movements without a document of their own, such as stock takes, are left out.
    """
    d = lit_date(settings.as_of)
    keys = ["month_start", "org_id", "sku_id", "flow"]

    def month(day: str):
        return F.trunc(day, "month").alias("month_start")

    flow = F.coalesce(*[F.when(F.col("move_type").isin(*types), name) for name, types in FLOWS.items()])
    outward = F.when(F.col("flow") == "received", 1).otherwise(-1)
    booked = (
        stock.ledger_between(t, FIRST_DATE, settings.as_of)
        .withColumn("flow", flow)
        .where(F.col("flow").isNotNull())
        .select(month("move_date"), "org_id", "sku_id", "flow", (outward * F.col("signed_qty")).alias("ledger_qty"))
    )
    sold = facts.load_sales_fact(t).where(F.col("sale_date") <= d).select(month("sale_date"), F.col("store_id").alias("org_id"), "sku_id", F.lit("sold").alias("flow"), F.col("qty").alias("document_qty"))
    ends = [
        F.struct(F.lit(name).alias("flow"), F.col(org).alias("org_id"), F.col(day).alias("day"), F.col(qty).alias("document_qty"))
        for name, org, day, qty in (("sent", "send_org_id", "send_date", "send_qty"), ("received", "receive_org_id", "receive_date", "receive_qty"))
    ]
    shipped = (
        facts.load_shipments(t)
        .select("sku_id", F.inline(F.array(*ends)))
        .where(F.col("day") <= d)
        .join(t.org_units.select("org_id"), "org_id", "left_semi")
        .join(t.sku_master.select("sku_id"), "sku_id", "left_semi")
        .select(month("day"), "org_id", "sku_id", "flow", "document_qty")
    )
    compared = merge_measures([booked, sold, shipped], keys, ["ledger_qty", "document_qty"])
    return compared.where(F.col("ledger_qty") != F.col("document_qty"))
