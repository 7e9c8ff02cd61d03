"""What promotions did for sales, measured against the time just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.plans.reference_data import promotion_scope
from shelfwise.plans.sales import sales_between
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

MEASURES = {"qty": "qty", "line_amount": "amount", "discount_amount": "discount_amount"}


def promotion_periods(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Active promotions that have begun, with their last day so far and the first day of the
    equally long period before them."""
    d = lit_date(settings.as_of)
    running = promotion_scope(t, settings).where(
        (F.col("status") == "submitted") & (F.col("is_active") == "Y") & (F.col("begin_date") <= d) & (F.col("end_date") >= F.col("begin_date"))
    )
    dated = running.withColumn("last_day", F.least("end_date", d))
    before = F.date_sub("begin_date", F.date_diff("last_day", "begin_date") + 1)
    return dated.select("promo_id", "begin_date", "last_day", before.alias("first_day"), "all_stores", "product_ids", "store_ids")


def promotion_results(t: RetailTables, settings: Settings = DEFAULT) -> DataFrame:
    """Sales and discount of each promotion's products at its stores while it ran, and its sales before.

    A line counts for every promotion that covers it; a promotion without sales has zeros. Lines are
    summed per product, store and day first. A promotion then meets the sums by product and month, so
    a product's sales are only compared with promotions of about the same time.
    """
    periods = promotion_periods(t, settings)
    month = F.trunc("sale_date", "month").alias("month")
    first, last = periods.agg(F.min("first_day"), F.max("last_day")).first()
    daily = sales_between(t, first or settings.as_of, last or settings.as_of).groupBy("product_id", "store_id", "sale_date", month).agg(*[F.sum(c).alias(name) for c, name in MEASURES.items()])
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month"))
    offers = periods.withColumn("month", F.explode(months)).withColumn("product_id", F.explode("product_ids")).drop("product_ids")
    covered = offers.join(daily, ["product_id", "month"]).where(
        F.col("sale_date").between(F.col("first_day"), F.col("last_day")) & ((F.col("all_stores") == "Y") | F.array_contains("store_ids", F.col("store_id")))
    )
    during = F.col("sale_date") >= F.col("begin_date")
    sums = covered.groupBy("promo_id").agg(
        *[F.sum(F.when(during, F.col(c))).alias(c) for c in MEASURES.values()],
        *[F.sum(F.when(~during, F.col(c))).alias(f"{c}_before") for c in ("qty", "amount")],
    )
    types = {"qty": "long", "qty_before": "long"}
    order = ["qty", "amount", "discount_amount", "qty_before", "amount_before"]
    out = periods.join(sums, "promo_id", "left").select(
        "promo_id", "begin_date", "last_day", *[F.coalesce(c, F.lit(0)).cast(types.get(c, SUM_MONEY)).alias(c) for c in order]
    )
    change = (F.col("amount") - F.col("amount_before")).cast("double")
    return out.withColumn("growth", F.try_divide(change, F.col("amount_before").cast("double")))
