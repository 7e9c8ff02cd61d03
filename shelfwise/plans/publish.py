"""Publishing job results: the writes a daily run performs after computing a job.

Each writer is idempotent: a rerun replaces exactly the slice it computed (a date, a date
range, a month, a batch key or a document number) and leaves the rest of the table as it
was, so a stopped run can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date, parse_yyyymmdd
from shelfwise.operators.relational import materialize
from shelfwise.plans import balancing, dispatch, export, facts, features, planning, quality, reference_data, restatement, sales, stock, targets
from shelfwise.sources import sinks
from shelfwise.sources.tables import RetailTables


def _table_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def publish_sales_fact(t: RetailTables, path: str, quarantine_path: str, lo: dt.date = sinks.FIRST_DATE, hi: dt.date = sinks.LAST_DATE) -> None:
    """Write the clean fact by sale date and the rejected current lines, with their reason, by billing date.

    Dates of the range that have no such lines any more are emptied in both tables.
    """
    sinks.replace_dates(facts.load_sales_fact(t), path, "sale_date", lo, hi)
    rejected = facts.rejected_sales_lines(t).withColumn("billed_on", parse_yyyymmdd("bill_date"))
    sinks.replace_dates(rejected, quarantine_path, "billed_on", lo, hi)


def publish_store_days(t: RetailTables, path: str, lo: dt.date = sinks.FIRST_DATE, hi: dt.date = sinks.LAST_DATE) -> None:
    """Write the sales per store and day by sale date."""
    sinks.replace_dates(sales.store_days(t, lo, hi), path, "sale_date", lo, hi)


def republish_store_days(t: RetailTables, path: str, cutoff: dt.datetime = restatement.PUBLISHED) -> DataFrame:
    """Bring the published store days up to date with the lines loaded since the cutoff.

    Only dates with a changed store day are rewritten, with the other stores' rows as they were. A
    store day left without lines loses its row. Returns the changes.
    """
    changed = materialize(restatement.restated_store_days(t, cutoff))
    dates = [r.sale_date for r in changed.select("sale_date").distinct().collect()]
    if dates:
        old = t.spark.read.parquet(path).where(F.col("sale_date").isin(dates))
        new = changed.where("lines_after > 0").select(*sales.STORE_DAY, F.col("qty_after").alias("qty"), F.col("amount_after").alias("amount"), F.col("lines_after").alias("lines"))
        kept = old.join(changed.select(*sales.STORE_DAY), sales.STORE_DAY, "left_anti")
        # written elsewhere first, as it reads the dates that it replaces
        sinks.replace_dates(materialize(kept.unionByName(new)), path, "sale_date", min(dates), max(dates), only=dates)
    return changed


def publish_stock_ledger(t: RetailTables, path: str, lo: dt.date = sinks.FIRST_DATE, hi: dt.date = sinks.LAST_DATE) -> None:
    sinks.replace_dates(facts.load_stock_ledger(t), path, "move_date", lo, hi)


def publish_shipments(t: RetailTables, path: str, lo: dt.date = sinks.FIRST_DATE, hi: dt.date = sinks.LAST_DATE) -> None:
    sinks.replace_dates(facts.load_shipments(t), path, "send_date", lo, hi)


def publish_model_outputs(t: RetailTables, path: str) -> DataFrame:
    """Write the current batches by run date and kind; batches that the source no longer holds stay."""
    sinks.write_partitions(facts.load_model_outputs(t), path, ["run_date", "output_kind"])
    return t.spark.read.parquet(path)


def publish_promotions(t: RetailTables, headers_path: str, products_path: str, stores_path: str, settings: Settings = DEFAULT) -> None:
    """Write the promotion headers, and one row for each promotion and product, and promotion and store."""
    scope = materialize(reference_data.promotion_scope(t, settings))
    sinks.write_overwrite(scope.drop("product_ids", "store_ids"), headers_path)
    sinks.write_overwrite(scope.select("promo_id", F.explode("product_ids").alias("product_id")), products_path)
    sinks.write_overwrite(scope.select("promo_id", F.explode("store_ids").alias("store_id")), stores_path)


def publish_daily_sales(t: RetailTables, path: str, lo: dt.date, hi: dt.date) -> None:
    sinks.replace_dates(sales.daily_sales(t, lo, hi), path, "sale_date", lo, hi)


def publish_stock_backfill(t: RetailTables, path: str, lo: dt.date, hi: dt.date) -> None:
    """Write the daily balances of a range of days."""
    sinks.replace_dates(stock.stock_backfill(t, lo, hi), path, "stock_date", lo, hi)


def publish_replenish_calendar(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    from shelfwise.plans.dimensions import replenish_calendar

    sinks.replace_dates(replenish_calendar(t.org_units, settings), path, "day_date", settings.decision_date, settings.decision_date)


def publish_daily_targets(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    """Replace the month's partition of the daily target table."""
    daily = targets.daily_targets(t, settings).withColumn("month", F.date_format("day_date", "yyyy-MM"))
    sinks.write_partitions(daily, path, ["month"])


def publish_allocation(t: RetailTables, path: str, flags_path: str, settings: Settings = DEFAULT) -> None:
    """Write D's allocation, then record a ready run flag for the allocation category."""
    alloc = planning.allocate_replenishment(t, settings).withColumn("run_date", lit_date(settings.as_of))
    sinks.replace_dates(alloc, path, "run_date", settings.as_of, settings.as_of)
    flag = t.spark.createDataFrame(
        [("replenish_model", settings.decision_date, "1")], "category string, day_date date, status string"
    ).withColumn("logged_at", F.current_timestamp())
    sinks.write_partitions(flag, flags_path, ["day_date", "category"])


def publish_replenishment_orders(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    """Write the order lines for D+1 of owned and franchise stores."""
    lines = planning.replenishment_orders(t, settings).unionByName(planning.franchise_orders(t, settings))
    sinks.replace_dates(lines, path, "bill_date", settings.decision_date, settings.decision_date)


def publish_replenishment_plan(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    """Write the deliveries planned on D from stock targets by run date."""
    plan = balancing.replenishment_plan(t, settings).withColumn("run_date", lit_date(settings.as_of))
    sinks.replace_dates(plan, path, "run_date", settings.as_of, settings.as_of)


def publish_transfer_plan(t: RetailTables, path: str, settings: Settings = balancing.MONDAY) -> None:
    """Write the transfers planned on D from stock targets by run date."""
    plan = balancing.transfer_plan(t, settings).withColumn("run_date", lit_date(settings.as_of))
    sinks.replace_dates(plan, path, "run_date", settings.as_of, settings.as_of)


def publish_rule_based_orders(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    """Write the order lines for D+1 that follow the source system's proposals."""
    sinks.replace_dates(planning.rule_based_orders(t, settings), path, "bill_date", settings.decision_date, settings.decision_date)


def publish_order_documents(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    """Write the replenishment documents for D+1 as JSON lines."""
    sinks.replace_dates(export.order_documents(t, settings), path, "bill_date", settings.decision_date, settings.decision_date, fmt="json")


def publish_dispatch(t: RetailTables, path: str, settings: Settings = dispatch.MONDAY) -> None:
    """Write the documents for D+1 that are due as JSON lines; held and delivered ones aren't there.

    A second run replaces the first one's, so no document is there twice, and one delivered in
    between is gone.
    """
    sinks.replace_dates(dispatch.outgoing_documents(t, settings), path, "bill_date", settings.decision_date, settings.decision_date, fmt="json")


def publish_export_statuses(t: RetailTables, path: str, cutoff: dt.datetime) -> DataFrame:
    """Upsert the status table by refno with statuses logged at or after the cutoff."""
    new = quality.export_rows(t).where(F.col("logged_at") >= F.lit(cutoff))
    spark = t.spark
    if _table_exists(spark, path):
        merged = materialize(quality.merge_statuses(spark.read.parquet(path), new))
    else:
        merged = quality.merge_statuses(new.where(F.lit(False)), new)
    sinks.write_overwrite(merged, path)
    return spark.read.parquet(path)


def publish_turnover_features(t: RetailTables, path: str, settings: Settings = DEFAULT) -> None:
    """Rewrite the feature partitions the new rows fall in: their rows dated before D are kept,
    rows dated D or later are replaced by the new feature rows.

    The kept rows and the new rows are written in one dynamic partition overwrite, so every
    touched month (D…D+7 may span two) is replaced exactly once and a rerun is idempotent.
    """
    d = settings.as_of
    new = features.turnover_features(t, settings).withColumn("month", F.date_format("feature_date", "yyyy-MM"))
    spark = t.spark
    if _table_exists(spark, path):
        months = [f"{d:%Y-%m}", f"{d + dt.timedelta(days=features.HORIZON_DAYS - 1):%Y-%m}"]
        old = spark.read.parquet(path).where(F.col("month").isin(months) & (F.col("feature_date") < lit_date(d)))
        # materialised first: the overwrite below replaces the partitions this frame reads
        combined = materialize(old.unionByName(new))
    else:
        combined = new
    sinks.write_partitions(combined, path, ["month"])
