"""Streaming ingest of POS lines and ledger movements.

POS lines arrive as versions: exact re-sends, late lines and corrections with a later
``loaded_at``. The stream keeps the newest version of each line, laid out by billing date, so a
micro-batch rewrites only the dates it touches. An index of the dates under which each line ever
arrived finds the date that a correction moves a line away from. The index is written first, and the
newest version wins whenever a batch is merged, so a batch that is replayed after a stop neither loses
nor double-counts a line. The clean fact is derived from these lines, and the store-day totals are
recomputed for the touched dates only.

Ledger movements never change once written, so their balances are a plain streaming
aggregation whose state lives in the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfwise.functions.dates import parse_yyyymmdd
from shelfwise.operators.relational import latest_per_key, materialize
from shelfwise.plans import facts
from shelfwise.session import checkpoint_dir
from shelfwise.sources import sinks
from shelfwise.sources.schemas import RECEIPT_LINES, STOCK_MOVES, SUM_MONEY
from shelfwise.sources.tables import RetailTables

# file names within the folder of a run
LINES, INDEX, TOTALS = "lines_by_date", "line_dates", "store_day_totals"
TOTALS_SCHEMA = "store_id long, sale_date date, lines long, qty long, amount decimal(28,2), billed_on date"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/shelfwise-streams/{job}/{uuid.uuid4().hex}"


def billing_day() -> Column:
    """The date a line is stored under; lines without a usable date share the first one."""
    day = parse_yyyymmdd("bill_date")
    return F.when(day.between(F.lit(sinks.FIRST_DATE), F.lit(sinks.LAST_DATE)), day).otherwise(F.lit(sinks.FIRST_DATE))


def _stream_reader(spark: SparkSession, schema, path: str, max_files: int | None):
    """A parquet stream over a folder of files, or over a single file.

    The file source watches folders or glob patterns; a single file is named by a pattern
    that matches only itself, so the stream also picks up that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_receipt_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return _stream_reader(spark, RECEIPT_LINES, path, max_files)


def _read_by_date(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table partitioned by billing date; empty before the first batch."""
    if not sinks.partition_dates(spark, path, "billed_on"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every POS line that a stream has read, with the date it is stored under."""
    return _read_by_date(spark, f"{folder}/{LINES}", StructType([*RECEIPT_LINES.fields, StructField("billed_on", DateType())]))


def merge_versions(batch: DataFrame, batch_id: int, folder: str) -> list[dt.date]:
    """Merge a batch of line versions into the stored lines; return the dates that were rewritten."""
    spark = batch.sparkSession
    newest = materialize(latest_per_key(batch, ["line_id"], [F.col("loaded_at").desc()]).withColumn("billed_on", billing_day()))
    first, last = newest.agg(F.min("line_id"), F.max("line_id")).first()
    if first is None:
        return []
    index = f"{folder}/{INDEX}"
    newest.select("line_id", "billed_on").sortWithinPartitions("line_id").write.mode("overwrite").parquet(f"{index}/batch={batch_id}")
    # the range of ids lets the scan skip the files and row groups of other lines
    places = spark.read.schema("line_id long, billed_on date").parquet(index).where(F.col("line_id").between(first, last))
    touched = [r.billed_on for r in places.join(newest.select("line_id"), "line_id", "left_semi").select("billed_on").distinct().collect()]
    old = current_lines(spark, folder).where(F.col("billed_on").isin(touched))
    # few files per date, with large dates split; written elsewhere first, as it reads the dates that it replaces
    merged = materialize(latest_per_key(old.unionByName(newest), ["line_id"], [F.col("loaded_at").desc()]).hint("rebalance", "billed_on"))
    sinks.replace_dates(merged, f"{folder}/{LINES}", "billed_on", only=touched)
    return touched


def _consume(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], folder: str) -> None:
    """Process what is available, resuming from the folder's checkpoint."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def sales_stream_ingest(t: RetailTables, source_path: str | None = None, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream POS lines into the stored current lines and return the clean sales fact.

    The stream runs until it has consumed what is available (``availableNow``); rerunning
    with the same folder resumes from its checkpoint.
    """
    folder = folder or run_folder(t.spark, "sales_stream_ingest")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_versions(batch, batch_id, folder)

    _consume(read_receipt_stream(t.spark, source_path or t.path("receipt_lines"), max_files), on_batch, folder)
    return facts.load_sales_fact(t.with_table("receipt_lines", current_lines(t.spark, folder).drop("billed_on")))


def update_store_days(t: RetailTables, folder: str, touched: list[dt.date]) -> None:
    """Recompute the totals per store and day of the touched dates from the stored lines."""
    if not touched:
        return
    current = current_lines(t.spark, folder).where(F.col("billed_on").isin(touched)).drop("billed_on")
    fact = facts.sales_lines(t.with_table("receipt_lines", current)).withColumn("billed_on", billing_day())
    totals = fact.groupBy("billed_on", "store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("long").alias("qty"), F.sum("line_amount").cast(SUM_MONEY).alias("amount")
    )
    sinks.replace_dates(totals.hint("rebalance", "billed_on"), f"{folder}/{TOTALS}", "billed_on", only=touched)


def store_day_sales_stream(t: RetailTables, source_path: str | None = None, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream POS lines and keep per-store, per-day totals of clean sales current."""
    folder = folder or run_folder(t.spark, "store_day_sales_stream")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        update_store_days(t, folder, merge_versions(batch, batch_id, folder))

    _consume(read_receipt_stream(t.spark, source_path or t.path("receipt_lines"), max_files), on_batch, folder)
    return _read_by_date(t.spark, f"{folder}/{TOTALS}", TOTALS_SCHEMA).drop("billed_on")


def ledger_stream_balances(t: RetailTables, source_path: str | None = None, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream ledger movements into net quantity, move count and last move date per org and SKU."""
    spark = t.spark
    folder = folder or run_folder(spark, "ledger_stream_balances")
    moves = _stream_reader(spark, STOCK_MOVES, source_path or t.path("stock_moves"), max_files)
    ledger = facts.load_stock_ledger(t.with_table("stock_moves", moves))
    balances = ledger.groupBy("org_id", "sku_id").agg(
        F.sum("signed_qty").cast("long").alias("net_qty"), F.count(F.lit(1)).alias("moves"), F.max("move_date").alias("last_move_date")
    )
    out = f"{folder}/balances"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        balances.writeStream.outputMode("complete")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out)
