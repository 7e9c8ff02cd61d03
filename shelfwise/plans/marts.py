"""Rebuilding the daily stock and sales marts for a range of run dates, as after an outage."""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, Settings
from shelfwise.functions.dates import lit_date
from shelfwise.operators.relational import materialize
from shelfwise.plans import facts, lifecycle, sales, sizes, stock
from shelfwise.sources import sinks
from shelfwise.sources.schemas import SUM_MONEY
from shelfwise.sources.tables import RetailTables

# each mart with the job that defines it and the measure that its control total sums
MARTS = {
    "sales_windows": (sales.sales_windows, "amount_life"),
    "stock_on_hand": (stock.stock_on_hand, "stock_qty"),
    "available_stock": (stock.available_stock, "available_qty"),
    "full_size_flag": (sizes.full_size_flag, "stocked_sizes"),
    "best_sellers": (sales.best_sellers, "amount_14d"),
    "network_stock": (stock.network_stock, "total_qty"),
    "sell_through": (lifecycle.sell_through, "sold_qty"),
}
WEEK_START, WEEK_END = dt.date(2026, 6, 22), dt.date(2026, 6, 28)
# run dates that are written together; it bounds the size of a plan, however long the range
DATES_PER_WRITE = 7


def with_daily_sku_sales(t: RetailTables, hi: dt.date) -> RetailTables:
    """A catalogue that holds clean sales up to a date as one row per store, SKU and day.

    The marts only add up quantities and amounts, so they come out the same, but the versions of
    the POS lines are sorted out once for all run dates.
    """
    totals = sales.sales_between(t, None, hi).groupBy("sale_date", "store_id", "sku_id", "product_id", "color_code").agg(
        F.sum("qty").alias("qty"), F.sum("line_amount").cast(SUM_MONEY).alias("line_amount")
    )
    return t.with_table(facts.SALES_LINES, materialize(totals))


def rebuild_daily_marts(t: RetailTables, folder: str, lo: dt.date = WEEK_START, hi: dt.date = WEEK_END, settings: Settings = DEFAULT) -> DataFrame:
    """Write every mart for each run date from ``lo`` to ``hi`` to ``<folder>/<mart>``, by run date.

    Run dates outside the range stay as they are, and one without rows is empty afterwards. A stopped
    run can be started again. Returns the number of rows and the control total of each mart and run
    date, read back from the written tables.
    """
    if hi < lo:
        raise ValueError(f"the range ends on {hi}, before it starts on {lo}")
    source = with_daily_sku_sales(t, hi)
    dates = [lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)]
    totals = []
    for mart, (job, measure) in MARTS.items():
        path = f"{folder.rstrip('/')}/{mart}"
        for start in range(0, len(dates), DATES_PER_WRITE):
            some = dates[start : start + DATES_PER_WRITE]
            days = [job(source, dataclasses.replace(settings, as_of=d)).withColumn("run_date", lit_date(d)) for d in some]
            rows = functools.reduce(DataFrame.unionByName, days)
            sinks.replace_dates(rows, path, "run_date", some[0], some[-1])
        written = t.spark.read.schema(rows.schema).parquet(path).where(F.col("run_date").between(lit_date(lo), lit_date(hi)))
        totals.append(written.groupBy(F.lit(mart).alias("mart"), "run_date").agg(F.count("*").alias("row_count"), F.sum(measure).cast(SUM_MONEY).alias("measure_total")))
    expected = t.spark.createDataFrame([(mart, d) for mart in MARTS for d in dates], "mart string, run_date date")
    found = functools.reduce(DataFrame.unionByName, totals)
    return expected.join(found, ["mart", "run_date"], "left").na.fill({"row_count": 0}).withColumn(
        "measure_total", F.coalesce("measure_total", F.lit(0).cast(SUM_MONEY))
    )
