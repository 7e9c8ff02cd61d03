"""Daily marts rebuilt for a range of run dates."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from shelfwise import Settings
from shelfwise.plans import marts
from shelfwise.sources.tables import RetailTables

LO, HI = dt.date(2026, 6, 26), dt.date(2026, 6, 28)


def contents(df):
    """All rows as sorted text."""
    return sorted(str(r) for r in df.select(*sorted(df.columns)).collect())


def test_each_day_equals_its_own_job(spark, root, tmp_path):
    t = RetailTables(spark, f"{root}/odd")
    folder = str(tmp_path)
    totals = marts.rebuild_daily_marts(t, folder, LO, HI).collect()
    assert len(totals) == 3 * len(marts.MARTS)
    by_key = {(r.mart, r.run_date): (r.row_count, r.measure_total) for r in totals}
    for mart, (job, measure) in marts.MARTS.items():
        alone = job(t, dataclasses.replace(Settings(), as_of=HI))
        written = spark.read.parquet(f"{folder}/{mart}").where(F.col("run_date") == HI).drop("run_date")
        assert contents(written) == contents(alone), mart
        n, total = alone.agg(F.count("*"), F.sum(measure)).first()
        assert by_key[mart, HI] == (n, total or 0)


def test_only_the_range_is_replaced(spark, root, tmp_path):
    t = RetailTables(spark, f"{root}/odd")
    folder = str(tmp_path)
    first = contents(marts.rebuild_daily_marts(t, folder, LO, HI))
    kept = {m: contents(spark.read.parquet(f"{folder}/{m}").where(F.col("run_date") != HI)) for m in marts.MARTS}
    # without any stock or sales, the rebuilt day is empty and the others stay
    nothing = t.with_table("receipt_lines", t.receipt_lines.limit(0)).with_table("stock_snapshots", t.stock_snapshots.limit(0)).with_table("shipments", t.shipments.limit(0))
    emptied = marts.rebuild_daily_marts(nothing, folder, HI, HI).collect()
    assert {(r.row_count, r.measure_total) for r in emptied} == {(0, 0)} and len(emptied) == len(marts.MARTS)
    assert {m: contents(spark.read.parquet(f"{folder}/{m}")) for m in marts.MARTS} == kept
    assert contents(marts.rebuild_daily_marts(t, folder, LO, HI)) == first


def test_marts_that_never_had_rows(spark, root, tmp_path):
    t = RetailTables(spark, f"{root}/odd")
    long_ago = dt.date(2001, 1, 1)
    rows = marts.rebuild_daily_marts(t, str(tmp_path), long_ago, long_ago).collect()
    assert {(r.row_count, r.measure_total) for r in rows} == {(0, 0)}
