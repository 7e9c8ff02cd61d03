"""Streams resume from their checkpoint without loss or double counting; sinks replace
only what they should."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shelfwise.plans import facts
from shelfwise.sources.tables import RetailTables
from shelfwise.streaming import sales_stream
from tests.compare import assert_same_rows, rows_of_spark


def _split_source(spark, root, table, order_col, folder):
    """Write a table as two files, earlier and later halves by ``order_col``."""
    df = spark.read.parquet(f"{root}/sf0.01/{table}.parquet")
    key = F.unix_micros(order_col) if order_col == "loaded_at" else F.col(order_col)
    cut = df.select(F.percentile_approx(key, 0.5)).first()[0]
    df.where(key <= cut).coalesce(1).write.parquet(f"{folder}/part1")
    df.where(key > cut).coalesce(1).write.parquet(f"{folder}/part2")


def _copy_part(spark, src, dst_folder):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst_folder)


def test_sales_stream_restart_matches_batch(spark, root):
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    _split_source(spark, root, "receipt_lines", "loaded_at", scratch)
    source = f"{scratch}/source"
    t = RetailTables(spark, f"{root}/sf0.01")
    run = f"{scratch}/run"
    _copy_part(spark, f"{scratch}/part1", source)
    first = sales_stream.sales_stream_ingest(t, source_path=source, folder=run).count()
    _copy_part(spark, f"{scratch}/part2", source)
    fact = sales_stream.sales_stream_ingest(t, source_path=source, folder=run)
    expected = facts.load_sales_fact(t)
    assert first <= fact.count()
    assert_same_rows(rows_of_spark(fact), rows_of_spark(expected), "sales_stream_ingest")
    # the totals are stopped and started again between the two halves as well
    later = f"{scratch}/later"
    _copy_part(spark, f"{scratch}/part1", later)
    sales_stream.store_day_sales_stream(t, source_path=later, folder=f"{scratch}/totals")
    _copy_part(spark, f"{scratch}/part2", later)
    totals = sales_stream.store_day_sales_stream(t, source_path=later, folder=f"{scratch}/totals")
    batch = expected.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("long").alias("qty"), F.sum("line_amount").cast("decimal(28,2)").alias("amount")
    )
    assert_same_rows(rows_of_spark(totals.select(*batch.columns)), rows_of_spark(batch), "store_day_sales_stream")


def test_ledger_stream_restart_matches_batch(spark, root):
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    _split_source(spark, root, "stock_moves", "move_id", scratch)
    source = f"{scratch}/source"
    t = RetailTables(spark, f"{root}/sf0.01")
    _copy_part(spark, f"{scratch}/part1", source)
    sales_stream.ledger_stream_balances(t, source_path=source, folder=f"{scratch}/run").count()
    _copy_part(spark, f"{scratch}/part2", source)
    got = sales_stream.ledger_stream_balances(t, source_path=source, folder=f"{scratch}/run")
    batch = facts.load_stock_ledger(t).groupBy("org_id", "sku_id").agg(
        F.sum("signed_qty").cast("long").alias("net_qty"), F.count(F.lit(1)).alias("moves"), F.max("move_date").alias("last_move_date")
    )
    assert_same_rows(rows_of_spark(got.select(*batch.columns)), rows_of_spark(batch), "ledger_stream_balances")


def test_materialised_sales_fact_gives_same_results(spark, root):
    from shelfwise.plans import sales

    t = RetailTables(spark, f"{root}/sf0.01")
    path = tempfile.mkdtemp(prefix="shelfwise-test-") + "/sales_lines"
    facts.write_sales_lines(t, path)
    m = facts.with_materialised_sales(RetailTables(spark, f"{root}/sf0.01"), path)
    assert_same_rows(rows_of_spark(sales.best_sellers(m)), rows_of_spark(sales.best_sellers(t)), "best_sellers")
    plan = sales.daily_sales(m)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_date" in plan


def test_publish_reruns_are_idempotent(spark, root):
    from shelfwise.plans import publish

    t = RetailTables(spark, f"{root}/sf0.01")
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    day = dt.date(2026, 6, 28)
    publish.publish_sales_fact(t, f"{scratch}/fact", f"{scratch}/quarantine")
    before = spark.read.parquet(f"{scratch}/fact").count()
    publish.publish_sales_fact(t, f"{scratch}/fact", f"{scratch}/quarantine", lo=day, hi=day)
    assert spark.read.parquet(f"{scratch}/fact").count() == before == facts.load_sales_fact(t).count()
    first = publish.publish_model_outputs(t, f"{scratch}/model").count()
    assert publish.publish_model_outputs(t, f"{scratch}/model").count() == first
    publish.publish_turnover_features(t, f"{scratch}/features")
    n = spark.read.parquet(f"{scratch}/features").count()
    publish.publish_turnover_features(t, f"{scratch}/features")
    assert spark.read.parquet(f"{scratch}/features").count() == n
