"""Facts: clean sales, signed stock ledger, shipments, month-end balances, model outputs, weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import lit_date, parse_yyyymmdd, utc_date
from shelfwise.operators.memo import memoized
from shelfwise.operators.relational import latest_batch, latest_per_key
from shelfwise.plans.dimensions import skus
from shelfwise.sources.schemas import MONEY
from shelfwise.sources.tables import RetailTables

SALES_FACT_COLUMNS = [
    "line_id",
    "receipt_id",
    "store_id",
    "sku_id",
    "sale_date",
    "qty",
    "unit_price",
    "line_amount",
    "tag_price",
    "list_amount",
    "discount_amount",
]


@memoized
def current_receipt_lines(receipt_lines: DataFrame) -> DataFrame:
    """The newest version of each POS line (exact re-sends collapse, corrections win)."""
    return latest_per_key(receipt_lines, ["line_id"], [F.col("loaded_at").desc()])


def rejection_reason():
    """Expression giving why a current line is rejected, NULL when it is kept."""
    return (
        F.when(F.col("status") != "submitted", "status")
        .when(F.col("is_active") != "Y", "inactive")
        .when(F.col("_store").isNull(), "non-store")
        .when(F.col("sku_id").isNull(), "null sku")
        .when(F.col("_sku").isNull(), "unknown sku")
    )


def _classified_lines(receipt_lines: DataFrame, org_units: DataFrame, sku_master: DataFrame) -> DataFrame:
    current = current_receipt_lines(receipt_lines)
    stores = org_units.where(F.col("org_type") == "store").select(F.col("org_id").alias("_store"))
    catalogue = skus(sku_master).select(
        F.col("sku_id").alias("_sku"),
        "tag_price",
        "product_id",
        "color_code",
        "size_code",
        "size_name",
        "size_order",
        "year_id",
        "quarter_id",
        "big_class",
        "tiny_class",
        "micro_class",
        "band",
    )
    joined = current.join(stores, current["store_id"] == stores["_store"], "left").join(
        catalogue, current["sku_id"] == catalogue["_sku"], "left"
    )
    return joined.withColumn("reject_reason", rejection_reason())


def clean_lines(receipt_lines: DataFrame, org_units: DataFrame, sku_master: DataFrame) -> DataFrame:
    """The newest version of each of these POS lines, if it is valid, with its sale date and amounts."""
    lines = _classified_lines(receipt_lines, org_units, sku_master).where(F.col("reject_reason").isNull())
    return _with_fact_measures(lines).drop("_store", "_sku", "reject_reason")


def _with_fact_measures(df: DataFrame) -> DataFrame:
    list_amount = (F.col("qty") * F.col("tag_price")).cast(MONEY)
    return df.select(
        "*",
        parse_yyyymmdd("bill_date").alias("sale_date"),
        list_amount.alias("list_amount"),
        (list_amount - F.col("line_amount")).cast(MONEY).alias("discount_amount"),
    )


@memoized
def sales_lines(t: RetailTables) -> DataFrame:
    """Clean sales with product attributes and the sale instant, for downstream jobs.

    When the catalogue carries a materialised fact (``SALES_LINES``, e.g. written once a day
    by ``write_sales_lines`` and read back partitioned by sale_date), jobs read it, so date
    filters prune partitions instead of deduplicating all POS lines again.
    """
    if t.has(SALES_LINES):
        return t.read(SALES_LINES)
    return clean_lines(t.receipt_lines, t.org_units, t.sku_master)


def sales_lines_between(t: RetailTables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Clean sales of a range of dates, without sorting out the versions of all other lines.

    The dates select, at the scan, the lines with any version billed in the range. Their newest
    versions are then filtered again, as a correction may have moved a line to another date.
    """
    in_range = F.col("sale_date").between(lit_date(lo), lit_date(hi))
    if t.has(SALES_LINES):
        return t.read(SALES_LINES).where(in_range)
    billed = t.receipt_lines.where(F.col("bill_date").between(f"{lo:%Y%m%d}", f"{hi:%Y%m%d}")).select("line_id").distinct()
    versions = t.receipt_lines.join(billed, "line_id", "left_semi")
    return clean_lines(versions, t.org_units, t.sku_master).where(in_range)


SALES_LINES = "sales_lines"


def write_sales_lines(t: RetailTables, path: str) -> None:
    """Materialise the clean sales lines partitioned by sale_date (dates present are replaced)."""
    from shelfwise.sources.sinks import write_partitions

    write_partitions(sales_lines(t), path, ["sale_date"])


def with_materialised_sales(t: RetailTables, path: str) -> RetailTables:
    """A catalogue whose jobs read clean sales from a materialised fact folder."""
    return t.with_table(SALES_LINES, t.spark.read.parquet(path))


def load_sales_fact(t: RetailTables) -> DataFrame:
    """One current, valid line per line_id at a real store for a known SKU, dated by bill date."""
    return sales_lines(t).select(*SALES_FACT_COLUMNS)


def rejected_sales_lines(t: RetailTables) -> DataFrame:
    """Current lines that the fact rejects, with the reason, for quarantine."""
    lines = _classified_lines(t.receipt_lines, t.org_units, t.sku_master).where(F.col("reject_reason").isNotNull())
    return lines.select(
        "line_id", "receipt_id", "store_id", "sku_id", "bill_date", "qty", "line_amount", "status", "is_active", "reject_reason"
    )


@memoized
def load_stock_ledger(t: RetailTables) -> DataFrame:
    """Active movements at known orgs and SKUs, signed by direction and dated in UTC."""
    orgs = t.org_units.select("org_id")
    known = t.sku_master.select("sku_id")
    moves = t.stock_moves.where(F.col("is_active") == "Y").join(orgs, "org_id", "left_semi").join(known, "sku_id", "left_semi")
    return moves.select(
        "move_id",
        utc_date("moved_at").alias("move_date"),
        "org_id",
        "sku_id",
        "move_type",
        (F.col("direction") * F.col("qty")).cast("int").alias("signed_qty"),
        (F.col("direction") * F.col("amount")).cast(MONEY).alias("signed_amount"),
    )


@memoized
def load_shipments(t: RetailTables) -> DataFrame:
    """Submitted shipment lines with both ends and both dates."""
    return t.shipments.where(F.col("status") == "submitted").select(
        "line_id",
        "doc_no",
        "move_kind",
        "sku_id",
        "send_org_id",
        "receive_org_id",
        "send_qty",
        "receive_qty",
        "send_date",
        "receive_date",
    )


def load_month_end_stock(t: RetailTables) -> DataFrame:
    """Booked month-end balances with quantity, value and unit cost (half-up to cents)."""
    snaps = t.stock_snapshots.where(F.col("snapshot_kind") == "month_end")
    unit = F.when(
        (F.col("on_hand_qty") != 0) & F.col("stock_cost").isNotNull(),
        F.round(F.try_divide(F.col("stock_cost"), F.col("on_hand_qty").cast("decimal(10,0)")), 2),
    )
    return snaps.select(
        F.col("snapshot_date").alias("stock_date"),
        "org_id",
        "sku_id",
        F.col("on_hand_qty").alias("stock_qty"),
        F.col("stock_cost").alias("stock_amount"),
        unit.cast(MONEY).alias("unit_cost"),
    )


FORECAST_FIELDS = ["two_week_low", "two_week_high", "four_week_low", "four_week_high", "life_low", "life_high"]


@memoized
def current_model_outputs(model_outputs: DataFrame) -> DataFrame:
    """Rows of the newest production of each (run_date, output_kind)."""
    return latest_batch(model_outputs, ["run_date", "output_kind"], "created_at")


def load_model_outputs(t: RetailTables) -> DataFrame:
    """The current batch of each model run with the forecast struct flattened."""
    rows = current_model_outputs(t.model_outputs)
    return rows.select(
        "output_id",
        "run_date",
        "output_kind",
        "sku_id",
        "product_id",
        "color_code",
        "send_org_id",
        "receive_org_id",
        "qty",
        "send_date",
        "arrive_date",
        *[F.col("forecast")[f].alias(f) for f in FORECAST_FIELDS],
        "label",
        "stage",
        "created_at",
    )


@memoized
def model_rows(t: RetailTables, kind: str, run_date) -> DataFrame:
    """Current-batch rows of one output kind and run date."""
    rows = t.model_outputs.where((F.col("output_kind") == kind) & (F.col("run_date") == lit_date(run_date)))
    return current_model_outputs(rows)


@memoized
def load_weather(t: RetailTables) -> DataFrame:
    """Hourly weather per city and date, observed history preferred over forecasts.

    Per city and date the preferred source's newest fetch wins; its lists explode into one
    row per position, so a 23-entry list gives hours 0..22.
    """
    w = t.city_weather
    ranked = latest_per_key(
        w,
        ["city_id", "weather_date"],
        [F.when(F.col("source") == "history", 0).otherwise(1), F.col("fetched_at").desc()],
    )
    hours = F.arrays_zip(F.col("temp_by_hour").alias("t"), F.col("precip_by_hour").alias("p"))
    exploded = ranked.select("city_id", "weather_date", "source", F.posexplode(hours).alias("pos", "h"))
    return exploded.select(
        "city_id",
        "weather_date",
        F.col("pos").cast("int").alias("hour"),
        F.col("h")["t"].alias("temperature"),
        F.col("h")["p"].alias("precipitation"),
        "source",
    )
