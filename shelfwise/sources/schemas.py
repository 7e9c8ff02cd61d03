"""Declared schemas of the raw tables.

Reading with a declared schema keeps a job's types fixed whatever a file's writer chose,
and lets Spark skip schema inference over many files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(28, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORG_UNITS = _schema(
    ("org_id", LongType()),
    ("org_code", StringType()),
    ("org_name", StringType()),
    ("org_type", StringType()),
    ("parent_id", LongType()),
    ("city_id", LongType()),
    ("store_kind", StringType()),
    ("first_bill_date", DateType()),
    ("last_bill_date", DateType()),
    ("is_toc", BooleanType()),
    ("zone_name", StringType()),
    ("dealer_id", LongType()),
    ("dealer_discount", DecimalType(18, 4)),
    ("credit_threshold", MONEY),
    ("available_credit", MONEY),
    ("delivery_mask", StringType()),
    ("comp_since", DateType()),
    ("updated_at", TimestampType()),
)

SUBSTITUTE = StructType([StructField("sku_id", LongType()), StructField("priority", IntegerType())])

SKU_MASTER = _schema(
    ("sku_id", LongType()),
    ("sku_code", StringType()),
    ("product_id", LongType()),
    ("product_code", StringType()),
    ("product_name", StringType()),
    ("color_code", StringType()),
    ("color_name", StringType()),
    ("size_code", StringType()),
    ("size_name", StringType()),
    ("year_id", IntegerType()),
    ("quarter_id", StringType()),
    ("big_class", StringType()),
    ("tiny_class", StringType()),
    ("mictiny_class", StringType()),
    ("band", StringType()),
    ("brand", StringType()),
    ("tag_price", MONEY),
    ("cost_price", MONEY),
    ("otb_qty", IntegerType()),
    ("is_active", StringType()),
    ("launch_date", DateType()),
    ("substitutes", ArrayType(SUBSTITUTE)),
)

RECEIPT_LINES = _schema(
    ("line_id", LongType()),
    ("receipt_id", LongType()),
    ("line_no", IntegerType()),
    ("store_id", LongType()),
    ("bill_date", StringType()),
    ("sold_at", TimestampType()),
    ("sku_id", LongType()),
    ("qty", IntegerType()),
    ("unit_price", MONEY),
    ("line_amount", MONEY),
    ("member_code", StringType()),
    ("status", StringType()),
    ("is_active", StringType()),
    ("loaded_at", TimestampType()),
)

STOCK_MOVES = _schema(
    ("move_id", LongType()),
    ("doc_no", StringType()),
    ("org_id", LongType()),
    ("sku_id", LongType()),
    ("moved_at", TimestampType()),
    ("move_type", StringType()),
    ("direction", IntegerType()),
    ("qty", IntegerType()),
    ("amount", MONEY),
    ("is_active", StringType()),
)

STOCK_SNAPSHOTS = _schema(
    ("snapshot_date", DateType()),
    ("snapshot_kind", StringType()),
    ("org_id", LongType()),
    ("sku_id", LongType()),
    ("on_hand_qty", IntegerType()),
    ("in_transit_qty", IntegerType()),
    ("on_order_qty", IntegerType()),
    ("allocatable_qty", IntegerType()),
    ("stock_cost", MONEY),
    ("target_qty", IntegerType()),
    ("target_active", StringType()),
)

SHIPMENTS = _schema(
    ("line_id", LongType()),
    ("doc_no", StringType()),
    ("move_kind", StringType()),
    ("sku_id", LongType()),
    ("send_org_id", LongType()),
    ("receive_org_id", LongType()),
    ("send_qty", IntegerType()),
    ("receive_qty", IntegerType()),
    ("send_date", DateType()),
    ("receive_date", DateType()),
    ("status", StringType()),
)

REORDER_LINES = _schema(
    ("arrival_id", LongType()),
    ("order_line_id", LongType()),
    ("order_id", LongType()),
    ("sku_id", LongType()),
    ("order_date", DateType()),
    ("order_qty", IntegerType()),
    ("arrived_qty", IntegerType()),
    ("expected_arrive_date", DateType()),
    ("expected_arrive_qty", IntegerType()),
    ("actual_arrive_date", DateType()),
    ("actual_arrive_qty", IntegerType()),
)

FORECAST = StructType(
    [
        StructField(name, IntegerType())
        for name in (
            "two_week_low",
            "two_week_high",
            "four_week_low",
            "four_week_high",
            "life_low",
            "life_high",
        )
    ]
)

MODEL_OUTPUTS = _schema(
    ("output_id", LongType()),
    ("run_date", DateType()),
    ("output_kind", StringType()),
    ("sku_id", LongType()),
    ("product_id", LongType()),
    ("color_code", StringType()),
    ("send_org_id", LongType()),
    ("receive_org_id", LongType()),
    ("qty", IntegerType()),
    ("send_date", DateType()),
    ("arrive_date", DateType()),
    ("forecast", FORECAST),
    ("label", StringType()),
    ("stage", StringType()),
    ("created_at", TimestampType()),
)

WEEKLY_TARGETS = _schema(
    ("store_id", LongType()),
    ("year_id", IntegerType()),
    ("week_id", IntegerType()),
    ("target_amount", MONEY),
    ("updated_at", TimestampType()),
)

STORE_RULES = _schema(
    ("rule_id", LongType()),
    ("store_id", LongType()),
    ("rule_kind", StringType()),
    ("store_status", StringType()),
    ("product_id", LongType()),
    ("color_code", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("effective", StringType()),
    ("approved", StringType()),
    ("is_closed", StringType()),
    ("created_at", TimestampType()),
)

CITY_WEATHER = _schema(
    ("city_id", LongType()),
    ("weather_date", DateType()),
    ("source", StringType()),
    ("temp_by_hour", ArrayType(DoubleType())),
    ("precip_by_hour", ArrayType(DoubleType())),
    ("fetched_at", TimestampType()),
)

OPS_LOG = _schema(
    ("log_id", LongType()),
    ("log_kind", StringType()),
    ("subject", StringType()),
    ("day_date", DateType()),
    ("status", StringType()),
    ("message", StringType()),
    ("logged_at", TimestampType()),
)

RAW_TABLES: dict[str, StructType] = {
    "org_units": ORG_UNITS,
    "sku_master": SKU_MASTER,
    "receipt_lines": RECEIPT_LINES,
    "stock_moves": STOCK_MOVES,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "shipments": SHIPMENTS,
    "reorder_lines": REORDER_LINES,
    "model_outputs": MODEL_OUTPUTS,
    "weekly_targets": WEEKLY_TARGETS,
    "store_rules": STORE_RULES,
    "city_weather": CITY_WEATHER,
    "ops_log": OPS_LOG,
}
