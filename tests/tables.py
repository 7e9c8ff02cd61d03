"""Build a small catalogue of raw tables from rows written in a test."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.sources.schemas import RAW_TABLES
from shelfwise.sources.tables import RetailTables


def small_tables(spark: SparkSession, **rows: list[dict]) -> RetailTables:
    """Every raw table with the given rows (dicts by column name); the others empty."""
    frames = {}
    for name, schema in RAW_TABLES.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return RetailTables(spark, "unused", frames)


def org_tree(stores: list[dict], regions=("R1", "R3")) -> list[dict]:
    """A root, regions, one city per region and the given stores (each names its region)."""
    out = [{"org_id": 1, "org_code": "ROOT", "org_name": "Root", "org_type": "root"}]
    for i, code in enumerate(regions):
        rid, cid = 10 + i, 100 + i
        out.append({"org_id": rid, "org_code": code, "org_name": code, "org_type": "region", "parent_id": 1})
        out.append({"org_id": cid, "org_code": f"C{i}", "org_name": f"City {i}", "org_type": "city", "parent_id": rid, "city_id": cid})
    out.append({"org_id": 900, "org_code": "WH01", "org_name": "Central", "org_type": "warehouse", "parent_id": 1})
    for s in stores:
        region = s.pop("region", regions[0])
        cid = 100 + list(regions).index(region)
        base = {"org_type": "store", "parent_id": cid, "city_id": cid, "store_kind": "owned", "org_name": s["org_code"]}
        base.update(s)
        out.append(base)
    return out
