"""What late and corrected POS lines change in store days whose sales are already published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import lit_date, parse_yyyymmdd
from shelfwise.plans import facts
from shelfwise.plans.sales import STORE_DAY, store_day_totals
from shelfwise.sources.tables import RetailTables

# the last publication before the default run date
PUBLISHED = dt.datetime(2026, 6, 22, tzinfo=dt.timezone.utc)


def restated_store_days(t: RetailTables, cutoff: dt.datetime = PUBLISHED) -> DataFrame:
    """Store days before the cutoff's date whose sales differ from what was known at the cutoff.

    ``lines_after`` tells a day without lines from one whose sales cancel out. Only a line with a
    version loaded since the cutoff can change a day, so all lines are read for such days alone,
    and then only the versions of lines that were ever billed on them.
    """
    first_open = cutoff.astimezone(dt.timezone.utc).date()
    lines = t.receipt_lines
    late = lines.where(F.col("loaded_at") >= F.lit(cutoff)).select("line_id").distinct()
    published = lines.where(F.col("bill_date") < f"{first_open:%Y%m%d}")
    days = published.join(late, "line_id", "left_semi").select("bill_date", "store_id").distinct()
    billed = published.join(days, ["bill_date", "store_id"], "left_semi").select("line_id").distinct()
    versions = lines.join(billed, "line_id", "left_semi")

    def side(rows: DataFrame, name: str) -> DataFrame:
        totals = store_day_totals(facts.clean_lines(rows, t.org_units, t.sku_master))
        return totals.select(*STORE_DAY, *[F.col(c).alias(f"{c}_{name}") for c in ("qty", "amount", "lines")])

    # lines that moved also count on other days, of which not all lines are read here
    touched = days.select(parse_yyyymmdd("bill_date").alias("sale_date"), "store_id")
    sides = side(versions.where(F.col("loaded_at") < F.lit(cutoff)), "before").join(side(versions, "after"), STORE_DAY, "full")
    columns = ["qty_before", "qty_after", "amount_before", "amount_after", "lines_after"]
    filled = sides.join(touched, STORE_DAY, "left_semi").select(*STORE_DAY, *[F.coalesce(c, F.lit(0)).cast(sides.schema[c].dataType).alias(c) for c in columns])
    return filled.where((F.col("qty_before") != F.col("qty_after")) | (F.col("amount_before") != F.col("amount_after")))
