"""Text built from grouped rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_order(size_code: Column | str) -> Column:
    """Size codes order numerically ('2' < '10')."""
    c = F.col(size_code) if isinstance(size_code, str) else size_code
    return c.try_cast("int")


def packed_curve(order: Column, name: Column, qty: Column, code: Column) -> Column:
    """Aggregate: per-size entries ``name+qty+code`` ordered by ``order`` and joined by ','."""
    entries = F.sort_array(
        F.collect_list(F.struct(order.alias("o"), code.alias("c"), F.concat_ws("+", name, qty.cast("string"), code).alias("t")))
    )
    return F.array_join(F.transform(entries, lambda e: e["t"]), ",")


def route_refno(sender_code: Column, receiver_code: Column, day: Column, sep: str = "_") -> Column:
    """Document number ``sender<sep>receiver<sep>yyyyMMdd``."""
    return F.concat_ws(sep, sender_code, receiver_code, F.date_format(day, "yyyyMMdd"))
