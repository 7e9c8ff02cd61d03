"""Running a caller's SQL with the run's derived dates, and registering a caller's function."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf


def run_dates(as_of: dt.date) -> dict[str, dt.date]:
    """The dates a daily job refers to: D, D+1, Monday of D's week, Monday of D+1's week,
    Monday of D−6's week and January 1 of D's year."""
    d1 = as_of + dt.timedelta(days=1)
    past = as_of - dt.timedelta(days=6)
    return {
        "d": as_of,
        "d_next": d1,
        "week_start": as_of - dt.timedelta(days=as_of.weekday()),
        "next_week_start": d1 - dt.timedelta(days=d1.weekday()),
        "past_week_start": past - dt.timedelta(days=past.weekday()),
        "year_start": dt.date(as_of.year, 1, 1),
    }


def sql_with_params(spark: SparkSession, sql: str, as_of: dt.date, **frames: DataFrame) -> DataFrame:
    """Run SQL with named date parameters (``:d``, ``:d_next``, …) and DataFrames referenced
    as ``{name}``; parameters are bound as typed literals, never spliced into the text."""
    return spark.sql(sql, args=run_dates(as_of), **frames)


def register_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str) -> None:
    """Make a vectorised (pandas Series → Series) function callable from SQL by name."""
    spark.udf.register(name, pandas_udf(fn, return_type))
