"""Each job against its reference SQL, on the small table set and on the table set with
nulls, repeated rows and repeated keys."""

import pytest

from shelfwise import jobs
from shelfwise.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_for, rows_of_duckdb, rows_of_spark

SQL = reference_sql()
FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, root, folder, name):
    path = f"{root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    con = duckdb_for(path)
    expected = rows_of_duckdb(con, SQL[name], df.columns)
    assert_same_rows(rows_of_spark(df), expected, name)
