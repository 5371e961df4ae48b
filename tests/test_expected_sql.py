"""Every query with expected-result SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from coursefold.plans import (browse, browse_sql, catalog_sql, harvest, harvest_sql,
                              recommend, recommend_sql)
from coursefold.schemas import TABLE_SCHEMAS
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import tables

EXPECTED_SQL = {}
for sql_module in (browse_sql, catalog_sql, harvest_sql, recommend_sql,):
    EXPECTED_SQL.update(sql_module.EXPECTED_SQL)

JOBS = {}
for module in (browse, harvest, recommend,):
    for name in EXPECTED_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_expected_sql(spark, name, scale):
    folder = tables(scale)
    result = JOBS[name](spark, folder)
    columns = result.columns
    expected = duck_rows(duck(folder), EXPECTED_SQL[name], columns)
    got = spark_rows(result, columns)
    assert got == expected, diff(got, expected)
