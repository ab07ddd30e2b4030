"""Each job with reference SQL returns exactly what the SQL returns (DuckDB over the same tables)."""

import pytest
from compare import diff, duckdb_rows, normalise, spark_rows

from enrichkit.plans import claims, flight_reports, flights, invoices, places
from enrichkit.plans.sql_text import oracle_queries
from enrichkit.streaming import jobs as streams
from enrichkit.streaming import silent

MODULES = [flights, flight_reports, places, invoices, claims, streams, silent]
SQL = oracle_queries()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    exp_cols, exp_rows = duckdb_rows(SQL[name], base)
    got_cols, got_rows = spark_rows(job(name)(spark, base))
    assert got_cols == exp_cols
    expected, actual = normalise(exp_rows), normalise(got_rows)
    assert expected == actual, diff(expected, actual)
