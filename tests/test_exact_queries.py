"""Tests that each exact query matches its brute-force reference and, where available, its SQL version."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

import leadflow
from leadflow.queries import queries
from tests.brute_force import EXPECTED
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, format_schema, collect_rows

QUERIES = queries()
SQL_QUERIES = {
    path.stem: path.read_text()
    for path in Path(leadflow.__file__).parent.rglob("*.sql")
}


@pytest.fixture(scope="module", params=sorted(EXPECTED))
def name(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, name, sample, odd, empty):
    """Futures for the query's schema and rows on sample, edge-case and empty tables, run concurrently to save time."""

    def run_query(data):
        result = QUERIES[name](spark.newSession(), data.folder)
        return format_schema(result), collect_rows(result)

    with ThreadPoolExecutor() as pool:
        return {data: pool.submit(run_query, data) for data in (sample, odd, empty)}


def run_duckdb_query(sql, data):
    """Run the query in DuckDB and return its column names and rows, marking its naive timestamps as UTC."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, [
            tuple(
                value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
                for value in row
            )
            for row in result.fetchall()
        ]


@pytest.mark.parametrize("data", ["sample", "odd", "empty"], indirect=True)
def test_query_matches_reference_implementations(name, results, data):
    schema, rows = results[data].result()
    assert schema == EXPECTED[name].columns
    assert_same_rows(rows, EXPECTED[name].rows(data))
    if name in SQL_QUERIES:
        sql_columns, sql_rows = run_duckdb_query(SQL_QUERIES[name], data)
        assert sql_columns == [column.split()[0] for column in schema.split(", ")]
        assert_same_rows(rows, sql_rows)


def test_every_sql_query_is_covered():
    assert SQL_QUERIES and SQL_QUERIES.keys() <= EXPECTED.keys()
