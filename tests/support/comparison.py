"""Helpers for comparing a query's result with its reference SQL, executed in DuckDB."""

import json
import math

import duckdb
import pyarrow as pa

from channelhouse.queries.definitions import sql_definition
from channelhouse.schemas import INPUT_TABLES

# JSON string columns, compared by parsed value because their serialization may differ.
JSON_COLUMNS = {"raw", "raw_data", "body"}
# Queries whose generated IDs only need to be unique and satisfy a lower bound.
QUERIES_WITH_ARBITRARY_IDS = {"load_message_lake", "load_new_messages"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def assert_matches_reference_sql(query_name, actual, data_dir):
    """Assert that the Arrow table ``actual`` has the same schema and rows as the SQL result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql_definition(query_name)).to_arrow_table()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    if query_name in QUERIES_WITH_ARBITRARY_IDS:
        ids = actual["id"].to_pylist()
        assert len(set(ids)) == len(ids)
        assert min(ids, default=1) >= 1
        actual = actual.drop_columns("id")
        expected = expected.drop_columns("id")
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_schema(table):
    def normalize_type(data_type):
        is_tz_aware = pa.types.is_timestamp(data_type) and data_type.tz
        return "instant" if is_tz_aware else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    def normalize_column(name):
        column = table[name]
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us")).to_pylist()
        if name in JSON_COLUMNS:
            return [
                json.dumps(json.loads(text), sort_keys=True)
                for text in column.to_pylist()
            ]
        return column.to_pylist()

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*map(normalize_column, table.column_names)), key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
