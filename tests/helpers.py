"""Helpers for building test inputs and comparing results."""

import csv
import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from tests.awkward_data import SCHEMAS, to_arrow_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
DEFAULT_LANDED_AT = datetime(2024, 6, 1)


def make_sale(
    transaction_id,
    amount,
    day="2024-03-01",
    category=1,
    customer="ann",
    landed_at=DEFAULT_LANDED_AT,
):
    """Build a `raw_transactions` row."""
    return (transaction_id, amount, day, category, customer, "till.json", landed_at)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    arrow_table = to_arrow_table(table_name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def make_transactions_df(spark, *sales):
    return make_input_df(spark, "raw_transactions", sales)


def make_categories_df(spark, *ids_and_names):
    return make_input_df(
        spark, "dim_category", [(id_, name, None, None) for id_, name in ids_and_names]
    )


def columns(spark, **values_by_column):
    """Create a DataFrame from lists of values keyed by column name."""
    return spark.createDataFrame(pa.table(values_by_column))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the dataset's six tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in SCHEMAS:
        path = os.path.join(data_dir, f"{table_name}.parquet")
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.read_parquet(pattern).create_view(table_name)
    return connection


def list_parquet_files(directory):
    """Return the relative paths of all Parquet part files under a directory."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def read_csv_rows(directory):
    """Read all rows, including headers, from a directory's CSV part files."""
    paths = sorted(Path(directory).glob("part-*.csv"))
    return [row for path in paths for row in csv.reader(path.read_text().splitlines())]


def options(**settings):
    """Format keyword arguments as command-line options."""
    return [f"--{name.replace('_', '-')}={value}" for name, value in settings.items()]


def get_physical_plan(df):
    """Return the physical plan as text; this is the final plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other


def assert_rows(actual_df, expected, ordered=False):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates."""
    actual_rows = [tuple(row) for row in actual_df.collect()]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for one, other in zip(actual_rows, expected_rows):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"{one} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df, query, data_dir, ordered=False):
    """Assert that the DataFrame's schema and rows match DuckDB's result for the query."""
    result = connect_duckdb(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert actual_df.dtypes == list(
        zip(result.columns, expected_types)
    ), actual_df.dtypes
    assert_rows(actual_df, result.fetchall(), ordered)
