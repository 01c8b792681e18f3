"""Test helpers for building small tables, comparing results and inspecting query plans."""

import datetime
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens.plans import sql
from reviewlens.sources.schemas import TABLES

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema and tuples. Single-column rows may be scalars."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else [row]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def evaluate_column_function(spark, function, texts):
    """Apply a column function to each text and return the results as a list."""
    return [
        row[0]
        for row in create_df(spark, "text string", texts)
        .select(function("text"))
        .collect()
    ]


def write_table(path, table_name, records):
    """Write dicts to one Parquet file using a source table's schema. Omitted columns are null."""
    fields = TABLES[table_name].columns.items()
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write all source tables to a directory and return its path. Omitted tables are empty."""
    for name in TABLES:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_records(data_dir, table_name):
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_row_counts(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def query(data_dir, statement):
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    return _get_connection(data_dir).execute(sql.expand_statement(statement)).fetchall()


def assert_equals_sql(df, data_dir, statement):
    """Assert that a DataFrame matches a SQL query's columns and rows, ignoring row order."""
    cursor = _get_connection(data_dir).execute(statement)
    assert df.columns == [column[0] for column in cursor.description]
    expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = sorted((tuple(map(_to_utc, row)) for row in df.collect()), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Count the rows output by the plan's Parquet scans. Collect the DataFrame first."""
    scans = (
        node
        for node in _iter_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def get_shuffled_columns(df):
    """Return a mapping of column name to type for each shuffle in the physical plan."""
    shuffles = (node for node in _iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return [
        {f.name(): f.dataType().typeName() for f in node.schema().fields()}
        for node in shuffles
    ]


def _iter_plan_nodes(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


@cache
def _get_connection(data_dir):
    connection = duckdb.connect(config={"threads": 1})
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _to_utc(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_key(row):
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]
