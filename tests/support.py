"""Helpers for building small test tables and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyfold.schemas import TABLES

# Plan small tables like large ones: no partition coalescing and no automatic broadcast joins.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts (missing columns are null) or complete tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, **columns):
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir, table, rows):
    """Append a Parquet part file to a table stored as a directory."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    part_index = len(list(path.iterdir()))
    pq.write_table(
        make_arrow_table(TABLES[table], rows), path / f"part-{part_index}.parquet"
    )


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def query(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(values):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and floating-point error."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _sort_key([row[name] for name in sorted(row)])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


def get_executed_plan(df):
    """Run ``df`` and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_scans(spark):
    """Yield a list that is filled on exit with the first path of each file scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    paths, previous_ids = [], get_execution_ids()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        yield paths
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in get_execution_ids() - previous_ids:
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            paths += re.findall(r"^FileScan .*Location: [^\[]*\[([^,\]]+)", node.desc())
