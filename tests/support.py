"""Test helpers for building small source datasets and comparing results."""

import io
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stockwarden.definitions import load_sql_definition
from stockwarden.operators.joins import MAX_BROADCAST_KEYS
from stockwarden.operators.ordering import MIN_BLOCK_ROWS
from stockwarden.sources.schemas import SCHEMAS

# Simulate large tables by forcing shuffle joins and spreading groups across tasks. Use a time zone far from UTC.
STRESS_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.windowExec.buffer.in.memory.threshold": "8",
    MIN_BLOCK_ROWS: "1",
    MAX_BROADCAST_KEYS: "0",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a SparkSession with its own configuration and temporary views."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run `check` concurrently for all selected tests using the fixture, as serial runs would leave most cores idle.

    Yields a function that waits for the check with the given parameters and re-raises any exception from it.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write rows to one Parquet file. Each row is a dict or a tuple of the leading columns; omitted columns are null."""
    columns = SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, **tables: list) -> str:
    """Write a source dataset and return its path. Omitted tables are written with no rows."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each source table registered as a view."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(
            str(path / "**" / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalize_timestamp(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(_normalize_timestamp, row.values())) for row in table.to_pylist()]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within the tolerance and other values exactly."""
    expected_approx = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=tolerance)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
    assert sorted(actual, key=_sort_key) == expected_approx


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, source: str
) -> None:
    """Assert that a result matches the named reference SQL query, run in DuckDB on the same source."""
    expected = connect_duckdb(source).execute(load_sql_definition(query_name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_rows(result_df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


class JobMetrics(NamedTuple):
    """Input row count, shuffled row count and physical plans for a set of Spark jobs."""

    read: int
    shuffled: int
    plans: list[str]

    def scans(self, table: str) -> int:
        """Return the number of times an input table was scanned."""
        return sum(plan.count(f"/{table}.parquet]") for plan in self.plans)


def collect_job_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> JobMetrics:
    """Run `action` with Spark's event log written to `log_dir` and aggregate the logged metrics."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return JobMetrics(
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
        [
            event["physicalPlanDescription"]
            for event in events
            if event["Event"].endswith("SQLExecutionStart")
        ],
    )
