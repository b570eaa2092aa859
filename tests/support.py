"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starforge.sources.schemas import SCHEMAS


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def write_extracts(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def fetch_sql_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a directory of extracts and return its rows."""
    with _connect(source_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(
    actual_df: DataFrame, sql: str, source_dir: str, open_columns: Iterable[str] = ()
) -> None:
    """Assert that the DataFrame, excluding `open_columns`, matches the query's schema and rows."""

    def fetch_schema_and_rows(table: str) -> tuple[list, Counter]:
        columns = [row[:2] for row in conn.sql(f"DESCRIBE {table}").fetchall()]
        return columns, to_multiset(conn.sql(f"FROM {table}").fetchall())

    with _connect(source_dir) as conn:
        conn.register("result", actual_df.drop(*open_columns).toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        assert fetch_schema_and_rows("result") == fetch_schema_and_rows("expected")


def _connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return conn


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_row_metrics(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count rows `read`, `shuffled` and `written` in a block, using an event log in a new folder.

    Also records `shuffled_bytes`, the row count of the largest `broadcast`, and peak
    `task_memory` in bytes. The yielded counter is populated when the block exits.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    conf = sc.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(name, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    broadcast_accumulator_ids = set()
    for event in map(json.loads, (folder / "log").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["task_memory"] = max(
                metrics["task_memory"], task_metrics["Peak On Heap Execution Memory"]
            )
        if plan := event.get("sparkPlanInfo"):
            broadcast_accumulator_ids.update(_find_broadcast_accumulator_ids(plan))
        for accumulator_id, value in event.get("accumUpdates", []):
            if accumulator_id in broadcast_accumulator_ids:
                metrics["broadcast"] = max(metrics["broadcast"], value)


def _find_broadcast_accumulator_ids(plan: dict) -> Iterator[int]:
    for metric in plan["metrics"]:
        if (plan["nodeName"], metric["name"]) == (
            "BroadcastExchange",
            "number of output rows",
        ):
            yield metric["accumulatorId"]
    for child in plan["children"]:
        yield from _find_broadcast_accumulator_ids(child)
