"""Test helpers for comparing results and building small input datasets."""

import itertools
import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.runtime import create_local_df
from skyledger.sources.archive import SCHEMAS
from skyledger.tables.warehouse import Warehouse

BASE_TIMESTAMP = datetime(2024, 11, 18)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC timestamp at the given offset from midnight on 2024-11-18."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds, **timedelta_kwargs)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if getattr(value, "tzinfo", None)
        else value
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_to_naive_utc(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    return (
        math.isclose(left, right, rel_tol=1e-9)
        if isinstance(left, float) and right
        else left == right
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same multiset of rows, comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame | pa.Table) else data,
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def connect_raw_tables(data_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def create_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from local rows, treating naive timestamps as UTC. ``schema`` is DDL or a raw table name."""
    return create_local_df(spark, rows, SCHEMAS.get(schema, schema))


def status(ts, observing=True, name="A", observer="ann") -> tuple:
    return (
        ts,
        "observers",
        json.dumps({"observing": observing, "obsName": name, "observer": observer}),
        None,
    )


def make_seeing_row(ts, seeing) -> tuple:
    return ts, "tcsi", json.dumps({"dimm_fwhm_corr": seeing}), "telem_telsee"


def make_loop_state_row(ts, state=2, ec="telem_loopgain") -> tuple:
    return ts, "holoop", json.dumps({"state": state}), ec


def make_comment_row(ts, message, desk="desk") -> tuple:
    return ts, desk, "user_log", json.dumps({"message": message})


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("\n+- == Initial Plan ==")[0]
        )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its location alone, simulating a process restart."""
    return Warehouse(warehouse.spark, warehouse.location)


def list_parquet_files(table_location: str) -> set[tuple[str, str]]:
    """Return (partition, file name) for every Parquet file in a table directory, including inactive files."""
    return {
        (file.parents[1].name, file.name)
        for file in Path(table_location.removeprefix("file:")).rglob("*.parquet")
    }


def _get_execution_ids(spark, status_store) -> set[int]:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return {
        execution.executionId()
        for execution in _iter_jvm_collection(status_store.executionsList())
    }


@contextmanager
def sort_keys(spark, column: str):
    """Yield a set, filled on exit, with the leading key of each sort in the block whose input includes ``column``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    keys = set()
    previous_ids = _get_execution_ids(spark, status_store)
    yield keys
    for execution_id in _get_execution_ids(spark, status_store) - previous_ids:
        plan = status_store.execution(execution_id).get().physicalPlanDescription()
        keys.update(
            re.findall(rf"\) Sort\b.*\nInput .*\b{column}#.*\nArguments: \[(\w+)", plan)
        )


@contextmanager
def shuffled_rows(spark, column: str):
    """Yield a list, filled on exit, with the row count of each shuffle in the block whose input includes ``column``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    previous_ids = _get_execution_ids(spark, status_store)
    yield counts
    for execution_id in _get_execution_ids(spark, status_store) - previous_ids:
        jvm_metrics, plan = (
            status_store.executionMetrics(execution_id),
            status_store.execution(execution_id).get().physicalPlanDescription(),
        )
        exchange_plan_ids = re.findall(
            rf"Exchange\nInput .*\b{column}#.*\nArguments: .*(\[plan_id=\d+\])", plan
        )
        metric_values = {
            pair._1(): pair._2() for pair in _iter_jvm_collection(jvm_metrics)
        }
        for node in _iter_jvm_collection(
            status_store.planGraph(execution_id).allNodes()
        ):
            if node.name() == "Exchange" and node.desc().endswith(
                tuple(exchange_plan_ids)
            ):
                (metric,) = (
                    m
                    for m in _iter_jvm_collection(node.metrics())
                    if m.name() == "shuffle records written"
                )
                counts.append(
                    int(metric_values.get(metric.accumulatorId(), "0").replace(",", ""))
                )


def _iter_jvm_collection(collection):
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


class Crash(Exception):
    """Raised to simulate a process crash during a job."""


def crash_once(
    monkeypatch, target, method: str, on_call: int = 1, after: bool = False
) -> None:
    """Patch a method to raise ``Crash`` on call number ``on_call``, either before or after the original runs."""
    original = getattr(target, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        should_crash = next(call_counter) == on_call
        result = original(*args, **kwargs) if after or not should_crash else None
        if should_crash:
            raise Crash(method)
        return result

    monkeypatch.setattr(target, method, wrapper)
