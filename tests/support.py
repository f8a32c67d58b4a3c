"""Shared test helpers for comparing results and building small inputs."""

import math
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb

from granary.scratch import BROADCAST_LIMIT_SETTING
from granary.sources.stores import TableStore
from granary.sources.streams import OBJECT_SCHEMA

RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)
WRITTEN_AT = datetime(2024, 2, 1, tzinfo=UTC)


def generated_data_path(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def force_large_data_plans(spark):
    """Return a context manager that disables broadcast joins and AQE partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, overrides)


@contextmanager
def event_log(spark, file):
    """Write a Spark event log to `file` for the duration of the `with` block."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir = jvm.java.net.URI(file.parent.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        file.name, jvm.scala.Option.empty(), log_dir, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def run_queries(spark, queries, data_dir):
    """Run queries concurrently and return completed futures by name, each holding (columns, rows) or an exception."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(df):
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    message = f"{len(unexpected)} unexpected: {str(unexpected[:3])[:900]}\n{len(missing)} missing: {str(missing[:3])[:900]}"
    if unexpected or missing:
        raise AssertionError(message)


def create_objects_df(spark, contents, modified_at=WRITTEN_AT):
    rows = [
        (key, len((content or "").encode()), modified_at, content)
        for key, content in contents.items()
    ]
    return spark.createDataFrame(rows, OBJECT_SCHEMA).coalesce(2)


def create_store(spark, contents, modified_at=WRITTEN_AT):
    """Create a TableStore from a mapping of object keys to content."""
    return TableStore(create_objects_df(spark, contents, modified_at))
