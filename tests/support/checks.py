"""Helpers for comparing results and inspecting Spark execution."""

import re
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest

from tallymill.definitions import SqlDefinitions


def collect_sorted(df, *columns):
    """Collect the selected columns as a list of tuples in ascending order, with nulls last."""
    return sort_nulls_last(
        tuple(row) for row in df.selectExpr(*columns or "*").collect()
    )


def sort_nulls_last(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df):
    """Return the physical plan as text. The plan is final once the DataFrame is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_shuffled_rows(spark, action, log_dir):
    """Return the number of shuffle records written by an action."""
    return sum_task_metric(spark, action, log_dir, "Shuffle Records Written")


def count_bytes_read(spark, action, log_dir):
    """Return the number of bytes an action's tasks read from files."""
    return sum_task_metric(spark, action, log_dir, "Bytes Read")


def sum_task_metric(spark, action, log_dir, metric):
    """Run an action and sum a metric over its tasks, using an event log written to ``log_dir``."""
    log_name = f"events-{uuid4().hex}"
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for option in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(option, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    counts = re.findall(rf'"{metric}":(\d+)', (log_dir / log_name).read_text("utf-8"))
    return sum(map(int, counts))


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_definition(df, data_dir, name):
    assert_matches_sql(df, data_dir, SqlDefinitions().statement(name))


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as a DuckDB query, in any order.

    Doubles are compared with a small relative tolerance.
    """
    connection = connect_duckdb(data_dir)
    connection.register("returned", df.toArrow())
    connection.sql(f"CREATE TABLE defined AS {sql}")
    actual_schema, expected_schema = (
        dict(zip(table.columns, map(str, table.types)))
        for table in (connection.sql("FROM returned"), connection.sql("FROM defined"))
    )
    assert actual_schema == expected_schema

    exact_cols = [
        f'"{name}"::TEXT'
        for name, dtype in expected_schema.items()
        if dtype != "DOUBLE"
    ]
    double_cols = [
        f'"{name}"' for name, dtype in expected_schema.items() if dtype == "DOUBLE"
    ]
    columns = ", ".join(exact_cols + double_cols)

    def except_all(left, right):
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        return connection.sql(f"FROM ({diff_sql}) ORDER BY ALL").fetchall()

    extra = except_all("returned", "defined")
    missing = except_all("defined", "returned")
    assert len(extra) == len(
        missing
    ), f"{columns}\nextra {extra[:3]}\nmissing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert actual_row[: len(exact_cols)] == expected_row[: len(exact_cols)], columns
        for actual, expected in zip(
            actual_row[len(exact_cols) :], expected_row[len(exact_cols) :]
        ):
            assert actual == (
                expected and pytest.approx(expected, rel=1e-12, nan_ok=True)
            ), actual_row
