"""Helpers to build small inputs and to compare results."""

from __future__ import annotations

import io
import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.sources.tables import SCHEMAS, stream_parquet

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_to_datetime(seconds):
    return EPOCH + timedelta(seconds=seconds)


def message(unix_time, ip="a", kind="view", category=1):
    fields = {"unix_time": unix_time, "category_id": category, "ip": ip, "type": kind}
    return json.dumps(fields)


def summary(ip, event_rate, click_rate, view_rate, categories):
    return (
        f"ip: {ip}, event rate: {event_rate}, clickRate: {click_rate}, viewRate: {view_rate}, "
        f"categories: {categories}"
    )


def make_event(event_id, unix_time, ip="a", kind="view", category=1, arrival=None):
    """Build a row for the event archive table."""
    arrived_at = epoch_to_datetime(unix_time if arrival is None else arrival)
    return event_id, unix_time, category, ip, kind, arrived_at


def make_log_text(messages):
    return "[" + ",\n".join(messages) + "]"


def make_arrow_table(schema, data):
    """Build an Arrow table from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in data], arrow_schema
    )


def make_df(spark, schema, data):
    return spark.createDataFrame(make_arrow_table(schema, data))


def write_tables(data_dir, **tables):
    """Write every table in ``SCHEMAS`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _sorted_rows(table):
    def sort_key(row):
        return [
            (value is None, 0 if isinstance(value, float | None) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def fetch_sql_table(data_dir, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _sorted_rows(fetch_sql_table(data_dir, sql))


def assert_matches_sql(df, data_dir, sql):
    expected_table = fetch_sql_table(data_dir, sql)
    assert df.columns == expected_table.column_names
    actual = rows(df)
    expected = _sorted_rows(expected_table)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-10)
    return found == expected


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


class ParquetStreamSource:
    """Streaming file source that tests can append Parquet files to while a job is running."""

    def __init__(self, spark, source_dir: Path, table: str):
        source_dir.mkdir()
        self.path = str(source_dir)
        self.stream = stream_parquet(spark, self.path, SCHEMAS[table])
        self._table = table
        self._row_count = 0

    def add(self, *data):
        temp_path = Path(self.path, f"_{len(os.listdir(self.path))}.parquet")
        pq.write_table(make_arrow_table(self._table, data), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))
        self._row_count += len(data)

    def send(self, *messages, arrival=0, partition=0):
        """Append messages as topic records with sequential offsets."""
        self.add(
            *(
                (partition, offset, None, text.encode(), epoch_to_datetime(arrival))
                for offset, text in enumerate(messages, start=self._row_count)
            )
        )


def fail_once(monkeypatch, target, method_name, *, after):
    """Patch a method to raise on its next call, either before or after the original runs."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("crash staged by the test")

    monkeypatch.setattr(target, method_name, inject_failure)


def commits(spark, group_id, *positions):
    """Build a consumer group's offset commits DataFrame from (partition, next offset) pairs."""
    data = [
        (seq, group_id, *position, EPOCH)
        for seq, position in enumerate(positions, start=7)
    ]
    return make_df(spark, "offset_commits", data)
