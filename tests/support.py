"""Helpers for comparing results and building small test datasets."""

import importlib
import io
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelkin.jobs import JOBS

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.struct(
    {
        "type": pa.int8(),
        "size": pa.int32(),
        "indices": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
)
_ID_LIST_TYPE = pa.list_(pa.int64())
TABLE_COLUMNS = {
    "watches": {
        "user_id": pa.int64(),
        "item_id": pa.int64(),
        "watched_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "watch_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
    },
    "watch_archives": {"file_name": pa.string(), "content": pa.binary()},
    "saved_watched": {"i": pa.int64(), "j": pa.int64(), "value": pa.float64()},
    "saved_features": {
        "user_id": pa.int64(),
        "movie_ids": _ID_LIST_TYPE,
        "raw_features": _VECTOR_TYPE,
        "features": _VECTOR_TYPE,
    },
    "rec_requests": {
        "request_id": pa.int64(),
        "user_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "visitor_histories": {"visitor_id": pa.int64(), "item_ids": _ID_LIST_TYPE},
    "orders": {"o_orderkey": pa.int64(), "o_custkey": pa.int64()},
    "lineitem": {"l_orderkey": pa.int64(), "l_partkey": pa.int64()},
}


def at(month: int, day: int, *time: int) -> datetime:
    return datetime(2025, month, day, *time, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = TABLE_COLUMNS[name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Tables not provided are written empty."""
    for name in TABLE_COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def npz(compressed: bool = False, **arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    (np.savez_compressed if compressed else np.savez)(buffer, **arrays)
    return buffer.getvalue()


def statement(job: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module = JOBS[job].__module__
    sql_module = (
        "reelkin.streaming.results_sql"
        if module.startswith("reelkin.streaming")
        else f"{module}_sql"
    )
    return (
        getattr(importlib.import_module(sql_module), job.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


def query(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_COLUMNS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert len(tables[0]) == len(tables[1])
    sort_keys = [
        f.name
        for f in tables[0].schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    actual_sorted, expected_sorted = (
        table.sort_by([(name, "ascending") for name in sort_keys]) for table in tables
    )
    for name in actual_sorted.column_names:
        actual_col = actual_sorted[name]
        expected_col = expected_sorted[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
