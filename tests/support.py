"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from countywise.sources.inputs import SCHEMAS
from countywise.statements import load_statement

START = datetime(2024, 3, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(**delta: float) -> datetime:
    return START + timedelta(**delta)


class Inputs:
    """A directory of initially empty input tables. Each ``add`` call appends one Parquet file."""

    def __init__(self, base_dir: Path):
        self.path = str(base_dir)
        self._rows_added = 0
        for table_name in SCHEMAS:
            (base_dir / f"{table_name}.parquet").mkdir(parents=True)
            self.add(table_name, [])

    def add(self, table_name: str, rows: Iterable[dict]) -> None:
        """Append rows to a table, filling in defaults for omitted columns.

        IDs auto-increment, timestamps are ``START``, ``partition_id`` is 0 and the rest are null.
        """
        columns = [column.split() for column in SCHEMAS[table_name].split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        timestamps = {
            column: START for column, dtype in columns if dtype == "timestamp_ntz"
        }
        id_column = "msg_offset" if table_name == "topic_messages" else columns[0][0]
        records = []
        for row in rows:
            assert set(row) <= set(schema.names)
            self._rows_added += 1
            records.append(
                {"partition_id": 0, id_column: self._rows_added, **timestamps, **row}
            )
        table_dir = Path(self.path, f"{table_name}.parquet")
        file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                conn.register(table_path.stem, pq.read_table(table_path))
        return conn.sql(sql).to_arrow_table()


def run_named_statement(data_dir: str, name: str) -> pa.Table:
    """Run the library's SQL statement ``name`` in DuckDB and return the result."""
    return run_sql(data_dir, load_statement(name))


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that the rows match in any order, comparing floats with relative ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_statement(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that ``result`` matches the columns, types and rows of SQL statement ``name``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_named_statement(data_dir, name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
