"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire import schemas

START_TIME = datetime(2021, 4, 5, tzinfo=UTC)


def at(**offset):
    """Return `START_TIME` plus an offset given as `timedelta` keyword arguments."""
    return START_TIME + timedelta(**offset)


def create_df(spark, rows, schema):
    """Create a DataFrame from dict records. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(data_dir, name, rows, part="0"):
    """Write dict records as a Parquet part file of the input table `name`. Missing fields are null."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
        table_dir / f"part-{part}.parquet",
    )


def read_table(data_dir, name):
    """Read an input table as dict records."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df):
    """Collect a DataFrame as dict records, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dict records match in any order, with a relative float tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        *(
            sorted(map(_normalize_value, rows), key=_row_sort_key)
            for rows in (actual, expected)
        )
    ):
        assert _is_close(found, wanted), f"{found} != {wanted}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(records(df), expected.to_pylist())


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def _normalize_value(value):
    if isinstance(value, dict):
        return [(name, _normalize_value(value[name])) for name in sorted(value)]
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    non_float_fields = [field for field in row if not isinstance(field[1], float)]
    return repr(non_float_fields), [
        f"{value + 0.0:.6g}" for _, value in row if isinstance(value, float)
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
