"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(value: str) -> str:
    """Escape and quote `value` as a Spark SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_one_of(column_name: str, values: Iterable[str]) -> Column:
    """Build an IN predicate for a long list in one JVM call; `Column.isin` makes several calls per value."""
    in_list_sql = ", ".join(map(quoted, values))
    return (
        F.expr(f"`{column_name}` IN ({in_list_sql})") if in_list_sql else F.lit(False)
    )
