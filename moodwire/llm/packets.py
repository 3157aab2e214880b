"""Batching of small numeric records into packets: rows with a `shard` id and one binary column per field.

Shuffling one row per token would incur Spark's row overhead for every token. Packets shuffle only the raw bytes.
"""

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

Arrays = dict[str, np.ndarray]
_RECORDS_PER_PACKET = 1024


def build_packet_schema(*fields: str, totals: Iterable[str] = ()) -> StructType:
    """Build a packet schema: `shard`, a binary column per field in the DDL `fields`, and long `totals` columns."""
    schema = StructType().add("shard", "long")
    for field in StructType.fromDDL(", ".join(fields)):
        schema.add(
            field.name, "binary", metadata={"dtype": str(to_arrow_type(field.dataType))}
        )
    return reduce(lambda schema, name: schema.add(name, "long"), totals, schema)


def select_packets(df: DataFrame, *fields: str) -> DataFrame:
    """Select the packets with the given fields from a DataFrame that holds several record types."""
    names = build_packet_schema(*fields).names
    return df.select(*names).where(F.isnotnull(names[-1]))


def pack_by_shard(shard: np.ndarray | int, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records by destination `shard` (one id per record, or one for all), preserving order within a shard."""
    num_records = len(next(iter(columns.values())))
    shard_dtype = np.min_scalar_type(np.max(shard, initial=0))
    order = (
        slice(None)
        if np.isscalar(shard)
        else np.argsort(shard.astype(shard_dtype), kind="stable")
    )
    shard = np.broadcast_to(np.int64(shard), num_records)[order]
    starts = np.union1d(
        np.flatnonzero(np.diff(shard)) + 1,
        np.arange(0, num_records, _RECORDS_PER_PACKET),
    )

    def pack_column(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(starts, num_records) * values.itemsize),
            pa.py_buffer(values[order]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    return pa.record_batch(
        {
            "shard": shard[starts],
            **{name: pack_column(values) for name, values in columns.items()},
        }
    )


def apply_per_shard(
    func: Callable[[int, Arrays], Iterable[pa.RecordBatch]],
    schema: StructType,
    packets: DataFrame,
    *others: DataFrame
) -> DataFrame:
    """Call `func` with each shard's id and its records from all input DataFrames, keyed by field name.

    Field names must be unique across the inputs. Columns missing from an output batch are filled with nulls.
    """
    arrow_schema = to_arrow_schema(schema)
    dtypes = {
        field.name: field.metadata["dtype"]
        for df in (packets, *others)
        for field in df.drop("shard").schema
    }

    def fill_missing_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.column_names, batch.columns))
        nulls = {
            field.name: pa.nulls(len(batch), field.type)
            for field in arrow_schema
            if field.name not in columns
        }
        return pa.record_batch(columns | nulls, schema=arrow_schema)

    def process_shard(key, *tables):
        columns = {
            name: table[name].drop_null()
            for table in tables
            for name in table.column_names
            if name != "shard"
        }
        records = {
            name: np.frombuffer(b"".join(column.to_pylist()), dtypes[name])
            for name, column in columns.items()
        }
        return pa.Table.from_batches(
            map(fill_missing_columns, func(key[0].as_py(), records)), arrow_schema
        )

    if not others:
        return packets.groupBy("shard").applyInArrow(
            lambda key, table: process_shard(key, table), schema
        )
    other_packets = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), others
    )
    cogrouped = packets.groupBy("shard").cogroup(other_packets.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda key, left, right: process_shard(key, left, right), schema
    )
