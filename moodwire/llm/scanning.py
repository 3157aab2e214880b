"""Apply a NumPy function to a text column in Arrow batches, without a shuffle."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moodwire.llm.textblocks import TextBlock, iter_text_blocks


def scan_texts(
    text: Column, block_fn: Callable[[TextBlock], Mapping], schema_ddl: str
) -> Column:
    """Return a struct matching `schema_ddl` for each text. `block_fn` maps a `TextBlock` to one sequence per field.

    Only the text column is sent to Python, so the other columns may have any name and type.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(return_type)

    def to_struct_array(values: Mapping) -> pa.Array:
        columns = [pa.array(values[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def scan(texts: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(block_fn(block)) for _, block in iter_text_blocks(texts)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    return F.arrow_udf(scan, return_type)(text.cast("string"))
