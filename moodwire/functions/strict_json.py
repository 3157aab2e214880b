"""Parse and serialize JSON objects with strictly typed fields.

Spark handles parsing and escaping. However, `from_json` coerces the number 5 to the string "5" and
ignores trailing content after the object, and `to_json` quotes NaN. Parsing fields as variants
first preserves their JSON types so they can be validated.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from moodwire.functions.sql import ColumnOrName, quoted

# Maps each declared type to the variant types that may be cast to it.
_VARIANT_KINDS = {
    "string": "'STRING'",
    "int": "'BIGINT'",
    "bigint": "'BIGINT'",
    "double": "'DECIMAL', 'DOUBLE', 'BIGINT'",
}
# The sentinel field name is randomized per process so that a payload cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_json_object(
    payload: ColumnOrName, field_names: Iterable[str], data_type: DataType
) -> Column:
    """Parse the given fields as `data_type`. Return null unless `payload` is exactly one JSON object.

    Variant fields preserve the JSON type, and string fields return non-string values as JSON text.
    """
    # Wrap the payload in an array that ends with a sentinel element to detect trailing content.
    wrapped_payload = F.concat(F.lit("["), payload, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    fields = [
        *(StructField(name, data_type) for name in field_names),
        StructField(_END_SENTINEL, IntegerType()),
    ]
    parsed = F.from_json(
        wrapped_payload, ArrayType(StructType(fields)), {"allowSingleQuotes": "false"}
    )

    def extract_single_object(elements: Column) -> Column:
        return F.when(F.get(elements, 1)[_END_SENTINEL].isNotNull(), F.get(elements, 0))

    return F.get(F.transform(F.array(parsed), extract_single_object), 0)


def build_typed_fields_sql(struct_sql: str, schema: StructType) -> list[str]:
    """Build SQL that reads each `schema` field from a struct of variants. Missing or mistyped values become null."""
    return [
        f"{_build_strict_cast_sql(f'{struct_sql}.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    ]


def to_json_object(schema: StructType) -> Column:
    """Serialize the columns in `schema` to single-line JSON, with explicit nulls and unquoted NaN."""
    return F.expr(_build_object_sql("", schema))


def build_json_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that serializes the expression `value_sql`, of type `data_type`, to JSON."""
    if isinstance(data_type, StructType):
        json_sql = _build_object_sql(f"{value_sql}.", data_type)
    elif isinstance(data_type, DoubleType):
        json_sql = f"string({value_sql})"
    elif isinstance(_get_leaf_type(data_type), DoubleType):
        json_sql = f"""replace(to_json({value_sql}), '"')"""
    elif isinstance(data_type, ArrayType):
        json_sql = f"to_json({value_sql}, map('ignoreNullFields', 'false'))"
    else:
        json_sql = f"btrim(to_json(array({value_sql})), '[]')"
    return f"if({value_sql} IS NULL, 'null', {json_sql})"


def _build_strict_cast_sql(variant_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        struct_sql = f"try_cast({variant_sql} AS struct<{', '.join(f'`{name}` variant' for name in data_type.names)}>)"
        return f"if({struct_sql} IS NULL, NULL, struct({', '.join(build_typed_fields_sql(struct_sql, data_type))}))"
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({variant_sql} AS array<variant>), v -> {_build_strict_cast_sql('v', data_type.elementType)})"
    name = data_type.simpleString()
    actual_type_sql = f"substring_index(schema_of_variant({variant_sql}), '(', 1)"
    return f"if({actual_type_sql} IN ({_VARIANT_KINDS[name]}), try_cast({variant_sql} AS {name}), NULL)"


def _build_object_sql(prefix: str, schema: StructType) -> str:
    field_exprs = (
        quoted(f'"{f.name}":')
        + " || "
        + build_json_sql(f"{prefix}`{f.name}`", f.dataType)
        for f in schema
    )
    return "concat('{', concat_ws(',', " + ", ".join(field_exprs) + "), '}')"


def _get_leaf_type(data_type: DataType) -> DataType:
    return (
        _get_leaf_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type
    )
