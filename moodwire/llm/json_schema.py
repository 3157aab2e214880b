"""JSON Schema validation as a column expression over Spark's variant type."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The `schema_of_variant` prefix for each JSON type.
_VARIANT_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's distinct `schema` violations, each as `<path>: <keyword>`. A SQL null has no violations.

    Raises ValueError for unsupported schema keywords, so that no constraint is silently ignored.
    """
    unsupported = (
        set(schema)
        - _SUPPORTED_KEYWORDS
        - _ANNOTATIONS
        - {keyword for pair in _BOUND_KEYWORDS.values() for keyword in pair}
    )
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported) or ['additionalProperties']}"
        )
    keyword_violations = [
        F.when(is_violated, F.lit(f"{path}: {keyword}"))
        for keyword, is_violated in _iter_keyword_checks(value, schema)
    ]
    violations = [F.array(*keyword_violations).cast("array<string>")]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(_as_map(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        item_violations = F.transform(
            _as_array(value),
            lambda element: find_violations(element, schema["items"], f"{path}[]"),
        )
        violations.append(F.coalesce(F.flatten(item_violations), F.array()))
    return F.when(value.isNull(), F.array()).otherwise(
        F.array_distinct(F.array_compact(F.concat(*violations)))
    )


def has_type(value: Column, json_type: str) -> Column:
    """Check whether a variant has the given JSON Schema type. Any number with no fractional part is an integer."""
    if json_type == "integer":
        return F.coalesce(
            _cast_if_type(value, "number", "double") % 1 == 0, F.lit(False)
        )
    return F.schema_of_variant(value).rlike(f"^(?:{_VARIANT_TYPES[json_type]})")


def _iter_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield each keyword and its violation condition, which is null if the keyword doesn't apply to the value's type."""
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~F.array_max(
            F.array(*(has_type(value, name) for name in allowed_types))
        )
    if "enum" in schema:
        choices = (
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        )
        yield "enum", ~F.to_json(value).isin(*choices)
    text = _cast_if_type(value, "string", "string")
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    number = _cast_if_type(value, "number", "double")
    size = F.array_size(_as_array(value))
    values_by_type = {"number": number, "string": F.length(text), "array": size}
    for json_type, (min_keyword, max_keyword) in _BOUND_KEYWORDS.items():
        if min_keyword in schema:
            yield min_keyword, values_by_type[json_type] < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, values_by_type[json_type] > schema[max_keyword]
    property_names = F.map_keys(_as_map(value))
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.array_contains(property_names, name)
    if not schema.get("additionalProperties", True):
        yield "additionalProperties", F.exists(
            property_names, lambda name: ~name.isin(*schema.get("properties", ()))
        )


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    return F.when(has_type(value, json_type), F.try_variant_get(value, "$", spark_type))


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")
