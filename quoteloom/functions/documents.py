"""Typed accessors for parsed JSON documents (VARIANT columns).

Accessors return null, or false, when the document is null or does not have the expected structure.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    create_map,
    lit,
    map_keys,
    schema_of_variant,
    sort_array,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)


def _path(keys: tuple[str | int, ...]) -> str:
    segments = (
        key if isinstance(key, int) else f"'{key}'" if '"' in key else f'"{key}"'
        for key in keys
    )
    return "$" + "".join(f"[{segment}]" for segment in segments)


def get_field(
    document: Column | str, *keys: str | int, data_type: str = "variant"
) -> Column:
    """Return the value at a path of field names and indexes. As a variant, JSON null differs from a missing field."""
    return try_variant_get(document, _path(keys), data_type)


def get_string_field(document: Column | str, *keys: str) -> Column:
    """Return the value if it is a JSON string. Only strings cast to binary, whereas any value casts to string."""
    return get_field(document, *keys, data_type="binary").cast("string")


def get_element_strings(
    document: Column | str, array_key: str, key: str, within: tuple[str | int, ...] = ()
) -> Column:
    """Return the string field ``key``, or null, for each element of the array at ``array_key``."""
    elements = get_field(
        document, *within, array_key, data_type=f"array<struct<`{key}`:binary>>"
    )
    return elements[key].cast("array<string>")


def element_count(document: Column | str, *keys: str | int) -> Column:
    """Return the length of a JSON array. Casting to empty structs avoids copying the elements."""
    return array_size(get_field(document, *keys, data_type="array<struct<>>"))


def entries(document: Column | str) -> Column:
    """Return the top-level fields of a JSON object as a map of field name to variant."""
    return get_field(document, data_type="map<string,variant>")


def is_object(document: Column | str) -> Column:
    return get_field(document, data_type="struct<>").isNotNull()


def has_value(document: Column | str, *keys: str) -> Column:
    """Check whether a field is present and not JSON null."""
    return get_field(document, *keys, data_type="string").isNotNull()


def field_names(document: Column | str) -> Column:
    """Return the distinct top-level field names sorted by code point, or an empty array for non-objects."""
    names = map_keys(get_field(document, data_type="map<string,struct<>>"))
    return coalesce(sort_array(names), array().cast("array<string>"))


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, sql_type), lit("number"))


def integer_digits(document: Column | str, *keys: str) -> Column:
    """Return a JSON integer as a string. Integers wider than 64 bits are stored as decimals with scale 0."""
    sql_type = schema_of_variant(get_field(document, *keys))
    is_integer = sql_type.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
    return when(is_integer, get_field(document, *keys, data_type="string"))
