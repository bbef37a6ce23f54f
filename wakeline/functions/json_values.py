"""Typed accessors for parsed JSON (``variant``). A JSON type mismatch yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, try_variant_get, when


def json_type(value: Column) -> Column:
    """Return the Spark type name of a JSON value, such as ``STRING`` or ``BOOLEAN``."""
    return schema_of_variant(value)


def json_string(document: Column, path: str = "$") -> Column:
    """Extract the JSON string at ``path``."""
    value = _get_at_path(document, path)
    return when(json_type(value) == "STRING", value.cast("string"))


def json_number(document: Column, path: str = "$") -> Column:
    """Extract the JSON number at ``path`` as a double."""
    value = _get_at_path(document, path)
    return when(~json_type(value).isin("STRING", "BOOLEAN"), value.try_cast("double"))


def json_integer(document: Column, path: str = "$") -> Column:
    """Extract the JSON number at ``path`` as a bigint; null if fractional or out of range."""
    return when(
        json_number(document, path) % 1 == 0, try_variant_get(document, path, "bigint")
    )


def json_boolean(document: Column, path: str = "$") -> Column:
    """Extract the JSON boolean at ``path``."""
    value = _get_at_path(document, path)
    return when(json_type(value) == "BOOLEAN", value.cast("boolean"))


def json_array(document: Column, path: str = "$") -> Column:
    """Extract the JSON array at ``path`` as an array of variants."""
    return try_variant_get(document, path, "array<variant>")


def json_object(document: Column, path: str = "$") -> Column:
    """Extract the JSON object at ``path`` as a map."""
    return try_variant_get(document, path, "map<string,variant>")


def _get_at_path(document: Column, path: str) -> Column:
    return document if path == "$" else try_variant_get(document, path, "variant")
