"""Typed access to untyped JSON request bodies.

Bodies are parsed once into a VARIANT. Lookups tell an absent key from a
JSON null and from a value of the wrong JSON type, which a typed `from_json`
cannot: `schema_of_variant` names the stored type (BIGINT for any JSON
integer that fits 64 bits, STRING, BOOLEAN, DECIMAL/DOUBLE for 1.0 or 1e2,
VOID for null).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def body_object(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else null; a null,
    malformed or non-object body then reads as `{}` with every key absent. Of a
    repeated key the last value counts, whatever the session's own setting."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.when(body.rlike(r"^\s*\{"), body))


def is_json_object(body: Column) -> Column:
    return body_object(body).isNotNull()


def _path(key: str) -> str:
    return "$." + key


def json_value(v: Column, key: str) -> Column:
    """The raw VARIANT under `key`: SQL null when absent, a VARIANT null for
    JSON null."""
    return F.try_variant_get(v, _path(key), "variant")


def json_present(v: Column, key: str) -> Column:
    return json_value(v, key).isNotNull()


def json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(json_value(v, key))


def positive_long(value: Column) -> Column:
    """A VARIANT's value when it is a JSON integer from 1 to 2^63-1, else null.
    Strings, decimals such as 1.0, booleans and nulls do not count."""
    number = F.try_variant_get(value, "$", "bigint")
    return F.when((F.schema_of_variant(value) == F.lit("BIGINT")) & (number > F.lit(0)), number)


def json_positive_long(v: Column, key: str) -> Column:
    """The value under `key`, likewise."""
    return positive_long(json_value(v, key))


def json_string(v: Column, key: str) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(v, key) == F.lit("STRING"), F.try_variant_get(v, _path(key), "string"))


def field_missing(v: Column, key: str) -> Column:
    """A field counts as missing when absent, null, not a string, or ''.
    A single space is present."""
    s = json_string(v, key)
    return s.isNull() | (s == F.lit(""))


def json_array(v: Column, key: str, fields: tuple[str, ...] = ()) -> Column:
    """The value as an array of VARIANTs when it is a JSON array, else null. With `fields`, each
    element is a struct of their raw VARIANTs, null where absent or where it isn't an object."""
    element = f"struct<{', '.join(f'{f}: variant' for f in fields)}>" if fields else "variant"
    return F.try_variant_get(v, _path(key), f"array<{element}>")
