"""JSON values held as Spark VARIANT: parse once, then read fields by path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARKER = "end of value"
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def utf8_text(binary: Column) -> Column:
    """Bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def lenient_text(binary: Column) -> Column:
    """Bytes as text with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def parse_object(text: Column) -> Column:
    """A JSON object as VARIANT; null for invalid JSON, a non-object value or text
    after the object.

    Spark's parser stops at the end of the first value. So the text is parsed as
    the first element of an array, and counts only if the array's second element
    is the marker put there. Valid JSON text whose first non-blank character is
    ``{`` is an object, which is cheaper to test than the type of the parsed value.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    whole = text.rlike(r"^\s*\{") & (F.try_variant_get(array, "$[1]", "string") == END_MARKER)
    return F.when(whole, F.variant_get(array, "$[0]", "variant"))


def _path(path: str) -> str:
    return "$" + "".join(f"['{p}']" for p in path.split("."))


def field(v: Column, path: str) -> Column:
    """A field (dotted path, exact key case) as VARIANT; null when absent."""
    return F.variant_get(v, _path(path), "variant")


def field_text(v: Column, path: str) -> Column:
    """A field as text: strings unquoted, numbers as their digits."""
    return F.try_variant_get(v, _path(path), "string")


def field_as(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, _path(path), type_name)


def field_kind(v: Column, path: str) -> Column:
    """The JSON type of a field (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(field(v, path))


def string_field(v: Column, path: str) -> Column:
    """A field's text only when it is a JSON string."""
    return F.when(field_kind(v, path) == "STRING", field_text(v, path))


def integer_field(v: Column, path: str) -> Column:
    """A field as bigint only when it is a JSON integer."""
    return F.when(field_kind(v, path).isin(*INTEGER_KINDS), field_as(v, path, "bigint"))


def number_field(v: Column, path: str, type_name: str) -> Column:
    """A field as ``type_name`` only when it is a JSON number."""
    return F.when(field_kind(v, path).rlike("INT$|^DECIMAL|^DOUBLE$|^FLOAT$"), field_as(v, path, type_name))


def object_field(v: Column, path: str) -> Column:
    """A field as VARIANT only when it is a JSON object."""
    f = field(v, path)
    return F.when(F.schema_of_variant(f).startswith("OBJECT"), f)
