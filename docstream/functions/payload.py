"""Column expressions over JSON payload text.

Every stream record carries its payload as text. These helpers parse that text
once into a VARIANT holding the payload object and read typed fields out of it,
entirely with built-in Spark expressions, so decoding stays inside the JVM and
whole-stage code generation.

Rules shared by every job:

* A payload is valid only when its text is exactly one JSON object, with optional
  surrounding white space. Empty text, truncated or malformed text, a bare
  ``null``, number or string, and arrays are rejects.
* Integer fields accept a JSON integer, or a JSON string holding an optionally
  signed integer; anything else (fractions, booleans, ``"n/a"``) becomes NULL.
* Number fields accept any JSON number or a JSON string holding a number.
* Text fields keep the string exactly as sent.
* A field can be absent, present with JSON null, or present with a value; the
  helpers keep the first two apart so a supplied null can clear a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string holding an optionally signed integer, white space around it allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A string holding a decimal number with an optional exponent.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A UTC time as producers write it, with an optional fraction of a second.
UTC_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"

_STARTS_OBJECT = r"^\s*\{"
_ENDS_OBJECT = r"\}\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(data: Column | str) -> Column:
    """VARIANT of the payload object, or NULL when the text is not exactly one JSON object.

    The text is parsed inside a one-element array so that anything after the
    object (a second value, stray characters) makes the parse fail instead of
    being ignored.
    """
    data = _col(data)
    wrapped = F.try_parse_json(F.concat(F.lit("["), data, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    looks_like_object = data.rlike(_STARTS_OBJECT) & data.rlike(_ENDS_OBJECT)
    return F.when(
        looks_like_object & wrapped.isNotNull() & single,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def field(obj: Column, name: str) -> Column:
    """The raw VARIANT of a top-level field: SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def has_field(obj: Column, name: str) -> Column:
    """True when the object contains the field, even with a JSON null value."""
    return field(obj, name).isNotNull()


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: integer, fraction, string, boolean, null, object or array.

    Integers that fit in 64 bits parse as BIGINT. Larger integers parse as a decimal
    with scale 0 and more than 18 digits; a decimal with scale 0 and at most 18
    digits can only come from a number written with a fraction part, such as 7.0.
    """
    t = F.schema_of_variant(value)
    decimal_scale = F.regexp_extract(t, r"^DECIMAL\((\d+),(\d+)\)$", 2)
    decimal_precision = F.regexp_extract(t, r"^DECIMAL\((\d+),(\d+)\)$", 1)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t == "BIGINT", F.lit("integer"))
        .when(
            (decimal_scale == "0") & (decimal_precision.cast("int") > 18),
            F.lit("integer"),
        )
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )


def integer_value(value: Column, kind: Column | None = None) -> Column:
    """BIGINT from a JSON integer or an integer string; NULL for anything else or overflow.

    ``kind`` is ``schema_of_variant(value)`` when the caller has it already.
    """
    t = F.schema_of_variant(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(t == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when((t == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    )


def number_value(value: Column, kind: Column | None = None) -> Column:
    """DOUBLE from any JSON number or a numeric string; NULL otherwise."""
    t = F.schema_of_variant(value) if kind is None else kind
    text = F.try_variant_get(value, "$", "string")
    is_number = (t == "BIGINT") | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return (
        F.when(is_number, F.try_variant_get(value, "$", "double"))
        .when((t == "STRING") & text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))
    )


def text_value(value: Column) -> Column:
    """The string as sent; NULL for JSON null or absence; other values as their JSON text."""
    return F.when(~F.is_variant_null(value), F.try_variant_get(value, "$", "string"))


def utc_time(text: Column | str) -> Column:
    """TIMESTAMP from a text like 2026-03-02T10:00:00Z; NULL for other texts and times that don't exist."""
    text = _col(text)
    return F.when(text.rlike(UTC_TIME_TEXT), text.try_cast("timestamp"))


def integer_field(obj: Column, name: str) -> Column:
    return integer_value(field(obj, name))


def number_field(obj: Column, name: str) -> Column:
    return number_value(field(obj, name))


def text_field(obj: Column, name: str) -> Column:
    return text_value(field(obj, name))


def supplied_fields(obj: Column, names: list[str]) -> Column:
    """Sorted names among ``names`` that the object contains, null-valued ones included."""
    flags = [F.when(has_field(obj, n), F.lit(n)) for n in sorted(names)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
