"""Typed access to JSON text, through Spark's VARIANT type.

A message is parsed once with ``try_parse_json``; fields are then read from
the binary variant without re-parsing the text. A field can be absent (SQL
NULL from ``variant_get``), JSON null (a variant null), or hold a value whose
JSON type decides whether it is acceptable.

Helpers named ``*_value`` take a variant value; ``field`` reaches into an
object by key or JSON path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A string holding a decimal number: optional sign, digits with an optional
# fraction, optional exponent; surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(text: Column | str) -> Column:
    """Parse JSON text to a variant; malformed text gives null."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def json_path(name: str) -> str:
    """A key of the top-level object, or a path already starting with ``$``."""
    if name.startswith("$"):
        return name
    return "$['" + name.replace("'", "\\'") + "']"


def field(v: Column, name: str) -> Column:
    """The field as a variant: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(v, json_path(name), "variant")


def json_type(value: Column) -> Column:
    """JSON type of a variant as ``schema_of_variant`` names it: ``STRING``,
    ``BIGINT``, ``DOUBLE``, ``DECIMAL(p,s)``, ``BOOLEAN``, ``VOID`` (null),
    ``OBJECT<...>``, ``ARRAY<...>``; null for SQL null."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True when the value is a JSON object (false for arrays, scalars,
    malformed text and SQL null)."""
    return F.coalesce(F.startswith(json_type(value), F.lit("OBJECT")), F.lit(False))


def is_null_value(value: Column) -> Column:
    """True for a JSON null; false for SQL null (absent) and other values."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | F.startswith(t, F.lit("DECIMAL"))


def string_value(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def text_value(value: Column) -> Column:
    """Strings as they are, other scalars as their JSON text; null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def decimal_value(value: Column) -> Column:
    """A double from a JSON number, or from a string holding a decimal number;
    null for anything else."""
    t = json_type(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (F.when(_is_number(t), F.try_variant_get(value, "$", "double"))
            .when((t == "STRING") & as_text.rlike(DECIMAL_TEXT),
                  F.trim(as_text).try_cast("double")))


def decimal_ok(value: Column) -> Column:
    """True when the value is JSON null, a number, or a decimal-number string."""
    t = json_type(value)
    as_text = F.try_variant_get(value, "$", "string")
    return F.coalesce((t == "VOID") | _is_number(t)
                      | ((t == "STRING") & as_text.rlike(DECIMAL_TEXT)), F.lit(False))


def integral_value(value: Column) -> Column:
    """An INT from an integral JSON number (3.0 gives 3); null for fractions,
    strings, out-of-range values and anything else."""
    t = json_type(value)
    dec = F.try_variant_get(value, "$", "decimal(38,10)")
    return F.when(_is_number(t) & (dec == F.floor(dec)), dec.try_cast("int"))


def array_value(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null otherwise."""
    return F.try_variant_get(value, "$", "array<variant>")


def parse_object(text: Column | str) -> Column:
    """Parse JSON text that must be an object; null for anything else.

    Valid JSON whose first non-blank character is ``{`` is an object, which
    avoids computing the schema of a large document.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(F.startswith(F.ltrim(t), F.lit("{")), F.try_parse_json(t))


# ---------------------------------------------------------------------------
# Staged access: fetch every field once, derive its JSON type once, then read
# values and checks from those two columns. Each stage is its own
# projection, so the variant is not searched again for every rule that
# looks at a field.

def field_col(name: str) -> str:
    return f"_f_{name}"


def type_col(name: str) -> str:
    return f"_t_{name}"


def with_fields(df: DataFrame, v: str, names) -> DataFrame:
    """Add ``_f_<name>`` (the field as a variant) for every name."""
    return df.select("*", *[field(F.col(v), n).alias(field_col(n)) for n in names])


def with_types(df: DataFrame, names) -> DataFrame:
    """Add ``_t_<name>`` (the field's JSON type) for every fetched field."""
    return df.select("*", *[json_type(F.col(field_col(n))).alias(type_col(n)) for n in names])


def present(name: str) -> Column:
    return F.col(field_col(name)).isNotNull()


def is_null_of(name: str) -> Column:
    return F.coalesce(F.col(type_col(name)) == "VOID", F.lit(False))


def string_of(name: str) -> Column:
    return F.when(F.col(type_col(name)) == "STRING",
                  F.try_variant_get(F.col(field_col(name)), "$", "string"))


def text_of(name: str) -> Column:
    return F.try_variant_get(F.col(field_col(name)), "$", "string")


def decimal_of(name: str) -> Column:
    t, f = F.col(type_col(name)), F.col(field_col(name))
    text = F.try_variant_get(f, "$", "string")
    return (F.when(_is_number(t), F.try_variant_get(f, "$", "double"))
            .when((t == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double")))


def decimal_ok_of(name: str) -> Column:
    t, f = F.col(type_col(name)), F.col(field_col(name))
    text = F.try_variant_get(f, "$", "string")
    return F.coalesce((t == "VOID") | _is_number(t)
                      | ((t == "STRING") & text.rlike(DECIMAL_TEXT)), F.lit(False))


def integral_of(name: str) -> Column:
    t, f = F.col(type_col(name)), F.col(field_col(name))
    dec = F.try_variant_get(f, "$", "decimal(38,10)")
    return F.when(_is_number(t) & (dec == F.floor(dec)), dec.try_cast("int"))
