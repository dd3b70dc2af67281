"""Lenient access to fields of parsed JSON event documents.

Raw event documents are loosely typed: a field may be absent, JSON ``null``, or
hold a number, string, boolean, object or array where another type belongs.
The fields a job needs are parsed once into ``VARIANT`` values and these
expressions read typed values out of them with fixed coercion rules:

* presence: a key that exists counts as present, even when its value is null;
* text: a string as is, null as ``"null"``, a number as its digits, a boolean
  as ``"true"``/``"false"``, an object or array as ``""``;
* number: a number as is, a string holding a decimal number parsed, booleans
  as 1 and 0, anything else 0.

Every helper is a built-in column expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that counts as a decimal number.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# JSON kinds reported by field_kind(), in a fixed order for reports.
KINDS = ("absent", "null", "number", "string", "boolean", "object", "array")


def field(doc: Column | str, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); SQL NULL when the key is absent."""
    return F.try_variant_get(doc, path, "variant")


def is_present(value: Column) -> Column:
    """True when the key exists, also when its value is JSON null."""
    return value.isNotNull()


def _type_name(value: Column) -> Column:
    return F.schema_of_variant(value)


def field_kind(value: Column) -> Column:
    """One of ``KINDS`` for a variant field (``absent`` for SQL NULL)."""
    name = _type_name(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(name.startswith("OBJECT"), F.lit("object"))
        .when(name.startswith("ARRAY"), F.lit("array"))
        .when(name == "STRING", F.lit("string"))
        .when(name == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def as_text(value: Column) -> Column:
    """Lenient text of a present field; NULL only when the field is absent."""
    name = _type_name(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(name.startswith("OBJECT") | name.startswith("ARRAY"), F.lit(""))
        .otherwise(F.try_variant_get(value, "$", "string"))
    )


def as_double(value: Column) -> Column:
    """Lenient number of a present field as DOUBLE; 0.0 when not numeric."""
    # The cast also takes Java spellings such as "48.1d" or "0x1p3".
    text = F.try_variant_get(value, "$", "string")
    usable = (_type_name(value) != "STRING") | text.rlike(DECIMAL_NUMBER)
    return F.coalesce(F.when(usable, F.try_variant_get(value, "$", "double")), F.lit(0.0))


def written_digits(value: Column, text: Column, parent: str, key: str) -> Column:
    """A number as the document writes it (``49.0``, ``1e400``); NULL for other values.

    ``value`` is the parsed field ``key`` of the object ``parent``.  Parsed numbers lose
    trailing zeros and large exponents, so for the few documents with a number there the
    numbers under ``key`` are put in quotes and the field is read again.  Inside a JSON
    string a quote follows a backslash, so only keys match.
    """
    quoted = F.regexp_replace(text, rf'(?<!\\)"{key}"(\s*:\s*)(-?\d[\d.eE+-]*)', rf'"{key}"$1"$2"')
    reread = F.from_json(quoted, f"{parent} struct<{key}: string>")
    return F.when(field_kind(value) == "number", reread.getField(parent).getField(key))
