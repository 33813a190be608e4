"""Strict JSON decoding with Spark's own JSON reader.

Spark's ``from_json`` stops reading after the first complete value, so a line
such as ``{"a": 1}}`` or ``{"a": 1} junk`` would be accepted.  The logs must
be rejected in that case, like any strict JSON parser does.  The text is
therefore wrapped as ``[<text>,{"_eol_marker_":1}]``: the wrapper parses to a
two-element array ending in the marker only when the text is exactly one JSON
value (surrounding white space allowed).  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END_KEY = "_eol_marker_"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}


def _wrap(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(',{"' + _END_KEY + '":1}]'))


def with_strict_json_struct(df: DataFrame, name: str, text: Column, fields_ddl: str) -> DataFrame:
    """Add column ``name``: ``text`` parsed as exactly one JSON object into a struct.

    The column is null when the text is blank, not JSON, not an object, or
    carries anything but white space after the object.  Keys holding JSON null
    read as null, like absent keys.  The parsed array gets its own projection
    so that the parser runs once per row.
    """
    schema = f"array<struct<{fields_ddl}, `{_END_KEY}`: int>>"
    tmp = f"_{name}_arr"
    df = df.withColumn(tmp, F.from_json(_wrap(text), schema, _STRICT_OPTIONS))
    arr = F.col(tmp)
    ok = (F.size(arr) == 2) & (F.get(arr, 1)[_END_KEY] == 1) & F.get(arr, 0).isNotNull()
    value = F.when(F.coalesce(ok, F.lit(False)), F.get(arr, 0).dropFields(_END_KEY))
    return df.withColumn(name, value).drop(tmp)


def with_strict_json_variant(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add column ``name``: ``text`` parsed as exactly one JSON value into a VARIANT.

    Null when the text is not exactly one JSON value.  Used for payloads whose
    keys are read by path; JSON null inside the value reads as absent.
    """
    tmp = f"_{name}_arr"
    df = df.withColumn(tmp, F.from_json(_wrap(text), "array<variant>", _STRICT_OPTIONS))
    arr = F.col(tmp)
    ok = (F.size(arr) == 2) & (F.try_variant_get(F.get(arr, 1), f"$.{_END_KEY}", "int") == 1)
    return df.withColumn(name, F.when(F.coalesce(ok, F.lit(False)), F.get(arr, 0))).drop(tmp)


def variant_field(v: Column, path: str, type_ddl: str = "string") -> Column:
    """Read ``path`` from a variant as ``type_ddl``; null when absent, null or mistyped."""
    return F.try_variant_get(v, path, type_ddl)


def variant_is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def variant_is_string(v: Column) -> Column:
    """True when the variant holds a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))
