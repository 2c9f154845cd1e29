"""Strict access to JSON text.

Spark's ``from_json`` converts any scalar to a string field and ignores trailing text, but
the jobs must tell a JSON string from a number and reject anything that is not one JSON
object.  Text is therefore parsed once into a VARIANT, and each field is read together
with its JSON type.  Repeated keys keep their last value (see ``session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON whitespace around a document.
_JSON_WS = " \t\r\n"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    ``try_parse_json`` accepts any JSON value and ignores what follows the first one.  The text
    is therefore parsed as the first element of an array whose second element is the text's own
    hash: anything after the object breaks the array or moves the hash from its place.
    """
    opens = F.btrim(text, F.lit(_JSON_WS)).startswith("{")
    mark = F.xxhash64(text)
    pair = F.when(opens, F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    checked = F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "variant")))
    return F.get(checked, F.lit(0))


def json_kind(obj: Column, field: str) -> Column:
    """JSON type name of ``obj.field``: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{field}", "variant"))


def string_field(obj: Column, field: str) -> Column:
    """``obj.field`` when it is a JSON string, else null (absent, null, number, ...)."""
    return F.when(json_kind(obj, field) == "STRING",
                  F.try_variant_get(obj, f"$.{field}", "string"))


def integer_field(obj: Column, field: str, spark_type: str = "bigint") -> Column:
    """``obj.field`` when it is a JSON integer that fits ``spark_type``, else null.

    A quoted number, a fraction (``1.0``) or an exponent form (``1e3``) is not an integer.
    """
    return F.when(json_kind(obj, field) == "BIGINT",
                  F.try_variant_get(obj, f"$.{field}", spark_type))


def is_string(obj: Column, field: str) -> Column:
    return F.coalesce(json_kind(obj, field) == "STRING", F.lit(False))


def is_integer(obj: Column, field: str) -> Column:
    return F.coalesce(json_kind(obj, field) == "BIGINT", F.lit(False))


def array_field(obj: Column, field: str) -> Column:
    """``obj.field`` as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(obj, f"$.{field}", "array<variant>")


def object_entries(obj: Column) -> Column:
    """A JSON object as ``map<string, variant>``; values keep their JSON types."""
    return obj.cast("map<string,variant>")


def with_parsed_object(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """``df`` plus ``out_col``, the VARIANT of ``text_col`` (see ``parse_object``),
    parsed exactly once per row.

    The parse goes through a one-element generator.  Filters on fields read from the
    result (such as "is this a valid launch") then stay above it instead of being pushed
    below it with the parse copied into the filter - which would parse every value twice
    and, below a repartition, in the scan's tasks only.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_object(F.col(text_col)).alias(out_col)))))
