"""Lenient typed parsing (table path) and strict schemaless parsing (document path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.schemas import ORDER_SCHEMA


# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Spark's permissive JSON reading.  Naming the (default) mode also keeps
# Spark from narrowing a parse to the fields one query reads: on cut-off
# text a narrowed parse can disagree with the whole-record parse that the
# order table stores, so every reader sees the same typed values.
LENIENT_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_json(text: Column | str) -> Column:
    """Parse JSON text leniently into the fixed order record.

    This is Spark's permissive JSON reading with its default options:
    single quotes and bare NaN/Infinity are accepted, text after the first
    value is ignored, unknown fields are dropped, and a field that does not
    fit its type becomes null while the other fields are kept.  Null,
    empty, blank, unreadable, cut-off or non-object text gives a null record.  Names are case-sensitive and a repeated name keeps its
    last value.
    """
    return lenient_record(text, ORDER_SCHEMA)


def lenient_record(text: Column | str, schema: StructType) -> Column:
    """``parse_order_json`` for any record type.

    A record parse keeps the fields before the place where a text was cut off.
    A map parse of such text is null, so it tells whether the value is whole.
    """
    t = _col(text)
    whole = F.from_json(t, "map<string,string>", LENIENT_JSON_OPTIONS).isNotNull()
    return F.when(whole, F.from_json(t, schema, LENIENT_JSON_OPTIONS))


def parse_document_json(text: Column | str) -> Column:
    """Parse text as exactly one strict JSON value, to a VARIANT.

    ``try_parse_json`` rejects single quotes, NaN, Infinity, control
    characters and cut-off text, but stops after the first value and so
    accepts trailing text.  The text is exactly one value when it parses
    both as an object member (``{"v":text}``) and as an array element
    (``[text]``): text after the first value would have to continue with
    ``, "name":`` or ``}`` in the first wrapping and with ``,`` or ``]`` in
    the second, and nothing does both.  The value is taken out of the
    member parse, so a message costs at most two parses (text that fails
    the element parse is not parsed again).  Requires
    ``spark.sql.variant.allowDuplicateKeys`` (``config.prepare_session``)
    so that a repeated name keeps its last value.
    """
    t = _col(text)
    member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    element_ok = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
    # Taking "v" out of a failed (null) member parse gives null.
    return F.when(element_ok, F.try_variant_get(member, "$.v", "variant"))


def is_json_object_text(text: Column | str) -> Column:
    """For text that parsed strictly: whether its value is an object."""
    return F.ltrim(_col(text), F.lit(JSON_WHITESPACE)).startswith("{")


def json_field(doc: Column | str, name: str) -> Column:
    """A top-level field of a VARIANT object as a VARIANT (null when absent)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(_col(doc), f"$['{escaped}']", "variant")


def truthy(value: Column | str) -> Column:
    """Python truthiness of a JSON value held in a VARIANT.

    Falsy: absent (SQL null), JSON null, false, any numeric zero, the empty
    string, ``[]`` and ``{}``.  Everything else is truthy, so ``"0"``,
    ``"false"``, ``" "`` and ``[0]`` are truthy.  Never returns null.
    """
    v = _col(value)
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(kind == "VOID", F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string") != "")
        .when(
            kind.startswith("ARRAY"),
            F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0,
        )
        .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
    )
