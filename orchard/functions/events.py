"""Strict decoding of raw app-event JSON lines into seven typed fields.

A line, trimmed of white space, is good when it is one JSON object whose
present fields have the right JSON kind: ``event_id``, ``app_id`` and
``platform_id`` integers that fit an int, ``event_time_client`` an integer,
and ``role_id``, ``open_id``, ``cp_open_id`` strings. A number sent as quoted
text, a fraction, or any other kind makes the line bad. Missing or null
fields take defaults: 0 for numbers and the text ``null`` for strings. Extra
fields are ignored and text is kept exactly, Unicode included.

Decoding uses Spark's variant type (``try_parse_json``), which keeps each
value's JSON kind, so the whole check runs in the JVM without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.times import col_of

# The decoded fields, their Spark types and defaults, in record order.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("event_id", "int"),
    ("app_id", "int"),
    ("platform_id", "int"),
    ("event_time_client", "bigint"),
    ("role_id", "string"),
    ("open_id", "string"),
    ("cp_open_id", "string"),
]
NUMBER_DEFAULT = 0
TEXT_DEFAULT = "null"

# Integer JSON numbers are reported by schema_of_variant as BIGINT; fractions as
# DECIMAL or DOUBLE, quoted values as STRING, JSON null as VOID.
_INTEGER_KIND = "BIGINT"
_STRING_KIND = "STRING"
_NULL_KIND = "VOID"


_SHAPE = r"^\s*\{[\s\S]*\}\s*$"


_END = "end of line"


def _parse(text: Column) -> Column:
    """The line as first element of an array that a marker closes.

    The parser itself stops after the first value of a text; in the array,
    anything behind that value breaks the syntax or takes the marker's place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _raw_fields(v: Column, text: Column) -> Column:
    """Whether the line is one JSON object, and each field's JSON kind and typed value (null when absent).

    A line of this shape starts with a brace, so its first value is an object.
    """
    alone = (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.struct(
        F.coalesce(alone & text.rlike(_SHAPE), F.lit(False)).alias("_shape"),
        *[F.schema_of_variant(F.try_variant_get(v, f"$[0].{name}", "variant")).alias(f"_kind_{name}") for name, _ in EVENT_FIELDS],
        *[F.try_variant_get(v, f"$[0].{name}", kind).alias(f"_value_{name}") for name, kind in EVENT_FIELDS],
    )


def _decoded_columns(raw: Callable[[str], Column]) -> list[Column]:
    """``is_bad``, ``defaulted`` and the seven typed fields from what :func:`_raw_fields` found."""
    field_ok = []
    absent = []
    values = {}
    for name, kind in EVENT_FIELDS:
        k, typed = raw(f"_kind_{name}"), raw(f"_value_{name}")
        missing = k.isNull() | (k == _NULL_KIND)
        if kind in ("int", "bigint"):
            ok = missing | ((k == _INTEGER_KIND) & typed.isNotNull())
            default = F.lit(NUMBER_DEFAULT).cast(kind)
        else:
            ok = missing | (k == _STRING_KIND)
            default = F.lit(TEXT_DEFAULT)
        field_ok.append(ok)
        absent.append(missing)
        values[name] = F.when(missing, default).otherwise(typed)
    good = raw("_shape")
    for ok in field_ok:
        good = good & ok
    good = F.coalesce(good, F.lit(False))
    any_absent = absent[0]
    for a in absent[1:]:
        any_absent = any_absent | a
    return [
        (~good).alias("is_bad"),
        (good & any_absent).alias("defaulted"),
        *[F.when(good, values[name]).alias(name) for name, _ in EVENT_FIELDS],
    ]


def decode_event(line: Column | str) -> Column:
    """Decode a raw line into ``struct<is_bad, defaulted, event_id, ..., cp_open_id>``.

    For a bad line every decoded field is null; ``defaulted`` is true for a
    good line in which at least one field was missing or null. As a single
    column expression it may parse the line more than once; on frames use
    :func:`with_decoded`, which parses each line exactly once.
    """
    text = col_of(line)
    return F.struct(*_decoded_columns(_raw_fields(_parse(text), text).getField))


def with_decoded(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``is_bad``, ``defaulted`` and the seven decoded fields to ``df``.

    The line is parsed once in its own projection and the kinds and values of
    its seven fields are pulled out through a one-row ``inline`` generator.
    Later filters on decoded fields then stay above the generator instead of
    being rewritten into the scan with one JSON parse per field reference, and
    only compare what the generator found.
    """
    parsed = df.withColumn("_v", _parse(F.col(line)))
    extracted = parsed.select(*df.columns, F.inline(F.array(_raw_fields(F.col("_v"), F.col(line)))))
    return extracted.select(*df.columns, *_decoded_columns(F.col))


def event_map_key(app_id: Column | str, platform_id: Column | str) -> Column:
    """The count map's text key: ``appId:<app> platformId:<platform> `` (one trailing space)."""
    return F.concat(
        F.lit("appId:"), col_of(app_id).cast("string"), F.lit(" platformId:"), col_of(platform_id).cast("string"),
        F.lit(" "),
    )
