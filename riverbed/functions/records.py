"""Parsers for the raw record formats: student lines, sensor event lines,
check-in message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.text import ascii_int, tokens

#: The constant that replaces a masked address.
ADDRESS_MASK = "加密地址"

_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def student_columns(line: Column | str = "line") -> list[Column]:
    """``id, name, age, address`` of a space-separated student line.

    Tokens follow the ``raw`` rule (leading empty token kept, trailing ones
    dropped). id and age are INT when their token is an ASCII integer in
    range, else null; name and address are null when missing. An empty or
    blank line gives all nulls.
    """
    if isinstance(line, str):
        line = F.col(line)
    blank = line.rlike("^\\s*$")
    toks = F.when(~blank, tokens(line, "fields"))
    return [
        ascii_int(F.get(toks, 0)).alias("id"),
        F.get(toks, 1).alias("name"),
        ascii_int(F.get(toks, 2)).alias("age"),
        F.get(toks, 3).alias("address"),
    ]


def event_line_columns(line: Column | str = "line") -> list[Column]:
    """``key, ts_ms`` of a ``key,epoch_ms`` line, plus a ``parsed`` flag.

    A line parses when it has at least two comma-separated fields, the first
    non-empty and the second a base-10 integer (optional leading minus, no
    spaces) in BIGINT range. Extra fields are ignored.
    """
    if isinstance(line, str):
        line = F.col(line)
    fields = F.split(line, ",", -1)
    key = F.get(fields, 0)
    raw_ts = F.get(fields, 1)
    ts_ms = F.when(raw_ts.rlike(r"\A-?[0-9]+\z"), raw_ts.try_cast("bigint"))
    parsed = (F.size(fields) >= 2) & (key != "") & ts_ms.isNotNull()
    return [
        F.when(parsed, key).alias("key"),
        F.when(parsed, ts_ms).alias("ts_ms"),
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
    ]


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to TIMESTAMP, null instead of an overflow error."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def _json_int(payload: Column, path: str) -> Column:
    """INT from a JSON integer or a string of ASCII digits, else 0."""
    kind = F.schema_of_variant(F.variant_get(payload, path, "variant"))
    as_text = F.try_variant_get(payload, path, "string")
    return (
        F.when(kind.isin(*_INTEGER_VARIANTS), F.coalesce(F.try_variant_get(payload, path, "int"), F.lit(0)))
        .when((kind == "STRING") & as_text.rlike(r"\A[0-9]+\z"), F.coalesce(as_text.try_cast("int"), F.lit(0)))
        .otherwise(F.lit(0))
    )


def _json_has_int(payload: Column, path: str) -> Column:
    """True when the field is a JSON integer or a string of ASCII digits, in INT range."""
    kind = F.schema_of_variant(F.variant_get(payload, path, "variant"))
    as_text = F.try_variant_get(payload, path, "string")
    whole = kind.isin(*_INTEGER_VARIANTS) & F.try_variant_get(payload, path, "int").isNotNull()
    return F.coalesce(whole | ((kind == "STRING") & as_text.rlike(r"\A[0-9]+\z") & as_text.try_cast("int").isNotNull()), F.lit(False))


def _json_string(payload: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(payload, path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(payload, path, "string"))


def check_in_columns(value: Column | str = "value") -> list[Column]:
    """Typed fields of a check-in payload, plus a ``valid`` flag.

    ``valid`` is false when the bytes are null, not UTF-8, not JSON or not a
    JSON object; then every field is null. Fields are matched by exact key:
    ``id`` and ``age`` default to 0 when missing or not an integer,
    ``checkInTime`` is epoch milliseconds, ``successTimeStamp`` stays BIGINT.
    ``has_id`` tells whether the payload carried an integer id in INT range.
    """
    if isinstance(value, str):
        value = F.col(value)
    text = value.cast("string")
    payload = F.when(F.is_valid_utf8(text), F.try_parse_json(text))
    valid = F.coalesce(F.schema_of_variant(payload).startswith("OBJECT"), F.lit(False))
    obj = F.when(valid, payload)
    return [
        valid.alias("valid"),
        F.when(valid, _json_int(obj, "$.id")).alias("id"),
        _json_string(obj, "$.name").alias("name"),
        F.when(valid, _json_int(obj, "$.age")).alias("age"),
        _json_string(obj, "$.address").alias("address"),
        millis_to_ts(F.try_variant_get(obj, "$.checkInTime", "bigint")).alias("check_in_time"),
        F.try_variant_get(obj, "$.successTimeStamp", "bigint").alias("success_ts_ms"),
        F.coalesce(_json_has_int(obj, "$.id"), F.lit(False)).alias("has_id"),
    ]
