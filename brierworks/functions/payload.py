"""Typing of JSON payloads into fixed columns.

Raw snapshots keep each exchange record as JSON text. Typing parses the text once
into a ``VARIANT`` and extracts one top-level key per column. The conversion rules:

- A missing key or JSON ``null`` gives NULL; text that is not exactly one JSON object
  gives NULL in every field. Keys are case-sensitive.
- ``string``: text is kept exactly; a number or boolean gives its JSON text as written
  (``14843.0``, ``1e5``).
- ``boolean``: only JSON ``true`` / ``false``; anything else is NULL.
- ``timestamp_ntz``: ISO text only; a trailing ``Z`` or offset is dropped without
  shifting the clock, fractions are kept to microseconds.
- ``decimal(p,s)``: JSON numbers or numeric text, rounded half-up to the scale;
  booleans, arrays, objects, empty or non-numeric text and overflow give NULL.

A value that is present but does not convert is a *conversion failure*
(see :func:`conversion_failed`).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    column: str      # typed column name
    key: str         # top-level JSON key
    dtype: str       # Spark SQL type name


# Event payload: the 9 typed fields, in column order.
EVENT_FIELDS: tuple[Field, ...] = (
    Field("event_ticker", "event_ticker", "string"),
    Field("series_ticker", "series_ticker", "string"),
    Field("category", "category", "string"),
    Field("title", "title", "string"),
    Field("sub_title", "sub_title", "string"),
    Field("mutually_exclusive", "mutually_exclusive", "boolean"),
    Field("available_on_brokers", "available_on_brokers", "boolean"),
    Field("strike_period", "strike_period", "string"),
    Field("collateral_return_type", "collateral_return_type", "string"),
)

# Market payload: the 25 typed fields, in column order; key `ticker` becomes
# market_ticker. Prices are cents on a 0-100 scale.
MARKET_FIELDS: tuple[Field, ...] = (
    Field("market_ticker", "ticker", "string"),
    Field("event_ticker", "event_ticker", "string"),
    Field("series_ticker", "series_ticker", "string"),
    Field("title", "title", "string"),
    Field("subtitle", "subtitle", "string"),
    Field("category", "category", "string"),
    Field("market_type", "market_type", "string"),
    Field("status", "status", "string"),
    Field("open_time", "open_time", "timestamp_ntz"),
    Field("close_time", "close_time", "timestamp_ntz"),
    Field("created_time", "created_time", "timestamp_ntz"),
    Field("expiration_time", "expiration_time", "timestamp_ntz"),
    Field("expected_expiration_time", "expected_expiration_time", "timestamp_ntz"),
    Field("yes_bid", "yes_bid", "decimal(10,4)"),
    Field("yes_ask", "yes_ask", "decimal(10,4)"),
    Field("last_price", "last_price", "decimal(10,4)"),
    Field("previous_price", "previous_price", "decimal(10,4)"),
    Field("no_bid", "no_bid", "decimal(10,4)"),
    Field("no_ask", "no_ask", "decimal(10,4)"),
    Field("volume", "volume", "decimal(20,0)"),
    Field("volume_24h", "volume_24h", "decimal(20,0)"),
    Field("open_interest", "open_interest", "decimal(20,0)"),
    Field("liquidity", "liquidity", "decimal(20,4)"),
    Field("result", "result", "string"),
    Field("settlement_value", "settlement_value", "decimal(10,4)"),
)

def field_by_column(fields: tuple[Field, ...], column: str) -> Field:
    for f in fields:
        if f.column == column:
            return f
    raise KeyError(column)


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def parse_payload(text: Column) -> Column:
    """JSON text to VARIANT; invalid JSON, a repeated key or anything after the value
    gives NULL.

    Spark's JSON parsers stop after the first complete value, so the text is parsed
    inside an array that ends in the text's own hash: only when the text is one whole
    value is the hash the second element.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == mark
    # Picked from an array, not inside ``when``: Spark then parses the text once for both.
    return F.get(F.array(F.variant_get(wrapped, "$[0]", "variant")), F.when(whole, F.lit(0)))


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing after it; keys may repeat."""
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>")
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def is_single_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (no repeated keys, nothing after it)."""
    return F.try_variant_get(parse_payload(text), "$", "map<string,variant>").isNotNull()


def raw_value(v: Column, key: str) -> Column:
    """The value under a top-level key as a VARIANT (SQL NULL when absent)."""
    return F.variant_get(v, _path(key), "variant")


def raw_value_json(v: Column, key: str) -> Column:
    """The value under a top-level key as JSON text (``null`` for JSON null)."""
    return F.to_json(raw_value(v, key))


def is_present(v: Column, key: str) -> Column:
    """True when the key exists and its value is not JSON null."""
    value = raw_value(v, key)
    return value.isNotNull() & ~F.is_variant_null(value)


# From the end of the last match: strings and anything else up to a number, then the number.
NUMBER_TOKEN = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(text: Column, fields: tuple[Field, ...]) -> Column:
    """The ``string`` fields as a struct of texts, if a number may stand in one of them;
    else NULL.

    Parsers keep the value of a number but not its digits, so these rare payloads are
    parsed a second time, with all numbers quoted. Others cost one search of the text.
    """
    keys = [f.key for f in fields if f.dtype == "string"]
    # A key can also be spelled with escapes, as in "\\u0074itle".
    suspect = text.rlike('"(' + "|".join(map(re.escape, keys)) + r')"\s*:\s*[-0-9]|\\u00')
    quoted = F.regexp_replace(text, F.lit(NUMBER_TOKEN), F.lit('$1"$2"'))
    return F.when(suspect, F.from_json(quoted, "struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">"))


def text_value(text: Column, f: Field) -> Column:
    """One ``string`` field, straight from JSON text."""
    return typed_value(parse_payload(text), f, numbers_as_text(text, (f,)))


def typed_value(v: Column, f: Field, numbers: Column | None = None) -> Column:
    """Extract and convert one field by the rules in the module docstring. A number in a
    ``string`` field keeps its digits only with ``numbers`` (:func:`numbers_as_text`)."""
    path = _path(f.key)
    if f.dtype == "string":
        shown = F.try_variant_get(v, path, "string")
        if numbers is None:
            return shown
        is_number = F.schema_of_variant(raw_value(v, f.key)).rlike("^(BIGINT|DECIMAL|FLOAT|DOUBLE)")
        return F.when(numbers.isNotNull() & is_number, F.coalesce(numbers[f.key], shown)).otherwise(shown)
    if f.dtype == "boolean":
        text = raw_value_json(v, f.key)
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if f.dtype == "timestamp_ntz":
        # Only text converts: numbers, booleans, arrays and objects give NULL.
        return F.try_variant_get(v, path, "timestamp_ntz")
    if f.dtype.startswith("decimal"):
        # The variant cast would read a boolean as 1 or 0; booleans are not numbers.
        kind = F.schema_of_variant(raw_value(v, f.key))
        return F.when(kind != "BOOLEAN", F.try_variant_get(v, path, f.dtype))
    raise ValueError(f"unsupported field type {f.dtype}")


_TYPED_CACHE: dict = {}


def typed_columns(payload_name: str, numbers_name: str, fields: tuple[Field, ...]) -> list[Column]:
    """Typed column expressions for ``fields`` over the named columns of the payload and of
    its :func:`numbers_as_text`.

    The expressions are built once per Spark context and reused: they are unresolved
    name-based expressions, and building them costs a few hundred JVM calls.
    """
    context = id(SparkContext._active_spark_context)
    if _TYPED_CACHE.get("context") != context:
        _TYPED_CACHE.clear()
        _TYPED_CACHE["context"] = context
    key = (payload_name, numbers_name, fields)
    cols = _TYPED_CACHE.get(key)
    if cols is None:
        col, numbers = F.col(payload_name), F.col(numbers_name)
        cols = [typed_value(col, f, numbers).cast(f.dtype).alias(f.column) for f in fields]
        _TYPED_CACHE[key] = cols
    return list(cols)


def conversion_failed(v: Column, f: Field) -> Column:
    """True when the value is present (not JSON null) but its typed value is NULL."""
    return is_present(v, f.key) & typed_value(v, f).isNull()
