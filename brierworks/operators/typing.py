"""Typing of raw snapshots: one typed row per raw row, repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.functions.payload import (EVENT_FIELDS, MARKET_FIELDS, Field,
                                          numbers_as_text, parse_payload, typed_columns)

PAYLOAD = "_payload"
NUMBERS = "_numbers"


def with_payload(raw: DataFrame) -> DataFrame:
    """Adds the parsed VARIANT of ``raw_json`` as ``_payload``.

    Parsing happens in its own projection so that the many field extractions
    that follow share one parse per row.
    """
    return raw.withColumn(PAYLOAD, parse_payload(F.col("raw_json")))


def type_payloads(raw: DataFrame, fields: tuple[Field, ...], keep_raw: bool = False,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields, then ``ingested_at`` and ``batch_id`` (then ``raw_json`` and
    any ``extra`` columns of ``raw`` when asked)."""
    parsed = with_payload(raw).withColumn(NUMBERS, numbers_as_text(F.col("raw_json"), fields))
    cols = typed_columns(PAYLOAD, NUMBERS, fields) + [F.col("ingested_at"), F.col("batch_id")]
    if keep_raw:
        cols.append(F.col("raw_json"))
    cols += [F.col(c) for c in extra]
    return parsed.select(*cols)


def type_events(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Nine typed event fields plus the load columns."""
    return type_payloads(raw, EVENT_FIELDS, keep_raw)


def type_markets(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Twenty-five typed market fields plus the load columns."""
    return type_payloads(raw, MARKET_FIELDS, keep_raw)
