"""Typing rules and newest-snapshot staging on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brierworks.operators import staging, typing
from brierworks.sources.tables import with_pipeline
from conftest import raw_frame

T0 = dt.datetime(2026, 2, 1)
T1 = dt.datetime(2026, 2, 2)


def typed_market(spark, payload):
    return typing.type_markets(raw_frame(spark, [(T0, "b1", payload)])).first().asDict()


def test_prices_accept_numbers_and_numeric_text(spark):
    row = typed_market(spark, {"ticker": "M", "last_price": "55", "yes_bid": 19.123456,
                               "yes_ask": " 7 ", "no_bid": -3, "volume": "4313",
                               "liquidity": 2310.667})
    assert row["last_price"] == Decimal("55.0000")
    assert row["yes_bid"] == Decimal("19.1235")  # half-up to four places
    assert row["yes_ask"] == Decimal("7.0000")
    assert row["no_bid"] == Decimal("-3.0000")
    assert row["volume"] == Decimal("4313")
    assert row["liquidity"] == Decimal("2310.6670")


def test_unconvertible_values_are_null(spark):
    row = typed_market(spark, {"ticker": "M", "last_price": "abc", "yes_bid": "",
                               "yes_ask": True, "no_bid": [1], "no_ask": {"a": 1},
                               "volume": 123456789012345678901234, "close_time": "",
                               "open_time": 1767225600, "created_time": True})
    for col in ("last_price", "yes_bid", "yes_ask", "no_bid", "no_ask", "volume",
                "close_time", "open_time", "created_time"):
        assert row[col] is None, col


def test_times_drop_offsets_without_shifting(spark):
    row = typed_market(spark, {"ticker": "M", "open_time": "2026-01-01T05:00:00+05:00",
                               "close_time": "2026-01-02T03:04:05Z",
                               "created_time": "2026-01-01T00:00:00.123456789Z"})
    assert row["open_time"] == dt.datetime(2026, 1, 1, 5, 0, 0)
    assert row["close_time"] == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert row["created_time"] == dt.datetime(2026, 1, 1, 0, 0, 0, 123456)


def test_strings_kept_exactly_and_numbers_as_text(spark):
    row = typed_market(spark, {"ticker": "m-lower", "title": " Quote \"x\"\nline ",
                               "status": 5, "result": True, "category": None})
    assert row["market_ticker"] == "m-lower"
    assert row["title"] == " Quote \"x\"\nline "
    assert row["status"] == "5"
    assert row["result"] == "true"
    assert row["category"] is None


def test_numbers_in_text_fields_keep_their_digits(spark):
    payloads = ['{"ticker": 14843.0, "title": 1e5, "status": -0.50, "category": "1.50", "last_price": 7.0}',
                '{"\\u0074icker": 12.50, "title": {"title": 1.0}}',
                '{"ticker": "M", "title": "say \\"status\\": 5.0", "result": 123456789012345678901234567890123456789012.10}',
                '{"ticker": 14843.0, "status": 2.0} trailing',
                '{"rules": "' + 'a \\" 1.0 ' * 20_000 + '", "ticker": "L", "status": 3.0}']
    rows = raw_frame(spark, [(T0, f"b{i}", p) for i, p in enumerate(payloads)])
    first, second, third, broken, long = typing.type_markets(rows).orderBy("batch_id").collect()
    assert first["market_ticker"] == "14843.0"
    assert (first["title"], first["status"], first["category"]) == ("1e5", "-0.50", "1.50")
    assert first["last_price"] == Decimal("7.0000")
    assert second["market_ticker"] == "12.50"
    assert third["title"] == 'say "status": 5.0' and third["status"] is None
    assert third["result"] == "123456789012345678901234567890123456789012.10"
    assert broken["market_ticker"] is None and broken["status"] is None
    assert (long["market_ticker"], long["status"]) == ("L", "3.0")
    # Keys are compared as written, too.
    assert {r["market_ticker"] for r in staging.stage_markets(rows).collect()} == {"14843.0", "12.50", "M", "L", None}


def test_event_booleans_only_from_json_booleans(spark):
    rows = [(T0, "b1", {"event_ticker": "E1", "mutually_exclusive": True,
                        "available_on_brokers": "true"}),
            (T0, "b1", {"event_ticker": "E2", "mutually_exclusive": 1,
                        "available_on_brokers": False})]
    got = {r["event_ticker"]: r for r in typing.type_events(raw_frame(spark, rows)).collect()}
    assert got["E1"]["mutually_exclusive"] is True
    assert got["E1"]["available_on_brokers"] is None
    assert got["E2"]["mutually_exclusive"] is None
    assert got["E2"]["available_on_brokers"] is False


def test_non_object_payloads_give_null_fields(spark):
    rows = [(T0, "b1", "[1, 2]"), (T0, "b1", "not json"), (T0, "b1", '"text"'),
            (T0, "b1", '{"ticker": "A"} more'), (T0, "b1", '{"ticker": "A"},0] more')]
    typed = typing.type_markets(raw_frame(spark, rows)).collect()
    assert len(typed) == 5
    assert all(r["market_ticker"] is None and r["last_price"] is None for r in typed)


def test_newest_snapshot_wins_with_tie_breaks(spark):
    rows = [
        (T0, "b1", {"ticker": "A", "status": "open"}),
        (T1, "b2", {"ticker": "A", "status": "closed"}),           # newer load wins
        (T1, "b1", {"ticker": "B", "status": "x1"}),
        (T1, "b2", {"ticker": "B", "status": "x2"}),               # same time: batch b2 wins
        (T1, "b2", {"ticker": "C", "status": "a"}),
        (T1, "b2", {"ticker": "C", "status": "b"}),                # same time and batch: text wins
        (T0, "b1", {"status": "n1"}),
        (T1, "b1", {"status": "n2"}),                              # NULL tickers: one row
        (T1, "b3", {"ticker": "a", "status": "lower"}),            # case-sensitive key
    ]
    staged = {r["market_ticker"]: r["status"]
              for r in staging.stage_markets(raw_frame(spark, rows)).collect()}
    assert staged == {"A": "closed", "B": "x2", "C": "b", None: "n2", "a": "lower"}


def test_stale_snapshot_loaded_later_wins(spark):
    rows = [(T0, "b1", {"ticker": "A", "status": "settled"}),
            (T1, "b2", {"ticker": "A", "status": "open"})]
    staged = staging.stage_markets(raw_frame(spark, rows)).first()
    assert staged["status"] == "open"


def test_staging_is_idempotent_and_partition_independent(spark, small_dir):
    from brierworks.sources import tables
    raw = tables.read_raw_markets(spark, small_dir)
    typed = typing.type_markets(raw, keep_raw=True)
    once = staging.latest_per_key(typed, "market_ticker")
    twice = staging.latest_per_key(once, "market_ticker")
    shuffled = staging.latest_per_key(typed.repartition(7, F.rand(3)), "market_ticker")
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert a == sorted(map(tuple, shuffled.collect()), key=repr)
    distinct = typing.type_markets(raw).select("market_ticker").distinct().count()
    assert once.count() == distinct


def test_wall_clock_ignores_session_time_zone(spark):
    from brierworks.functions.times import utc_wall_clock, wall_clock
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            wall_clock(dt.datetime(2026, 3, 8, 2, 30, 0, 123456)).alias("w"),
            utc_wall_clock(F.timestamp_micros(F.lit(1767225600 * 1_000_000 + 5))).alias("u"),
        ).first()
        assert row["w"] == dt.datetime(2026, 3, 8, 2, 30, 0, 123456)
        assert row["u"] == dt.datetime(2026, 1, 1, 0, 0, 0, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_hours_between_ignores_daylight_saving(spark):
    from brierworks.functions.times import hours_between
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 0, 0), dt.datetime(2026, 3, 8, 12, 0, 0, 500000))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(hours_between(F.col("a"), F.col("b"))).first()[0] == pytest.approx(
            12 + 0.5 / 3600)
        assert df.select(hours_between(F.col("b"), F.col("a"))).first()[0] == pytest.approx(
            -(12 + 0.5 / 3600))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
