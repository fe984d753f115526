"""Category rules, scoring, the calibration marts and their reconciliation laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brierworks.functions.categories import classify_ticker
from brierworks.operators import aggregates, scoring, staging
from brierworks.plans import core
from conftest import raw_frame, write_raw

T0 = dt.datetime(2026, 2, 1)


@pytest.mark.parametrize("ticker,category", [
    ("KXNBA-25", "Sports"), ("KXINFLATION-1", "Sports"), ("COINBASE-X", "Sports"),
    ("GOLDENGLOBE-26", "Financials"), ("KXBTC-1", "Crypto"), ("CPI-2026", "Economics"),
    ("PRES-28", "Politics"), ("KXOSCAR-1", "Entertainment"), ("kxnba-lower", "Other"),
    ("WEATHER-1", "Other"), (None, "Other"),
])
def test_ticker_rules(spark, ticker, category):
    df = spark.createDataFrame([(ticker,)], "t string")
    assert df.select(classify_ticker(F.col("t"))).first()[0] == category


def _market(ticker, event, status="settled", result="yes", price=70, **extra):
    payload = {"ticker": ticker, "event_ticker": event, "status": status, "result": result,
               "last_price": price, "close_time": "2026-01-05T12:00:00Z", "volume": 10}
    payload.update(extra)
    return (T0, "b1", payload)


def test_score_markets_filters_and_category_fallback(spark):
    markets = raw_frame(spark, [
        _market("A", "E1"),                                   # event category
        _market("B", "E2"),                                   # event with NULL category -> rule
        _market("C", "XNBA-9"),                               # orphan -> rule
        _market("D", "E3"),                                   # empty event category kept
        _market("E", "E1", result="void"),                    # dropped: not yes/no
        _market("F", "E1", result="YES"),                     # dropped: case-sensitive
        _market("G", "E1", status="closed"),                  # dropped: not resolved
        _market("H", "E1", price=None),                       # dropped: no price
        _market("I", "E1", price=0, result="no"),             # zero price kept
        _market("J", None, category="Sports"),                # NULL event, own category ignored
    ])
    events = raw_frame(spark, [
        (T0, "b1", {"event_ticker": "E1", "category": "Climate"}),
        (T0, "b1", {"event_ticker": "E2", "category": None, "title": "x"}),
        (T0, "b1", {"event_ticker": "E3", "category": ""}),
    ])
    scored = scoring.score_markets(staging.stage_markets(markets), staging.stage_events(events))
    got = {r["market_ticker"]: (r["category"], r["predicted_prob"], r["actual_outcome"],
                                r["brier_score"]) for r in scored.collect()}
    assert set(got) == {"A", "B", "C", "D", "I", "J"}
    assert got["A"] == ("Climate", 0.7, 1, pytest.approx(0.09))
    assert got["B"][0] == "Other"
    assert got["C"][0] == "Sports"
    assert got["D"][0] == ""
    assert got["I"] == ("Climate", 0.0, 0, 0.0)
    assert got["J"][0] == "Other"


def test_rounded_means_are_exact_on_ties(spark):
    # Prices 0.01% and 0.02%: the mean probability 0.00015 is a tie that rounds up.
    markets = raw_frame(spark, [_market("A", "E1", price=0.01, result="no"),
                                _market("B", "E1", price=0.02, result="no")])
    events = raw_frame(spark, [(T0, "b1", {"event_ticker": "E1", "category": "Climate"})])
    scored = scoring.score_markets(staging.stage_markets(markets), staging.stage_events(events))
    row = aggregates.summarize_scores(scored).first()
    assert row["avg_predicted_prob"] == 0.0002
    assert row["avg_actual_outcome"] == 0.0
    assert row["stddev_brier_score"] == 0.0


def test_negative_and_large_prices_fall_in_end_buckets(spark):
    markets = raw_frame(spark, [_market("A", "E1", price=-5), _market("B", "E1", price=150),
                                _market("C", "E1", price=10), _market("D", "E1", price=9.9999)])
    events = raw_frame(spark, [(T0, "b1", {"event_ticker": "E1", "category": "Climate"})])
    details = aggregates.market_details(
        scoring.score_markets(staging.stage_markets(markets), staging.stage_events(events)))
    got = {r["market_ticker"]: r["probability_bucket"] for r in details.collect()}
    assert got == {"A": "00-10%", "B": "90-100%", "C": "10-20%", "D": "00-10%"}


def test_marts_reconcile(spark, small_dir):
    details = core.market_details(spark, small_dir)
    summary = core.calibration_summary(spark, small_dir)
    buckets = core.calibration_buckets(spark, small_dir)
    n = details.count()
    assert summary.agg(F.sum("total_markets")).first()[0] == n
    assert buckets.agg(F.sum("num_markets")).first()[0] == n
    per_cat = {r[0]: r[1] for r in buckets.groupBy("category").agg(F.sum("num_markets")).collect()}
    assert per_cat == {r["category"]: r["total_markets"] for r in summary.collect()}


def test_summary_order_is_by_count_then_category(spark, small_dir):
    rows = core.calibration_summary(spark, small_dir).collect()
    keys = [(-r["total_markets"], r["category"]) for r in rows]
    assert keys == sorted(keys)


def test_quality_checks_on_built_rows(spark, tmp_root):
    write_raw(spark, tmp_root, "raw_markets", [
        _market("A", "E1", status="active"),
        _market("B", "MISSING"),
        (T0, "b1", {"ticker": None, "event_ticker": None, "status": None, "result": "maybe"}),
    ])
    write_raw(spark, tmp_root, "raw_events", [
        (T0, "b1", {"event_ticker": "E1", "series_ticker": "S", "category": "sports",
                    "title": "t"}),
        (T0, "b1", {"event_ticker": "E2", "category": None}),
    ])
    from brierworks.plans import checks
    report = {r["check_id"]: r["failures"] for r in checks.quality_report(spark, tmp_root).collect()}
    assert report[3] == 1 and report[4] == 1 and report[5] == 1 and report[6] == 1
    assert report[8] == 1 and report[9] == 1 and report[10] == 1 and report[11] == 1
    assert report[12] == 1 and report[13] == 1 and report[14] == 1
    assert report[1] == 0 and report[7] == 0 and report[2] == 0


def test_volume_deciles_cover_scored_markets(spark, small_dir):
    from brierworks.plans import reports
    rows = reports.calibration_by_volume_decile(spark, small_dir).orderBy("volume_decile").collect()
    with_volume = core.score_markets(spark, small_dir).where("volume is not null").count()
    assert sum(r["markets"] for r in rows) == with_volume
    assert all(1 <= r["volume_decile"] <= 10 for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a["max_volume"] <= b["min_volume"]


def test_calibration_error_and_calendar_parts(spark):
    df = spark.createDataFrame([(0.25, 1, dt.datetime(2026, 2, 28, 23, 59)),
                                (0.5, 0, None)],
                               "predicted_prob double, actual_outcome int, close_time timestamp_ntz")
    assert df.agg(aggregates.calibration_error()).first()[0] == 0.125
    parts = aggregates.calendar_parts(df, "close_time", "close").orderBy("predicted_prob").collect()
    assert (parts[0]["close_date"], parts[0]["close_year"], parts[0]["close_month"],
            parts[0]["close_day"]) == (dt.date(2026, 2, 28), 2026, 2, 28)
    assert parts[1]["close_date"] is None and parts[1]["close_day"] is None


def test_publish_view_and_table(spark, tmp_root):
    from brierworks.sources import tables
    df = spark.createDataFrame([(1,)], "x int")
    tables.publish(df, "published_view", "view")
    assert spark.table("published_view").count() == 1
    written = tables.publish(df, "published_table", "table", tmp_root)
    assert written.count() == 1 and spark.table("published_table").count() == 1
    with pytest.raises(ValueError):
        tables.publish(df, "x", "table")
