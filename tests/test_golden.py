"""A small hand-written snapshot set with expected marts, checks and ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from brierworks.operators import aggregates, ledger, scoring, staging
from conftest import raw_frame

B1 = dt.datetime(2026, 2, 1)
B2 = dt.datetime(2026, 2, 2)
T = {"b1": B1, "b2": B2}


def _event(batch, ticker, category):
    payload = {"event_ticker": ticker, "series_ticker": ticker.split("-")[0], "title": "t"}
    if category is not None:
        payload["category"] = category if category != "JSON null" else None
    return (T[batch], batch, payload)


def _close(n):
    if n == 1:
        return "2025-12-31T23:30:00Z"
    return f"2026-01-{n:02d}T12:00:00Z"


def _market(batch, n, event, status, result, price, volume, **extra):
    payload = {"ticker": f"MKT-{n}", "status": status, "close_time": _close(n)}
    for key, value in (("event_ticker", event), ("result", result), ("last_price", price),
                       ("volume", volume)):
        if value is not None:
            payload[key] = value
    payload.update(extra)
    return (T[batch], batch, payload)


@pytest.fixture(scope="module")
def fixture(spark):
    events = raw_frame(spark, [
        _event("b1", "KXNBA-A", "Culture"),
        _event("b2", "KXNBA-A", "Sports"),
        _event("b1", "KXFED-B", "Economics"),
        _event("b1", "KXBTC-C", "JSON null"),
        _event("b1", "KXRAIN-D", "Weather"),
    ])
    markets = raw_frame(spark, [
        _market("b1", 1, "KXNBA-A", "closed", "", 55, 10),
        _market("b2", 1, "KXNBA-A", "finalized", "yes", 90, 100),
        _market("b2", 2, "KXNBA-A", "settled", "no", 10, 50),
        _market("b2", 3, "KXINFLATION-E", "determined", "no", 30, 20),
        _market("b2", 4, "KXFED-B", "settled", "yes", 100, None, category="Politics"),
        _market("b2", 5, "KXBTC-C", "finalized", "no", 0, 0),
        _market("b2", 6, "KXBTC-C", "finalized", "yes", 9, 5),
        _market("b2", 7, "KXBTC-C", "settled", "yes", None, 0),
        _market("b2", 8, "KXRAIN-D", "settled", "void", 50, 3),
        _market("b1", 9, "KXFED-B", "settled", "yes", 70, 8),
        _market("b2", 9, "KXFED-B", "active", None, 70, 9),
        _market("b2", 10, "KXOSCAR-F", "settled", "yes", 89.9999, 7),
        _market("b2", 11, None, "settled", "no", 50, 1),
    ])
    staged_e = staging.stage_events(events)
    staged_m = staging.stage_markets(markets)
    scored = scoring.score_markets(staged_m, staged_e)
    return events, markets, staged_e, staged_m, scored


def test_staging_and_details(fixture):
    _, _, staged_e, staged_m, scored = fixture
    assert staged_e.count() == 4 and staged_m.count() == 11
    details = aggregates.market_details(scored)
    got = sorted(r["market_ticker"] for r in details.collect())
    assert got == sorted(f"MKT-{n}" for n in (1, 2, 3, 4, 5, 6, 10, 11))
    one = details.where("market_ticker = 'MKT-1'").first()
    assert (one["probability_bucket"], one["close_date"], one["close_year"]) == (
        "90-100%", dt.date(2025, 12, 31), 2025)


def test_calibration_summary(fixture):
    scored = fixture[4]
    rows = [tuple(r) for r in aggregates.order_summary(aggregates.summarize_scores(scored)).collect()]
    ts = dt.datetime
    assert rows == [
        ("Sports", 3, 0.4333, 0.3333, 0.0367, 0.0462, ts(2025, 12, 31, 23, 30), ts(2026, 1, 3, 12), 170),
        ("Crypto", 2, 0.045, 0.5, 0.4141, 0.5856, ts(2026, 1, 5, 12), ts(2026, 1, 6, 12), 5),
        ("Economics", 1, 1.0, 1.0, 0.0, None, ts(2026, 1, 4, 12), ts(2026, 1, 4, 12), None),
        ("Entertainment", 1, 0.9, 1.0, 0.01, None, ts(2026, 1, 10, 12), ts(2026, 1, 10, 12), 7),
        ("Other", 1, 0.5, 0.0, 0.25, None, ts(2026, 1, 11, 12), ts(2026, 1, 11, 12), 1),
    ]


def test_calibration_buckets(fixture):
    details = aggregates.market_details(fixture[4])
    rows = [tuple(r) for r in aggregates.reliability_table(details)
            .orderBy("category", "probability_bucket").collect()]
    assert rows == [
        ("Crypto", "00-10%", 2, 0.045, 0.5, 0.4141, 0.455),
        ("Economics", "90-100%", 1, 1.0, 1.0, 0.0, 0.0),
        ("Entertainment", "80-90%", 1, 0.9, 1.0, 0.01, 0.1),
        ("Other", "50-60%", 1, 0.5, 0.0, 0.25, -0.5),
        ("Sports", "10-20%", 1, 0.1, 0.0, 0.01, -0.1),
        ("Sports", "30-40%", 1, 0.3, 0.0, 0.09, -0.3),
        ("Sports", "90-100%", 1, 0.9, 1.0, 0.01, 0.1),
    ]


def test_ledger(spark, fixture):
    events, markets = fixture[0], fixture[1]
    empty = spark.createDataFrame([], "pipeline string, last_processed_ts timestamp_ntz, "
                                      "last_successful_run timestamp_ntz, records_processed bigint, "
                                      "status string")
    got = {r["pipeline"]: (r["last_processed_ts"], r["records_processed"])
           for r in ledger.ledger_rollup(events, markets, empty).collect()}
    assert got == {"events": (B2, 5), "markets": (B2, 13)}
