"""Property tests: random snapshot sets against a plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brierworks.functions.categories import TICKER_RULES
from brierworks.operators import aggregates, scoring, staging
from conftest import raw_frame

TIMES = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=12 * i) for i in range(4)]
BATCHES = ["b1", "b2"]
STATUSES = ["open", "settled", "finalized", "determined", "closed", None]
RESULTS = ["yes", "no", "void", "YES", "", None]
PRICES = [0, 1, 9.99, 10, 50, 89.9999, 90, 100, 150, -5, None, "abc", "55"]
EVENTS = ["KXNBA-1", "KXBTC-2", "GOLDENGLOBE-3", "WEATHER-4", None]
CATEGORIES = ["Sports", "Climate", "", None]

market_rows = st.lists(st.tuples(
    st.sampled_from(TIMES), st.sampled_from(BATCHES), st.sampled_from(["A", "B", "C", None]),
    st.sampled_from(EVENTS), st.sampled_from(STATUSES), st.sampled_from(RESULTS),
    st.sampled_from(PRICES)), min_size=1, max_size=25)
event_rows = st.lists(st.tuples(
    st.sampled_from(TIMES), st.sampled_from(BATCHES), st.sampled_from(EVENTS[:4]),
    st.sampled_from(CATEGORIES)), max_size=8)


def _payload(d: dict) -> str:
    return json.dumps({k: v for k, v in d.items() if v is not None or k == "category"})


def _newest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or (r["t"], r["b"], r["raw"]) > (best[k]["t"], best[k]["b"], best[k]["raw"]):
            best[k] = r
    return best


def _rule(ticker):
    if ticker is None:
        return "Other"
    for category, tokens in TICKER_RULES:
        if any(tok in ticker for tok in tokens):
            return category
    return "Other"


def _price(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        return Decimal(str(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    except Exception:
        return None


def _round4(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.0001"), ROUND_HALF_UP))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(markets=market_rows, events=event_rows)
def test_scoring_and_summary_match_brute_force(spark, markets, events):
    m_rows = [(t, b, _payload({"ticker": tk, "event_ticker": ev, "status": stt, "result": res,
                               "last_price": pr}))
              for t, b, tk, ev, stt, res, pr in markets]
    e_rows = [(t, b, _payload({"event_ticker": ev, "category": cat})) for t, b, ev, cat in events]
    raw_m = raw_frame(spark, m_rows) if m_rows else None
    raw_e = raw_frame(spark, e_rows) if e_rows else raw_frame(spark, [(TIMES[0], "b0", "{}")]).limit(0)

    # brute force
    m_dicts = []
    for t, b, raw in m_rows:
        p = json.loads(raw)
        m_dicts.append({"t": t, "b": b, "raw": raw, "ticker": p.get("ticker"),
                        "event": p.get("event_ticker"), "status": p.get("status"),
                        "result": p.get("result"), "price": _price(p.get("last_price"))})
    e_dicts = [{"t": t, "b": b, "raw": raw, "event": json.loads(raw).get("event_ticker"),
                "category": json.loads(raw).get("category")} for t, b, raw in e_rows]
    staged_m = _newest(m_dicts, "ticker")
    staged_e = _newest(e_dicts, "event")
    want = {}
    for ticker, r in staged_m.items():
        if r["status"] not in ("determined", "settled", "finalized"):
            continue
        if r["result"] not in ("yes", "no") or r["price"] is None:
            continue
        y = 1 if r["result"] == "yes" else 0
        ev = staged_e.get(r["event"]) if r["event"] is not None else None
        category = ev["category"] if ev is not None and ev["category"] is not None else _rule(r["event"])
        p = r["price"] / 100
        want[ticker] = (category, p, y, (p - y) * (p - y))

    staged_spark_m = staging.stage_markets(raw_m)
    assert staged_spark_m.count() == len(staged_m)
    scored = scoring.score_markets(staged_spark_m, staging.stage_events(raw_e))
    got = {r["market_ticker"]: r for r in scored.collect()}
    assert got.keys() == want.keys()
    for ticker, (category, p, y, b) in want.items():
        r = got[ticker]
        assert (r["category"], r["actual_outcome"]) == (category, y)
        assert r["predicted_prob"] == float(p) and r["brier_score"] == float(b)

    groups = defaultdict(list)
    for category, p, y, b in want.values():
        groups[category].append((p, y, b))
    summary = {r["category"]: r for r in aggregates.summarize_scores(scored).collect()}
    assert summary.keys() == groups.keys()
    for category, items in groups.items():
        n = len(items)
        r = summary[category]
        assert r["total_markets"] == n
        assert r["avg_predicted_prob"] == _round4(sum(p for p, _, _ in items) / n)
        assert r["avg_actual_outcome"] == _round4(Decimal(sum(y for _, y, _ in items)) / n)
        assert r["avg_brier_score"] == _round4(sum(b for _, _, b in items) / n)
    details = aggregates.market_details(scored)
    buckets = aggregates.reliability_table(details).groupBy().sum("num_markets").first()[0]
    assert (buckets or 0) == len(want) == details.count()
