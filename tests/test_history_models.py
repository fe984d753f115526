"""Snapshot history, recalibration, sketches and samples against brute-force
versions computed in plain Python on the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from brierworks.operators import analytics, recalibration, typing
from brierworks.plans import core, history as history_jobs, market_state
from brierworks.sources import tables
from conftest import raw_frame

T = [dt.datetime(2026, 1, d) for d in range(1, 8)]


def _counted(spark, small_dir):
    typed = typing.type_markets(tables.read_raw_markets(spark, small_dir), keep_raw=True)
    rows = typed.where(F.col("market_ticker").isNotNull()).collect()
    best = {}
    for r in rows:
        key = (r["market_ticker"], r["ingested_at"])
        if key not in best or (r["batch_id"], r["raw_json"]) > (best[key]["batch_id"], best[key]["raw_json"]):
            best[key] = r
    series = defaultdict(list)
    for (ticker, _), r in sorted(best.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        series[ticker].append(r)
    return series


def test_current_state_upsert_equals_staging_for_any_grouping(spark, small_dir, tmp_path):
    want = sorted(map(tuple, core.stage_markets(spark, small_dir).collect()), key=repr)
    raw = tables.read_raw_markets(spark, small_dir)
    one = market_state.merge_pending_batches(spark, raw, str(tmp_path / "a"), 25)
    stored = [p.name for p in (tmp_path / "a").glob("rows/version=*/bucket=*")]
    assert len(stored) == len(set(stored))  # replaced versions are gone
    assert sorted(map(tuple, one.collect()), key=repr) == want
    # Three batches per run, stopped after the first run and restarted.
    state = str(tmp_path / "b")
    batches = [r[0] for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()]
    market_state.merge_pending_batches(spark, raw.where(F.col("batch_id").isin(batches[:3])), state, 3)
    again = market_state.merge_pending_batches(spark, raw, state, 50)
    assert sorted(map(tuple, again.collect()), key=repr) == want
    # Merging everything again changes nothing.
    twice = market_state.merge_pending_batches(spark, raw, state, 3)
    assert sorted(map(tuple, twice.collect()), key=repr) == want


def test_a_merge_touches_only_its_buckets_and_batch(spark, tmp_path):
    def rows(day, tickers):
        return [(dt.datetime(2026, 1, day), f"b{day}", {"ticker": t, "status": f"s{day}"}) for t in tickers]

    state = str(tmp_path)
    first = rows(1, [f"M{k}" for k in range(200)])
    market_state.merge_pending_batches(spark, raw_frame(spark, first), state, buckets=16)
    before = set(tmp_path.glob("rows/version=*/bucket=*"))
    assert len(before) == 16
    # The stored log no longer shows the first batch's rows: they are not read again.
    later = raw_frame(spark, first[:1] + rows(2, ["M3"]) + rows(3, ["NEW"]))
    table = market_state.merge_pending_batches(spark, later, state, 1, recheck=False)
    found = {r["market_ticker"]: r["status"] for r in table.collect()}
    assert found == {f"M{k}": "s1" for k in range(200)} | {"M3": "s2", "NEW": "s3"}
    after = set(tmp_path.glob("rows/version=*/bucket=*"))
    assert len(after) == 16 and len(after - before) <= 2


def test_replaced_batches_are_merged_again(spark, tmp_path):
    state = str(tmp_path)
    at = [dt.datetime(2026, 1, day) for day in (1, 2)]
    first = [(at[0], "b1", {"ticker": "A", "status": "open"}), (at[1], "b2", {"ticker": "A", "status": "closed"})]
    more = first + [(at[1], "b2", {"ticker": "B", "status": "open"}), (at[1], None, {"ticker": "C", "status": "open"})]
    for rows, want in ((first, {"A": "closed"}), (more, {"A": "closed", "B": "open", "C": "open"}),
                       (more[:1] + more[2:], {"A": "open", "B": "open", "C": "open"})):
        table = market_state.merge_pending_batches(spark, raw_frame(spark, rows), state)
        assert {r["market_ticker"]: r["status"] for r in table.collect()} == want


def _brute_isotonic(x, y):
    """Least-squares isotonic fit by the min-max formula over observed values."""
    pts = sorted(zip(x, y))
    xs = sorted(set(x))
    by = {v: [yy for xx, yy in pts if xx == v] for v in xs}
    fitted = {}
    for i, v in enumerate(xs):
        best = -math.inf
        for a in range(i + 1):
            worst = math.inf
            for b in range(i, len(xs)):
                vals = [yy for u in xs[a:b + 1] for yy in by[u]]
                worst = min(worst, sum(vals) / len(vals))
            best = max(best, worst)
        fitted[v] = best
    return fitted


def test_isotonic_fit_matches_min_max_formula(spark):
    rng = np.random.default_rng(5)
    p = rng.integers(1, 20, 120) / 20.0
    y = (rng.random(120) < p).astype(int)
    scored = spark.createDataFrame([("C", float(a), int(b)) for a, b in zip(p, y)],
                                   "category string, predicted_prob double, actual_outcome int")
    got = {r["predicted_prob"]: r["fitted"] for r in recalibration.isotonic_fit(scored).collect()}
    want = _brute_isotonic(list(p), list(y))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)
    xs = sorted(got)
    assert all(got[a] <= got[b] for a, b in zip(xs, xs[1:]))


def test_platt_separated_and_single_outcome(spark):
    x = np.log(np.array([0.2, 0.3, 0.7, 0.8]) / (1 - np.array([0.2, 0.3, 0.7, 0.8])))
    assert recalibration.fit_platt(x, np.array([0, 0, 1, 1.0]), np.ones(4)) is None
    assert recalibration.fit_platt(x, np.ones(4), np.ones(4)) is None
    a, b = recalibration.fit_platt(x, np.array([0, 1, 0, 1.0]), np.ones(4))
    assert math.isfinite(a) and math.isfinite(b)


def test_holdout_mapping_uses_step_function(spark):
    rows = [("C", 0.2, 0, dt.datetime(2026, 1, 1)), ("C", 0.2, 1, dt.datetime(2026, 1, 1)),
            ("C", 0.6, 1, dt.datetime(2026, 1, 2)), ("C", 0.1, 1, dt.datetime(2026, 3, 5)),
            ("C", 0.4, 0, dt.datetime(2026, 3, 5)), ("C", 0.9, 1, dt.datetime(2026, 3, 6))]
    scored = spark.createDataFrame(
        [(c, p, y, (p - y) ** 2, t) for c, p, y, t in rows],
        "category string, predicted_prob double, actual_outcome int, brier_score double, "
        "close_time timestamp_ntz")
    r = recalibration.holdout_evaluation(scored, dt.datetime(2026, 3, 1)).first()
    # Fit: 0.2 -> 0.5, 0.6 -> 1.0. Test 0.1 -> lowest (0.5), 0.4 -> 0.5, 0.9 -> 1.0.
    assert (r["train_markets"], r["test_markets"]) == (3, 3)
    assert r["test_brier_recalibrated"] == pytest.approx(((0.5 - 1) ** 2 + 0.25 + 0) / 3)
    assert r["test_brier_raw"] == pytest.approx((0.81 + 0.16 + 0.01) / 3)


def test_changed_since_matches_brute_force(spark, small_dir):
    since = dt.datetime(2026, 1, 15)
    typed = typing.type_markets(tables.read_raw_markets(spark, small_dir), keep_raw=True)
    rows = [r.asDict() for r in typed.where(F.col("market_ticker").isNotNull()).collect()]
    def order(r):
        return (r["ingested_at"], r["batch_id"], r["raw_json"])

    fields = [c for c in typed.columns if c not in ("ingested_at", "batch_id", "raw_json")]
    newest, before = {}, {}
    for r in rows:
        t = r["market_ticker"]
        if t not in newest or order(r) > order(newest[t]):
            newest[t] = r
        if r["ingested_at"] <= since and (t not in before or order(r) > order(before[t])):
            before[t] = r
    want = set()
    for t, r in newest.items():
        if r["ingested_at"] <= since:
            continue
        if t not in before:
            kind = "insert"
        elif any(r[c] != before[t][c] for c in fields):
            kind = "update"
        else:
            continue
        want.add((t, kind, r["ingested_at"], r["status"], r["last_price"], r["result"]))
    got = {tuple(r) for r in history_jobs.markets_changed_since(spark, small_dir, since).collect()}
    assert got == want


def test_history_windows_share_one_shuffle(spark, small_dir):
    plan = history_jobs.market_price_history(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_drift_alerts_compare_neighbouring_months_only(spark):
    rows = [("A", "2025-12", 5, 0.01), ("A", "2026-01", 6, 0.0601), ("A", "2026-02", 7, 0.0101),
            ("A", "2026-04", 8, 0.9), ("A", None, 9, -0.9), ("B", "2026-03", 4, 0.5)]
    got = analytics.calibration_drift_alerts(spark.createDataFrame(
        rows, "category string, close_month string, markets bigint, calibration_error double")).collect()
    # The change in February is exactly the threshold; March is missing.
    assert [tuple(r) for r in got] == [("A", "2026-01", 6, 5, 0.0601, 0.01, 0.0501)]
