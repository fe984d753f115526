"""Each load day's summary equals the summary of what was loaded until then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brierworks.operators import aggregates, scoring, staging, timeline
from brierworks.plans import core, history
from brierworks.sources import tables
from compare import diff, spark_rows
from conftest import raw_frame


def summary_until(day: dt.date, raw_markets, raw_events):
    loaded = [raw.where(F.to_date("ingested_at") <= F.lit(day)) for raw in (raw_markets, raw_events)]
    scored = scoring.score_markets(staging.stage_markets(loaded[0]), staging.stage_events(loaded[1]))
    return aggregates.summarize_scores(scored)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_days_equal_summaries_of_their_loads(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw = tables.read_raw_markets(spark, root), tables.read_raw_events(spark, root)
    got = history.calibration_summary_history(spark, root)
    assert got.columns == ["as_of_date", *core.calibration_summary(spark, root).columns]
    days = sorted(r[0] for r in raw[0].unionByName(raw[1]).select(F.to_date("ingested_at")).distinct().collect())
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[-1]):
        want = summary_until(day, *raw)
        rows, wanted = spark_rows(got.where(F.col("as_of_date") == F.lit(day)).select(want.columns)), spark_rows(want)
        assert rows == wanted, (day, diff(rows, wanted))


def test_restated_days_by_hand(spark):
    def market(day, **fields):
        return (dt.datetime(2026, 1, day, 12), f"b{day}", {"ticker": "M", "event_ticker": "E", "status": "settled",
                                                           "result": "yes", "last_price": 60, "volume": 5} | fields)

    markets = raw_frame(spark, [market(2), market(4, last_price=90), market(4, last_price=80, title="larger text"),
                                market(7, status="active"), market(9, result="no")])
    events = raw_frame(spark, [(dt.datetime(2026, 1, day), "b", {"event_ticker": "E", "category": c})
                               for day, c in ((1, None), (3, "Climate"), (5, "Climate"), (6, "Sports"))])
    found = {(r["as_of_date"].day, r["category"]): (r["total_markets"], r["avg_predicted_prob"], r["avg_actual_outcome"])
             for r in timeline.summary_history(markets, events).collect()}
    # Two snapshots of the fourth tie on time and batch; the greater text wins.
    assert found == {(2, "Other"): (1, 0.6, 1.0), (3, "Climate"): (1, 0.6, 1.0), (4, "Climate"): (1, 0.9, 1.0),
                     (5, "Climate"): (1, 0.9, 1.0), (6, "Sports"): (1, 0.9, 1.0), (9, "Sports"): (1, 0.6, 0.0)}
    assert timeline.summary_history(markets.limit(0), events.limit(0)).count() == 0
    assert timeline.summary_history(markets, events.limit(0)).count() == 3
