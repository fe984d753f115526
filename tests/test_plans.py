"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

from brierworks.plans import core, reports
from brierworks.sources import tables
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_marts_run_without_python(spark, small_dir):
    for job in (core.calibration_summary, core.calibration_buckets, core.market_details,
                reports.brier_skill_score_by_category, reports.rolling_30d_brier):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_newest_row_uses_partial_group_limit(spark, small_dir):
    plan = core.stage_markets(spark, small_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # AQE wraps the plan; the initial plan holds the partial limit before the shuffle.
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in str(
        core.stage_markets(spark, small_dir)._jdf.queryExecution().sparkPlan().toString())


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = (tables.read_table(spark, small_dir, "raw_markets", tables.RAW_SCHEMA)
          .where(F.col("batch_id") == "x").select("ingested_at"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,x)]" in text
    assert "ReadSchema: struct<ingested_at:timestamp_ntz,batch_id:string>" in text


def test_only_needed_payload_fields_are_extracted(spark, small_dir):
    df = core.stage_markets(spark, small_dir).select("market_ticker", "status")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "$['ticker']" in text and "$['status']" in text
    assert "$['liquidity']" not in text


def test_hot_event_join_is_split_by_skew_handling(spark):
    import datetime as dt
    import json

    from brierworks.operators import scoring, staging
    from brierworks.sources.tables import RAW_SCHEMA

    t = dt.datetime(2026, 2, 1)
    # One event holds a third of all markets.
    markets = [(t, "b1", json.dumps({"ticker": f"M{i}", "event_ticker": "HOT" if i % 3 == 0
                                     else f"E{i % 300}", "status": "settled",
                                     "result": "yes" if i % 2 else "no", "last_price": i % 100,
                                     "title": "x" * 100}))
               for i in range(3000)]
    events = [(t, "b1", json.dumps({"event_ticker": name, "category": "Crypto"}))
              for name in ["HOT"] + [f"E{j}" for j in range(300)]]
    m = spark.createDataFrame(markets, RAW_SCHEMA)
    e = spark.createDataFrame(events, RAW_SCHEMA)

    def score():
        return scoring.score_markets(staging.stage_markets(m), staging.stage_events(e))

    expected = sorted(map(tuple, score().collect()))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = score()
        assert sorted(map(tuple, df.collect())) == expected
        assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_top_k_reports_use_partial_top_n(spark, small_dir):
    from brierworks.plans import history
    for job in (reports.top_markets_by_volume, reports.top_events_by_market_count,
                history.largest_price_moves):
        plan = job(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
        assert "TakeOrderedAndProject" in plan
