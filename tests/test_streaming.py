"""Streaming jobs: results over several micro-batches, out-of-order arrival and
restarts equal the batch results."""

from __future__ import annotations

import calendar
import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brierworks.functions.scoring import RESOLVED_STATUSES
from brierworks.operators import aggregates, scoring, staging, typing
from brierworks.sources import tables
from brierworks.streaming import landing, snapshots
from compare import spark_rows


def _split_into_files(df, folder, parts, newest_first=True):
    """Write ``df`` as ``parts`` Parquet files, one per slice of load time."""
    order = F.col("ingested_at").desc() if newest_first else F.col("ingested_at")
    ordered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    names = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:02d}")
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _stage_folder(spark, folder, paths, upto):
    """Expose the first ``upto`` written slices as files of one stream folder."""
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"slice{i:02d}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(path, f), target)


@pytest.fixture()
def market_slices(spark, small_dir, tmp_path):
    raw = tables.read_raw_markets(spark, small_dir)
    return raw, _split_into_files(raw, str(tmp_path / "slices"), 4)


def test_latest_state_matches_staging_across_restarts(spark, market_slices, tmp_path):
    raw, paths = market_slices
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage_folder(spark, src, paths, 2)
    snapshots.latest_market_state(spark, src, out, max_files_per_trigger=1)
    _stage_folder(spark, src, paths, 4)
    path = snapshots.latest_market_state(spark, src, out, max_files_per_trigger=1)
    got = spark_rows(snapshots.read_market_state(spark, path))
    want = spark_rows(staging.stage_markets(raw).select(*snapshots.STATE_COLUMNS))
    assert got == want


def test_hourly_counts_match_batch(spark, market_slices, tmp_path):
    raw, paths = market_slices
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage_folder(spark, src, paths, 2)
    snapshots.snapshot_counts_hourly(spark, src, out, max_files_per_trigger=1)
    _stage_folder(spark, src, paths, 4)
    path = snapshots.snapshot_counts_hourly(spark, src, out, max_files_per_trigger=1)
    typed = typing.type_markets(raw)
    want = (typed.groupBy(F.window("ingested_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_distinct("market_ticker").alias("markets"))
            .select("w.start", "w.end", "snapshots", "markets"))
    assert spark_rows(snapshots.read_hourly_counts(spark, path)) == spark_rows(want)


def test_calibration_summary_stream_matches_batch(spark, small_dir, tmp_path):
    raw_m = tables.read_raw_markets(spark, small_dir)
    raw_e = tables.read_raw_events(spark, small_dir)
    m_paths = _split_into_files(raw_m, str(tmp_path / "ms"), 3)
    e_paths = _split_into_files(raw_e, str(tmp_path / "es"), 2)
    msrc, esrc, out = str(tmp_path / "msrc"), str(tmp_path / "esrc"), str(tmp_path / "out")
    _stage_folder(spark, msrc, m_paths, 3)
    _stage_folder(spark, esrc, e_paths, 2)
    path = snapshots.calibration_summary_stream(spark, msrc, esrc, out, max_files_per_trigger=1)
    want = aggregates.summarize_scores(scoring.score_markets(staging.stage_markets(raw_m),
                                                             staging.stage_events(raw_e)))
    assert spark_rows(spark.read.parquet(path)) == spark_rows(want)


def test_new_resolutions_once_per_market(spark, small_dir, tmp_path):
    raw = tables.read_raw_markets(spark, small_dir)
    paths = _split_into_files(raw, str(tmp_path / "slices"), 3, newest_first=False)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _stage_folder(spark, src, paths, 1)
    snapshots.new_resolutions(spark, src, out, max_files_per_trigger=1)
    _stage_folder(spark, src, paths, 3)
    path = snapshots.new_resolutions(spark, src, out, max_files_per_trigger=1)
    got = snapshots.read_resolutions(spark, path)
    assert got.count() == got.select("market_ticker").distinct().count()
    typed = typing.type_markets(raw, keep_raw=True).where(
        F.col("market_ticker").isNotNull() & F.col("status").isin(*RESOLVED_STATUSES)
        & F.col("result").isin("yes", "no"))
    first = staging.latest_per_key(typed, "market_ticker", [F.col("ingested_at"), F.col("batch_id"),
                                                            F.col("raw_json")])
    want = first.select("market_ticker", F.col("ingested_at").alias("resolved_at"), "result",
                        "last_price")
    assert spark_rows(got) == spark_rows(want)


def _write_file(folder, name, lines, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    stamp = calendar.timegm(when.timetuple())
    os.utime(path, (stamp, stamp))


def test_landing_ingest_exactly_once(spark, tmp_path):
    land, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Files made up for the test; one holds a truncated record and is rejected.
    _write_file(land, "stage/markets/f1.ndjson", ['{"ticker": "A"}', "  ", ' {"ticker": "B"}\r'],
                dt.datetime(2026, 3, 2))
    _write_file(land, "stage/events/f2.ndjson", ['{"event_ticker": "E"}', '{"event_ticker": "E"}'],
                dt.datetime(2026, 3, 3))
    _write_file(land, "stage/markets/bad.ndjson", ['{"ticker": "C"}', '{"ticker": '],
                dt.datetime(2026, 3, 3))
    landing.ingest_landing(spark, land, out, max_files_per_trigger=1)
    # A late file (older modification time) arrives after the first run.
    _write_file(land, "stage/markets/late.ndjson", ['{"ticker": "L"}'], dt.datetime(2026, 1, 1))
    landing.ingest_landing(spark, land, out, max_files_per_trigger=1)
    landing.ingest_landing(spark, land, out)  # nothing new: no change
    rows = landing.landed_lines(spark, out).collect()
    got = sorted((r["pipeline"], r["file_name"], r["line_no"], r["raw_json"],
                  r["ingested_at"]) for r in rows)
    assert got == [
        ("events", "stage/events/f2.ndjson", 1, '{"event_ticker": "E"}', dt.datetime(2026, 3, 3)),
        ("events", "stage/events/f2.ndjson", 2, '{"event_ticker": "E"}', dt.datetime(2026, 3, 3)),
        ("markets", "stage/markets/f1.ndjson", 1, '{"ticker": "A"}', dt.datetime(2026, 3, 2)),
        ("markets", "stage/markets/f1.ndjson", 3, '{"ticker": "B"}', dt.datetime(2026, 3, 2)),
        ("markets", "stage/markets/late.ndjson", 1, '{"ticker": "L"}', dt.datetime(2026, 1, 1)),
    ]
    per_file = {}
    for r in rows:
        per_file.setdefault(r["file_name"], set()).add(r["batch_id"])
    assert all(len(b) == 1 for b in per_file.values())
    rejected = spark.read.parquet(os.path.join(out, "rejected_files.parquet")).collect()
    assert [r["file_name"] for r in rejected] == ["stage/markets/bad.ndjson"]


def test_calibration_summary_stream_retracts(spark, tmp_path):
    import json

    t0, t1 = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)

    def write(folder, name, rows):
        df = spark.createDataFrame([(t, b, json.dumps(p)) for t, b, p in rows], tables.RAW_SCHEMA)
        staging_dir = os.path.join(str(tmp_path), "w", name)
        df.coalesce(1).write.parquet(staging_dir)
        part = [f for f in os.listdir(staging_dir) if f.endswith(".parquet")][0]
        os.link(os.path.join(staging_dir, part), os.path.join(folder, f"{name}.parquet"))

    msrc, esrc, out = str(tmp_path / "m"), str(tmp_path / "e"), str(tmp_path / "out")
    os.makedirs(msrc)
    os.makedirs(esrc)
    resolved = {"status": "settled", "result": "yes", "last_price": 80,
                "close_time": "2026-01-05T00:00:00Z"}
    write(esrc, "e1", [(t0, "b1", {"event_ticker": "E1", "category": "Climate"})])
    write(msrc, "m1", [(t0, "b1", {"ticker": "A", "event_ticker": "E1", **resolved}),
                       (t0, "b1", {"ticker": "B", "event_ticker": "E1", **resolved})])
    path = snapshots.calibration_summary_stream(spark, msrc, esrc, out)
    first = {r["category"]: r["total_markets"] for r in spark.read.parquet(path).collect()}
    assert first == {"Climate": 2}
    # A newer snapshot of A is unresolved; the event moves to another category.
    write(msrc, "m2", [(t1, "b2", {"ticker": "A", "event_ticker": "E1", "status": "open"})])
    write(esrc, "e2", [(t1, "b2", {"event_ticker": "E1", "category": "Weather"})])
    path = snapshots.calibration_summary_stream(spark, msrc, esrc, out)
    second = {r["category"]: r["total_markets"] for r in spark.read.parquet(path).collect()}
    assert second == {"Weather": 1}
