"""Loads that are repeated, resumed or regrouped leave the same warehouse."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import shutil

import pytest

from brierworks.plans import ingest
from brierworks.sources import raw_store, tables
from brierworks.sources.journal import LoadJournal


def warehouse_of(spark, source: str, folder: str) -> str:
    """A warehouse with the given tables, its raw logs stored as folders of batches."""
    os.makedirs(folder)
    for name in ("raw_events", "raw_markets"):
        spark.read.parquet(f"{source}/{name}.parquet").write.partitionBy("batch_id").parquet(f"{folder}/{name}.parquet")
    for name in ("response_pages", "ingest_ledger"):
        shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def stored(spark, folder: str) -> dict:
    logs = {name: sorted(map(tuple, raw_store.read_store(spark, f"{folder}/{name}.parquet").collect()))
            for name in tables.RAW_TABLES.values() if os.path.exists(f"{folder}/{name}.parquet")}
    return logs | {"ledger": sorted(map(tuple, tables.read_ledger(spark, folder).collect()))}


@pytest.mark.parametrize("job", [ingest.incremental_load_markets, ingest.incremental_load_events])
def test_repeated_load_keeps_its_rows(spark, data_dir, tmp_path, job):
    home = warehouse_of(spark, f"{data_dir}/sf0.01", str(tmp_path / "home"))
    first = sorted(map(tuple, job(spark, home, out=home).collect()))
    before = stored(spark, home)
    assert first
    assert sorted(map(tuple, job(spark, home, out=home).collect())) == first
    assert stored(spark, home) == before
    later = dict(batch_id="later", load_time=dt.datetime(2030, 1, 1))
    job(spark, home, out=home, **later).collect()
    before = stored(spark, home)
    assert sorted(map(tuple, job(spark, home, out=home).collect())) == first
    assert stored(spark, home) == before


def plain_runs(spark, folder: str) -> tuple[list, dict]:
    """The rows and marks of loading run after run, in plain Python."""
    marks = {r["pipeline"]: r["last_processed_ts"] for r in tables.read_ledger(spark, folder).collect()}
    records = [r for r in ingest.unnest_response_pages(spark, folder).collect() if r["extract_id"] is not None]
    fetched = {r["page_id"]: r["fetched_at"] for r in tables.read_pages(spark, folder).collect()}
    started: dict = {}
    for row in tables.read_pages(spark, folder).collect():
        started[row["extract_id"]] = min(started.get(row["extract_id"], row["fetched_at"]), row["fetched_at"])
    found = []
    for run in sorted((r for r in started if r is not None), key=lambda r: (started[r], r)):
        for pipeline in ("events", "markets"):
            kept = []
            for record in (r for r in records if (r["extract_id"], r["endpoint"]) == (run, pipeline)):
                reached = fetched[record["page_id"]]
                if pipeline == "markets":
                    text = json.loads(record["record"]).get("close_time")
                    reached = dt.datetime.fromisoformat(text).replace(tzinfo=None) if text else None
                if marks.get(pipeline) is None or reached is not None and reached >= marks[pipeline]:
                    kept.append((pipeline, record["page_id"], record["position"], started[run], run, record["record"]))
            if kept:
                marks[pipeline] = max(marks.get(pipeline) or started[run], started[run])
            found += kept
    return sorted(found), marks


def test_extract_runs_load_one_after_another(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.1"
    out = str(tmp_path / "whole")
    want, marks = plain_runs(spark, source)
    assert sorted(map(tuple, ingest.load_extract_runs(spark, source, out=out).collect())) == want
    whole = stored(spark, out)
    assert {row[0]: row[1] for row in whole["ledger"]} == marks
    assert sum(len(whole[name]) for name in tables.RAW_TABLES.values()) == len(want)
    # Again, and in small groups: the same tables.
    assert sorted(map(tuple, ingest.load_extract_runs(spark, source, out=out).collect())) == want
    assert stored(spark, out) == whole
    grouped = str(tmp_path / "grouped")
    ingest.load_extract_runs(spark, source, out=grouped, runs_per_write=11)
    assert stored(spark, grouped) == whole


@pytest.mark.parametrize("stop_at", ["append_raw", "write_ledger"])
def test_stopped_catch_up_resumes(spark, data_dir, tmp_path, monkeypatch, stop_at):
    source = f"{data_dir}/sf0.1"
    ingest.load_extract_runs(spark, source, out=str(tmp_path / "whole"))
    out, calls = str(tmp_path / "stopped"), []
    holder = raw_store if stop_at == "append_raw" else ingest
    original = getattr(holder, stop_at)

    def stop_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return original(*args)

    monkeypatch.setattr(holder, stop_at, stop_on_second_call)
    with pytest.raises(RuntimeError):
        ingest.load_extract_runs(spark, source, out=out, runs_per_write=15)
    monkeypatch.undo()
    ingest.load_extract_runs(spark, source, out=out, runs_per_write=15)
    assert stored(spark, out) == stored(spark, str(tmp_path / "whole"))


def test_one_run_under_another_batch(spark, data_dir, tmp_path):
    source, out, late = f"{data_dir}/sf0.01", str(tmp_path), dt.datetime(2030, 1, 1)
    run = tables.read_pages(spark, source).first()["extract_id"]
    for _ in range(2):
        rows = ingest.load_extract_runs(spark, source, out, extract_id=run, batch_id="again", load_time=late).collect()
        assert rows and {(r["batch_id"], r["ingested_at"]) for r in rows} == {("again", late)}
        assert sum(len(stored(spark, out)[n]) for n in tables.RAW_TABLES.values()) == len(rows)
    assert {load.rows for load in LoadJournal(spark, out).loads.values()} <= {len(rows), *range(len(rows))}


def test_each_pass_reads_only_its_own_runs(spark, tmp_path, monkeypatch, capsys):
    """Six runs of four events each, saved in reverse order and written two at a time."""
    first = dt.datetime(2026, 1, 1)
    body = json.dumps({"events": [{"event_ticker": f"E{k}"} for k in range(4)]})
    pages = [(no, f"run{no}", "events", None, first - dt.timedelta(days=no), 0, body) for no in range(6)]
    spark.createDataFrame(pages, tables.PAGES_SCHEMA).write.parquet(f"{tmp_path}/response_pages.parquet")
    append = raw_store.append_raw

    def explained(rows, path):
        rows.explain("formatted")
        return append(rows, path)

    monkeypatch.setattr(raw_store, "append_raw", explained)
    monkeypatch.setattr(ingest, "ROWS_PER_FILE", 2)  # each batch is a long one
    out = str(tmp_path / "out")
    ingest.load_extract_runs(spark, str(tmp_path), out=out, runs_per_write=2)
    pushed = re.findall(r"GreaterThanOrEqual\(run_no,(\d+)\), LessThanOrEqual\(run_no,(\d+)\)", capsys.readouterr().out)
    assert set(pushed) == {("0", "1"), ("2", "3"), ("4", "5")}
    rows = stored(spark, out)["raw_events"]
    assert [row[1] for row in rows] == [f"run{no}" for no in range(5, -1, -1) for _ in range(4)]
    files = [name for name in os.listdir(f"{out}/raw_events.parquet/batch_id=run0") if name.startswith("part-")]
    assert len(files) > 1
