"""Jobs over tables stored as folders, repeated loads, and several landing checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from brierworks.plans import core
from brierworks.sources import tables
from brierworks.streaming import landing, snapshots
from compare import spark_rows
from conftest import write_raw


@pytest.fixture()
def warehouse(spark, small_dir, tmp_root):
    """The small tables with both raw logs as folders partitioned by batch."""
    for name in ("response_pages", "ingest_ledger"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_root)
    for name in ("raw_markets", "raw_events"):
        (tables.read_table(spark, small_dir, name, tables.RAW_SCHEMA).repartition(2)
         .write.partitionBy("batch_id").parquet(f"{tmp_root}/{name}.parquet"))
    return tmp_root


def test_streaming_jobs_read_partitioned_folders(spark, small_dir, warehouse):
    for job in (snapshots.streaming_snapshot_counts_hourly, snapshots.streaming_calibration_summary):
        rows = spark_rows(job(spark, warehouse))
        assert rows and rows == spark_rows(job(spark, small_dir))


def test_two_landing_checkpoints_keep_all_rows(spark, tmp_root):
    for name in ("a", "b"):
        folder = f"{tmp_root}/land-{name}/stage/markets"
        os.makedirs(folder)
        with open(f"{folder}/{name}.ndjson", "w") as file:
            file.write('{"ticker": "%s"}\n' % name)
        for _ in range(2):  # the second run of a checkpoint finds nothing new
            landing.ingest_landing(spark, f"{tmp_root}/land-{name}", f"{tmp_root}/out", f"{tmp_root}/check-{name}")
    assert sorted(r.raw_json for r in landing.landed_lines(spark, f"{tmp_root}/out").collect()) == [
        '{"ticker": "a"}', '{"ticker": "b"}']


def test_alerts_go_on_after_a_batch_without_any(spark, tmp_root):
    rows = [("2026-01-01 00:00:00", "b1", {"ticker": "M", "status": "open", "result": ""}),
            ("2026-01-02 00:00:00", "b2", {"ticker": "M", "status": "settled", "result": "yes", "last_price": 90})]
    for i, row in enumerate(rows):
        stamped = (dt.datetime.fromisoformat(row[0]), *row[1:])
        write_raw(spark, f"{tmp_root}/log", f"part{i}", [stamped])
        path = snapshots.new_resolutions(spark, f"{tmp_root}/log/*", f"{tmp_root}/out")
        assert snapshots.read_resolutions(spark, path).count() == i


def test_tables_are_overwritten(spark, small_dir, tmp_root):
    for _ in range(2):
        rows = core.calibration_summary(spark, small_dir, out=tmp_root).count()
        assert spark.read.parquet(f"{tmp_root}/calibration_summary.parquet").count() == rows > 0


def test_a_job_stopped_while_writing_leaves_the_old_table(spark, tmp_root):
    path = f"{tmp_root}/numbers.parquet"
    read = lambda: sorted(r.id for r in spark.read.parquet(path).collect())
    tables.replace_table(spark.range(3), path)
    # The last rows fail, after others have been written.
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped")).cast("bigint")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(failing, path)
    assert read() == [0, 1, 2]
    # A table can be replaced by rows that are read from it.
    tables.replace_table(spark.read.parquet(path).where("id > 0"), path)
    assert read() == [1, 2]
    assert not [f for f in os.listdir(tmp_root) if f.startswith("_old-")]


def test_versions_of_other_writers_are_kept_and_restored(spark, tmp_root):
    path = f"{tmp_root}/numbers.parquet"
    spark.range(3).write.parquet(path)
    tables.replace_table(spark.range(5), path)
    old, = (f for f in os.listdir(tmp_root) if f.startswith("_old-"))
    assert spark.read.parquet(f"{tmp_root}/{old}").count() == 3
    tables.restore_table(spark, path)  # the table is there: nothing to do
    assert spark.read.parquet(path).count() == 5
    # As if the job had been stopped between the two renames.
    os.rename(path, f"{tmp_root}/_new-0-numbers.parquet")
    tables.restore_table(spark, path)
    assert spark.read.parquet(path).count() == 3
