"""Replay-safe appends to a raw snapshot log.

A raw log store is a folder of Parquet files partitioned by ``batch_id``. Appending
a batch overwrites only that batch's partition (dynamic partition overwrite), so
replaying a load with the same batch id replaces the batch instead of adding rows,
and a retried write task cannot leave duplicates behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brierworks.functions.times import wall_clock
from brierworks.sources.tables import RAW_SCHEMA


def batch_id_for(load_time: dt.datetime) -> str:
    """Batch id as ISO clock text of the load time (microseconds kept)."""
    return load_time.strftime("%Y-%m-%dT%H:%M:%S.%f")


def stamp_batch(records: DataFrame, batch_id: str | Column,
                ingested_at: dt.datetime | Column, record_col: str = "record") -> DataFrame:
    """Raw-log rows (``ingested_at``, ``batch_id``, ``raw_json``) for records."""
    b = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    t = ingested_at if isinstance(ingested_at, Column) else wall_clock(ingested_at)
    return records.select(t.cast("timestamp_ntz").alias("ingested_at"), b.alias("batch_id"),
                          F.col(record_col).alias("raw_json"))


def append_raw(rows: DataFrame, path: str) -> int:
    """Write raw-log rows into the store at ``path``, replacing their batches.

    Returns the number of rows written (counted while writing).
    """
    obs = Observation("append_raw")
    observed = rows.select("ingested_at", "batch_id", "raw_json").observe(
        obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    return int(obs.get.get("rows", 0))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a raw-log store (columns in raw-log order)."""
    return (spark.read.schema(RAW_SCHEMA).parquet(path)
            .select("ingested_at", "batch_id", "raw_json"))


def read_batch(spark: SparkSession, path: str, batch_id: str) -> DataFrame:
    """One batch of a raw-log store (the partition filter prunes other batches)."""
    return read_store(spark, path).where(F.col("batch_id") == batch_id)
