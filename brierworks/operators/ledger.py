"""The loader's ledger: one high-water mark per pipeline.

The ledger holds one row per pipeline (``events``, ``markets``), so it is always a
handful of rows; reading it to the driver to take a bound or write a new version
is bounded by the number of pipelines, never by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.sources.tables import LEDGER_SCHEMA


def high_water_mark(ledger: DataFrame, pipeline: str) -> dt.datetime | None:
    """``last_processed_ts`` of a pipeline, or None when it has no row or value."""
    row = ledger.where(F.col("pipeline") == pipeline).agg(F.max("last_processed_ts")).first()
    return row[0] if row else None


def advance(spark: SparkSession, ledger: DataFrame, pipeline: str, load_time: dt.datetime,
            records: int) -> DataFrame:
    """The ledger after a successful load of ``records`` rows at ``load_time``."""
    rows = [r for r in ledger.collect() if r["pipeline"] != pipeline]
    rows.append((pipeline, load_time, load_time, int(records), "SUCCESS"))
    return spark.createDataFrame([tuple(r) for r in rows], LEDGER_SCHEMA)


def ledger_rollup(raw_events: DataFrame, raw_markets: DataFrame,
                  ledger: DataFrame) -> DataFrame:
    """Each pipeline's mark derived from its raw log, else its stored ledger row.

    A pipeline with raw rows gets ``last_processed_ts = last_successful_run =``
    greatest ``ingested_at``, ``records_processed`` = raw rows and status
    ``SUCCESS``; a pipeline with only a ledger row keeps it unchanged.
    """
    def stats(raw: DataFrame, name: str) -> DataFrame:
        return raw.agg(F.max("ingested_at").alias("_max"),
                       F.count(F.lit(1)).alias("_rows")).select(
            F.lit(name).alias("_p"), "_max", "_rows")

    derived = stats(raw_events, "events").unionByName(stats(raw_markets, "markets")) \
        .where("_rows > 0")
    joined = derived.join(ledger, F.col("_p") == F.col("pipeline"), "full_outer")
    from_raw = F.col("_p").isNotNull()
    return joined.select(
        F.coalesce(F.col("_p"), F.col("pipeline")).alias("pipeline"),
        F.when(from_raw, F.col("_max")).otherwise(F.col("last_processed_ts")).alias("last_processed_ts"),
        F.when(from_raw, F.col("_max")).otherwise(F.col("last_successful_run"))
        .alias("last_successful_run"),
        F.when(from_raw, F.col("_rows")).otherwise(F.col("records_processed")).cast("bigint")
        .alias("records_processed"),
        F.when(from_raw, F.lit("SUCCESS")).otherwise(F.col("status")).alias("status"))
