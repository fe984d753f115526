"""Structured Streaming over the raw snapshot logs.

Each job reads a raw log as a file stream and keeps its state in Spark's
checkpointed state store, so a stop and restart resumes from the last committed
micro-batch with neither loss nor double counting:

- newest raw row per key: a streaming ``max`` of ``(ingested_at, batch_id,
  raw_json)`` grouped by key; an older or stale arrival never beats the state;
- hourly counts: a streaming count per (hour, ticker) with no watermark, so late
  rows always land in their own hour; changed totals update only the days they
  touch;
- first resolution per market: each micro-batch appends alerts for markets not
  alerted before, as its own output partition (exactly once on retry).

Stateful aggregations run in update mode: a micro-batch emits only the keys whose
state changed, and :func:`upsert_partitions` merges them into a table partitioned
by day or by a hash bucket of the key, rewriting only the partitions they touch.
The emitted rows carry absolute values (newest row, total count), so a retried
micro-batch writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.functions.payload import (EVENT_FIELDS, MARKET_FIELDS, field_by_column,
                                          numbers_as_text, parse_payload, typed_value)
from brierworks.functions.scoring import RESOLVED_STATUSES
from brierworks.operators import aggregates, scoring
from brierworks.operators.audits import payload_key
from brierworks.operators.staging import latest_per_key
from brierworks.operators.typing import type_events, type_markets
from brierworks.session import fresh_dir, work_root
from brierworks.sources.files import is_folder, path_exists
from brierworks.sources.tables import RAW_SCHEMA, table_path


def raw_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw snapshot log (folder of Parquet files) read as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, then stop (re-runnable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def newest_per_key(stream: DataFrame, pipeline: str | None = None) -> DataFrame:
    """Streaming aggregation: newest raw row per (pipeline, key).

    ``stream`` has the raw-log columns plus ``pipeline`` (or pass ``pipeline``).
    NULL keys share one entry.
    """
    if pipeline is not None:
        stream = stream.withColumn("pipeline", F.lit(pipeline))
    text = F.col("raw_json")
    keyed = stream.withColumn("key", payload_key(F.col("pipeline"), parse_payload(text), text))
    return keyed.groupBy("pipeline", "key").agg(
        F.max(F.struct("ingested_at", "batch_id", "raw_json")).alias("w"))


def _winners(df: DataFrame, pipeline: str) -> DataFrame:
    return df.where(F.col("pipeline") == pipeline).select("w.ingested_at", "w.batch_id", "w.raw_json")


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def upsert_partitions(spark: SparkSession, path: str, changed: DataFrame, keys: list[str],
                      partition_col: str, schema: str) -> DataFrame:
    """Replace the rows of ``changed``'s keys in the table at ``path``.

    Only partitions present in ``changed`` are read and rewritten (dynamic
    partition overwrite, one writer per partition). Keys compare NULL-safe. The
    merged rows are checkpointed before their partitions are overwritten, since a
    job cannot overwrite the files it reads. Returns the merged partitions.
    """
    if path_exists(spark, path):
        parts = changed.select(partition_col).distinct()
        stored = (spark.read.schema(schema).parquet(path)
                  .join(F.broadcast(parts), partition_col, "left_semi"))
        incoming = changed.select(*[F.col(k).alias(f"_in_{k}") for k in keys])
        cond = None
        for k in keys:
            eq = F.col(k).eqNullSafe(F.col(f"_in_{k}"))
            cond = eq if cond is None else cond & eq
        kept = stored.join(incoming, cond, "left_anti")
        merged = kept.unionByName(changed.select(*kept.columns)).checkpoint(eager=True)
    else:
        merged = changed
    (merged.repartition(partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    return merged


def key_bucket(key, buckets: int):
    """Stable hash bucket of a (possibly NULL) key, for partitioning state tables."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\u0000null"))),
                  F.lit(buckets)).cast("int")


# -- current market state ---------------------------------------------------

STATE_COLUMNS = ("market_ticker", "status", "last_price", "result", "close_time",
                 "ingested_at", "batch_id")
STATE_SCHEMA = ("market_ticker string, status string, last_price decimal(10,4), result string, "
                "close_time timestamp_ntz, ingested_at timestamp_ntz, batch_id string, bucket int")


def latest_market_state(spark: SparkSession, markets_folder: str, out: str,
                        file_glob: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, buckets: int = 64) -> str:
    """Keep the current state of every market; returns the state table's path.

    The newest raw row per ticker lives in the streaming state; in update mode a
    micro-batch emits only tickers whose newest row changed, and those rows are
    typed and upserted into the state table (partitioned by a hash bucket of the
    ticker), rewriting only the buckets they fall in.
    """
    work_root(spark)  # the upsert checkpoints merged rows
    path = f"{out}/market_state"
    stream = raw_log_stream(spark, markets_folder, file_glob, max_files_per_trigger)
    state = newest_per_key(stream, "markets")

    def handle(changed: DataFrame, epoch_id: int) -> None:
        rows = type_markets(_winners(changed, "markets")).select(*STATE_COLUMNS)
        rows = rows.withColumn("bucket", key_bucket(F.col("market_ticker"), buckets))
        upsert_partitions(spark, path, rows, ["market_ticker"], "bucket", STATE_SCHEMA)

    run_to_end(state.writeStream.outputMode("update").foreachBatch(handle),
               checkpoint or f"{out}/_checkpoints/market_state")
    return path


def read_market_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_COLUMNS)


# -- calibration summary ----------------------------------------------------

def _staged_schema(fields) -> str:
    cols = [f"{f.column} {f.dtype}" for f in fields]
    return ", ".join(cols + ["ingested_at timestamp_ntz", "batch_id string", "bucket int"])


def calibration_summary_stream(spark: SparkSession, markets_folder: str, events_folder: str,
                               out: str, markets_glob: str | None = None,
                               events_glob: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None,
                               buckets: int = 64) -> str:
    """Keep the per-category calibration summary current; returns its path.

    The newest raw row per market and per event lives in the streaming state. In
    update mode each micro-batch emits the keys whose newest row changed; they are
    typed once and upserted into staged-market and staged-event tables (only the
    touched hash buckets are rewritten). The summary is then rebuilt from the
    staged tables, so a market that leaves the scored set (a newer unresolved
    snapshot, an event whose category changed) drops out of its old category.
    """
    work_root(spark)
    path = f"{out}/calibration_summary"
    markets_path, events_path = f"{out}/_staged_markets", f"{out}/_staged_events"
    markets_schema, events_schema = _staged_schema(MARKET_FIELDS), _staged_schema(EVENT_FIELDS)
    markets = raw_log_stream(spark, markets_folder, markets_glob, max_files_per_trigger) \
        .withColumn("pipeline", F.lit("markets"))
    events = raw_log_stream(spark, events_folder, events_glob, max_files_per_trigger) \
        .withColumn("pipeline", F.lit("events"))
    state = newest_per_key(markets.unionByName(events))

    def handle(changed: DataFrame, epoch_id: int) -> None:
        changed.persist()
        try:
            m = type_markets(_winners(changed, "markets"))
            e = type_events(_winners(changed, "events"))
            upsert_partitions(spark, markets_path,
                              m.withColumn("bucket", key_bucket(F.col("market_ticker"), buckets)),
                              ["market_ticker"], "bucket", markets_schema)
            upsert_partitions(spark, events_path,
                              e.withColumn("bucket", key_bucket(F.col("event_ticker"), buckets)),
                              ["event_ticker"], "bucket", events_schema)
        finally:
            changed.unpersist()
        staged_m = _read_staged(spark, markets_path, markets_schema)
        staged_e = _read_staged(spark, events_path, events_schema)
        scored = scoring.score_markets(staged_m, staged_e)
        _overwrite(aggregates.order_summary(aggregates.summarize_scores(scored)), path)

    run_to_end(state.writeStream.outputMode("update").foreachBatch(handle),
               checkpoint or f"{out}/_checkpoints/calibration_summary")
    return path


def _read_staged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("bucket")
    return spark.read.schema(schema).parquet(path).drop("bucket")


# -- hourly snapshot counts -------------------------------------------------

PAIR_SCHEMA = "window_start timestamp_ntz, market_ticker string, n bigint, day date"
HOURLY_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, snapshots bigint, "
                 "markets bigint, day date")


def _overwrite_days(df: DataFrame, path: str) -> None:
    """Replace the day partitions present in ``df``; one writer per day."""
    (df.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def snapshot_counts_hourly(spark: SparkSession, markets_folder: str, out: str,
                           file_glob: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> str:
    """Snapshots and distinct markets per hour of load time; returns its path.

    A streaming count per (hour, ticker), with no watermark so that late rows
    always count in their own hour, runs in update mode: each micro-batch sees only
    the pairs whose totals changed. Those absolute totals replace the stored pairs
    of the days they touch (a pairs table partitioned by day), and the hourly rows
    of just those days are rebuilt. Work per micro-batch follows the days it
    touches, not the length of the history, and replaying a micro-batch writes the
    same totals again.
    """
    work_root(spark)  # checkpoint() below needs the shared checkpoint folder
    path = f"{out}/snapshot_counts_hourly"
    pairs_path = f"{out}/_hourly_pairs"
    stream = raw_log_stream(spark, markets_folder, file_glob, max_files_per_trigger)
    ticker = F.try_variant_get(parse_payload(F.col("raw_json")), "$['ticker']", "string")
    per_ticker = (stream.withColumn("market_ticker", ticker)
                  .groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"),
                           "market_ticker")
                  .agg(F.count(F.lit(1)).alias("n")))

    def handle(changed: DataFrame, epoch_id: int) -> None:
        # The micro-batch feeds two writes; keep it so the aggregation runs once.
        changed.persist()
        try:
            merged = upsert_partitions(spark, pairs_path,
                                       changed.withColumn("day", F.to_date("window_start")),
                                       ["window_start", "market_ticker"], "day", PAIR_SCHEMA)
            hourly = merged.groupBy("day", "window_start").agg(
                F.sum("n").cast("bigint").alias("snapshots"),
                F.count("market_ticker").cast("bigint").alias("markets"))
            _overwrite_days(hourly.select(
                "window_start",
                (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                "snapshots", "markets", "day"), path)
        finally:
            changed.unpersist()

    run_to_end(per_ticker.writeStream.outputMode("update").foreachBatch(handle),
               checkpoint or f"{out}/_checkpoints/snapshot_counts_hourly")
    return path


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], HOURLY_SCHEMA).drop("day")
    return spark.read.schema(HOURLY_SCHEMA).parquet(path).drop("day")


# -- first resolution alerts ------------------------------------------------

RESOLUTION_SCHEMA = ("market_ticker string, resolved_at timestamp_ntz, result string, "
                     "last_price decimal(10,4)")


def _resolving(batch: DataFrame) -> DataFrame:
    """Snapshots that resolve their market (resolved status, yes/no result)."""
    v = parse_payload(F.col("raw_json"))
    fields = tuple(field_by_column(MARKET_FIELDS, c) for c in ("market_ticker", "status", "result", "last_price"))
    numbers = numbers_as_text(F.col("raw_json"), fields)
    cols = {f.column: typed_value(v, f, numbers).cast(f.dtype).alias(f.column) for f in fields}
    typed = batch.select("ingested_at", "batch_id", "raw_json", *cols.values())
    return typed.where(F.col("market_ticker").isNotNull()
                       & F.col("status").isin(*RESOLVED_STATUSES)
                       & F.col("result").isin("yes", "no"))


def new_resolutions(spark: SparkSession, markets_folder: str, out: str,
                    file_glob: str | None = None, checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> str:
    """Append one alert per market the first time it loads resolved yes/no.

    Each micro-batch keeps the earliest resolving snapshot per market (by
    ``ingested_at``, ``batch_id``, payload text), drops markets already alerted in
    earlier micro-batches (an anti-join against the output, which AQE broadcasts
    while it is small) and writes the rest as the micro-batch's own partition of
    the output. Earlier partitions are never rewritten (append-only); a retried
    micro-batch overwrites only its own partition, so no alert is duplicated.
    """
    path = f"{out}/new_resolutions"
    stream = raw_log_stream(spark, markets_folder, file_glob, max_files_per_trigger)
    order = [F.col("ingested_at").asc(), F.col("batch_id").asc(), F.col("raw_json").asc()]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        first = latest_per_key(_resolving(batch), "market_ticker", order)
        alerts = first.select("market_ticker", F.col("ingested_at").alias("resolved_at"),
                              "result", "last_price")
        if path_exists(spark, path):
            emitted = (spark.read.schema(f"{RESOLUTION_SCHEMA}, epoch int").parquet(path).where(F.col("epoch") < epoch_id)
                       .select(F.col("market_ticker").alias("_seen")))
            alerts = alerts.join(emitted, F.col("market_ticker") == F.col("_seen"), "left_anti")
        (alerts.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))

    run_to_end(stream.writeStream.foreachBatch(handle),
               checkpoint or f"{out}/_checkpoints/new_resolutions")
    return path


def read_resolutions(spark: SparkSession, path: str) -> DataFrame:
    """All alerts written so far (columns of :data:`RESOLUTION_SCHEMA`)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], RESOLUTION_SCHEMA)
    return (spark.read.schema(f"{RESOLUTION_SCHEMA}, epoch int").parquet(path)
            .select("market_ticker", "resolved_at", "result", "last_price"))


# -- jobs over a folder of tables -------------------------------------------

def _stream_source(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Folder and file filter that stream a table: a folder of files (plain or
    partitioned by batch) is streamed itself, a single file out of its folder."""
    path = table_path(root, table)
    return (path, None) if is_folder(spark, path) else (root, f"{table}.parquet")


def streaming_snapshot_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly snapshot and market counts of the streamed market log."""
    folder, glob = _stream_source(spark, root, "raw_markets")
    path = snapshot_counts_hourly(spark, folder, fresh_dir(spark, "stream-hourly"), file_glob=glob)
    return read_hourly_counts(spark, path)


def streaming_latest_market_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every market kept from the snapshot stream."""
    folder, glob = _stream_source(spark, root, "raw_markets")
    path = latest_market_state(spark, folder, fresh_dir(spark, "stream-state"), file_glob=glob)
    return read_market_state(spark, path)


def streaming_calibration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-category calibration summary kept current from both snapshot streams."""
    markets, markets_glob = _stream_source(spark, root, "raw_markets")
    events, events_glob = _stream_source(spark, root, "raw_events")
    path = calibration_summary_stream(spark, markets, events, fresh_dir(spark, "stream-summary"),
                                      markets_glob=markets_glob, events_glob=events_glob)
    return aggregates.order_summary(spark.read.parquet(path))


def streaming_new_resolutions(spark: SparkSession, root: str) -> DataFrame:
    """First resolution alert per market from the snapshot stream."""
    folder, glob = _stream_source(spark, root, "raw_markets")
    path = new_resolutions(spark, folder, fresh_dir(spark, "stream-resolutions"), file_glob=glob)
    return read_resolutions(spark, path)
