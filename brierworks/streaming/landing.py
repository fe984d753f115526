"""Exactly-once loading of NDJSON landing files into the raw logs.

The landing folder is read as a file stream (``stage/events/...`` and
``stage/markets/...``). The stream's checkpoint records which files were taken,
so each file is processed once across stops and restarts, including late files
whose modification time is older than files already loaded.

A micro-batch always holds whole files. Each file is checked on its own: blank
lines (only white space) are skipped; if any other line, trimmed, is not exactly
one JSON object or repeats a key, the whole file is rejected and recorded.
Lines of accepted files are written with ``ingested_at`` = the file's
modification time and ``batch_id`` = ``landing-<micro-batch id>``; writes replace
the batch's partition, so a retried micro-batch never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.functions.times import utc_wall_clock
from brierworks.sources.files import path_exists
from brierworks.sources.ndjson import line_status, pipeline_of, strip_ws
from brierworks.sources.tables import RAW_TABLES

LANDED_SCHEMA = ("pipeline string, file_name string, line_no bigint, ingested_at timestamp_ntz, "
                 "batch_id string, raw_json string")


def landing_stream(spark: SparkSession, landing_folder: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per landing file: its name, modification time and text."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(landing_folder)
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(path, r"(stage/[^/]+/.+)$", 1).alias("file_name"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("value").alias("content"))


def file_lines(files: DataFrame) -> DataFrame:
    """Adds ``lines``: the file's lines (a final newline ends the last line)."""
    parts = F.split(F.col("content"), "\n")
    lines = F.when(F.col("content").endswith("\n"),
                   F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))).otherwise(parts)
    return files.withColumn("lines", lines)


def split_batch(files: DataFrame, batch_id: str) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, rejected files) of one micro-batch of landing files."""
    with_lines = file_lines(files)
    bad_any = F.exists(F.col("lines"), lambda l: line_status(l)[1])
    marked = with_lines.withColumn("_rejected", bad_any)
    rejected = marked.where("_rejected").select(
        "file_name", "modified_at", F.lit(batch_id).alias("batch_id"))
    accepted = (marked.where(~F.col("_rejected"))
                .select("file_name", "modified_at", F.posexplode("lines").alias("_pos", "_line"))
                .where(~line_status(F.col("_line"))[0])
                .select(pipeline_of(F.col("file_name")).alias("pipeline"), "file_name",
                        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
                        F.col("modified_at").alias("ingested_at"),
                        F.lit(batch_id).alias("batch_id"),
                        strip_ws(F.col("_line")).alias("raw_json")))
    return accepted, rejected


def _write_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def ingest_landing(spark: SparkSession, landing_folder: str, out: str,
                   checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Load every new landing file under ``landing_folder`` into ``out``'s raw logs."""

    def handle(files: DataFrame, epoch_id: int) -> None:
        # Micro-batches are numbered within one checkpoint; its id keeps the batches of
        # different checkpoints apart and stays the same over restarts.
        query_id = files.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = f"landing-{query_id}-{epoch_id:010d}"
        files.persist()
        try:
            accepted, rejected = split_batch(files, batch_id)
            accepted.persist()
            for pipeline, table in RAW_TABLES.items():
                rows = accepted.where(F.col("pipeline") == pipeline).select(
                    "ingested_at", "raw_json", "file_name", "line_no", "batch_id")
                _write_partition(rows, f"{out}/{table}.parquet")
            _write_partition(rejected, f"{out}/rejected_files.parquet")
            accepted.unpersist()
        finally:
            files.unpersist()

    query = (landing_stream(spark, landing_folder, max_files_per_trigger).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint or f"{out}/_checkpoints/landing")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def landed_lines(spark: SparkSession, out: str) -> DataFrame:
    """All lines loaded into ``out``'s raw logs with their landing provenance."""
    frames = []
    for pipeline, table in RAW_TABLES.items():
        path = f"{out}/{table}.parquet"
        if not path_exists(spark, path):
            continue
        frames.append(spark.read.schema(
            "ingested_at timestamp_ntz, raw_json string, file_name string, line_no bigint, "
            "batch_id string").parquet(path).withColumn("pipeline", F.lit(pipeline)))
    if not frames:
        return spark.createDataFrame([], LANDED_SCHEMA)
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df.select("pipeline", "file_name", "line_no", "ingested_at", "batch_id", "raw_json")
