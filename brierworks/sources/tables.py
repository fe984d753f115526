"""Schemas and readers of the stored tables.

Tables live in a folder as ``<root>/<name>.parquet`` (a file or a folder of Parquet
files). Readers always pass an explicit schema: nothing is inferred, so a batch id
that looks numeric stays text and timestamps stay wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.session import discard_written, note_written
from brierworks.sources import files

# Append-only snapshot log (raw_events, raw_markets): one JSON record per row.
RAW_SCHEMA = "ingested_at timestamp_ntz, batch_id string, raw_json string"

# Saved pages of paginated extracts.
PAGES_SCHEMA = ("page_id bigint, extract_id string, endpoint string, since_ts timestamp_ntz, "
                "fetched_at timestamp_ntz, page_no int, body string")

# Lines of NDJSON files in a landing folder.
LANDING_SCHEMA = "file_name string, modified_at timestamp_ntz, line_no bigint, line string"

# High-water marks of the loader, one row per pipeline.
LEDGER_SCHEMA = ("pipeline string, last_processed_ts timestamp_ntz, "
                 "last_successful_run timestamp_ntz, records_processed bigint, status string")

RAW_TABLES = {"events": "raw_events", "markets": "raw_markets"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, pipeline: str) -> DataFrame:
    """The raw snapshot log of ``events`` or ``markets`` under ``root``."""
    return read_table(spark, root, RAW_TABLES[pipeline], RAW_SCHEMA)


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "events")


def read_raw_markets(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "markets")


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "response_pages", PAGES_SCHEMA)


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines", LANDING_SCHEMA)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_ledger", LEDGER_SCHEMA)


def read_raw_log(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union of several stores of one raw log (for example a base table plus a
    folder of appended batches partitioned by ``batch_id``)."""
    frames = [spark.read.schema(RAW_SCHEMA).parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("ingested_at", "batch_id", "raw_json")


def with_pipeline(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Both raw logs in one frame with a ``pipeline`` column."""
    return (events.withColumn("pipeline", F.lit("events"))
            .unionByName(markets.withColumn("pipeline", F.lit("markets"))))


# Data files of the tables that this process has replaced last, by path.
_replaced_here: dict[str, list[str]] = {}


def replace_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the table at ``path``; until it is wholly written, the table that
    stands there stays as it is.

    The rows are written beside the table and take its place by renaming, so a job that is
    stopped while it writes changes nothing. The old version is kept beside the table as
    ``_old-<time>-<name>``, unless this process wrote it: then it is deleted.
    """
    spark = df.sparkSession
    folder, name = path.rstrip("/").rsplit("/", 1)
    stamp = f"{time.time_ns():020d}"
    new, old = f"{folder}/_new-{stamp}-{name}", f"{folder}/_old-{stamp}-{name}"
    df.write.parquet(new)
    written = files.folder_names(spark, new, "part-")
    if files.path_exists(spark, path):
        own = files.is_folder(spark, path) and _replaced_here.get(path) == files.folder_names(spark, path, "part-")
        files.rename(spark, path, old)
        if own:
            note_written([old])
    files.rename(spark, new, path)
    _replaced_here[path] = written
    discard_written(spark, old)


def restore_table(spark: SparkSession, path: str) -> None:
    """Put the last version back if a job was stopped between the two renames of
    :func:`replace_table`, which leaves no table at ``path``."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    if files.path_exists(spark, folder) and not files.path_exists(spark, path):
        versions = [v for v in files.folder_names(spark, folder, "_old-") if v.split("-", 2)[2] == name]
        if versions:
            files.rename(spark, f"{folder}/{max(versions)}", path)


def publish(df: DataFrame, name: str, materialized: str, out: str | None = None) -> DataFrame:
    """Expose a result by name: ``view`` registers a temporary view of the lazy
    plan; ``table`` replaces ``<out>/<name>.parquet`` and registers a view of
    the written table. Returns what the name now refers to."""
    if materialized == "view":
        df.createOrReplaceTempView(name)
        return df
    if materialized != "table" or out is None:
        raise ValueError("materialized must be 'view', or 'table' with an output folder")
    path = table_path(out, name)
    replace_table(df, path)
    written = df.sparkSession.read.parquet(path)
    written.createOrReplaceTempView(name)
    return written
