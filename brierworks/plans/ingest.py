"""Loading jobs: saved extract pages into the raw logs, the ledger, NDJSON staging.

Loads are replay-safe: a batch is written with dynamic partition overwrite on
``batch_id``, so running a load again with the same batch id replaces that batch. The
journal in the output folder keeps the high-water mark each batch was loaded with, so the
repeated batch holds the same rows although the ledger has moved on.
The ledger advances only for a pipeline that loaded rows.

Jobs that write take an output folder ``out`` (a warehouse folder); when it is not
given, a fresh folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.functions.times import wall_clock
from brierworks.functions.payload import MARKET_FIELDS, field_by_column, parse_payload, text_value, typed_value
from brierworks.operators import ledger as ledger_ops
from brierworks.session import fresh_dir, materialize
from brierworks.sources import files, ndjson, pages as pages_src, raw_store, tables
from brierworks.sources.journal import LoadJournal

ROWS_PER_FILE = 500_000  # longer batches are written as several files


@dataclass
class LoadResult:
    pipeline: str
    batch_id: str
    load_time: dt.datetime
    rows: int
    ledger: DataFrame        # the ledger after the load (unchanged when rows == 0)
    raw_path: str


def select_incremental(records: DataFrame, pipeline: str, since: dt.datetime | None,
                       statuses: tuple[str, ...] | None = None) -> DataFrame:
    """Records past the high-water mark (and, when given, in one of ``statuses``).

    Markets are bounded by their close time (converted as in typing; NULL or
    unconvertible close times are dropped when a bound exists). Event records carry
    no close time, so events are bounded by the fetch time of their page. No status
    filter applies by default: markets are loaded in every state so that later
    settlements are seen.
    """
    if statuses:
        status = text_value(F.col("record"), field_by_column(MARKET_FIELDS, "status"))
        records = records.where(status.isin(*statuses))
    if since is None:
        return records
    bound = wall_clock(since)
    if pipeline == "markets":
        close = typed_value(parse_payload(F.col("record")), field_by_column(MARKET_FIELDS, "close_time"))
        return records.where(close >= bound)
    return records.where(F.col("fetched_at") >= bound)


def default_load_time(pages: DataFrame, pipeline: str | None) -> dt.datetime:
    """Latest fetch time of the pipeline's pages, or of all pages when ``pipeline``
    is None (the end of the extract)."""
    if pipeline is not None:
        pages = pages.where(F.col("endpoint") == pipeline)
    row = pages.agg(F.max("fetched_at")).first()
    return row[0] if row and row[0] else dt.datetime(1970, 1, 1)


def load_increment(spark: SparkSession, pages: DataFrame, ledger: DataFrame, pipeline: str,
                   raw_path: str, batch_id: str | None = None,
                   load_time: dt.datetime | None = None,
                   statuses: tuple[str, ...] | None = None,
                   journal: LoadJournal | None = None) -> LoadResult:
    """Append one pipeline's new records from saved pages as batch ``batch_id``.

    With a ``journal``, a batch that was begun before is loaded with the mark it began with,
    and the ledger stays that of the newest batch."""
    load_time = load_time or default_load_time(pages, pipeline)
    batch_id = batch_id or raw_store.batch_id_for(load_time)
    since = ledger_ops.high_water_mark(ledger, pipeline)
    if journal:
        load, = journal.begin([(pipeline, batch_id, load_time, since)])
        since = load.since
    records = pages_src.unnest_pages(pages.where(F.col("endpoint") == pipeline))
    kept = select_incremental(records, pipeline, since, statuses)
    rows = raw_store.append_raw(raw_store.stamp_batch(kept, batch_id, load_time), raw_path)
    if journal:
        journal.finish([(load, rows, load_time)])
        new_ledger = journal.apply_to(ledger)
    else:
        new_ledger = ledger_ops.advance(spark, ledger, pipeline, load_time, rows) if rows else ledger
    return LoadResult(pipeline, batch_id, load_time, rows, new_ledger, raw_path)


def write_ledger(ledger: DataFrame, path: str) -> None:
    tables.replace_table(ledger.coalesce(1), path)


def current_ledger(journal: LoadJournal, root: str) -> DataFrame:
    """The stored ledger, brought up to date from the journal: a run that stopped before it
    had written the ledger is caught up on."""
    spark = journal.spark
    tables.restore_table(spark, tables.table_path(root, "ingest_ledger"))
    stored = files.path_exists(spark, tables.table_path(root, "ingest_ledger"))
    ledger = tables.read_ledger(spark, root) if stored else spark.createDataFrame([], tables.LEDGER_SCHEMA)
    return journal.apply_to(ledger)


def _incremental(spark: SparkSession, root: str, pipeline: str, batch_id, load_time,
                 out) -> DataFrame:
    out = out or fresh_dir(spark, f"load-{pipeline}")
    raw_path = tables.table_path(out, tables.RAW_TABLES[pipeline])
    journal = LoadJournal(spark, out)
    result = load_increment(spark, tables.read_pages(spark, root), current_ledger(journal, root),
                            pipeline, raw_path, batch_id, load_time, journal=journal)
    if not result.rows:  # nothing loaded: the stored ledger stays as it is
        return spark.createDataFrame([], tables.RAW_SCHEMA)
    write_ledger(result.ledger, tables.table_path(out, "ingest_ledger"))
    return raw_store.read_batch(spark, raw_path, result.batch_id)


def incremental_load_markets(spark: SparkSession, root: str, batch_id: str | None = None,
                             load_time: dt.datetime | None = None,
                             out: str | None = None) -> DataFrame:
    """Append market records past the ledger's mark as one batch; the rows appended."""
    return _incremental(spark, root, "markets", batch_id, load_time, out)


def incremental_load_events(spark: SparkSession, root: str, batch_id: str | None = None,
                            load_time: dt.datetime | None = None,
                            out: str | None = None) -> DataFrame:
    """Append event records from pages fetched since the mark; the rows appended."""
    return _incremental(spark, root, "events", batch_id, load_time, out)


def load_extract_runs(spark: SparkSession, root: str, out: str | None = None, extract_id: str | None = None,
                      batch_id: str | None = None, load_time: dt.datetime | None = None,
                      runs_per_write: int = 100) -> DataFrame:
    """Load all saved extract runs, each as its own batch; the rows they loaded.

    Runs load in order of their first fetch time, which becomes their load time, then of their
    id, which becomes their batch id. Each run is bounded by the marks that the runs before it
    left. Which runs raise a mark follows from one figure a run and pipeline (the latest close
    or fetch time), so all bounds are known before the first write. ``runs_per_write`` runs are
    written in one pass, which reads their records only; the ledger is stored after each pass.

    Runs that are already loaded into ``out`` are not written again. With ``extract_id`` only
    that run is loaded (again), under the given batch id and load time if there are any.
    """
    out = out or fresh_dir(spark, "extract-runs")
    journal = LoadJournal(spark, out)
    records = _run_records(tables.read_pages(spark, root), extract_id)
    latest = records.groupBy("run_no", "extract_id", "started", "pipeline").agg(F.max("reached").alias("reached")).collect()
    latest.sort(key=lambda r: (r.run_no, r.pipeline))  # one row per run and pipeline
    ledger = current_ledger(journal, root)
    marks = {p: ledger_ops.high_water_mark(ledger, p) for p in tables.RAW_TABLES}
    wanted = []
    for run in latest:
        mark, loaded_at = marks[run.pipeline], load_time or run.started
        wanted.append((run.pipeline, batch_id or run.extract_id, loaded_at, mark))
        known = journal.loads.get(wanted[-1][:2])
        since = known.since if known else mark
        if since is None or (run.reached or dt.datetime.min) >= since:
            marks[run.pipeline] = max(mark or loaded_at, loaded_at)
    loads = journal.begin(wanted)
    bounds = [(run.run_no, *load[2:6]) for run, load in zip(latest, loads)]
    pending: dict[int, list] = {}
    for run, load in zip(latest, loads):
        if load.rows is None or extract_id is not None:
            pending.setdefault(run.run_no, []).append(load)
    kept = _bounded(records, [(no, *load[2:6]) for no, group in pending.items() for load in group])
    counts = {tuple(r)[:2]: r["count"] for r in kept.groupBy("pipeline", "batch_id").count().collect()}
    runs = list(pending)
    for start in range(0, max(len(runs), 1), runs_per_write):
        part = [(no, load) for no in runs[start:start + runs_per_write] for load in pending[no]]
        if part:
            rows = [counts.get(load[2:4], 0) for _, load in part]
            _append_runs(records, [(no, *load[2:6]) for no, load in part], rows, out)
            journal.finish([(load, n, max(load.load_time, load.since or load.load_time))
                            for (_, load), n in zip(part, rows)])
        if any(journal.loads[load[2:4]].rows for load in loads):
            write_ledger(current_ledger(journal, root), tables.table_path(out, "ingest_ledger"))
    return _bounded(records, bounds)


def _run_records(pages: DataFrame, extract_id: str | None) -> DataFrame:
    """Records of the extract runs, each with its run's first fetch time (``started``) and place
    in load order (``run_no``), and the time that its pipeline's mark bounds (``reached``): a
    market's close, an event's fetch.

    They are stored in load order, so that reading some successive runs skips the others."""
    pages = pages.where("extract_id is not null")
    if extract_id is not None:
        pages = pages.where(F.col("extract_id") == extract_id)
    started = pages.groupBy("extract_id").agg(F.min("fetched_at").alias("started")).collect()  # one row per run
    started.sort(key=lambda r: (r.started or dt.datetime.min, r.extract_id))
    runs = pages.sparkSession.createDataFrame([(*run, no) for no, run in enumerate(started)],
                                              "extract_id string, started timestamp_ntz, run_no bigint")
    ordered = (pages.join(runs, "extract_id").repartitionByRange("run_no", "page_id")
               .sortWithinPartitions("run_no", "page_id"))
    close = typed_value(parse_payload(F.col("record")), field_by_column(MARKET_FIELDS, "close_time"))
    records = pages_src.unnest_pages(ordered, keep=("started", "run_no")).select(
        "run_no", "extract_id", "started", F.col("endpoint").alias("pipeline"), "page_id", "position", "record",
        F.when(F.col("endpoint") == "markets", close).otherwise(F.col("fetched_at")).alias("reached"))
    return materialize(records, "run-records")


def _bounded(records: DataFrame, bounds: list[tuple]) -> DataFrame:
    """The records that each load ``(run number, pipeline, batch, load time, mark)`` keeps."""
    loads = records.sparkSession.createDataFrame(
        bounds, "run_no bigint, pipeline string, batch_id string, ingested_at timestamp_ntz, since timestamp_ntz")
    return (records.join(loads, ["run_no", "pipeline"]).where("since is null or reached >= since")
            .select("pipeline", "page_id", "position", "ingested_at", "batch_id", F.col("record").alias("raw_json")))


def _append_runs(records: DataFrame, bounds: list[tuple], rows: list[int], out: str) -> None:
    """Append the records that successive loads keep, ``rows`` of each, to the raw logs.

    A batch is one file, written by one task, unless it is longer than ``ROWS_PER_FILE``."""
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, sum(rows) // ROWS_PER_FILE)
    piece = F.pmod(F.hash("page_id", "position"), F.lit(1 + max(rows) // ROWS_PER_FILE))
    kept = _bounded(records.where(F.col("run_no").between(bounds[0][0], bounds[-1][0])), bounds)
    for pipeline, name in tables.RAW_TABLES.items():
        raw_store.append_raw(kept.where(F.col("pipeline") == pipeline).repartition(tasks, "batch_id", piece),
                             tables.table_path(out, name))


def unnest_response_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of the saved extract pages."""
    return pages_src.unnest_pages(tables.read_pages(spark, root)).drop("fetched_at")


def extract_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Saved extract runs with failed or missing pages, to fetch again before a load."""
    return pages_src.audit_runs(tables.read_pages(spark, root))


def ingest_ledger_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each pipeline's mark, last success and record count from raw logs and ledger."""
    return ledger_ops.ledger_rollup(tables.read_raw_events(spark, root),
                                    tables.read_raw_markets(spark, root),
                                    tables.read_ledger(spark, root))


def write_ndjson_stage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export raw market snapshots as gzip NDJSON files; the lines read back."""
    path = out or fresh_dir(spark, "ndjson-stage")
    ndjson.write_ndjson(tables.read_raw_markets(spark, root), path)
    return ndjson.read_ndjson_lines(spark, path)


def validate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed NDJSON file: loadable or not, and where its first bad line is."""
    return ndjson.validate_landing_files(tables.read_landing_lines(spark, root))
