"""The current-market table, maintained by merging load batches.

Rows lie in hash buckets of the ticker. A merge reads its own batches, keeps their newest
row per ticker, and rewrites only the buckets those tickers fall in, as a new version. The
merge log then names the version, its batches and its buckets, so the table is, for every
bucket, the latest version that holds it. A merge that stops before its log entry changes
nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brierworks.functions.payload import MARKET_FIELDS, text_value
from brierworks.operators import staging, typing
from brierworks.session import discard_written, fresh_dir, note_written
from brierworks.sources import files, tables

MERGE_LOG_SCHEMA = ("batch_id string, first_ingested_at timestamp_ntz, rows bigint, digest decimal(38,0), version int, "
                    "touched array<int>, buckets int, anew boolean")
STATE_SCHEMA = f"{tables.RAW_SCHEMA}, version int, bucket int"


class MarketState:
    """The stored table and its merge log under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.rows, self.log_path = spark, f"{folder}/rows", f"{folder}/_merged_batches"
        # One row a merged batch.
        self.log: list[Row] = spark.read.schema(MERGE_LOG_SCHEMA).parquet(self.log_path).orderBy("version").collect() \
            if files.path_exists(spark, self.log_path) else []
        self.buckets = self.log[-1]["buckets"] if self.log else buckets
        self.current: dict[int, int] = {}
        for row in self.log:
            if row["anew"]:  # the table started again with this version
                self.current = {b: v for b, v in self.current.items() if v == row["version"]}
            self.current |= {bucket: row["version"] for bucket in row["touched"]}
        self.merged = {row["batch_id"]: (row["rows"], row["digest"]) for row in self.log}

    def bucket(self) -> Column:
        key = text_value(F.col("raw_json"), MARKET_FIELDS[0])
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The newest raw row of each ticker in the given buckets (all by default)."""
        wanted = self.current if buckets is None else [b for b in buckets if b in self.current]
        paths = [self._folder(self.current[b], b) for b in wanted]
        if not paths:
            return self.spark.createDataFrame([], tables.RAW_SCHEMA)
        return (self.spark.read.schema(STATE_SCHEMA).option("basePath", self.rows).parquet(*paths)
                .select("ingested_at", "batch_id", "raw_json"))

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self.rows}/version={version}/bucket={bucket}"

    def merge(self, rows: DataFrame, batches: list[Row], anew: bool = False) -> None:
        """Merge ``rows``, which are those of ``batches``; ``anew`` forgets the stored rows."""
        version = 1 + max((row["version"] for row in self.log), default=0)
        newest = staging.newest_raw_rows(rows, MARKET_FIELDS[0]).withColumn("bucket", self.bucket())
        if self.current and not anew:
            touched = [r[0] for r in newest.select("bucket").distinct().collect()]
            newest = staging.newest_raw_rows(newest.drop("bucket").unionByName(self.read(touched)),
                                             MARKET_FIELDS[0]).withColumn("bucket", self.bucket())
        target = f"{self.rows}/version={version}"
        newest.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        written = files.folder_names(self.spark, target, "bucket=")
        touched = sorted(int(name.split("=")[1]) for name in written)
        note_written([self._folder(version, b) for b in touched])
        log = [(b["batch_id"], b["first_at"], b["rows"], b["digest"], version, touched, self.buckets, anew)
               for b in batches]
        entries = self.spark.createDataFrame(log, MERGE_LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        self.log += entries.collect()
        replaced = {b: v for b, v in self.current.items() if anew or b in touched}
        self.current = {b: v for b, v in self.current.items() if b not in replaced} | {b: version for b in touched}
        for bucket, old in replaced.items():
            discard_written(self.spark, self._folder(old, bucket))


def merge_pending_batches(spark: SparkSession, raw_markets: DataFrame, state_dir: str,
                          batches_per_run: int | None = None, recheck: bool = True, buckets: int = 64) -> DataFrame:
    """Merge raw-market batches not merged yet into the current-state table.

    Pending batches are taken in order of their earliest ``ingested_at``, then batch id,
    ``batches_per_run`` at a time (all at once by default): the newest row per ticker
    replaces the stored row only when newer by the snapshot order, so the table equals the
    staged markets however batches are grouped, and merging a batch again changes nothing.

    With ``recheck``, merged batches are compared with what was merged (by count and digest,
    which reads the whole log once); one that has changed may have lost rows, so the table
    then starts anew from all batches. Without it only pending batches are read whole.

    A new table gets ``buckets`` buckets; an existing one keeps its own number. Bucket versions
    that this process wrote and replaced are deleted; older ones stay, unread. Returns the
    typed table after the last merge.
    """
    state = MarketState(spark, state_dir, buckets)
    known = (raw_markets.groupBy("batch_id").agg(F.min("ingested_at").alias("first_at"), F.count("*").alias("rows"))
             .orderBy("first_at", "batch_id").collect())  # one row per load batch
    unread = [] if recheck else [b["batch_id"] for b in known if b["batch_id"] in state.merged]
    digest = F.sum(F.xxhash64("ingested_at", "raw_json").cast("decimal(20,0)")).cast("decimal(38,0)")
    digests = {r["batch_id"]: r["digest"] for r in _without(raw_markets, unread).groupBy("batch_id")
               .agg(digest.alias("digest")).collect()}
    batches = [Row(**b.asDict(), digest=digests.get(b["batch_id"])) for b in known]
    pending = [b for b in batches if b["batch_id"] not in state.merged]
    changed = recheck and any(state.merged.get(b["batch_id"], (b["rows"], b["digest"])) != (b["rows"], b["digest"])
                              for b in batches)
    if changed:
        pending, batches_per_run = batches, None
    size = batches_per_run or max(len(pending), 1)
    for start in range(0, len(pending), size):
        run = pending[start:start + size]
        others = {b["batch_id"] for b in batches} - {b["batch_id"] for b in run}
        state.merge(_without(raw_markets, others) if len(run) > len(others) else _among(raw_markets, run), run, changed)
    return typing.type_markets(state.read())


def _among(rows: DataFrame, batches: list[Row]) -> DataFrame:
    ids = [b["batch_id"] for b in batches]
    listed = F.col("batch_id").isin([i for i in ids if i is not None])
    return rows.where(F.coalesce(listed, F.lit(None in ids)))


def _without(rows: DataFrame, ids: Iterable[str | None]) -> DataFrame:
    ids = list(ids)
    listed = F.col("batch_id").isin([i for i in ids if i is not None])
    return rows.where(~F.coalesce(listed, F.lit(None in ids))) if ids else rows


def market_current_state_upsert(spark: SparkSession, root: str, out: str | None = None,
                                batches_per_run: int | None = None, recheck: bool = False) -> DataFrame:
    """Current-market table maintained by merging load batches in order."""
    return merge_pending_batches(spark, tables.read_raw_markets(spark, root), out or fresh_dir(spark, "market-state"),
                                 batches_per_run, recheck)
