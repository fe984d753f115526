"""Journal of loads: what every batch was loaded with.

A load appends its bound to the journal before it writes rows, and its result afterwards.
So a load that is repeated, or resumed after a stop, takes the bound it began with, however
far the ledger has moved on since. The journal is append-only, a few rows a batch; entries
are never changed, so a stopped writer leaves it readable. The ledger's row of a pipeline is
that of its last batch with rows, so it can be restored from here as well.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from brierworks.sources import files
from brierworks.sources.tables import LEDGER_SCHEMA, table_path

JOURNAL_SCHEMA = ("entry bigint, batch_no bigint, pipeline string, batch_id string, load_time timestamp_ntz, "
                  "since timestamp_ntz, rows bigint, mark timestamp_ntz")


class Load(NamedTuple):
    entry: int
    batch_no: int               # order in which the batches began
    pipeline: str
    batch_id: str
    load_time: dt.datetime
    since: dt.datetime | None   # high-water mark the batch is bounded by
    rows: int | None = None     # None until the rows are stored
    mark: dt.datetime | None = None  # the pipeline's high-water mark after the batch


class LoadJournal:
    """The journal stored under ``folder``, as of its last read or write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path = spark, table_path(folder, "load_journal")
        stored = spark.read.schema(JOURNAL_SCHEMA).parquet(self.path).collect() \
            if files.path_exists(spark, self.path) else []
        self.loads: dict[tuple[str, str], Load] = {}
        self._next = 0
        self._keep([Load(*row) for row in stored])

    def _keep(self, loads: list[Load]) -> None:
        for load in sorted(loads):
            self.loads[load.pipeline, load.batch_id] = load
            self._next = max(self._next, load.entry + 1)

    def _append(self, loads: list[Load]) -> None:
        if loads:
            numbered = [load._replace(entry=self._next + k) for k, load in enumerate(loads)]
            rows = self.spark.sparkContext.parallelize([tuple(load) for load in numbered], 1)
            self.spark.createDataFrame(rows, JOURNAL_SCHEMA).write.mode("append").parquet(self.path)
            self._keep(numbered)

    def begin(self, wanted: list[tuple[str, str, dt.datetime, dt.datetime | None]]) -> list[Load]:
        """The loads of ``(pipeline, batch_id, load_time, since)``: as first begun, if they
        were, else as given and recorded now."""
        first = 1 + max((load.batch_no for load in self.loads.values()), default=-1)
        self._append([Load(0, first + k, *load) for k, load in enumerate(wanted) if load[:2] not in self.loads])
        return [self.loads[load[:2]] for load in wanted]

    def finish(self, results: list[tuple[Load, int, dt.datetime]]) -> None:
        """Record the stored rows of loads, and the mark each leaves if it stored any."""
        self._append([load._replace(rows=rows, mark=mark) for load, rows, mark in results
                      if (load.rows, load.mark) != (rows, mark)])

    def apply_to(self, ledger: DataFrame) -> DataFrame:
        """The ledger with the row of each pipeline that has loaded rows as its last such batch
        left it."""
        last = {load.pipeline: load for load in sorted(self.loads.values(), key=lambda load: load.batch_no) if load.rows}
        if not last:
            return ledger
        rows = [tuple(row) for row in ledger.collect() if row["pipeline"] not in last]  # one row a pipeline
        rows += [(p, load.mark, load.load_time, load.rows, "SUCCESS") for p, load in sorted(last.items())]
        return self.spark.createDataFrame(self.spark.sparkContext.parallelize(rows, 1), LEDGER_SCHEMA)
