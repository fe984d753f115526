"""Session settings and shared working folders.

Jobs that write tables (marts, raw batches, streaming state) put them under the
shared folder the cluster names in ``spark.checkpoint.dir``; that folder must be
visible to every executor. Only when no such folder is configured (a laptop or a
test) does :func:`work_root` create a local one and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall-clock, adaptive execution with
# skew-join splitting and partition coalescing, and no UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "brierworks",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders that this process has written itself, and only those.
_written: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When it is
    unset on a local master, creates a local folder and registers it; on a cluster
    executors could not share such a folder, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="brierworks-")
    sc.setCheckpointDir(local)
    # setCheckpointDir may add a per-application subfolder; use what it chose.
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (under ``folder`` or a fresh work folder) and read it
    back: later steps reuse the written rows instead of recomputing them, and the
    lineage is cut, so a lost executor costs a re-read rather than a recompute."""
    spark = df.sparkSession
    home = folder or fresh_dir(spark, name)
    path = f"{home}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    written.work_path = path if folder else home
    _written.add(written.work_path)
    return written


def release(df: DataFrame) -> None:
    """Delete the work files behind a frame that :func:`materialize` returned, after
    its last reader has run. Files of any other origin are left alone."""
    discard_written(df.sparkSession, getattr(df, "work_path", None))


def note_written(paths: list[str]) -> None:
    """Note folders that this process has just made, so that it may delete them again."""
    _written.update(paths)


def discard_written(spark: SparkSession, path: str | None) -> None:
    """Delete a folder that this process has written; leave any other alone."""
    if path in _written:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        files.delete(target, True)
        _written.discard(path)
