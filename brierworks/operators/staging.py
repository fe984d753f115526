"""Current state of each key: the newest snapshot wins.

"Newest" is a total order on snapshots: greatest ``ingested_at``, then greatest
``batch_id``, then greatest ``raw_json`` text (code-point order). Rows equal in all
three are identical copies. The whole newest row is kept (NULLs are not filled from
older snapshots) and a stale snapshot loaded later wins over a newer one loaded
earlier. NULL keys form one group.

``latest_per_key`` is a ``row_number() = 1`` filter, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so each input partition sends at
most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brierworks.functions.payload import EVENT_FIELDS, MARKET_FIELDS, text_value
from brierworks.operators.typing import type_events, type_markets


def snapshot_order() -> list[Column]:
    return [F.col("ingested_at").desc(), F.col("batch_id").desc(), F.col("raw_json").desc()]


def latest_per_key(df: DataFrame, keys: list[str] | str,
                   order: list[Column] | None = None) -> DataFrame:
    """Keep the first row per key by ``order`` (default: newest snapshot)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*(order or snapshot_order()))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def newest_raw_rows(raw: DataFrame, key_field) -> DataFrame:
    """The newest raw row per payload key, found on narrow rows.

    Only the key is extracted before the shuffle; the shuffle carries the key, the
    load columns and the payload text (needed for the tie-break), and the winners
    are typed afterwards, so full typing runs once per key instead of once per
    snapshot.
    """
    key = text_value(F.col("raw_json"), key_field)
    keyed = raw.select(key.alias("_key"), "ingested_at", "batch_id", "raw_json")
    return latest_per_key(keyed, "_key").drop("_key")


def stage_events(raw: DataFrame) -> DataFrame:
    """Newest typed snapshot of every event (one row per ``event_ticker``)."""
    return type_events(newest_raw_rows(raw, EVENT_FIELDS[0]))


def stage_markets(raw: DataFrame) -> DataFrame:
    """Newest typed snapshot of every market (one row per ``market_ticker``)."""
    return type_markets(newest_raw_rows(raw, MARKET_FIELDS[0]))


def counted_snapshots(typed: DataFrame, key: str) -> DataFrame:
    """Snapshots that count in a key's history.

    Rows with a non-NULL key; of rows sharing one key and ``ingested_at`` only the
    newest (by ``batch_id``, then ``raw_json``) counts. ``typed`` must keep
    ``raw_json``. The window partitions by the key alone, so per-key windows that
    follow (ordered by ``ingested_at``) reuse its partitioning and order.
    """
    w = Window.partitionBy(key).orderBy(F.col("ingested_at").asc(), F.col("batch_id").desc(),
                                        F.col("raw_json").desc())
    prev_at = F.lag("ingested_at").over(w)
    first_at_time = prev_at.isNull() | (prev_at != F.col("ingested_at"))
    return (typed.where(F.col(key).isNotNull()).withColumn("_counted", first_at_time)
            .where("_counted").drop("_counted"))
