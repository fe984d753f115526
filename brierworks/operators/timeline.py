"""The calibration summary as it stood at the end of every load day, in one pass.

A snapshot is a market's state from its load day until the next one that brings a newer
snapshot; an event's category holds in the same way. Where both overlap, a scored market
counts in one category for a range of days. Each range is cut into few blocks of 1, 2, 4,
8, ... days, aggregates are kept per category and block, and a day's summary merges the
blocks that contain it. So the work grows with the changes, not with days times markets,
and nothing has to be taken back, which least and greatest close times would not allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brierworks.functions.categories import resolve_category
from brierworks.functions.payload import EVENT_FIELDS, MARKET_FIELDS, Field, text_value
from brierworks.functions.scoring import BRIER_UNITS
from brierworks.operators.aggregates import finish_means, unit_sums
from brierworks.operators.scoring import score_markets
from brierworks.operators.staging import snapshot_order
from brierworks.operators.typing import type_payloads

RANGE = ("first_day", "end_day")


def daily_states(raw: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """The newest typed snapshot of each key on every day that has one, with its ``key``, its
    ``first_day`` and ``end_day``, the next day with another (NULL for none). Days are counted
    from 1970-01-01."""
    key = text_value(F.col("raw_json"), fields[0])
    newest_first = Window.partitionBy("key").orderBy(*snapshot_order())
    rows = (raw.withColumns({"key": key, "first_day": F.unix_date(F.to_date("ingested_at"))})
            .withColumn("end_day", F.lag("first_day").over(newest_first))
            .where("end_day is null or end_day <> first_day"))
    return type_payloads(rows, fields, extra=("key", *RANGE))


def category_ranges(raw_events: DataFrame) -> DataFrame:
    """``(key, event_category, first_day, end_day)``: the days on which each event had each
    category. The days before its first load are a range without category."""
    in_order = Window.partitionBy("key").orderBy("first_day")
    states = daily_states(raw_events, EVENT_FIELDS).select("key", F.col("category").alias("event_category"), "first_day")
    changes = (states.withColumns({"before": F.lag("event_category").over(in_order),
                                   "position": F.row_number().over(in_order)})
               .where("position = 1 or not (event_category <=> before)")
               .withColumn("end_day", F.lead("first_day").over(in_order)))
    unknown = F.struct(F.lit(None).cast("string").alias("event_category"), F.lit(None).cast("int").alias("first_day"),
                       F.col("first_day").alias("end_day"))
    ranges = F.array(F.struct("event_category", *RANGE), F.when(F.col("position") == 1, unknown))
    return changes.select("key", F.explode(F.filter(ranges, lambda r: r.isNotNull())).alias("r")).select("key", "r.*")


def scored_ranges(raw_markets: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Scored markets with their category and the days on which they counted in it."""
    scored = score_markets(daily_states(raw_markets, MARKET_FIELDS), None, extra=RANGE).drop("category")
    events = category_ranges(raw_events).select(
        "key", "event_category", F.col("first_day").alias("event_first"), F.col("end_day").alias("event_end"))
    overlap = ((F.col("event_ticker") == F.col("key"))
               & F.coalesce(F.col("event_first") < F.col("end_day"), F.lit(True))
               & F.coalesce(F.col("first_day") < F.col("event_end"), F.lit(True)))
    return scored.join(events, overlap, "left").select(
        *[c for c in scored.columns if c not in RANGE], F.greatest("first_day", "event_first").alias("first_day"),
        F.least("end_day", "event_end").alias("end_day"),
        resolve_category(F.col("event_category"), F.col("event_ticker")).alias("category"))


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The fewest aligned blocks of 2^level days that make up the days from ``first`` to
    before ``end``."""
    def at(level: int) -> list[Column]:
        size = F.lit(1 << level)
        low, high = F.ceil(first / size).cast("int"), F.floor(end / size).cast("int")
        return [F.when((edge % 2 == 1) & (low < high), F.struct(F.lit(level).alias("level"), block.alias("block")))
                for edge, block in ((low, low), (high, high - 1))]

    return F.filter(F.array(*[b for level in range(levels) for b in at(level)]), lambda b: b.isNotNull())


def summary_history(raw_markets: DataFrame, raw_events: DataFrame) -> DataFrame:
    """One row per load day (``as_of_date``) and category with scored markets, otherwise as the
    calibration summary gives it from the rows loaded until the end of that day."""
    loads = raw_markets.select("ingested_at").unionByName(raw_events.select("ingested_at"))
    days = loads.select(F.unix_date(F.to_date("ingested_at")).alias("day")).distinct()
    start, stop = days.agg(F.min("day"), F.max("day") + 1).first()
    start, stop = start or 0, stop or 0
    levels = max(stop - start, 1).bit_length() + 1
    ranges = scored_ranges(raw_markets, raw_events)
    blocks = _blocks(F.col("first_day") - start, F.coalesce("end_day", F.lit(stop)) - start, levels)
    merged = {"_n": F.sum, "_sum_p": F.sum, "_sum_y": F.sum, "_sum_b": F.sum, "_squares": F.sum,
              "earliest_market": F.min, "latest_market": F.max, "total_volume": F.sum}
    per_block = ranges.withColumn("b", F.explode(blocks)).groupBy("category", "b.level", "b.block").agg(
        *unit_sums(), F.sum(F.col("brier_score") * F.col("brier_score")).alias("_squares"),
        F.min("close_time").alias("earliest_market"), F.max("close_time").alias("latest_market"),
        F.sum("volume").alias("total_volume"))
    within = days.select("day", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).withColumn(
        "block", F.floor((F.col("day") - start) / F.pow(F.lit(2), F.col("level"))).cast("int"))
    summed = per_block.join(within, ["level", "block"]).groupBy("day", "category").agg(
        *[merge(name).alias(name) for name, merge in merged.items()])
    n, total = F.col("_n"), F.col("_sum_b").cast("double") / BRIER_UNITS
    spread = F.greatest((F.col("_squares") - total * total / n) / (n - 1), F.lit(0.0))
    return summed.select(
        F.date_from_unix_date("day").alias("as_of_date"), "category", n.cast("bigint").alias("total_markets"),
        *finish_means(summed, with_error=False), F.when(n > 1, F.round(F.sqrt(spread), 4)).alias("stddev_brier_score"),
        "earliest_market", "latest_market", F.col("total_volume").cast("decimal(30,0)").alias("total_volume"))
