"""Snapshot-history jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brierworks.functions.payload import MARKET_FIELDS
from brierworks.operators import backtest, history, timeline, typing
from brierworks.plans.core import categorized_markets, scored_markets, staged
from brierworks.session import fresh_dir
from brierworks.sources import tables

# Default load time for the change feed: changes loaded after March 1st, 2026.
DEFAULT_CHANGED_SINCE = dt.datetime(2026, 3, 1)


def _typed_markets(spark: SparkSession, root: str) -> DataFrame:
    return typing.type_markets(tables.read_raw_markets(spark, root), keep_raw=True)


def _typed_events(spark: SparkSession, root: str) -> DataFrame:
    return typing.type_events(tables.read_raw_events(spark, root), keep_raw=True)


def market_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price path of every market across its loaded snapshots."""
    return history.market_price_history(_typed_markets(spark, root))


def largest_price_moves(spark: SparkSession, root: str) -> DataFrame:
    """The fifty largest jumps between consecutive snapshots of a market."""
    return history.largest_price_moves(history.market_price_history(_typed_markets(spark, root)))


def market_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each market's tracked fields with validity intervals."""
    return history.market_history_scd2(_typed_markets(spark, root))


def event_category_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an event's category between consecutive snapshots."""
    return history.event_category_changes(_typed_events(spark, root))


def market_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How markets move between statuses from one snapshot to the next."""
    return history.market_status_transitions(_typed_markets(spark, root))


def stale_snapshot_replays(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that move a market back to an earlier lifecycle stage."""
    return history.stale_snapshot_replays(_typed_markets(spark, root))


def settlement_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hours from close until a market was first loaded as resolved."""
    markets, _ = staged(spark, root)
    return history.settlement_latency(_typed_markets(spark, root), markets)


def settlement_latency_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile settlement latency per category, to watch feed delays."""
    markets = categorized_markets(spark, root)
    latencies = history.settlement_latency(_typed_markets(spark, root), markets, extra=("category",))
    return history.settlement_latency_by_category(latencies)


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Markets first loaded before their event."""
    markets, _ = staged(spark, root)
    return history.late_event_arrivals(_typed_markets(spark, root), _typed_events(spark, root),
                                       markets)


def horizon_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibration of prices seen 1, 24 and 168 hours before close."""
    return history.horizon_calibration(_typed_markets(spark, root), scored_markets(spark, root))


def markets_changed_since(spark: SparkSession, root: str,
                          since: dt.datetime = DEFAULT_CHANGED_SINCE) -> DataFrame:
    """Change feed of markets inserted or changed after a load time."""
    fields = [f.column for f in MARKET_FIELDS]
    return history.markets_changed_since(tables.read_raw_markets(spark, root), since, fields)


def result_flips(spark: SparkSession, root: str) -> DataFrame:
    """Markets whose recorded yes/no result changed between snapshots."""
    return history.result_flips(_typed_markets(spark, root))


def calibration_summary_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The calibration summary as it stood at the end of every load day, written as a table."""
    rows = timeline.summary_history(tables.read_raw_markets(spark, root), tables.read_raw_events(spark, root))
    return tables.publish(rows, "calibration_summary_history", "table", out or fresh_dir(spark, "summary-history"))


def mispricing_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What trading on each category's earlier calibration errors would have earned, by month."""
    return backtest.trade_on_past_errors(_typed_markets(spark, root), scored_markets(spark, root))
