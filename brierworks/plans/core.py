"""Typing, staging, scoring and the three calibration marts, as jobs over a folder
of tables (``root`` holds ``raw_events.parquet`` and ``raw_markets.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.operators import aggregates, scoring, staging, typing
from brierworks.functions.categories import classify_ticker
from brierworks.session import fresh_dir
from brierworks.sources import tables


def staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(stage_markets, stage_events) of the raw logs under ``root``."""
    return (staging.stage_markets(tables.read_raw_markets(spark, root)),
            staging.stage_events(tables.read_raw_events(spark, root)))


def scored_markets(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scored resolved markets, optionally with ``extra`` categorized columns."""
    markets, events = staged(spark, root)
    return scoring.score_markets(markets, events, extra=extra)


def categorized_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every staged market with its resolved category (event's, else ticker rule)."""
    markets, events = staged(spark, root)
    return scoring.attach_category(markets, events)


def type_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every raw market snapshot typed into 25 fields plus load columns."""
    return typing.type_markets(tables.read_raw_markets(spark, root))


def type_events(spark: SparkSession, root: str) -> DataFrame:
    """Every raw event snapshot typed into 9 fields plus load columns."""
    return typing.type_events(tables.read_raw_events(spark, root))


def stage_markets(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every market: its newest typed snapshot."""
    return staging.stage_markets(tables.read_raw_markets(spark, root))


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every event: its newest typed snapshot."""
    return staging.stage_events(tables.read_raw_events(spark, root))


def score_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every resolved market scored: probability, outcome, category, Brier score."""
    return scored_markets(spark, root)


def classify_event_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Fallback rule category of each event ticker of the current markets."""
    markets = stage_markets(spark, root)
    counts = markets.groupBy("event_ticker").agg(F.count(F.lit(1)).alias("markets"))
    return counts.select("event_ticker",
                         classify_ticker(F.col("event_ticker")).alias("rule_category"),
                         F.col("markets").cast("bigint"))


def market_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-market detail rows with probability bucket and close-date parts.

    Like the two tables below, it overwrites its table under ``out`` (by default a fresh
    work folder) and returns the written rows."""
    return _published(aggregates.market_details(scored_markets(spark, root)), "market_details", out)


def calibration_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accuracy per category, most markets first."""
    summary = aggregates.summarize_scores(scored_markets(spark, root))
    return aggregates.order_summary(_published(summary, "calibration_summary", out))


def calibration_buckets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reliability table per category and probability bucket."""
    details = aggregates.market_details(scored_markets(spark, root))
    table = _published(aggregates.reliability_table(details), "calibration_buckets", out)
    return table.orderBy("category", "probability_bucket")


def _published(df: DataFrame, name: str, out: str | None) -> DataFrame:
    return tables.publish(df, name, "table", out or fresh_dir(df.sparkSession, "marts"))
