"""Quality checks and audits as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brierworks.operators import analytics, audits, quality, scoring
from brierworks.plans.core import categorized_markets, scored_markets, staged
from brierworks.session import fresh_dir, materialize, release
from brierworks.sources import tables


def raw_union(spark: SparkSession, root: str) -> DataFrame:
    """Both raw snapshot logs in one frame, with a ``pipeline`` column."""
    return tables.with_pipeline(tables.read_raw_events(spark, root),
                                tables.read_raw_markets(spark, root))


def quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fourteen declared checks on current events and markets, written as the table
    ``quality_report`` under ``out``.

    The staged tables are written once and every check reads the written rows.
    """
    markets, events = (materialize(df, "staged") for df in staged(spark, root))
    report = tables.publish(quality.quality_report(events, markets), "quality_report", "table",
                            out or fresh_dir(spark, "reports"))
    release(events)
    release(markets)
    return report


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current rows breaking a not-null check, one row per row and column."""
    markets, events = staged(spark, root)
    return quality.not_null_violations(events, markets)


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-list category, status and result values with their row counts."""
    markets, events = staged(spark, root)
    return quality.accepted_value_violations(events, markets)


def orphan_markets(spark: SparkSession, root: str) -> DataFrame:
    """Current markets whose event ticker names no known event."""
    return analytics.orphan_markets(categorized_markets(spark, root))


def events_without_markets(spark: SparkSession, root: str) -> DataFrame:
    """Current events that no current market refers to."""
    markets, events = staged(spark, root)
    return analytics.events_without_markets(events, markets)


def type_conversion_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw field values that are present but do not convert to their column type."""
    return audits.type_conversion_failures(raw_union(spark, root))


def price_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current markets holding a price outside 0-100 cents."""
    markets, _ = staged(spark, root)
    return audits.price_range_violations(markets)


def bid_ask_consistency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Current markets whose yes and no quotes contradict each other."""
    markets, _ = staged(spark, root)
    return audits.bid_ask_consistency_violations(markets)


def settlement_value_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Current markets whose settlement value disagrees with their result."""
    markets, _ = staged(spark, root)
    return audits.settlement_value_mismatches(markets)


def exclusive_event_multiple_yes(spark: SparkSession, root: str) -> DataFrame:
    """Mutually exclusive events with more than one market resolved yes."""
    markets, events = staged(spark, root)
    return analytics.exclusive_event_multiple_yes(events, scoring.score_markets(markets, None))


def duplicate_keys_within_batch(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once inside one load."""
    return audits.duplicate_keys_within_batch(raw_union(spark, root))


def snapshot_tie_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose newest load time holds several different payloads."""
    return audits.snapshot_tie_groups(raw_union(spark, root))


def exact_duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows loaded more than once with identical content."""
    return audits.exact_duplicate_snapshots(raw_union(spark, root))


def batch_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch: rows, keys, NULL keys, duplicates and load-time range."""
    return audits.batch_load_summary(raw_union(spark, root))


def payload_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON keys of raw payloads, for schema-drift detection."""
    return audits.payload_key_inventory(raw_union(spark, root))


def column_null_rates_staged(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value profile of every column of the current events and markets."""
    markets, events = staged(spark, root)
    return (audits.column_null_rates(events, "events")
            .unionByName(audits.column_null_rates(markets, "markets")))


def category_resolution_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per category: markets categorized by their event versus by ticker rules."""
    scored = scored_markets(spark, root, extra=("event_known", "event_category", "own_category"))
    return analytics.category_resolution_audit(scored)
