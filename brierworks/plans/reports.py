"""Calibration and market reports as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brierworks.operators import aggregates, analytics, scoring
from brierworks.plans.core import categorized_markets, scored_markets, staged


def _details(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.market_details(scored_markets(spark, root))


def _uncategorized(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scored markets for reports that need no category: no join with the events."""
    return scoring.score_markets(staged(spark, root)[0], None, extra=extra)


def top_markets_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The hundred current markets with the highest traded volume."""
    return analytics.top_markets_by_volume(*staged(spark, root))


def top_events_by_market_count(spark: SparkSession, root: str) -> DataFrame:
    """The twenty event tickers with the most current markets."""
    markets, events = staged(spark, root)
    return analytics.top_events_by_market_count(markets, events)


def status_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Current market counts by category and lifecycle status."""
    return analytics.status_counts_by_category(categorized_markets(spark, root))


def bid_ask_spread_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Yes bid-ask spread of open markets per category."""
    return analytics.bid_ask_spread_by_category(categorized_markets(spark, root))


def exclusive_event_overround(spark: SparkSession, root: str) -> DataFrame:
    """How far open prices of mutually exclusive events sum from one."""
    markets, events = staged(spark, root)
    return analytics.exclusive_event_overround(markets, events)


def market_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hours between open and close of current markets, per category."""
    return analytics.market_lifetime_stats(categorized_markets(spark, root))


def brier_skill_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    """How much prices beat forecasting each category's base rate."""
    return analytics.brier_skill_score(scored_markets(spark, root))


def brier_decomposition_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Reliability, resolution and uncertainty of each category's Brier score."""
    return analytics.brier_decomposition(_details(spark, root))


def expected_calibration_error_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Expected and maximum calibration error over the ten buckets."""
    return analytics.expected_calibration_error(_details(spark, root))


def log_loss_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean log loss of clipped prices per category."""
    return analytics.log_loss(scored_markets(spark, root))


def volume_weighted_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibration statistics weighted by traded volume."""
    return analytics.volume_weighted_calibration(scored_markets(spark, root))


def brier_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Normal-approximation 95% interval of the mean Brier score per category."""
    return analytics.brier_confidence_intervals(scored_markets(spark, root))


def category_accuracy_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked from most to least accurate by mean Brier score."""
    return analytics.category_accuracy_ranking(scored_markets(spark, root))


def daily_closing_market_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per close day and category: markets closed, scored and their mean Brier."""
    return analytics.daily_closing_market_counts(categorized_markets(spark, root))


def rolling_30d_brier(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day rolling mean Brier score per category and close date."""
    return analytics.rolling_brier(scored_markets(spark, root), days=30)


def overall_reliability_curve(spark: SparkSession, root: str) -> DataFrame:
    """Forecast versus observed frequency per bucket across all categories."""
    return analytics.overall_reliability_curve(aggregates.market_details(_uncategorized(spark, root)))


def calibration_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per market series."""
    return analytics.calibration_by_series(_uncategorized(spark, root))


def calibration_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per event."""
    markets, events = staged(spark, root)
    return analytics.calibration_by_event(scoring.score_markets(markets, None), events)


def calibration_by_close_month(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per category and month of close."""
    return analytics.calibration_by_close_month(scored_markets(spark, root))


def calibration_drift_alerts(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Categories whose monthly calibration error moved by more than a threshold."""
    return analytics.calibration_drift_alerts(calibration_by_close_month(spark, root), threshold)


def calibration_by_market_type(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per market type (binary or scalar)."""
    return analytics.calibration_by_market_type(_uncategorized(spark, root, extra=("market_type",)))


def calibration_by_volume_decile(spark: SparkSession, root: str) -> DataFrame:
    """Whether heavily traded markets are better calibrated than thin ones."""
    return analytics.calibration_by_volume_decile(_uncategorized(spark, root))


def calibration_by_strike_period(spark: SparkSession, root: str) -> DataFrame:
    """Forecast accuracy per event strike period (daily, weekly, monthly)."""
    markets, events = staged(spark, root)
    return analytics.calibration_by_strike_period(scoring.score_markets(markets, None), events)
