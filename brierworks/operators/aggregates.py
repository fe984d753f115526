"""Calibration aggregates over scored markets.

All groupings use mergeable aggregates (counts and exact integer sums), so Spark
combines them map-side before the shuffle and a dominant category costs no more
than any other. Rounded means use :func:`brierworks.functions.scoring.rounded_mean`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.functions.scoring import (BRIER_UNITS, PROB_UNITS, brier_units, outcome_units,
                                          prob_units, probability_bucket, rounded_mean)

def unit_sums() -> list:
    """Exact sums shared by the calibration aggregates (over scored columns)."""
    p_u = prob_units(F.col("predicted_prob"))
    y_u = outcome_units(F.col("actual_outcome"))
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(p_u).alias("_sum_p"),
        F.sum(F.col("actual_outcome").cast("decimal(20,0)")).alias("_sum_y"),
        F.sum(brier_units(p_u, y_u)).alias("_sum_b"),
        F.sum(y_u - p_u).alias("_sum_d"),
    ]


def calibration_error(prob: str = "predicted_prob", outcome: str = "actual_outcome"):
    """Aggregate: mean outcome minus mean probability, exact, rounded once to 4
    places (positive: ``yes`` happened more often than priced)."""
    p_u = prob_units(F.col(prob))
    y_u = outcome_units(F.col(outcome))
    return rounded_mean(F.sum(y_u - p_u), F.count(F.lit(1)), PROB_UNITS)


def finish_means(df: DataFrame, with_error: bool = True) -> list:
    """Rounded mean columns from :func:`unit_sums` output."""
    n = F.col("_n")
    cols = [
        rounded_mean(F.col("_sum_p"), n, PROB_UNITS).alias("avg_predicted_prob"),
        rounded_mean(F.col("_sum_y"), n, 1).alias("avg_actual_outcome"),
        rounded_mean(F.col("_sum_b"), n, BRIER_UNITS).alias("avg_brier_score"),
    ]
    if with_error:
        cols.append(rounded_mean(F.col("_sum_d"), n, PROB_UNITS).alias("calibration_error"))
    return cols


def summarize_scores(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy per group: count, rounded means, Brier spread, close range, volume."""
    by = by or ["category"]
    agg = scored.groupBy(*by).agg(
        *unit_sums(),
        F.stddev_samp("brier_score").alias("_sd"),
        F.min("close_time").alias("earliest_market"),
        F.max("close_time").alias("latest_market"),
        F.sum("volume").cast("decimal(30,0)").alias("total_volume"),
    )
    return agg.select(
        *by,
        F.col("_n").cast("bigint").alias("total_markets"),
        *finish_means(agg, with_error=False),
        F.round(F.col("_sd"), 4).alias("stddev_brier_score"),
        "earliest_market", "latest_market", "total_volume",
    )


def order_summary(summary: DataFrame) -> DataFrame:
    """Most markets first; ties by category."""
    return summary.orderBy(F.col("total_markets").desc(), F.col("category").asc())


def calendar_parts(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>_date``, ``_year``, ``_month`` and ``_day`` of a timestamp
    column (all NULL when it is NULL)."""
    day = F.to_date(F.col(col))
    return df.withColumns({f"{prefix}_date": day, f"{prefix}_year": F.year(day),
                           f"{prefix}_month": F.month(day), f"{prefix}_day": F.dayofmonth(day)})


def market_details(scored: DataFrame) -> DataFrame:
    """One unrounded row per scored market with bucket and close-date parts."""
    detailed = calendar_parts(scored, "close_time", "close")
    return detailed.select(
        "market_ticker", "event_ticker", "title", "category",
        probability_bucket(F.col("predicted_prob")).alias("probability_bucket"),
        "predicted_prob",
        F.col("actual_outcome").cast("double").alias("actual_outcome"),
        "brier_score", "close_time", "volume",
        "close_date", "close_year", "close_month", "close_day",
    )


def reliability_table(details: DataFrame, by: list[str] | None = None,
                      count_name: str = "num_markets") -> DataFrame:
    """Per group and non-empty bucket: count, rounded means, signed calibration error."""
    by = list(by if by is not None else ["category"])
    keys = by + ["probability_bucket"]
    agg = details.groupBy(*keys).agg(*unit_sums())
    return agg.select(*keys, F.col("_n").cast("bigint").alias(count_name), *finish_means(agg))


def grouped_calibration(scored: DataFrame, by: list[str], count_name: str,
                        with_volume: bool = False) -> DataFrame:
    """Per group: count, rounded means and calibration error (and total volume)."""
    extra = [F.sum("volume").cast("decimal(30,0)").alias("total_volume")] if with_volume else []
    agg = scored.groupBy(*by).agg(*unit_sums(), *extra)
    cols = [*by, F.col("_n").cast("bigint").alias(count_name), *finish_means(agg)]
    if with_volume:
        cols.append("total_volume")
    return agg.select(*cols)
