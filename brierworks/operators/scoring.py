"""Scoring of resolved markets against their outcomes.

``score_markets`` joins staged markets to staged events (many-to-one left join on
the exact event ticker; both sides hold one row per key, so rows never multiply),
keeps resolved markets with a yes/no result and a price, resolves the category and
computes the Brier score.

The join is left to adaptive execution: it becomes a broadcast join when the
staged events turn out small at run time and a sort-merge join otherwise, with a
hot event's partition split by the skew-join rule. No broadcast is forced, since
the event table grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.functions.categories import TICKER_RULES, classify_ticker, resolve_category
from brierworks.functions.scoring import (RESOLVED_STATUSES, brier_score, encode_outcome,
                                          implied_probability)

SCORED_COLUMNS = ("market_ticker", "event_ticker", "series_ticker", "title", "category",
                  "predicted_prob", "actual_outcome", "brier_score", "close_time", "volume")


def join_events(markets: DataFrame, events: DataFrame) -> DataFrame:
    """Many-to-one left join of staged markets to staged events on the exact event
    ticker. Adds ``event_category`` and ``event_known``; the market's own category
    becomes ``own_category``. NULL and unknown tickers keep their market row."""
    ev = events.select(F.col("event_ticker").alias("_ev_ticker"),
                       F.col("category").alias("event_category"),
                       F.lit(True).alias("event_known"))
    return (markets.withColumnRenamed("category", "own_category")
            .join(ev, F.col("event_ticker") == F.col("_ev_ticker"), "left")
            .drop("_ev_ticker"))


def filter_resolved(df: DataFrame, statuses=RESOLVED_STATUSES) -> DataFrame:
    """Markets whose status is exactly one of ``statuses``."""
    return df.where(F.col("status").isin(*statuses))


def filter_scorable(df: DataFrame) -> DataFrame:
    """Rows with a yes/no outcome and a price (``actual_outcome`` already encoded)."""
    return df.where(F.col("actual_outcome").isNotNull() & F.col("last_price").isNotNull())


def attach_category(markets: DataFrame, events: DataFrame, rules=TICKER_RULES) -> DataFrame:
    """Adds the resolved ``category`` to staged markets.

    The market's own ``category`` is kept as ``own_category``. Also adds
    ``event_known`` (a staged event has this ticker), ``event_category`` and
    ``rule_category``.
    """
    joined = join_events(markets, events)
    return joined.withColumns({
        "event_known": F.coalesce(F.col("event_known"), F.lit(False)),
        "rule_category": classify_ticker(F.col("event_ticker"), rules),
        "category": resolve_category(F.col("event_category"), F.col("event_ticker"), rules),
    })


def score_markets(markets: DataFrame, events: DataFrame | None, statuses=RESOLVED_STATUSES,
                  rules=TICKER_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scored rows of resolved markets (see :data:`SCORED_COLUMNS`).

    ``extra`` names more columns of :func:`attach_category`'s output to carry
    along (for example ``status`` or ``own_category``); ``predicted_dec`` (the
    exact decimal probability) may be asked for too. Without ``events`` no category is
    looked up (it is NULL), for reports that do not need one.
    """
    resolved = filter_scorable(filter_resolved(markets, statuses)
                               .withColumn("actual_outcome", encode_outcome(F.col("result"))))
    if events is None:
        cat = resolved.withColumn("category", F.lit(None).cast("string"))
    else:
        cat = attach_category(resolved, events, rules)
    prob = implied_probability(F.col("last_price"))
    scored = (cat
              .withColumn("predicted_dec", prob)
              .withColumn("predicted_prob", prob.cast("double"))
              .withColumn("brier_score", brier_score(prob, F.col("actual_outcome")).cast("double")))
    return scored.select(*SCORED_COLUMNS, *extra)
