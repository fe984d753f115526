"""Walk-forward test of market prices: does a category's past calibration error pay?

Every scored market is entered at the last price seen a day before its close. Where markets
of the same category and price range that closed in earlier months happened more often than
priced, the test buys ``yes``, where less often, ``no``, at the quoted ask. Each month thus
sees only earlier ones. Both possible trades are added up per category, range and month
before the side is known, so no market is joined with the errors that decide on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brierworks.functions.scoring import PROB_UNITS, implied_probability, outcome_units, probability_bucket
from brierworks.operators.staging import counted_snapshots


def entries(typed_markets: DataFrame, scored: DataFrame, hours: int = 24) -> DataFrame:
    """Scored markets with the price and asks of their latest priced snapshot ``hours`` before
    close; markets without one, or without close time, are left out."""
    quotes = counted_snapshots(typed_markets, "market_ticker").where("last_price is not null").select(
        F.col("market_ticker").alias("quoted"), F.col("ingested_at").alias("at"),
        F.struct("last_price", "yes_ask", "no_ask").alias("quote"))
    in_time = ((F.col("market_ticker") == F.col("quoted"))
               & (F.col("at") <= F.col("close_time") - F.make_dt_interval(hours=F.lit(hours))))
    return (scored.select("market_ticker", "category", "actual_outcome", "close_time").join(quotes, in_time)
            .groupBy("market_ticker", "category", "actual_outcome", "close_time")
            .agg(F.max_by("quote", "at").alias("quote"))
            .select("category", "actual_outcome", "close_time", "quote.*"))


def trade_on_past_errors(typed_markets: DataFrame, scored: DataFrame) -> DataFrame:
    """``trades``, ``cost`` and ``profit`` in cents per category and month of close with trades.

    An ask that is missing or not between 0 and 100 gives no trade; neither does a range
    without earlier markets or with an error of exactly 0.
    """
    price = implied_probability(F.col("last_price"))
    month = F.format_string("%04d-%02d", F.year("close_time"), F.month("close_time"))
    error = outcome_units(F.col("actual_outcome")) - (price * PROB_UNITS).cast("decimal(20,0)")

    def side(ask: str, wins: int) -> list[Column]:
        bought = (F.col(ask) > 0) & (F.col(ask) < 100)
        return [F.count_if(bought).alias(f"{ask}_trades"), F.sum(F.when(bought, F.col(ask))).alias(f"{ask}_cost"),
                F.count_if(bought & (F.col("actual_outcome") == wins)).alias(f"{ask}_won")]

    by_range = entries(typed_markets, scored).groupBy(
        "category", probability_bucket(price.cast("double")).alias("bucket"), month.alias("close_month")).agg(
        F.sum(error).alias("error"), *side("yes_ask", 1), *side("no_ask", 0))
    earlier = (Window.partitionBy("category", "bucket").orderBy("close_month")
               .rowsBetween(Window.unboundedPreceding, -1))
    edge = F.col("edge")

    def chosen(what: str) -> Column:
        return F.when(edge > 0, F.col(f"yes_ask_{what}")).when(edge < 0, F.col(f"no_ask_{what}"))

    traded = by_range.withColumn("edge", F.sum("error").over(earlier)).groupBy("category", "close_month").agg(
        F.sum(chosen("trades")).alias("trades"), F.sum(chosen("cost")).alias("cost"), F.sum(chosen("won")).alias("won"))
    return traded.where("trades > 0").select(
        "category", "close_month", "trades", F.col("cost").cast("decimal(20,4)").alias("cost"),
        (F.col("won") * 100 - F.col("cost")).cast("decimal(20,4)").alias("profit"))
