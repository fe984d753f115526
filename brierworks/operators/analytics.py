"""Market and calibration analytics built on scored and categorized markets.

Inputs are the outputs of :mod:`brierworks.operators.scoring`:

- *scored*: rows of ``score_markets`` (one per resolved market);
- *categorized*: every staged market with its resolved ``category``
  (``attach_category``);
- *details*: rows of ``market_details`` (scored rows with a probability bucket).

Unrounded means are computed from exact decimal sums and converted to double
last. Aggregations are grouped by category (or bucket) and merge map-side; the
few windows run over already-aggregated rows (per category and day or bucket),
never over raw markets of a whole category.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brierworks.functions.scoring import (BRIER_UNITS, PROB_UNITS, RESOLVED_STATUSES,
                                          brier_units, encode_outcome, exact_mean,
                                          implied_probability, outcome_units, rounded_mean)
from brierworks.functions.times import hours_between
from brierworks.operators.aggregates import (finish_means, grouped_calibration, reliability_table,
                                             unit_sums)
from brierworks.operators.scoring import attach_category


def _mean_brier() -> F.Column:
    return exact_mean(F.col("_sum_b"), F.col("_n"), BRIER_UNITS)


def _mean_outcome() -> F.Column:
    return exact_mean(F.col("_sum_y") * F.lit(PROB_UNITS), F.col("_n"), PROB_UNITS)


def ranked_top(df: DataFrame, order: list, n: int, rank_name: str) -> DataFrame:
    """First ``n`` rows by ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a top-``n`` per partition merged into one final
    top-``n``, so no task ever sorts more than ``n`` rows per input partition; the
    positions are then numbered over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_markets_by_volume(markets: DataFrame, events: DataFrame, n: int = 100) -> DataFrame:
    """The top markets are chosen first; only they are joined with the events."""
    cand = markets.where(F.col("market_ticker").isNotNull() & F.col("volume").isNotNull())
    top = ranked_top(cand, [F.col("volume").desc(), F.col("market_ticker").asc()], n, "volume_rank")
    return attach_category(top, events).select("volume_rank", "market_ticker", "event_ticker", "status", "volume",
                                               "category")


def top_events_by_market_count(markets: DataFrame, events: DataFrame, n: int = 20) -> DataFrame:
    counts = (markets.where(F.col("event_ticker").isNotNull()).groupBy("event_ticker")
              .agg(F.count(F.lit(1)).alias("markets"),
                   F.count_if(F.col("status").isin(*RESOLVED_STATUSES)).alias("resolved_markets")))
    top = ranked_top(counts, [F.col("markets").desc(), F.col("event_ticker").asc()], n, "event_rank")
    known = (events.where(F.col("event_ticker").isNotNull())
             .select(F.col("event_ticker").alias("_k"), F.lit(True).alias("_known")))
    return (top.join(known, F.col("event_ticker") == F.col("_k"), "left")
            .select("event_rank", "event_ticker", F.col("markets").cast("bigint"),
                    F.col("resolved_markets").cast("bigint"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_event")))


STATUS_COLUMNS = ("open", "closed", "determined", "settled", "finalized")


def status_counts_by_category(categorized: DataFrame) -> DataFrame:
    st = F.col("status")
    counts = [F.count_if(st == s).cast("bigint").alias(s) for s in STATUS_COLUMNS]
    other = F.count_if(st.isNull() | ~st.isin(*STATUS_COLUMNS)).cast("bigint").alias("other")
    return categorized.groupBy("category").agg(
        *counts, other, F.count(F.lit(1)).cast("bigint").alias("total"))


def bid_ask_spread_by_category(categorized: DataFrame) -> DataFrame:
    yb, ya = F.col("yes_bid"), F.col("yes_ask")
    ok = (F.col("status") == "open") & yb.isNotNull() & ya.isNotNull() \
        & (yb >= 0) & (yb <= ya) & (ya <= 100)
    spread = (ya - yb).cast("decimal(10,4)")
    return (categorized.where(ok).withColumn("_spread", spread).groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("markets"),
                 (F.sum("_spread") / F.count(F.lit(1))).cast("double").alias("avg_spread"),
                 F.max("_spread").cast("decimal(10,4)").alias("max_spread"),
                 F.count_if(F.col("_spread") <= 1).cast("bigint").alias("tight_markets")))


def exclusive_event_overround(markets: DataFrame, events: DataFrame) -> DataFrame:
    me = events.where(F.col("mutually_exclusive") == F.lit(True)).select(
        F.col("event_ticker").alias("_e"))
    open_m = markets.where((F.col("status") == "open") & F.col("last_price").isNotNull())
    # Sum by event first: a hot event is one row by the time of the join.
    sums = open_m.groupBy("event_ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_markets"),
        F.sum(implied_probability(F.col("last_price"))).alias("_sum"))
    agg = sums.join(me, F.col("event_ticker") == F.col("_e"), "left_semi")
    return agg.select("event_ticker", "open_markets",
                      F.col("_sum").cast("double").alias("price_sum"),
                      (F.col("_sum") - F.lit(1)).cast("double").alias("overround"))


def market_lifetime_stats(categorized: DataFrame) -> DataFrame:
    ok = categorized.where(F.col("open_time").isNotNull() & F.col("close_time").isNotNull())
    hours = hours_between(F.col("open_time"), F.col("close_time"))
    return (ok.withColumn("_h", hours).groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("markets"),
                 F.avg("_h").alias("avg_hours"), F.max("_h").alias("max_hours"),
                 F.count_if(F.col("_h") < 0).cast("bigint").alias("negative_markets")))


def brier_skill_score(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("category").agg(*unit_sums())
    base = _mean_outcome()
    ref = base * (F.lit(1.0) - base)
    mean_b = _mean_brier()
    return agg.select(
        "category", F.col("_n").cast("bigint").alias("markets"),
        mean_b.alias("mean_brier"), base.alias("base_rate"), ref.alias("reference_brier"),
        F.when(ref != 0, F.lit(1.0) - mean_b / ref).alias("skill_score"))


def _bucket_stats(details: DataFrame) -> DataFrame:
    """Per category and bucket: n_b, p_b, y_b (exact means as doubles), with the
    category's N and outcome rate attached by a window over the bucket rows."""
    agg = details.groupBy("category", "probability_bucket").agg(*unit_sums())
    per_cat = Window.partitionBy("category")
    return agg.select(
        "category", "probability_bucket",
        F.col("_n").alias("n_b"),
        exact_mean(F.col("_sum_p"), F.col("_n"), PROB_UNITS).alias("p_b"),
        _mean_outcome().alias("y_b"),
        F.col("_sum_b"),
        F.col("_sum_y"),
    ).withColumn("N", F.sum("n_b").over(per_cat)) \
     .withColumn("_cat_sum_y", F.sum("_sum_y").over(per_cat)) \
     .withColumn("_cat_sum_b", F.sum("_sum_b").over(per_cat))


def brier_decomposition(details: DataFrame) -> DataFrame:
    b = _bucket_stats(details)
    y = exact_mean(F.col("_cat_sum_y") * F.lit(PROB_UNITS), F.col("N"), PROB_UNITS)
    b = b.withColumn("y", y)
    agg = b.groupBy("category").agg(
        F.first("N").alias("N"), F.first("y").alias("y"), F.first("_cat_sum_b").alias("_sb"),
        F.sum(F.col("n_b") * (F.col("p_b") - F.col("y_b")) ** 2).alias("_rel"),
        F.sum(F.col("n_b") * (F.col("y_b") - F.col("y")) ** 2).alias("_res"))
    rel = F.col("_rel") / F.col("N")
    res = F.col("_res") / F.col("N")
    unc = F.col("y") * (F.lit(1.0) - F.col("y"))
    mean_b = exact_mean(F.col("_sb"), F.col("N"), BRIER_UNITS)
    return agg.select("category", F.col("N").cast("bigint").alias("markets"),
                      rel.alias("reliability"), res.alias("resolution"), unc.alias("uncertainty"),
                      mean_b.alias("mean_brier"),
                      (mean_b - (rel - res + unc)).alias("residual"))


def expected_calibration_error(details: DataFrame) -> DataFrame:
    b = _bucket_stats(details)
    gap = F.abs(F.col("y_b") - F.col("p_b"))
    agg = b.groupBy("category").agg(
        F.first("N").alias("N"), F.count(F.lit(1)).alias("_buckets"),
        F.sum(F.col("n_b") * gap).alias("_w"), F.max(gap).alias("mce"))
    return agg.select("category", F.col("N").cast("bigint").alias("markets"),
                      F.col("_buckets").cast("int").alias("buckets"),
                      (F.col("_w") / F.col("N")).alias("ece"), "mce")


def log_loss(scored: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    p = F.col("predicted_prob")
    q = F.least(F.greatest(p, F.lit(low)), F.lit(high))
    y = F.col("actual_outcome").cast("double")
    loss = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("markets"),
        F.avg(loss).alias("log_loss"),
        F.count_if(q != p).cast("bigint").alias("clipped_markets"))


def volume_weighted_calibration(scored: DataFrame) -> DataFrame:
    w = scored.where(F.col("volume").isNotNull() & (F.col("volume") > 0))
    v = F.col("volume").cast("double")
    agg = w.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("weighted_markets"),
        F.sum("volume").cast("decimal(30,0)").alias("total_volume"),
        F.sum(v).alias("_sv"),
        F.sum(v * F.col("predicted_prob")).alias("_svp"),
        F.sum(v * F.col("actual_outcome")).alias("_svy"),
        F.sum(v * F.col("brier_score")).alias("_svb"))
    return agg.select("category", "weighted_markets", "total_volume",
                      (F.col("_svp") / F.col("_sv")).alias("vw_predicted_prob"),
                      (F.col("_svy") / F.col("_sv")).alias("vw_actual_outcome"),
                      (F.col("_svb") / F.col("_sv")).alias("vw_brier"))


def brier_confidence_intervals(scored: DataFrame, z: float = 1.96) -> DataFrame:
    agg = scored.groupBy("category").agg(*unit_sums(), F.stddev_samp("brier_score").alias("_sd"))
    mean_b = _mean_brier()
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("_n").cast("double"))
    return agg.select("category", F.col("_n").cast("bigint").alias("markets"),
                      mean_b.alias("mean_brier"), F.col("_sd").alias("sd_brier"),
                      (mean_b - half).alias("ci_low"), (mean_b + half).alias("ci_high"))


def category_accuracy_ranking(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("category").agg(*unit_sums())
    ranked = agg.select("category", F.col("_n").cast("bigint").alias("markets"),
                        _mean_brier().alias("mean_brier"), F.col("_sum_b"), F.col("_n"))
    # Rank on the exact mean (sum_b / n compared as fractions via the exact decimal
    # quotient) so that equal means share a rank. Categories are few after grouping.
    exact = (F.col("_sum_b").cast("decimal(38,0)") / F.col("_n").cast("decimal(38,0)"))
    w = Window.orderBy(exact)
    return ranked.withColumn("accuracy_rank", F.rank().over(w).cast("int")) \
                 .select("category", "markets", "mean_brier", "accuracy_rank")


def daily_closing_market_counts(categorized: DataFrame) -> DataFrame:
    m = categorized.where(F.col("close_time").isNotNull())
    y = encode_outcome(F.col("result"))
    is_scored = (F.col("status").isin(*RESOLVED_STATUSES) & y.isNotNull()
                 & F.col("last_price").isNotNull())
    p_u = implied_probability(F.col("last_price")) * F.lit(PROB_UNITS)
    b_u = brier_units(p_u.cast("decimal(20,0)"), outcome_units(y))
    agg = (m.withColumn("close_date", F.to_date("close_time"))
           .groupBy("close_date", "category")
           .agg(F.count(F.lit(1)).cast("bigint").alias("closing_markets"),
                F.count_if(is_scored).cast("bigint").alias("scored_markets"),
                F.sum(F.when(is_scored, b_u)).alias("_sb")))
    return agg.select("close_date", "category", "closing_markets", "scored_markets",
                      exact_mean(F.col("_sb"), F.col("scored_markets"), BRIER_UNITS)
                      .alias("avg_brier"))


def rolling_brier(scored: DataFrame, days: int = 30) -> DataFrame:
    daily = (scored.where(F.col("close_time").isNotNull())
             .withColumn("close_date", F.to_date("close_time"))
             .groupBy("category", "close_date").agg(*unit_sums()))
    w = (Window.partitionBy("category").orderBy(F.unix_date("close_date"))
         .rangeBetween(-(days - 1), 0))
    rolled = daily.select("category", "close_date",
                          F.sum("_n").over(w).alias("_wn"), F.sum("_sum_b").over(w).alias("_wb"))
    return rolled.select("category", "close_date",
                         F.col("_wn").cast("bigint").alias("window_markets"),
                         exact_mean(F.col("_wb"), F.col("_wn"), BRIER_UNITS)
                         .alias("rolling_avg_brier"))


def category_resolution_audit(scored_with_source: DataFrame) -> DataFrame:
    """``scored_with_source`` carries ``event_known``, ``event_category`` and
    ``own_category`` next to the scored columns."""
    known, ev_cat, own = F.col("event_known"), F.col("event_category"), F.col("own_category")
    return scored_with_source.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_markets"),
        F.count_if(ev_cat.isNotNull()).cast("bigint").alias("from_event"),
        F.count_if(~known).cast("bigint").alias("from_rule_no_event"),
        F.count_if(known & ev_cat.isNull()).cast("bigint").alias("from_rule_null_category"),
        F.count_if(own.isNotNull() & (own != "") & (own != F.col("category")))
        .cast("bigint").alias("own_category_differs"))


def overall_reliability_curve(details: DataFrame) -> DataFrame:
    return reliability_table(details, by=[])


def calibration_by_series(scored: DataFrame) -> DataFrame:
    return grouped_calibration(scored, ["series_ticker"], "total_markets", with_volume=True)


def calibration_by_close_month(scored: DataFrame) -> DataFrame:
    with_month = scored.withColumn("close_month", F.date_format("close_time", "yyyy-MM"))
    return grouped_calibration(with_month, ["category", "close_month"], "markets")


def calibration_drift_alerts(monthly: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Months whose calibration error differs by more than ``threshold`` from that of the
    calendar month before, from the rows of :func:`calibration_by_close_month`.

    Errors are compared as decimals of four places. A category without markets in the
    month before gives no alert.
    """
    months = monthly.where(F.col("close_month").isNotNull()).select(
        "category", "close_month", "markets", F.col("calibration_error").cast("decimal(10,4)").alias("error"),
        F.try_to_date(F.concat("close_month", F.lit("-01"))).alias("month"))
    earlier = F.lag(F.struct("month", "markets", "error")).over(Window.partitionBy("category").orderBy("month"))
    change = F.col("error") - F.col("earlier.error")
    return (months.withColumn("earlier", earlier)
            .where((F.add_months("month", -1) == F.col("earlier.month"))
                   & (F.abs(change) > F.lit(Decimal(str(threshold)))))
            .select("category", "close_month", "markets", F.col("earlier.markets").alias("previous_markets"),
                    F.col("error").cast("double").alias("calibration_error"),
                    F.col("earlier.error").cast("double").alias("previous_error"),
                    change.cast("double").alias("change")))


def calibration_by_event(scored: DataFrame, events: DataFrame) -> DataFrame:
    """Accuracy per event, from markets scored without a category; each event's category
    is looked up once, after its markets are summed."""
    sums = scored.groupBy("event_ticker").agg(
        *unit_sums(), F.max("category").alias("category"), F.sum("actual_outcome").alias("_yes"))
    agg = attach_category(sums, events)
    return agg.select(
        "event_ticker", "category", F.col("_n").cast("bigint").alias("markets"),
        F.col("_yes").cast("bigint").alias("yes_markets"),
        (F.col("_sum_p").cast("decimal(38,0)") / F.lit(PROB_UNITS)).cast("double")
        .alias("sum_predicted_prob"),
        rounded_mean(F.col("_sum_b"), F.col("_n"), BRIER_UNITS).alias("avg_brier_score"))


def exclusive_event_multiple_yes(events: DataFrame, scored: DataFrame) -> DataFrame:
    me = events.where(F.col("mutually_exclusive") == F.lit(True)).select(
        F.col("event_ticker").alias("_e"))
    counts = scored.groupBy("event_ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_markets"),
        F.count_if(F.col("actual_outcome") == 1).cast("bigint").alias("yes_markets"))
    return counts.where("yes_markets >= 2").join(me, F.col("event_ticker") == F.col("_e"), "left_semi")


def orphan_markets(categorized: DataFrame) -> DataFrame:
    """Markets with a non-NULL event ticker that names no staged event."""
    return (categorized.where(F.col("event_ticker").isNotNull() & ~F.col("event_known"))
            .select("market_ticker", "event_ticker", "status", "rule_category"))


def events_without_markets(events: DataFrame, markets: DataFrame) -> DataFrame:
    # Distinct tickers: a hot event appears once per partition after the map-side
    # combine, and the exchange this needs is the one the anti-join needs anyway.
    refs = (markets.where(F.col("event_ticker").isNotNull())
            .select(F.col("event_ticker").alias("_r")).distinct())
    return (events.where(F.col("event_ticker").isNotNull())
            .join(refs, F.col("event_ticker") == F.col("_r"), "left_anti")
            .select("event_ticker", "series_ticker", "category", "ingested_at"))



def calibration_by_market_type(scored_with_type: DataFrame) -> DataFrame:
    """Forecast accuracy per market type (``scored`` carrying ``market_type``)."""
    return grouped_calibration(scored_with_type, ["market_type"], "markets", with_volume=True)


def calibration_by_volume_decile(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Forecast accuracy per decile of traded volume.

    Decile edges are the approximate 10%...90% volume quantiles over scored markets
    with a volume (one aggregate; nine numbers reach the driver). A market's decile
    is 1 + the number of edges strictly below its volume.
    """
    with_volume = scored.where(F.col("volume").isNotNull())
    fractions = [i / 10 for i in range(1, 10)]
    row = with_volume.agg(F.percentile_approx(F.col("volume").cast("double"), fractions,
                                              accuracy).alias("q")).first()
    edges = list(row["q"]) if row and row["q"] else []
    v = F.col("volume").cast("double")
    decile = F.lit(1)
    for edge in edges:
        decile = decile + F.when(v > F.lit(float(edge)), 1).otherwise(0)
    bucketed = with_volume.withColumn("volume_decile", decile.cast("int"))
    agg = bucketed.groupBy("volume_decile").agg(
        *unit_sums(), F.min("volume").alias("min_volume"), F.max("volume").alias("max_volume"))
    return agg.select("volume_decile", F.col("_n").cast("bigint").alias("markets"),
                      "min_volume", "max_volume", *finish_means(agg))


def calibration_by_strike_period(scored: DataFrame, events: DataFrame) -> DataFrame:
    """Forecast accuracy per strike period of the market's event (``daily``,
    ``weekly``, ``monthly``, ...); markets without a known event form the NULL group."""
    periods = events.select(F.col("event_ticker").alias("_e"), "strike_period")
    joined = scored.join(periods, F.col("event_ticker") == F.col("_e"), "left")
    return grouped_calibration(joined, ["strike_period"], "markets")
