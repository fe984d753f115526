"""Recalibration of market prices per category.

Both fits first pool scored markets in Spark by category and distinct price
(isotonic) or by category, clipped price and outcome (Platt). A category's pooled
points are bounded by the number of distinct price levels, not by its number of
markets, so the per-category fit in ``applyInPandas`` stays small however large or
skewed a category is.

- Isotonic: pool-adjacent-violators on the pooled points gives the least-squares
  non-decreasing map from price to outcome frequency.
- Platt: unregularised logistic regression of the outcome on the price's log-odds,
  fitted by Newton's method with step halving from the identity map ``(a, b) =
  (0, 1)``, so the fitted loss never exceeds the unfitted one. When no finite
  maximum-likelihood fit exists (one outcome only, or separated data), ``a`` and
  ``b`` are NULL.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brierworks.functions.times import wall_clock
from brierworks.functions.scoring import BRIER_UNITS, exact_mean
from brierworks.operators.aggregates import unit_sums

# Functions of this module run in Python workers; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


ISOTONIC_SCHEMA = ("category string, predicted_prob double, markets bigint, "
                   "outcome_rate double, fitted double")


def pool_adjacent_violators(y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted least-squares non-decreasing fit of ``y`` (already in x order)."""
    means, weights, sizes = [], [], []
    for yi, wi in zip(y.astype(float), w.astype(float)):
        means.append(yi)
        weights.append(wi)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            wt = weights[-2] + weights[-1]
            m = (means[-2] * weights[-2] + means[-1] * weights[-1]) / wt
            sz = sizes[-2] + sizes[-1]
            means[-2:], weights[-2:], sizes[-2:] = [m], [wt], [sz]
    return np.repeat(np.array(means), np.array(sizes))


def _isotonic_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("predicted_prob", kind="mergesort")
    n = pdf["markets"].to_numpy(dtype=float)
    rate = pdf["_sum_y"].to_numpy(dtype=float) / n
    fitted = pool_adjacent_violators(rate, n)
    return pd.DataFrame({
        "category": pdf["category"].to_numpy(),
        "predicted_prob": pdf["predicted_prob"].to_numpy(dtype=float),
        "markets": pdf["markets"].to_numpy(dtype="int64"),
        "outcome_rate": rate,
        "fitted": fitted,
    })


def pooled_by_price(scored: DataFrame) -> DataFrame:
    """(category, predicted_prob) -> markets and outcome count."""
    return scored.groupBy("category", "predicted_prob").agg(
        F.count(F.lit(1)).cast("bigint").alias("markets"),
        F.sum("actual_outcome").cast("bigint").alias("_sum_y"))


def isotonic_fit(scored: DataFrame) -> DataFrame:
    """Per category and distinct price: markets, outcome rate and isotonic fit."""
    return pooled_by_price(scored).groupBy("category").applyInPandas(_isotonic_group,
                                                                     ISOTONIC_SCHEMA)


PLATT_SCHEMA = ("category string, markets bigint, a double, b double, "
                "log_loss_before double, log_loss_after double")


def _mean_loss(s: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    s = np.clip(s, 1e-300, 1 - 1e-16)
    return float(-(w * (y * np.log(s) + (1 - y) * np.log1p(-s))).sum() / w.sum())


def _logistic_loss(theta: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    z = theta[0] + theta[1] * x
    # log(1 + exp(z)) - y * z, computed stably
    return float((w * (np.logaddexp(0.0, z) - y * z)).sum() / w.sum())


def fit_platt(x: np.ndarray, y: np.ndarray, w: np.ndarray,
              max_iter: int = 200, tol: float = 1e-12) -> tuple[float, float] | None:
    """MLE (a, b) of P(y=1) = 1 / (1 + exp(-(a + b x))) on weighted points."""
    pos, neg = x[y > 0.5], x[y < 0.5]
    if len(pos) == 0 or len(neg) == 0:
        return None
    if neg.max() <= pos.min() or pos.max() <= neg.min():
        if len(np.unique(x)) == 1:
            rate = float((w * y).sum() / w.sum())
            return math.log(rate / (1 - rate)), 0.0
        return None
    theta = np.array([0.0, 1.0])
    loss = _logistic_loss(theta, x, y, w)
    for _ in range(max_iter):
        z = theta[0] + theta[1] * x
        s = 1.0 / (1.0 + np.exp(-z))
        r = w * (s - y)
        grad = np.array([r.sum(), (r * x).sum()])
        h = w * s * (1 - s)
        hess = np.array([[h.sum(), (h * x).sum()], [(h * x).sum(), (h * x * x).sum()]])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = grad / max(h.sum(), 1e-12)
        t = 1.0
        while t > 1e-10:
            cand = theta - t * step
            cand_loss = _logistic_loss(cand, x, y, w)
            if cand_loss <= loss:
                break
            t /= 2
        else:
            break
        done = np.abs(theta - cand).max() < tol
        theta, loss = cand, cand_loss
        if done:
            break
    return float(theta[0]), float(theta[1])


def _platt_group(pdf: pd.DataFrame) -> pd.DataFrame:
    q = pdf["q"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    w = pdf["n"].to_numpy(dtype=float)
    x = np.log(q / (1 - q))
    before = _mean_loss(q, y, w)
    fit = fit_platt(x, y, w)
    if fit is None:
        a = b = None
        after = before
    else:
        a, b = fit
        s = 1.0 / (1.0 + np.exp(-(a + b * x)))
        after = min(_mean_loss(s, y, w), before)
    return pd.DataFrame({"category": [pdf["category"].iloc[0]], "markets": [int(w.sum())],
                         "a": [a], "b": [b], "log_loss_before": [before],
                         "log_loss_after": [after]})


def platt_fit(scored: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Per category: logistic recalibration and log loss before and after."""
    q = F.least(F.greatest(F.col("predicted_prob"), F.lit(low)), F.lit(high))
    pooled = (scored.groupBy("category", q.alias("q"), F.col("actual_outcome").alias("y"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    return pooled.groupBy("category").applyInPandas(_platt_group, PLATT_SCHEMA)


def holdout_evaluation(scored: DataFrame, split) -> DataFrame:
    """Fit isotonic maps on markets closing before ``split``; score later ones.

    A test price maps to the fit at the greatest training price at or below it
    (else at the smallest training price). Test rows are pooled by price too, so
    the mapping is an ordered pass over pooled points per category.
    """
    dated = scored.where(F.col("close_time").isNotNull())
    cut = wall_clock(split)
    train = dated.where(F.col("close_time") < cut)
    test = dated.where(F.col("close_time") >= cut)

    fit = isotonic_fit(train).select("category", F.col("predicted_prob").alias("p"),
                                     F.col("markets").alias("_train_n"), "fitted",
                                     F.lit(0).alias("_side"))
    test_pts = test.groupBy("category", F.col("predicted_prob").alias("p")).agg(
        *unit_sums()).select("category", "p", "_n", "_sum_y", "_sum_b", F.lit(1).alias("_side"))
    points = fit.unionByName(test_pts, allowMissingColumns=True)
    by_price = (Window.partitionBy("category").orderBy("p", "_side")
                .rowsBetween(Window.unboundedPreceding, 0))
    whole = Window.partitionBy("category")
    mapped = points.withColumn("_below", F.last("fitted", ignorenulls=True).over(by_price)) \
                   .withColumn("_lowest", F.min_by("fitted", F.when(F.col("_side") == 0, F.col("p")))
                               .over(whole))
    f = F.coalesce(F.col("_below"), F.col("_lowest"))
    test_rows = mapped.where("_side = 1").withColumn("_f", f)
    # squared error of a pooled price with outcomes in {0, 1}: n f^2 - 2 f sum_y + sum_y
    sq = (F.col("_n") * F.col("_f") * F.col("_f") - 2 * F.col("_f") * F.col("_sum_y").cast("double")
          + F.col("_sum_y").cast("double"))
    test_agg = test_rows.groupBy("category").agg(
        F.sum("_n").alias("_tn"), F.sum("_sum_b").alias("_tb"), F.sum(sq).alias("_tsq"))
    train_n = fit.groupBy("category").agg(F.sum("_train_n").alias("train_markets"))
    return test_agg.join(train_n, "category").select(
        "category", F.col("train_markets").cast("bigint"),
        F.col("_tn").cast("bigint").alias("test_markets"),
        exact_mean(F.col("_tb"), F.col("_tn"), BRIER_UNITS).alias("test_brier_raw"),
        (F.col("_tsq") / F.col("_tn")).alias("test_brier_recalibrated"))
