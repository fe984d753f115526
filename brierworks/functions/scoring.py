"""Forecast scoring maths as Column expressions.

A market's forecast is its last price in cents divided by 100, taken exactly
(``decimal(12,6)``) with no range check: a price of 0 is a 0% forecast and prices
outside 0-100 stay as they are. The outcome is 1 for result ``yes``, 0 for ``no``
and NULL for anything else (case-sensitive). The Brier score is ``(p - y)^2``.

Means that are reported rounded are computed exactly: probabilities are carried
as integer micro-units (``p * 10^6``), Brier scores as ``10^-12`` units, and the
rounded mean comes from integer division, so no binary floating point enters
before the final cast to double. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle statuses of a market whose outcome is known.
RESOLVED_STATUSES = ("determined", "settled", "finalized")

# Probability buckets: ten bins closed on the left; both end bins are unbounded.
BUCKET_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
BUCKET_LABELS = ("00-10%", "10-20%", "20-30%", "30-40%", "40-50%",
                 "50-60%", "60-70%", "70-80%", "80-90%", "90-100%")

PROB_UNITS = 10 ** 6        # predicted probability carries 6 decimal places
BRIER_UNITS = 10 ** 12      # Brier score of such a probability carries 12


def implied_probability(price: Column, scale: int = 100) -> Column:
    """Exact ``price / scale`` as ``decimal(12,6)`` (prices in cents by default)."""
    return (price.cast("decimal(10,4)") / F.lit(scale)).cast("decimal(12,6)")


def encode_outcome(result: Column) -> Column:
    """1 for exactly ``yes``, 0 for exactly ``no``, else NULL."""
    return F.when(result == "yes", F.lit(1)).when(result == "no", F.lit(0)).cast("int")


def brier_score(prob: Column, outcome: Column) -> Column:
    """Exact squared error ``(p - y)^2`` of a decimal probability."""
    diff = prob.cast("decimal(12,6)") - outcome.cast("decimal(1,0)")
    return diff * diff


def probability_bucket(prob: Column) -> Column:
    """Bucket label of a probability; NULL for NULL."""
    expr = None
    for edge, label in zip(BUCKET_EDGES, BUCKET_LABELS):
        cond = prob < F.lit(edge).cast("decimal(2,1)")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(prob.isNotNull(), expr.otherwise(BUCKET_LABELS[-1]))


def prob_units(prob_double: Column) -> Column:
    """Integer micro-units of a probability stored as double (exact recovery)."""
    return F.round(prob_double * F.lit(float(PROB_UNITS))).cast("decimal(20,0)")


def outcome_units(outcome: Column) -> Column:
    """Outcome in the same micro-units as :func:`prob_units`."""
    return (outcome.cast("decimal(20,0)") * F.lit(PROB_UNITS)).cast("decimal(20,0)")


def brier_units(p_units: Column, y_units: Column) -> Column:
    """Brier score in ``10^-12`` units from probability and outcome micro-units."""
    diff = (p_units - y_units).cast("decimal(21,0)")
    return (diff * diff).cast("decimal(38,0)")


def rounded_mean(total_units: Column, n: Column, units: int, places: int = 4) -> Column:
    """``round(total / (n * units), places)`` half away from zero, as double.

    ``total_units`` is an exact integer sum (decimal(38,0)); ``n`` is a row count.
    The quotient ``(2 * |total| * 10^places + n * units) div (2 * n * units)`` is
    integer arithmetic, so ties round exactly.
    """
    denom = n.cast("decimal(38,0)") * F.lit(units).cast("decimal(38,0)")
    numer = (F.abs(total_units).cast("decimal(38,0)") * F.lit(2 * 10 ** places).cast("decimal(38,0)")
             + denom)
    q = F.call_function("div", numer, denom * F.lit(2).cast("decimal(38,0)"))
    signed = F.when(total_units < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10 ** places)))


def exact_mean(total_units: Column, n: Column, units: int) -> Column:
    """Unrounded mean of an exact unit sum, as a double."""
    return F.when(n > 0, (total_units.cast("decimal(38,0)") / n.cast("decimal(38,0)"))
                  .cast("double") / F.lit(float(units)))
