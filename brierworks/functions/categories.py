"""Category assignment for markets.

A market's category is its event's category when the event is known and its
category is not NULL; otherwise it is inferred from the event ticker by ordered,
case-sensitive substring rules (first match wins). The rules match raw text, so
``INFLATION`` contains ``NFL`` (Sports), ``COINBASE`` contains ``NBA`` (Sports)
and ``GOLDENGLOBE`` contains ``GOLD`` (Financials); lower-case tickers match
nothing. These misfires are kept on purpose so that categories stay comparable
with earlier reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticker rules in priority order: (category, substrings that select it).
TICKER_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Sports", ("NBA", "NFL", "NCAAFB", "MLB", "NHL", "SOCCER", "TENNIS")),
    ("Crypto", ("BTC", "ETH", "SOL")),
    ("Financials", ("WTI", "GOLD", "SP500", "USDJPY", "EURUSD")),
    ("Economics", ("CPI", "GDP", "UNEMPLOYMENT")),
    ("Politics", ("ELECTION", "PRES", "SENATE")),
    ("Entertainment", ("SPOTIFY", "OSCAR", "EMMY", "SAG", "GRAMMY")),
)
DEFAULT_CATEGORY = "Other"


def classify_ticker(ticker: Column, rules=TICKER_RULES,
                    default: str = DEFAULT_CATEGORY) -> Column:
    """Rule category of a ticker; NULL or unmatched tickers give ``default``."""
    expr = None
    for category, tokens in rules:
        cond = None
        for token in tokens:
            test = ticker.contains(token)
            cond = test if cond is None else (cond | test)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)


def resolve_category(event_category: Column, ticker: Column, rules=TICKER_RULES,
                     default: str = DEFAULT_CATEGORY) -> Column:
    """Event category when not NULL (empty text kept), else the ticker rule."""
    return F.coalesce(event_category, classify_ticker(ticker, rules, default))
