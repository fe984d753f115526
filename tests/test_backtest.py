"""The walk-forward backtest against a plain loop over months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from brierworks.functions.scoring import BUCKET_EDGES
from brierworks.operators import typing
from brierworks.plans import core, history
from brierworks.sources import tables


def plain_backtest(spark, root: str) -> dict:
    quotes: dict = {}
    for r in typing.type_markets(tables.read_raw_markets(spark, root), keep_raw=True).collect():
        if r.market_ticker is not None:
            held = quotes.setdefault(r.market_ticker, {})
            if r.ingested_at not in held or (r.batch_id, r.raw_json) > (held[r.ingested_at].batch_id,
                                                                        held[r.ingested_at].raw_json):
                held[r.ingested_at] = r
    entered = []
    for m in core.score_markets(spark, root).where("close_time is not null").collect():
        past = [q for at, q in quotes.get(m.market_ticker, {}).items()
                if at <= m.close_time - dt.timedelta(hours=24) and q.last_price is not None]
        if past:
            quote = max(past, key=lambda q: q.ingested_at)
            price = quote.last_price / 100
            bucket = sum(price >= Decimal(str(edge)) for edge in BUCKET_EDGES)
            entered.append((m.category, bucket, m.close_time.strftime("%Y-%m"), m.actual_outcome, price, quote))
    found: dict = {}
    for category, bucket, month, outcome, _, quote in entered:
        errors = [o - p for c, b, earlier, o, p, _ in entered if (c, b) == (category, bucket) and earlier < month]
        ask = quote.yes_ask if sum(errors) > 0 else quote.no_ask if sum(errors) < 0 else None
        if ask is not None and 0 < ask < 100:
            paid = 100 if outcome == (sum(errors) > 0) else 0
            trades, cost, profit = found.get((category, month), (0, 0, 0))
            found[category, month] = trades + 1, cost + ask, profit + paid - ask
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_equals_plain_loop(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {(r.category, r.close_month): (r.trades, r.cost, r.profit)
           for r in history.mispricing_backtest(spark, root).collect()}
    assert got and got == plain_backtest(spark, root)
