"""Query name -> job function, looked up across the plan modules."""

from __future__ import annotations

from brierworks.plans import checks, core, history, ingest, market_state, reports
from brierworks.streaming import snapshots

MODULES = (core, checks, reports, history, ingest, market_state, snapshots)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
