"""The command line lists every job with its one-line description."""

from __future__ import annotations

import datetime as dt

import pytest

from brierworks.__main__ import job_options, jobs


def test_loads_take_batch_and_time_and_reports_do_not():
    time = dt.datetime(2026, 1, 1)
    load, report = jobs()["incremental_load_markets"], jobs()["log_loss_by_category"]
    assert job_options(load, out="w", batch_id="b", load_time=time) == {"out": "w", "batch_id": "b", "load_time": time}
    assert job_options(report, out="w", batch_id=None, load_time=None) == {}
    with pytest.raises(ValueError):
        job_options(report, out=None, batch_id="b", load_time=None)
