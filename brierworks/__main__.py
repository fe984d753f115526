"""Command line: run a job over a folder of tables.

    python -m brierworks list
    python -m brierworks run JOB --root WAREHOUSE [--out FOLDER] [--show N]
                             [--batch-id ID] [--load-time ISO]
    python -m brierworks daily --root WAREHOUSE --out FOLDER [--load-time ISO]
    python -m brierworks landing --folder LANDING --out FOLDER

``run`` evaluates any job. A job that keeps tables of its own (loads, marts) writes them
under ``--out`` and prints its first rows; the result of any other is written there as
Parquet, or printed without ``--out``. The incremental loads take a batch id and time. ``daily`` loads saved pages, checks quality, rebuilds the
marts and advances the ledger. ``landing`` loads new NDJSON landing files exactly
once (re-run it on a schedule; its checkpoint lives under ``--out``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from brierworks.plans import checks, core, history, ingest, market_state, marts, models, reports
from brierworks.session import build_session
from brierworks.streaming import landing, snapshots

JOB_MODULES = (core, marts, market_state, checks, reports, history, ingest, models, snapshots)


def jobs() -> dict:
    """Every public job ``fn(spark, root, ...)`` by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def job_options(job: Callable, out: str | None, **loading) -> dict:
    """The given options that ``job`` takes. A job without a folder of its own ignores
    ``out``; a loading option that it does not take is an error."""
    taken = inspect.signature(job).parameters
    unknown = [name for name, value in loading.items() if value is not None and name not in taken]
    if unknown:
        raise ValueError(f"{job.__name__} takes no {' or '.join(unknown)}")
    return {name: value for name, value in {"out": out, **loading}.items() if value is not None and name in taken}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brierworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--batch-id", help="batch id of a load")
    run.add_argument("--load-time", help="ISO load time of a load")
    daily = sub.add_parser("daily", help="daily load, checks, marts and ledger")
    daily.add_argument("--root", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--load-time")
    land = sub.add_parser("landing", help="load new NDJSON landing files")
    land.add_argument("--folder", required=True)
    land.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0

    given = getattr(args, "load_time", None)
    load_time = dt.datetime.fromisoformat(given) if given else None
    spark = build_session()
    if args.command == "run":
        job = jobs()[args.job]
        options = job_options(job, out=args.out, batch_id=args.batch_id, load_time=load_time)
        df = job(spark, args.root, **options)
        if args.out and "out" not in options:
            df.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.job}.parquet")
        else:
            df.show(args.show, truncate=False)
    elif args.command == "daily":
        marts.daily_refresh(spark, args.root, out=args.out, load_time=load_time).show()
    elif args.command == "landing":
        landing.ingest_landing(spark, args.folder, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
