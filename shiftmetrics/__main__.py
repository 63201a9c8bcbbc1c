"""Run one job from the command line.

    python -m shiftmetrics list
    python -m shiftmetrics run daily_metrics_rebuild --data-dir /landing
    python -m shiftmetrics run refresh_date_range --data-dir /landing \\
        --param start=2025-04-01 --param end=2025-06-30 --output /reports/refresh

Without ``--output`` the first rows are shown; with it the full result is
written as Parquet. The session comes from ``spark-submit`` settings, or a
local one is started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ("production", "equipment", "weather", "kpi", "reports", "forecast", "ingest", "mines", "runs")


def jobs() -> dict:
    """Every job: public functions of the plan and streaming modules taking (spark, data_dir)."""
    found = {}
    modules = [importlib.import_module(f"shiftmetrics.plans.{m}") for m in PLAN_MODULES]
    modules.append(importlib.import_module("shiftmetrics.streaming.jobs"))
    for mod in modules:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "data_dir"] and returns in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shiftmetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder of the landed tables")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from shiftmetrics.session import build_session
    spark = build_session()
    declared = inspect.signature(registry[args.job]).parameters
    params = {}
    for name, value in (p.split("=", 1) for p in args.param):
        default = declared[name].default if name in declared else None
        params[name] = type(default)(value) if isinstance(default, (int, float)) else value
    result = registry[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
