"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files airshed.zip airshed/__main__.py aq_hourly_rollup \
        --root s3a://bucket/tables --out s3a://bucket/out/hourly [--mode errorifexists]

``python -m airshed --list`` prints the job names. A job that measures its own
error, such as a forecast, prints it once the result is written.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import Observation

from airshed.plans import air, analytics, exposure, fires, impact, incremental, ingest, model, monitors, smoke
from airshed.session import build_session

_MODULES = (air, fires, exposure, ingest, analytics, model, smoke, monitors, impact, incremental)


def jobs() -> dict[str, object]:
    """Public functions of the plan modules that take (spark, root) and
    return a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "root"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and str(sig.return_annotation) == "DataFrame"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="airshed")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="Parquet folder to write")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(app_name=f"airshed-{args.job}")
    job = registry[args.job]
    report = Observation() if "report" in inspect.signature(job).parameters else None
    result = job(spark, args.root, report=report) if report else job(spark, args.root)
    result.write.mode(args.mode).parquet(args.out)
    if report:
        print(", ".join(f"{name}: {value}" for name, value in report.get.items()))


if __name__ == "__main__":
    main()
