"""Run one job from the command line.

    python -m gaugeflow JOB INPUT_FOLDER [--out PATH] [--show N] [--param key=value ...]

``INPUT_FOLDER`` holds the input Parquet tables. With ``--out`` the result is
written as Parquet to ``PATH`` (which must not exist yet); otherwise the first
rows are printed. Parameters are passed to the job as keyword arguments;
integers and decimals are converted, anything else stays text.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gaugeflow import jobs
from gaugeflow.session import build_session


def available_jobs() -> dict:
    """Public functions of :mod:`gaugeflow.jobs` taking ``(spark, base_dir, ...)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False, "none": None}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m gaugeflow", description="Run a gaugeflow job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("input_folder")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(text)
    spark = build_session(master=args.master)
    df = table[args.job](spark, args.input_folder, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
