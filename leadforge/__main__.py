"""Run one job from the command line and write its result.

    python -m leadforge JOB ROOT OUTPUT [--format parquet|csv] [--master URL]
    python -m leadforge --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from . import plans
from .session import build_session
from .sources.io import sink_csv


def jobs() -> dict:
    """Every job of ``leadforge.plans``: functions whose first two parameters are (spark, root)."""
    found = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        m = importlib.import_module(f"{plans.__name__}.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="leadforge", description="Run one leadforge job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the Parquet extracts")
    parser.add_argument("output", nargs="?", help="where to write the job's result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.root and args.output):
        parser.error("JOB needs ROOT and OUTPUT")
    spark = build_session(f"leadforge-{args.job}", args.master)
    result = available[args.job](spark, args.root)
    if args.format == "csv":
        sink_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
