"""Run one job from the command line.

    python -m driftwood JOB FOLDER [--output PATH] [--show N] [--master URL]

FOLDER holds the landed tables; the job's result is written as parquet to
PATH, or its first N rows are shown. With ``spark-submit`` the session comes
from the submit configuration and ``--master`` is not needed.
"""

from __future__ import annotations

import argparse
import inspect

from driftwood.plans import device_reports, device_streams, document_jobs, word_jobs
from driftwood.session import build_session

_MODULES = (device_reports, device_streams, word_jobs, document_jobs)


def jobs() -> dict:
    """Every public job function ``(spark, folder, ...)`` of the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m driftwood", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"driftwood-{args.job}", master=args.master)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
