"""Run a named job: ``python -m triplake <job> <source_dir> [--out <path>]``.

Without ``--out`` the result is printed; with it, the result is written as Parquet to ``<path>``.
``python -m triplake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        takes = list(sig.parameters) == ["spark", "source_dir"]
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and takes and sig.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="triplake", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    spark = SparkSession.builder.appName(f"triplake-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
