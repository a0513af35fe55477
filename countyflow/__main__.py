"""Command line: ``python -m countyflow <job> <folder> [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from countyflow.session import build_session

from countyflow import jobs


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main() -> None:
    parser = argparse.ArgumentParser(description="Run one countyflow job over a folder of raw tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return
    spark = build_session(f"countyflow-{args.job}")
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
