"""Run one job over a data folder and print its result.

    python -m airstate dashboard_document /data/telemetry --as-of 1710028800
    python -m airstate top_countries /data/telemetry --json
    python -m airstate --list

Jobs that write tables need ``spark.checkpoint.dir`` to name a shared folder
(pass ``--conf spark.checkpoint.dir=...`` to spark-submit).
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from airstate.plans import dashboard_jobs, ingest_jobs, stream_jobs


def _jobs() -> dict:
    jobs = {}
    for module in (dashboard_jobs, ingest_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m airstate", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--as-of", type=int, help="reading time, epoch seconds (default: now)")
    parser.add_argument("--tz", help="zone for clock times (default: UTC)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--json", action="store_true", help="print rows as JSON lines")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            paragraph = (inspect.getdoc(jobs[name]) or "").split("\n\n")[0].replace("\n", " ")
            doc = paragraph.split(". ")[0].rstrip(".") + "."
            print(f"{name:34s} {doc}")
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"give one of the jobs (--list) and a data folder, not {args.job!r}")
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.tz and "tz" in params:
        kwargs["tz"] = args.tz
    spark = SparkSession.builder.appName(f"airstate {args.job}").getOrCreate()
    result = fn(spark, args.folder, **kwargs)
    if args.json:
        for line in result.limit(args.rows).toJSON().collect():
            print(json.dumps(json.loads(line)))
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
