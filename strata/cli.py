"""Command line: run the warehouse refresh or any single job.

    python -m strata.cli refresh --source DIR [--warehouse DIR] [--as-of YYYY-MM-DD]
    python -m strata.cli job NAME --source DIR [--show N]
    python -m strata.cli list

`--source` is a folder of raw tables stored as `<name>.parquet`. Written
tables go under `--warehouse`, else under the session's `strata.warehouse.dir`
or `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from strata.plans import jobs, pipeline
from strata.plans.context import DEFAULT_AS_OF
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.session import build_session
from strata.sources.raw import read_raw_tables


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="strata")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--source", required=True)
    r.add_argument("--warehouse")
    r.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    j = sub.add_parser("job")
    j.add_argument("name", choices=job_names())
    j.add_argument("--source", required=True)
    j.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    p.add_argument("--master")
    args = p.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master)
    if args.cmd == "refresh":
        wh = Warehouse(args.warehouse) if args.warehouse else warehouse_for(spark, args.source)
        locations = {n: os.path.join(args.source, f"{n}.parquet") for n, _ in read_raw_tables(spark, args.source).items()}
        counts, log = pipeline.medallion_refresh(
            spark, read_raw_tables(spark, args.source), wh, dt.date.fromisoformat(args.as_of), raw_locations=locations
        )
        counts.show(truncate=False)
        print(f"run {log.run_id} published under {wh.root}")
    else:
        getattr(jobs, f"{args.name}_job")(spark, args.source).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
