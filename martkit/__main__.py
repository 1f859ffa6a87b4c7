"""Command-line runner: ``python -m martkit <job> <data folder> [--out FOLDER] [--show N]``.

Runs one job over the tables of a data folder and writes its result as a new Parquet run under
``--out`` (default: the shared folder named by ``spark.checkpoint.dir``). ``python -m martkit
list`` prints the job names. Submit the same module with ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse
import logging

from martkit.plans import anomalies, assortment, audits, behaviour, customers, forecast, identity, order_exports, people, sales, shop
from martkit.session import build_session, output_root
from martkit.sources.sinks import write_snapshot

JOBS = {
    fn.__name__: fn
    for module in (sales, shop, order_exports, people, customers, audits, forecast, assortment, behaviour, anomalies, identity)
    for fn in vars(module).values()
    if callable(fn)
    and getattr(fn, "__module__", "") == module.__name__
    and not fn.__name__.startswith("_")
    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder or URI holding <table>.parquet datasets")
    parser.add_argument("--out", help="output folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows of the result")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().splitlines()[0] if JOBS[name].__doc__ else ""
            print(f"{name:34} {summary}")
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job or missing data folder; try: {', '.join(sorted(JOBS))}")
    logging.basicConfig(level=logging.INFO)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    path = write_snapshot(result, f"{output_root(spark, args.out)}/{args.job}")
    logging.getLogger("martkit").info("%s written to %s", args.job, path)
    if args.show:
        spark.read.parquet(path).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
