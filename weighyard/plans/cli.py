"""Command line: build and publish the daily dispatch report.

    python -m weighyard.plans.cli --tables /data/landed --as-of "2024-03-15 14:30:00" --history 8 \
        --plants 2000 1000 [--html] [--workspace /shared/weighyard]

Prints the path of the report, which replaces the previous one.
"""

from __future__ import annotations

import argparse

from weighyard.functions.days import DEFAULT_AS_OF, DEFAULT_HISTORY
from weighyard.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(sep=" "), help="plant-time report moment")
    parser.add_argument("--history", type=int, default=DEFAULT_HISTORY, help="lookback in days")
    parser.add_argument("--plants", nargs="*", default=None, help="plant codes; default: the reported plants")
    parser.add_argument("--workspace", default=None, help="output root; default: spark.checkpoint.dir")
    parser.add_argument("--html", action="store_true", help="publish the web page instead of the lines")
    args = parser.parse_args(argv)

    from weighyard.plans import jobs

    spark = build_session(app_name="weighyard-report")
    job = jobs.dispatch_report_html if args.html else jobs.dispatch_report
    df = job(spark, args.tables, as_of=args.as_of, history=args.history, plants=args.plants,
             workspace=args.workspace)
    print(*df.inputFiles())


if __name__ == "__main__":
    main()
