"""Command line: run a named job or query over a data folder.

    python -m wattline land        --data DIR [--exports DIR] [--irradiance DIR]
    python -m wattline full-build  --data DIR [--out DIR] [--as-of YYYY-MM-DD]
    python -m wattline charts-only --data DIR [--out DIR] [--build DIR] [--as-of YYYY-MM-DD]
    python -m wattline query NAME  --data DIR [--show N]

``land`` stores folders of meter and irradiance files as the line tables of a new data
folder, and refuses to replace a table.  ``full-build`` stops at the first failed stage and exits with status 1;
``charts-only`` carries on past failed tables and reports them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame

from . import entrypoints, tables
from .plans import build
from .session import job_dir, local_session
from .sources import irradiance, landing, sinks


def _report(status: DataFrame, out: str) -> int:
    """Stores the status table whole and prints how many rows have each status."""
    sinks.write_table(status, f"{out}/status")
    stored = status.sparkSession.read.schema(status.schema).parquet(f"{out}/status")
    stored.groupBy("status").count().orderBy("status").show(truncate=False)
    print(f"status of each row: {out}/status")
    return 0


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="wattline")
    ap.add_argument("command", choices=["land", "full-build", "charts-only", "query"])
    ap.add_argument("name", nargs="?")
    ap.add_argument("--data", required=True, help="folder holding the input tables")
    ap.add_argument("--exports", help="folder of meter export files to land")
    ap.add_argument("--irradiance", help="folder of irradiance files to land, in one folder for each location")
    ap.add_argument("--out", help="output folder (default: under the session's shared folder)")
    ap.add_argument("--build", help="output folder of the full build whose readings charts-only uses (default: as for --out)")
    ap.add_argument("--as-of", default=dt.date.today().isoformat(), help="reporting date, today unless given")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)

    spark = local_session()
    as_of = dt.date.fromisoformat(args.as_of)
    if args.command == "land":
        if args.exports:
            landing.export_file_lines(spark, args.exports).write.parquet(tables.table_path(args.data, "meter_export_lines"))
        if args.irradiance:
            landing.irradiance_file_lines(spark, args.irradiance).write.parquet(tables.table_path(args.data, "irradiance_lines"))
        return 0
    if args.command == "query":
        df = getattr(entrypoints, args.name)(spark, args.data)
        df.show(args.show, truncate=False)
        return 0
    if args.command == "full-build":
        out = args.out or job_dir(spark, "run_full_build", args.data)
        try:
            status = build.run_full_build(
                spark, tables.sites(spark, args.data), tables.export_lines(spark, args.data),
                tables.feed(spark, args.data), tables.irradiance_lines(spark, args.data), out, as_of,
            )
        except build.StageFailed as exc:
            print(f"build stopped: {exc}", file=sys.stderr)
            return 1
        return _report(status, out)
    out = args.out or job_dir(spark, "run_charts_only", args.data)
    stored = sinks.read_readings(spark, f"{job_dir(spark, 'run_full_build', args.data) if args.build is None else args.build}/merged")
    hourly = irradiance.hourly_irradiance(tables.irradiance_lines(spark, args.data))
    status = build.run_charts_only(spark, stored, tables.sites(spark, args.data), hourly, out, as_of)
    return _report(status, out)


if __name__ == "__main__":
    sys.exit(main())
