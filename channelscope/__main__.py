"""Command line: ``python -m channelscope <command> <tables_dir> [options]``.

Commands:

* ``load``    clean the four exports and write them with their quarantines;
* ``refresh`` write the seven dashboard report tables;
* ``report``  write one report (``--name``) as Parquet.

``tables_dir`` holds one Parquet table per export; with ``--csv`` it holds
the four CSV exports under their usual file names instead.
"""

from __future__ import annotations

import argparse

from channelscope import jobs
from channelscope.plans.refresh import channel_load, dashboard_refresh
from channelscope.session import build_session
from channelscope.sources import ChannelTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="channelscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["load", "refresh", "report"])
    parser.add_argument("tables_dir")
    parser.add_argument("--out", required=True, help="output folder, shared by all executors")
    parser.add_argument("--name", help="report name for the report command")
    parser.add_argument("--csv", action="store_true", help="read the four CSV exports")
    parser.add_argument("--countries", help="Parquet table of ISO country codes (alpha_2, name)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.csv:
        tables = ChannelTables.from_csv_exports(spark, args.tables_dir, countries_path=args.countries)
    else:
        tables = ChannelTables.from_parquet_dir(spark, args.tables_dir)
    if args.command == "load":
        channel_load(spark, tables, args.out).show(truncate=False)
    elif args.command == "refresh":
        dashboard_refresh(spark, tables, args.out).show(truncate=False)
    else:
        if not args.name or not hasattr(jobs, args.name):
            parser.error("--name must be a report of channelscope.jobs")
        getattr(jobs, args.name)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
