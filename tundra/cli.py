"""Command-line entry points for the batch jobs.

    python -m tundra.cli panel --readings R --countries C --emissions E --vehicles V --target T
    python -m tundra.cli glacier-report --inventory FOLDER --places P --target T
    python -m tundra.cli readings-layout --readings R --target T [--mode overwrite]

On a cluster, ship the package with ``--py-files`` and submit ``tundra/cli.py``
with the same arguments.

Input formats follow the path suffix (``.csv``/``.tsv`` text, otherwise
Parquet) unless ``--format`` is given. On a cluster the session comes from
the launcher; run locally, a local session is created.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tundra import schemas
from tundra.plans import geo, panel, readings
from tundra.session import JOB_SETTINGS
from tundra.sources import tables


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("tundra")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tundra")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("panel", help="build the country-year panel; write documents and the keyed table")
    for name in ("readings", "countries", "emissions", "vehicles", "target"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--format", default=None, help="input format (parquet, csv, tsv); default from the suffix")
    p.add_argument("--document-format", default="json")
    p.add_argument("--mode", default="errorifexists", help="overwrite: replace the documents of an earlier run")

    g = sub.add_parser("glacier-report", help="country-year glacier summary from a folder of inventory CSV files")
    g.add_argument("--inventory", required=True)
    g.add_argument("--places", required=True)
    g.add_argument("--target", required=True)

    r = sub.add_parser("readings-layout", help="rewrite readings as Parquet partitioned by year")
    r.add_argument("--readings", required=True)
    r.add_argument("--target", required=True)
    r.add_argument("--format", default=None)
    r.add_argument("--mode", default="errorifexists", help="overwrite: replace only the years written")

    args = parser.parse_args(argv)
    spark = _session()
    if args.job == "panel":
        panel.run_panel_job(
            spark, args.readings, args.countries, args.emissions, args.vehicles, args.target,
            fmt=args.format, document_format=args.document_format, mode=args.mode,
        )
    elif args.job == "glacier-report":
        geo.run_country_year_report_from_csv(spark, args.inventory, args.places, args.target)
    elif args.job == "readings-layout":
        source = tables.read_table(spark, args.readings, schemas.READINGS, fmt=args.format, header=False)
        readings.write_by_year(source, args.target, mode=args.mode)


if __name__ == "__main__":
    main()
