"""Run the lake from the command line.

    spark-submit -m triplake --bronze s3a://lake/bronze --silver s3a://lake/silver \
        --gold s3a://lake/gold [--database gold2] [--format parquet|delta] \
        [--silver-mode append|overwrite] [--stage all|all-audited|trip-types|zones|trips|quarantine|publish|clean-up|incremental]
        [--checkpoint FOLDER]

The session comes from the submitting environment (`getOrCreate`); the job
runs in UTC so calendar fields follow the stored wall-clock times.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from triplake.plans import lake
from triplake.session import use_utc
from triplake.sinks import drop_old_versions


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="triplake", description=__doc__.splitlines()[0])
    parser.add_argument("--bronze", required=True)
    parser.add_argument("--silver", required=True)
    parser.add_argument("--gold", required=True)
    parser.add_argument("--database", default="gold2")
    parser.add_argument("--format", default="parquet", dest="table_format")
    parser.add_argument("--silver-mode", default="append", choices=["append", "overwrite"])
    parser.add_argument("--checkpoint", default=None, help="progress folder of the incremental stage")
    parser.add_argument(
        "--stage",
        default="all",
        choices=[
            "all", "all-audited", "trip-types", "zones", "trips", "quarantine", "publish", "clean-up", "incremental"
        ],
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("triplake").getOrCreate()
    use_utc(spark)
    layout = lake.Layout(
        bronze=args.bronze,
        silver=args.silver,
        gold=args.gold,
        database=args.database,
        table_format=args.table_format,
        silver_mode=args.silver_mode,
    )
    if args.stage == "all":
        lake.run_all(spark, layout)
    elif args.stage == "all-audited":
        lake.run_all_audited(spark, layout).orderBy("pickup_month").show(1000, truncate=False)
    elif args.stage == "trip-types":
        lake.run_trip_types(spark, layout)
    elif args.stage == "zones":
        lake.run_zones(spark, layout)
    elif args.stage == "trips":
        lake.run_trips(spark, layout)
    elif args.stage == "publish":
        lake.run_publish(spark, layout)
    elif args.stage == "quarantine":
        lake.run_quarantine(spark, layout)
    elif args.stage == "clean-up":
        drop_old_versions(spark, layout.database)
    else:
        checkpoint = args.checkpoint or f"{layout.silver}/_checkpoints/trip"
        lake.run_trips_incremental(spark, layout, checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
