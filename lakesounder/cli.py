"""Profile the storage of lakehouse tables with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesounder.inventory import DEFAULT_DATABASE, Inventory, saves
from lakesounder.operators.candidates import partition_candidates
from lakesounder.plans.catalog_profile import DEFAULT_CATALOG, profile_catalog
from lakesounder.plans.collection import CollectionDepth, collect_run
from lakesounder.plans.compaction import compact_table
from lakesounder.plans.database_profile import profile_database
from lakesounder.plans.lake_refresh import refresh_lake
from lakesounder.plans.log_archive import archive_logs, describe_archive
from lakesounder.plans.stored_profile import STORED_REPORTS, profile_stored_tables
from lakesounder.plans.table_profile import profile_tables
from lakesounder.queries import all_queries
from lakesounder.scaling.frames import create_local_df
from lakesounder.session import build_session
from lakesounder.sources.lake import Lake
from lakesounder.streaming.logs import LiveSnapshotStream, WriteActivityStream
from lakesounder.streaming.profiles import FootprintStream, TableStatsStream
from lakesounder.streaming.runner import follow, read_raw_stream

STREAMS = {
    job.name: job
    for job in (
        TableStatsStream,
        FootprintStream,
        LiveSnapshotStream,
        WriteActivityStream,
    )
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, getattr(args, "since_run", None))


def _inventory(spark: SparkSession, args: argparse.Namespace) -> Inventory:
    if args.inventory is None:
        return Inventory.scratch(spark)
    return Inventory(spark, args.inventory, args.inventory_database)


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Collect one run of metadata from the live catalog and storage into the raw tables."""
    lake = _create_lake(spark, args)
    run_id = collect_run(
        lake,
        args.catalog,
        args.database,
        CollectionDepth[args.depth.upper()],
        args.skip_unchanged,
    )
    return lake.runs.filter(F.col("run_id") == run_id)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the four core inventory tables, resuming if an earlier attempt was interrupted."""
    inventory = _inventory(spark, args)
    refresh_lake(_create_lake(spark, args), inventory, args.refresh_id)
    return saves.summarize_databases(inventory)


def _profile_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a catalog's databases and tables, and rank the databases by table count."""
    profile = profile_catalog(
        _create_lake(spark, args),
        _inventory(spark, args),
        None if args.all else args.catalog,
    )
    return profile.tables_per_database


def _profile_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save table statistics and show the largest tables."""
    return profile_database(
        _create_lake(spark, args), _inventory(spark, args), args.database, args.catalog
    ).top_tables


def _profile_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarize the storage layout of tables; with an inventory, save their file statistics and all table reports."""
    inventory = _inventory(spark, args) if args.inventory else None
    return profile_tables(_create_lake(spark, args), inventory, args.table).summary


def _profile_live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile tables directly from the live catalog (metadata, file listings and counts), without raw tables."""
    profile = profile_stored_tables(
        spark, args.database, args.tables, args.catalog, args.skip_unreadable
    )
    for failure in profile.errors.collect():
        logging.getLogger(__name__).warning(
            "Skipped %s: %s", failure.table_name, failure.error
        )
    if args.inventory:
        profile.save(_inventory(spark, args))
    return profile.report(args.report)


def _archive_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive the transaction logs of some table folders, without any catalog, and show each table's figures."""
    lake = _create_lake(spark, args)
    collection = archive_logs(
        lake,
        create_local_df(
            spark, ({"location": folder} for folder in args.folders), "location string"
        ),
    )
    summary_df = describe_archive(lake, collection.run_id).join(
        collection.failures, "table_root", "left_anti"
    )
    return summary_df.unionByName(collection.failures, allowMissingColumns=True)


def _partition_candidates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the partition count and skew that would result from partitioning catalog tables by each column."""
    return partition_candidates({name: spark.table(name) for name in args.tables})


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a Parquet table's small files into new folders and update the catalog locations."""
    compaction = compact_table(spark, args.database, args.table)
    compaction.superseded.write.mode("append").parquet(args.superseded)
    return compaction.partitions


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in report."""
    return all_queries()[args.name](spark, args.lake)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates saved tables as new files arrive in a raw table."""
    job = STREAMS[args.stream]()
    stream_df = read_raw_stream(
        spark,
        _create_lake(spark, args).path_of(job.source),
        job.source,
        args.files_per_batch,
    )
    follow(job, stream_df, _inventory(spark, args), args.every).awaitTermination()


def _drop_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop an inventory table so that the next save rebuilds it."""
    _inventory(spark, args).table(args.table).drop()


def _list_expired_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List inventory folders that can be deleted because no version from the last seven days references them."""
    for folder in _inventory(spark, args).expired_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakesounder", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("reports", help="List the ready-made reports.")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    def build_inventory_parser(required: bool) -> argparse.ArgumentParser:
        options = argparse.ArgumentParser(add_help=False)
        options.add_argument(
            "--inventory", required=required, help="folder of the saved tables"
        )
        options.add_argument(
            "--inventory-database",
            default=DEFAULT_DATABASE,
            help="their database in the catalog",
        )
        return options

    lake_opts, since_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_opts.add_argument("lake", help="folder of the raw tables")
    since_opts.add_argument(
        "--since-run", type=int, help="leave out the runs before this one"
    )
    output_opts.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="otherwise, show this many rows"
    )
    required_inventory = build_inventory_parser(required=True)
    optional_inventory = build_inventory_parser(required=False)

    command = add_command("collect", _collect, lake_opts, output_opts)
    command.add_argument("--catalog", help="default: the session's current catalog")
    command.add_argument("--database", help="default: all databases")
    command.add_argument(
        "--depth",
        choices=[depth.name.lower() for depth in CollectionDepth],
        default="storage",
    )
    command.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="do not list unchanged tables again",
    )

    command = add_command(
        "refresh", _refresh, lake_opts, since_opts, required_inventory, output_opts
    )
    command.add_argument(
        "--refresh-id",
        default=f"{datetime.now(UTC):%Y-%m-%d}",
        help="default: today's date",
    )

    command = add_command(
        "profile-catalog",
        _profile_catalog,
        lake_opts,
        since_opts,
        optional_inventory,
        output_opts,
    )
    command.add_argument(
        "--catalog", default=DEFAULT_CATALOG, help="default: %(default)s"
    )
    command.add_argument("--all", action="store_true", help="all catalogs")

    command = add_command(
        "profile-database",
        _profile_database,
        lake_opts,
        since_opts,
        optional_inventory,
        output_opts,
    )
    command.add_argument("--catalog", help="default: all catalogs")
    command.add_argument("--database", help="default: all databases")

    command = add_command(
        "profile-table",
        _profile_table,
        lake_opts,
        since_opts,
        optional_inventory,
        output_opts,
    )
    name_parts = ("CATALOG", "DATABASE", "TABLE")
    command.add_argument(
        "--table",
        nargs=3,
        action="append",
        metavar=name_parts,
        help="default: all tables",
    )

    command = add_command(
        "profile-live", _profile_live, optional_inventory, output_opts
    )
    command.add_argument("database")
    command.add_argument("tables", nargs="+")
    command.add_argument(
        "--report",
        choices=STORED_REPORTS,
        default="overview",
        help="an inventory gets all of them",
    )
    command.add_argument(
        "--skip-unreadable", action="store_true", help="go on with the other tables"
    )
    command.add_argument("--catalog", help="default: the session's current catalog")

    command = add_command("archive-logs", _archive_logs, lake_opts, output_opts)
    command.add_argument("folders", nargs="+", help="the tables' folders")

    command = add_command("partition-candidates", _partition_candidates, output_opts)
    command.add_argument("tables", nargs="+", help="names as SQL would spell them")

    command = add_command("compact", _compact_table, output_opts)
    command.add_argument("database")
    command.add_argument("table")
    command.add_argument(
        "--superseded",
        required=True,
        help="add the files no longer needed to this Parquet list",
    )

    command = add_command("report", _run_report, lake_opts, output_opts)
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="see the command 'reports'",
    )

    command = add_command("follow", _run_stream, lake_opts, required_inventory)
    command.add_argument("stream", choices=sorted(STREAMS))
    command.add_argument(
        "--every", help="such as '10 minutes'; default: stop after catching up"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add_command("drop", _drop_table, required_inventory)
    command.add_argument("table")

    add_command("expired", _list_expired_folders, required_inventory)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "reports":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakesounder").setLevel(logging.INFO)
    result_df = args.run(build_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        display_df = (
            result_df.orderBy("sort_position")
            if "sort_position" in result_df.columns
            else result_df
        )
        display_df.show(args.rows, truncate=False)
