"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tablewright import plans
from tablewright.plans.crm.database import CrmDatabase
from tablewright.plans.crm.feed import read_customer_files
from tablewright.plans.crm.load import CrmTables
from tablewright.plans.crm.trend import AgeTrend
from tablewright.plans.phones.merge import prepare_phones
from tablewright.plans.phones.staging import stage_phone_files
from tablewright.plans.positions.feed import (
    read_country_file,
    read_country_lookup,
    read_polls,
)
from tablewright.plans.positions.log import PositionLog
from tablewright.plans.refresh import MODELS, refresh_models
from tablewright.plans.shop.customers import (
    load_customers_into_database,
    read_customers,
)
from tablewright.plans.shop.history import snapshot_fraud_loss
from tablewright.plans.warehouse import facts
from tablewright.plans.world.history import snapshot_city_shares
from tablewright.session import build_session
from tablewright.sources.catalog import TABLE, VIEW
from tablewright.sources.database import Database
from tablewright.sources.stored import ROWS_PER_FILE
from tablewright.sources.tables import SOURCE_SCHEMAS, Sources, read_sources
from tablewright.streaming import crm, positions, shop
from tablewright.streaming.landing import (
    landed_customer_files,
    landed_payload_files,
    landed_rows,
)

# Fact table name -> (load function, source tables).
FACT_LOADS = {
    "orders": (facts.load_store_star, ["store_orders", "store_customers"]),
    "orders-by-version": (
        facts.load_versioned_order_star,
        ["store_orders", "store_customers", "source_edits"],
    ),
    "order-lines": (
        facts.load_order_line_star,
        ["lineitem", "orders", "part", "customer"],
    ),
    "customer-months": (
        facts.load_customer_months,
        ["store_orders", "store_customers"],
    ),
}

# Stream name -> (source table, streaming job, optional lookup table reader).
STREAMS = {
    "position-log": ("position_feed", positions.log_positions, read_country_lookup),
    "continent-alerts": ("position_feed", positions.route_alerts, read_country_lookup),
    "continent-hourly": ("position_feed", positions.count_hourly, read_country_lookup),
    "position-dedup": ("position_feed", positions.store_distinct_positions, None),
    "tracking-sessions": ("position_feed", positions.track_sessions, None),
    "crm-ingest": ("crm_feed", crm.ingest_customers, None),
    "age-trend": ("crm_feed", crm.follow_age_trend, None),
    "fraud-loss": ("store_orders", shop.follow_fraud_loss, read_customers),
    "customer-history": ("source_edits", shop.follow_customer_history, read_customers),
}
CUSTOMER_FILES = "customer-files"
CATALOG_PREFIX = "catalog:"


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    options = parse_arguments(argv)
    options.run(build_session(f"tablewright {options.command}"), options)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the arguments. The result's ``run(spark, options)`` is the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="tablewright")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(
                argument, type=_sources if argument == "data_dir" else str
            )
        if "jdbc_url" in arguments:
            subparser.add_argument(
                "--text-type", default="TEXT", help="the database's type for text"
            )
        return subparser

    report_parser = add_command("report", _report)
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_reports().items()
    )
    report_parser.add_argument("name", choices=discover_reports(), metavar="NAME")
    report_parser.add_argument("data_dir", type=_sources)
    report_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )

    refresh_parser = add_command(
        "refresh-models", _refresh_models, "data_dir", "database", "location"
    )
    for flag in ("--select", "--as-table", "--as-view"):
        refresh_parser.add_argument(
            flag, nargs="+", default=[], choices=MODELS, metavar="MODEL"
        )

    loss_parser = add_command(
        "snapshot-fraud-loss", _snapshot_fraud_loss, "data_dir", "target"
    )
    loss_parser.add_argument(
        "--close-absent", action="store_true", help="close losses that vanish"
    )
    city_parser = add_command(
        "snapshot-city-shares", _snapshot_city_shares, "data_dir", "target"
    )
    for snapshot_parser in (loss_parser, city_parser):
        snapshot_parser.add_argument(
            "--at", nargs="+", type=datetime.fromisoformat, default=[datetime.now(UTC)]
        )

    add_command("prepare-phones", _prepare_phones, "input_dir", "output_dir")
    add_command("stage-phones", _stage_phones, "specs", "listings", "target")
    warehouse_parser = add_command(
        "load-warehouse", _load_warehouse, "data_dir", "target"
    )
    warehouse_parser.add_argument(
        "--facts", nargs="+", choices=FACT_LOADS, default=list(FACT_LOADS)
    )
    add_command("load-database", _load_database, "data_dir", "jdbc_url")
    add_command("load-positions", _load_positions, "data_dir", "target")
    compact_parser = add_command("compact-positions", _compact_positions, "target")
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add_command("load-customer-files", _load_customer_files, "folder", "target")
    add_command("load-crm-database", _load_crm_database, "folder", "jdbc_url", "target")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("landing")
    stream_parser.add_argument("target")
    stream_parser.add_argument(
        "--data-dir", type=_sources, help="where the job's lookup table is, if any"
    )
    formats = ["json", "csv", "parquet", CUSTOMER_FILES]
    stream_parser.add_argument("--format", default="json", choices=formats)
    payload_args = ["landing", "countries", "jdbc_url", "target"]
    for job_parser in (
        stream_parser,
        add_command("stream-payloads", _stream_payloads, *payload_args),
    ):
        job_parser.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
        job_parser.add_argument(
            "--drain", action="store_true", help="stop when all files are consumed"
        )

    options = parser.parse_args(argv)
    if options.command == "stream":
        source, _, read_lookup = STREAMS[options.job]
        if read_lookup and not options.data_dir:
            stream_parser.error(f"{options.job} needs --data-dir")
        if options.format == CUSTOMER_FILES and source != "crm_feed":
            stream_parser.error(f"{options.job} doesn't read {CUSTOMER_FILES}")
    return options


def discover_reports() -> dict[str, Callable]:
    """Return the documented ``(spark, data_dir) -> DataFrame`` functions in ``plans``, by name."""
    reports = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            signature = inspect.signature(function)
            required_params = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            returns_dataframe = signature.return_annotation == "DataFrame"
            if (
                required_params == ["spark", "data_dir"]
                and returns_dataframe
                and function.__doc__
            ):
                reports[name] = function
    return reports


def _sources(argument: str) -> Sources:
    """Parse a directory path, or ``catalog:<database>`` for the tables of a catalog database."""
    if not argument.startswith(CATALOG_PREFIX):
        return argument
    return {
        name: f"{argument.removeprefix(CATALOG_PREFIX)}.{name}"
        for name in SOURCE_SCHEMAS
    }


def _get_database(options: argparse.Namespace) -> Database:
    return Database(options.jdbc_url, options.text_type)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save one of the reports listed by 'report --help'."""
    report_df = discover_reports()[options.name](spark, options.data_dir)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(truncate=40)


def _refresh_models(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the fraud and population models to a catalog database."""
    materializations = {
        **dict.fromkeys(options.as_table, TABLE),
        **dict.fromkeys(options.as_view, VIEW),
    }
    refresh_models(
        spark,
        options.data_dir,
        options.database,
        options.location,
        options.select,
        materializations,
    ).show(truncate=False)


def _snapshot_fraud_loss(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot the daily fraud loss into its history table, as of now or the given times."""
    snapshot_fraud_loss(
        spark, options.data_dir, options.target, options.at, options.close_absent
    )


def _snapshot_city_shares(spark: SparkSession, options: argparse.Namespace) -> None:
    """Snapshot city shares and ranks into their history table, as of now or the given times."""
    snapshot_city_shares(spark, options.data_dir, options.target, options.at)


def _prepare_phones(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the phone CSV files and merge them into the analysis table."""
    prepare_phones(spark, options.input_dir, options.output_dir)


def _stage_phones(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load phone CSV files with columns in any order into the typed staging table."""
    stage_phone_files(spark, options.specs, options.listings, options.target)


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the warehouse fact tables, each after its dimension tables."""
    for name in options.facts:
        load_fact, source_names = FACT_LOADS[name]
        load_fact(*read_sources(spark, options.data_dir, *source_names), options.target)


def _load_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new customers to a relational database."""
    customers_df = read_customers(spark, options.data_dir)
    load_customers_into_database(customers_df, _get_database(options))


def _load_positions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new polls into the position log."""
    polls_df = read_polls(spark, options.data_dir)
    PositionLog(spark, options.target).load(
        polls_df, read_country_lookup(spark, options.data_dir)
    )


def _compact_positions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the position log's changed daily partitions. Do not run concurrently with a load."""
    PositionLog(spark, options.target).entries.compact(options.rows_per_file)


def _load_customer_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new customer CSV files from a directory and rebuild the age trend."""
    tables = CrmTables(spark, options.target)
    tables.load(read_customer_files(spark, options.folder))
    AgeTrend(spark, options.target).rebuild(tables.customers.read())


def _load_crm_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a directory of customer CSV files into a relational database and extend its age trend."""
    job = CrmDatabase(spark, _get_database(options), options.target)
    job.load(read_customer_files(spark, options.folder))


def _stream_payloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream raw position payloads into a database log, enriched from a country lookup CSV."""
    payloads_df = landed_payload_files(spark, options.landing, options.max_files)
    countries_df = read_country_file(spark, options.countries)
    positions.log_payloads_to_database(
        payloads_df, countries_df, _get_database(options), options.target, options.drain
    ).awaitTermination()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream from a landing directory with a one-minute trigger, or until it is drained."""
    source, job, read_lookup = STREAMS[options.job]
    if options.format == CUSTOMER_FILES:
        stream_df = landed_customer_files(spark, options.landing, options.max_files)
    else:
        stream_df = landed_rows(
            spark, options.landing, source, options.format, options.max_files
        )
    lookups = [read_lookup(spark, options.data_dir)] if read_lookup else []
    job(stream_df, *lookups, options.target, options.drain).awaitTermination()
