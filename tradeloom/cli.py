"""Run the trade jobs and queries from a shell or a scheduler."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.operators.exports import code_means
from tradeloom.operators.partners import TREND_AMOUNTS, top_partners
from tradeloom.operators.presentation import format_measures
from tradeloom.plans import refresh, staging, warehouse
from tradeloom.plans.controls import control_totals, run_totals
from tradeloom.plans.reports import (
    DEVIATION_REPORT,
    FACTS_TABLE,
    GOODS_TABLE,
    PUBLISHED_TABLES,
    TREND_REPORT,
    TrendChoice,
)
from tradeloom.queries.catalog import all_queries
from tradeloom.session import build_session
from tradeloom.sources.database import Database
from tradeloom.sources.parquet import write_parquet
from tradeloom.sources.store import TableStore
from tradeloom.streaming import inbox
from tradeloom.streaming.ingest import FileIngestJob
from tradeloom.streaming.job import DEFAULT_TRIGGER_INTERVAL
from tradeloom.streaming.reports import PartnerTotalsJob, PartnerTrendJob, TopExportJob
from tradeloom.streaming.revisions import (
    DeviationAlertJob,
    ReleaseMonitorJob,
    RevisionTotalsJob,
)

# Read credentials from the environment to keep them out of process listings.
CREDENTIAL_VARIABLES = {
    "user": "TRADELOOM_DB_USER",
    "password": "TRADELOOM_DB_PASSWORD",
}

STREAM_JOBS = {
    "deliveries": (FileIngestJob, inbox.arriving_lines),
    "partner-totals": (PartnerTotalsJob, inbox.arriving_facts),
    "partner-trend": (PartnerTrendJob, inbox.arriving_facts),
    "top-exports": (TopExportJob, inbox.arriving_facts),
    "revision-totals": (RevisionTotalsJob, inbox.arriving_revisions),
    "releases": (ReleaseMonitorJob, inbox.arriving_revisions),
    "alerts": (DeviationAlertJob, inbox.arriving_revisions),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a CLI command on the cluster configured by ``spark-submit``, or locally by default."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean and stage the four CSV inputs, and publish both reports as Parquet."""
    refresh_fn = (
        refresh.refresh_isolated
        if options.isolated
        else partial(refresh.refresh, only_changed=options.only_changed)
    )
    result = refresh_fn(
        spark, _csv_inputs(options), options.output, _trend_choice(options)
    )
    run_totals(result.tables, result.rewritten).show(truncate=False)


def _run_database_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean and stage the four CSV inputs in a database, and publish both reports there."""
    database = _connect(spark, options)
    warehouse.stage_tables(database, _csv_inputs(options).read(spark))
    control_totals(warehouse.publish_reports(database, _trend_choice(options))).show(
        truncate=False
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish both reports to a database from its existing cleaned tables."""
    source_tables = options.facts_table, options.goods_table
    reports = warehouse.publish_reports(
        _connect(spark, options), _trend_choice(options), *source_tables
    )
    control_totals(reports).show(truncate=False)


def _show_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the top two partners and both reports from a refresh."""
    tables = _load_refreshed_tables(spark, options)
    format_measures(top_partners(tables[FACTS_TABLE]), ["total"], places=2).show(
        truncate=False
    )
    format_measures(tables[TREND_REPORT], TREND_AMOUNTS).orderBy("year", "month").show(
        options.rows, truncate=False
    )
    display_columns = [
        "year",
        "country_code",
        "value",
        "mean_value",
        "goods_category",
        "deviation",
    ]
    tables[DEVIATION_REPORT].select(display_columns).orderBy(display_columns).show(
        options.rows, truncate=40
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage a folder of CSV deliveries and quarantine malformed lines."""
    staging.ingest_inbox(spark, options.inbox, options.output).groupBy(
        "outcome", "reason"
    ).count().show()


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates tables as files arrive in a folder."""
    job_class, read_stream = STREAM_JOBS[options.job]
    if read_stream is inbox.arriving_facts:
        extra_fields = (
            StructType.fromDDL(options.further_columns)
            if options.further_columns
            else []
        )
        read_facts_stream = (
            partial(inbox.arriving_csv_facts, multiline=options.multiline)
            if options.csv
            else read_stream
        )
        read_stream = partial(
            read_facts_stream, schema=StructType([*schemas.FACTS, *extra_fields])
        )
    elif options.csv or options.further_columns:
        raise SystemExit(
            f"--csv and --further-columns do not apply to the {options.job} job"
        )
    if job_class is TopExportJob:
        job = TopExportJob(
            spark, options.home, _load_refreshed_tables(spark, options)[GOODS_TABLE]
        )
    elif job_class is DeviationAlertJob:
        job = DeviationAlertJob(
            spark,
            options.home,
            code_means(_load_refreshed_tables(spark, options)[FACTS_TABLE]),
        )
    else:
        job = job_class(spark, options.home)
    source_df = read_stream(spark, options.inbox, options.files_per_batch)
    job.start(source_df, None if options.once else options.every).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    result_df = all_queries()[options.name].run(spark, options.data)
    (write_parquet(result_df, options.output) if options.output else result_df).show(
        options.rows, truncate=40
    )


def _list_expired_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of superseded table versions, which can be removed."""
    for folder in TableStore(spark, options.store).expired_folders(
        timedelta(hours=options.hours)
    ):
        print(folder)


def _csv_inputs(options: argparse.Namespace) -> refresh.CsvInputs:
    return refresh.CsvInputs(
        options.facts,
        options.goods,
        options.countries,
        options.services,
        options.multiline,
    )


def _trend_choice(options: argparse.Namespace) -> TrendChoice:
    return TrendChoice(
        tuple(options.partners) if options.partners else None, options.fanout
    )


def _connect(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return Database(
        spark, options.url, dict(options.option) | credentials, options.connections
    )


def _load_refreshed_tables(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    tables = (
        refresh.read_published_tables(spark, options.refreshed)
        if options.refreshed
        else {}
    )
    if len(tables) < len(PUBLISHED_TABLES):
        raise SystemExit(
            "--refreshed has to name the output folder of a complete refresh"
        )
    return tables


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    input_options = {
        name: f"CSV file or folder of the {name}"
        for name in ("facts", "goods", "countries", "services")
    }

    refresh_parser = add_command(
        "refresh", _run_refresh, **input_options, output="folder for the six tables"
    )
    refresh_parser.add_argument(
        "--only-changed",
        action="store_true",
        help="keep tables whose inputs have not changed",
    )
    refresh_parser.add_argument(
        "--isolated",
        action="store_true",
        help="the same, and safe beside other runs and readers",
    )

    database_parser = add_command(
        "database",
        _run_database_refresh,
        **input_options,
        url="JDBC URL of the database",
    )
    publish_parser = add_command(
        "publish", _run_publish, url="JDBC URL of the database"
    )
    publish_parser.add_argument(
        "--facts-table",
        default=FACTS_TABLE,
        help="cleaned facts (default: %(default)s)",
    )
    publish_parser.add_argument(
        "--goods-table",
        default=GOODS_TABLE,
        help="cleaned goods (default: %(default)s)",
    )
    for subparser in (database_parser, publish_parser):
        subparser.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            help="JDBC option and its value",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=8,
            help="connections per table (default: %(default)s)",
        )
        subparser.epilog = (
            f"Credentials are read from {' and '.join(CREDENTIAL_VARIABLES.values())}."
        )
    for subparser in (refresh_parser, database_parser, publish_parser):
        subparser.add_argument(
            "--partners",
            nargs=2,
            metavar="CODE",
            help="partners of the trend (default: largest two)",
        )
        subparser.add_argument(
            "--fanout",
            action="store_true",
            help="sum the trend over all pairs of the partners' rows",
        )

    subparser = add_command(
        "reports", _show_reports, refreshed="output folder of a refresh"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )

    add_command(
        "ingest",
        _run_ingest,
        inbox="folder of deliveries",
        output="folder for staged rows and quarantined lines",
    )

    subparser = add_command(
        "watch",
        _run_watch,
        inbox="folder in which files arrive",
        home="folder for progress and tables",
    )
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "--every",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    subparser.add_argument(
        "--csv", action="store_true", help="figures arrive as CSV instead of Parquet"
    )
    subparser.add_argument("--once", action="store_true", help="stop when caught up")
    batch_help = f"most files in one batch (default: {inbox.DELIVERIES_PER_BATCH} deliveries, else all new ones)"
    subparser.add_argument("--files-per-batch", type=int, help=batch_help)
    subparser.add_argument(
        "--refreshed", help="output folder of a refresh, for top-exports and alerts"
    )
    subparser.add_argument(
        "--further-columns",
        help="columns of the figures beyond the seven, as in 'mode string'",
    )
    for csv_subparser in (refresh_parser, database_parser, subparser):
        csv_subparser.add_argument(
            "--multiline",
            action="store_true",
            help="CSV fields of figures may hold line breaks",
        )

    queries = all_queries()
    subparser = add_command(
        "query", _run_query, data="folder with one <table>.parquet per input table"
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.add_argument("--output", help="folder to overwrite with the whole result")
    subparser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    subparser.epilog = "\n".join(
        f"{name}: {query.purpose}" for name, query in queries.items()
    )

    subparser = add_command(
        "expired",
        _list_expired_versions,
        store="output of an isolated refresh, or the tables folder of a job's home",
    )
    subparser.add_argument(
        "--hours",
        type=float,
        default=24,
        help="how long versions stay (default: %(default)s)",
    )
    return parser
