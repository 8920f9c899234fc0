"""Build, query, check and model an election warehouse."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyard.model.fitting import NotEstimableError
from tallyard.plans import ingest, reports, warehouse
from tallyard.session import build_session
from tallyard.sources.candidate_csv import MissingColumnsError
from tallyard.sources.store import TableStore
from tallyard.streaming.sources import COUNT_FILES_PER_BATCH
from tallyard.warehouse.catalog import open_warehouse

_ARGUMENTS = {
    "--delivery": "folder of *.eml.xml count files",
    "--staging": "location of the staging area",
    "--candidates": "the candidate overview, a CSV file",
    "--postcodes": "a GeoPackage with layer postcode6, or a folder of them",
    "--warehouse": "location of the warehouse",
    "--overviews": "folder of candidate overviews of several elections",
    "--names": "text file with one endorsed full name per line",
    "--party": "the party of the what-if candidate",
    "--output": "where the results are stored",
    "--namespace": "the catalog namespace for the tables and the view main",
    "--location": "a staging area, a warehouse or an output",
}

_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
    NotEstimableError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _parser().parse_args(argv)
    if spark is None:
        spark = build_session(options.master)
        spark.sparkContext.setLogLevel("WARN")
    try:
        options.run(spark, options)
    except _USER_ERRORS as error:
        sys.exit(f"tallyard: {error}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage the municipalities of a delivery that are not staged yet."""
    _print_log(
        ingest.ingest_delivery(spark, options.delivery, options.staging, options.packed)
    )


def _recount(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage each municipality's latest count in place of what it had."""
    if options.warehouse:
        paths = options.delivery, options.staging, options.warehouse, options.candidates
        _print_log(warehouse.recount_warehouse(spark, *paths))
    else:
        _print_log(ingest.ingest_recounts(spark, options.delivery, options.staging))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage count files as they arrive."""
    stream_args = options.every, options.prefer, options.files_per_batch
    ingest.watch_delivery(
        spark, options.delivery, options.staging, *stream_args
    ).awaitTermination()


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the seven warehouse tables from the staging area."""
    warehouse.build_warehouse(
        spark, options.staging, options.candidates, options.postcodes, options.warehouse
    )
    _print_folders(TableStore(spark, options.warehouse))


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add newly staged municipalities to the warehouse."""
    recounts_df = warehouse.extend_warehouse(
        spark, options.staging, options.warehouse, options.candidates
    )
    if n_recounts := recounts_df.count():
        print(f"recounts that need a new build: {n_recounts}", file=sys.stderr)
    _print_folders(TableStore(spark, options.warehouse))


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of the warehouse whose keys hold, and quarantine the other rows."""
    quarantine_df = warehouse.clean_warehouse(spark, options.warehouse, options.output)
    counts_df = quarantine_df.groupBy("table_name", "reason").sum("n_rows")
    for table_name, reason, n_rows in sorted(counts_df.collect()):
        print(f"quarantined from {table_name} as {reason}: {n_rows}", file=sys.stderr)
    _print_folders(TableStore(spark, options.output))


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give other tools the warehouse as plain Parquet folders and catalog names."""
    warehouse.make_release(spark, options.warehouse, options.output, options.namespace)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest and build in one go."""
    _ingest(spark, options)
    _build(spark, options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ask the tables and the view main a question."""
    open_warehouse(spark, options.warehouse)
    spark.sql(options.statement).show(options.rows, truncate=False)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the standard reports."""
    _print_folders(reports.write_reports(spark, options.warehouse, options.output))


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the warehouse's keys and stations."""
    _print_folders(reports.write_audit(spark, options.warehouse, options.output))


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate the effect of an endorsement, and save the model."""
    names_df = spark.read.text(options.names).toDF("full_name")
    result_store = reports.analyse_endorsement(
        spark,
        options.warehouse,
        names_df,
        options.party,
        options.position,
        options.output,
    )
    for table_name in ("coefficients", "statistics", "what_if"):
        df = result_store.read(table_name)
        df.show(df.count(), truncate=False)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the candidate overviews of many elections into one table."""
    result_store = ingest.ingest_overviews(spark, options.overviews, options.output)
    for row in result_store.read("incomplete_files").toLocalIterator():
        print(f"skipped {row.path}: it lacks {row.missing_columns}", file=sys.stderr)
    _print_folders(result_store)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that the latest commit at a location no longer needs."""
    for folder in TableStore(spark, options.location).unused_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyard", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *required_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in required_flags:
            subparser.add_argument(flag, required=True, help=_ARGUMENTS[flag])
        return subparser

    build_flags = ("--staging", "--candidates", "--postcodes", "--warehouse")
    for ingest_parser in (
        add_command("run", _run, "--delivery", *build_flags),
        add_command("ingest", _ingest, "--delivery", "--staging"),
    ):
        ingest_parser.add_argument(
            "--packed",
            action="store_true",
            help="keep a new staging area in a few large files",
        )
    recount_parser = add_command("recount", _recount, "--delivery", "--staging")
    recount_parser.add_argument(
        "--warehouse", help="carry the counts into this warehouse as well"
    )
    watch_parser = add_command("watch", _watch, "--delivery", "--staging")
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    watch_parser.add_argument(
        "--prefer", choices=("earliest", "latest"), default="earliest"
    )
    watch_parser.add_argument(
        "--files-per-batch", type=int, default=COUNT_FILES_PER_BATCH
    )
    add_command("build", _build, *build_flags)
    merge_parser = add_command("merge", _merge, "--staging", "--warehouse")
    for update_parser in (merge_parser, recount_parser):
        update_parser.add_argument(
            "--candidates", help="renew the table candidate from this overview"
        )
    add_command("clean", _clean, "--warehouse", "--output")
    add_command("release", _release, "--warehouse", "--output", "--namespace")
    sql_parser = add_command("sql", _sql, "--warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    add_command("report", _report, "--warehouse", "--output")
    add_command("audit", _audit, "--warehouse", "--output")
    analyse_parser = add_command(
        "analyse", _analyse, "--warehouse", "--names", "--party", "--output"
    )
    analyse_parser.add_argument(
        "--position", type=int, required=True, help="their list position"
    )
    add_command("archive", _archive, "--overviews", "--output")
    add_command("unused", _unused, "--location")
    return parser


def _print_log(log_df: DataFrame) -> None:
    for row in log_df.filter("status = 'rejected'").toLocalIterator():
        print(f"rejected {row.path}: {row.reason}", file=sys.stderr)
    for status, n_files in sorted(log_df.groupBy("status").count().collect()):
        print(f"{status}: {n_files}")


def _print_folders(store: TableStore) -> None:
    for table_name in store.names:
        print(f"{table_name}: {' '.join(store.folders(table_name))}")
