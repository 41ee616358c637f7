"""The command line: ``python -m curbflow COMMAND``."""

import logging
import os
import signal
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from urllib.parse import parse_qsl

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.months import FIRST_MONTH, checked_month
from curbflow.operators.constraints import MALFORMED
from curbflow.operators.inference import MAX_TABLE_COLUMNS
from curbflow.plans import files, for_hire, monthly, questions, transfers, warehouse
from curbflow.plans.daily_totals import DailyTotals
from curbflow.ready_made import discover_dataset_jobs
from curbflow.session import build_session
from curbflow.sources.database import Database
from curbflow.sources.lines import NoFilesError, archive_lines, read_lines
from curbflow.sources.topics import KafkaTopics, RenamedTopics, TopicFolder, Topics
from curbflow.streaming import (
    archiving,
    bases,
    chain,
    cleaning,
    contested,
    feeds,
    landing,
    publishing,
    rides,
    windows,
)
from curbflow.streaming.job import TRIGGER_INTERVAL, StreamJob

KAFKA_PREFIX = "kafka://"
PASSWORD_ENV_VAR = "CURBFLOW_DATABASE_PASSWORD"

# Tables must outlive one command, so the commands that use them ask for a lasting catalog.
PERSISTENT_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}

STREAM_JOBS = {
    "tail": feeds.run_tail,
    "parse-green": lambda job, source: feeds.run_parser(job, source, feeds.GREEN),
    "parse-fhv": lambda job, source: feeds.run_parser(job, source, feeds.FHV),
    "dead-letters": cleaning.run_dead_letters,
    "hourly-pickups": windows.run_hourly_pickups,
    "sliding-revenue": windows.run_sliding_revenue,
    "base-status": bases.run_base_status,
    "active-bases": bases.run_active_bases,
    "sessions": bases.run_sessions,
    "contested": contested.run_contested_rides,
    "archive": archiving.run_archive,
}
TOPIC_WRITING_JOBS = {
    "merge": rides.run_merge,
    "popularity": rides.run_popularity,
    "fan-out": rides.run_fan_out,
    "deduplicate": cleaning.run_deduplication,
}


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return key, value


POSITIONAL_ARGS = {
    "source": {"help": "a CSV file, a folder tree of them, or a line archive"},
    "sources": {"type": _pair, "nargs": "+", "metavar": "TOPIC=SOURCE"},
    "zones": {"help": "the source of the zone files"},
    "trips": {"help": "the source of the green trip files"},
    "month": {"type": checked_month, "help": "YYYY-MM"},
    "table": {"help": "a table name, with or without its database"},
    "statement": {},
    "url": {"help": f"a JDBC URL; the password is taken from {PASSWORD_ENV_VAR}"},
    "files": {
        "nargs": "+",
        "help": "CSV files of any name, plain or gzipped, or folders of them",
    },
    "topics": {"help": f"{KAFKA_PREFIX}HOST:PORT[?OPTION=VALUE&...] or a topic folder"},
    "folder": {"help": "where the job keeps its results and its progress"},
    "job": {"choices": [*TOPIC_WRITING_JOBS, *STREAM_JOBS]},
}


def load_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load zone and green trip files with types and keys enforced, and list the refused files."""
    return warehouse.load_warehouse(
        spark, args.zones, args.trips, _build_warehouse(args), args.keep_good_records
    )


def merge_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a newer zone lookup into the zone table, and list the zones that changed."""
    merged, _ = warehouse.merge_zones(spark, args.source, _build_warehouse(args))
    return merged.filter("outcome != 'unchanged'")


def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the four standing questions from the warehouse."""
    asked = questions.Questions(args.day_of_year, args.date, args.zone, args.top)
    return questions.answer_questions(
        spark.table(args.trip_table), spark.table(args.zone_table), asked
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one Spark SQL statement over the stored tables."""
    return spark.sql(args.statement)


def load_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace one month of the yellow table with its files, and list their malformed records."""
    found = monthly.load_months(
        spark, args.source, args.table, [args.month], store_malformed=True
    )
    return found[args.month].malformed


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load every yellow month that is due and not yet loaded. Malformed lines go to TABLE_malformed."""
    monthly.backfill(
        spark, args.source, args.table, args.now or datetime.now(), args.start
    )


def daily_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the daily yellow totals, or refresh them after one month was loaded."""
    totals = DailyTotals(spark, args.table, args.folder)
    if args.month:
        totals.refresh(args.month)
    else:
        totals.rebuild()
    return totals.read()


def rebuild_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate a table from any CSV files with inferred types, and list their malformed records."""
    return monthly.rebuild_table(
        read_lines(spark, args.source), args.table, args.max_columns
    ).malformed


def load_for_hire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the for-hire table with the records of its files, and list the malformed ones."""
    return for_hire.load_fhv_trips(
        spark, args.source, args.table, args.allow_empty
    ).malformed


def load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a table of a SQL database with one yellow month, and list its malformed records."""
    return monthly.load_database_table(
        spark,
        args.source,
        _build_database(args),
        args.month,
        args.table,
        args.index,
        args.allow_empty,
    ).malformed


def to_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace a table of a SQL database with any CSV files, and list their malformed records."""
    options = args.allow_empty, args.max_columns
    return transfers.load_files(
        spark, args.files, _build_database(args), args.table, *options
    ).malformed


def append_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append CSV files to a table of a SQL database, and list refused files and malformed records."""
    refused, intake = transfers.append_files(
        spark, args.files, _build_database(args), args.table
    )
    return refused.unionByName(
        intake.malformed.withColumn("fault", F.lit(MALFORMED)), allowMissingColumns=True
    )


def from_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the monthly tables of a SQL database into the yellow table, and list each month's rows."""
    copied = transfers.copy_months(
        spark, _build_database(args), args.table, args.prefix
    )
    return spark.createDataFrame(list(copied.items()), "source_month string, rows long")


def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the columns and inferred types of CSV files."""
    return files.profile_source(spark, args.source, args.sample).orderBy(
        "file_path", "column_no"
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Unpack CSV files once into a line archive that all other commands can read."""
    archive_lines(spark, args.source, args.archive)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the records of CSV files as messages."""
    publishing.publish_files(
        spark, dict(args.sources), _build_topics(spark, args.to), args.limit, args.keyed
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job over the live feeds."""
    job = _build_stream_job(spark, args)
    source = _build_topics(spark, args.topics, args.rename)
    if args.job in TOPIC_WRITING_JOBS:
        return TOPIC_WRITING_JOBS[args.job](
            job, source, args.to and _build_topics(spark, args.to, args.rename)
        )
    options = {
        "tail": {"topics": tuple(args.follow)},
        "contested": {"lanes": args.lanes},
        "archive": {"keep_days": args.keep_days},
    }
    return STREAM_JOBS[args.job](job, source, **options.get(args.job, {}))


def count_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop resent rides, merge the clean topics, and keep a count of rides per pickup id."""
    names = chain.TopicNames(
        *(getattr(args, name.name) for name in fields(chain.TopicNames))
    )
    target = args.to and _build_topics(spark, args.to)
    return chain.run_chain(
        _build_stream_job(spark, args), _build_topics(spark, args.topics), target, names
    )


def count_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish files as they appear and keep a count of their rides per pickup id."""
    return rides.run_files_to_popularity(
        _build_stream_job(spark, args), dict(args.sources)
    )


def top_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a live top list of pickup zones, named from the warehouse."""
    zones = spark.table(args.zone_table)
    return rides.run_top_zones(
        _build_stream_job(spark, args),
        _build_topics(spark, args.topics),
        zones,
        args.top,
    )


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load monthly yellow files as they land in a folder."""
    trips = landing.run_file_ingest(
        _build_stream_job(spark, args), args.source, args.table, args.start
    )
    return landing.summarise_landed(trips)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Do one ready-made run over a dataset folder."""
    return discover_dataset_jobs()[args.name](spark, args.data_dir)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="curbflow", description="Load, check, stream and analyse trip records."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made runs.")

    def command(
        action: Callable, *positionals: str, tables: bool = False
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(
            action=action, settings=PERSISTENT_CATALOG_CONFIG if tables else {}
        )
        for positional in positionals:
            added.add_argument(positional, **POSITIONAL_ARGS[positional])
        added.add_argument(
            "--conf", type=_pair, action="append", default=[], help="a Spark KEY=VALUE"
        )
        added.add_argument(
            "--output", help="store the result as Parquet here instead of printing it"
        )
        added.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        return added

    _add_warehouse_commands(command)
    _add_load_commands(command)
    _add_stream_commands(command)

    command(describe, "source").add_argument(
        "--sample", type=int, help="records to look at per file"
    )
    command(archive, "source").add_argument(
        "archive", help="a new path that ends in .parquet"
    )
    running = command(run)
    running.add_argument(
        "name",
        choices=discover_dataset_jobs(),
        metavar="name",
        help="see the command list",
    )
    running.add_argument(
        "data_dir", help="a folder of the Parquet tables that the README describes"
    )
    return parser


def _add_warehouse_commands(command: Callable[..., ArgumentParser]) -> None:
    loading = command(load_warehouse, "zones", "trips", tables=True)
    loading.add_argument(
        "--keep-good-records",
        action="store_true",
        help="refuse records, not trip files",
    )
    asking = command(answer, tables=True)
    asking.add_argument("--day-of-year", type=int, default=questions.DAY_OF_YEAR)
    asking.add_argument(
        "--date", type=date.fromisoformat, default=questions.PICKUP_DATE
    )
    asking.add_argument("--zone", default=questions.PICKUP_ZONE)
    asking.add_argument("--top", type=int, default=questions.TOP_COUNT)
    for added in (loading, asking, command(merge_zones, "source", tables=True)):
        added.add_argument("--zone-table", default=warehouse.Warehouse.zones)
        added.add_argument("--trip-table", default=warehouse.Warehouse.trips)
    command(sql, "statement", tables=True)


def _add_load_commands(command: Callable[..., ArgumentParser]) -> None:
    catching_up = command(backfill, "source", tables=True)
    catching_up.add_argument("--start", type=checked_month, default=FIRST_MONTH)
    catching_up.add_argument(
        "--now", type=datetime.fromisoformat, help="default: this machine's clock"
    )
    totalling = command(daily_totals, "folder", tables=True)
    totalling.add_argument(
        "--month", type=checked_month, help="the month that was loaded"
    )
    for added in (
        command(load_month, "source", "month", tables=True),
        catching_up,
        totalling,
    ):
        added.add_argument("--table", default="yellow_trip")
    rebuilding = command(rebuild_table, "source", "table", tables=True)
    hiring = command(load_for_hire, "source", tables=True)
    hiring.add_argument("--table", default="fhv_trip")

    exporting = command(load_database, "source", "month", "url")
    exporting.add_argument("--table", help="default: yellow_taxi_YYYY_MM")
    exporting.add_argument(
        "--index", action="store_true", help="add each record's position in its file"
    )
    inferring = command(to_database, "url", "table", "files")
    copying = command(from_database, "url", "table", tables=True)
    copying.add_argument("--prefix", default=transfers.MONTHLY_TABLE_PREFIX)
    for added in (
        exporting,
        inferring,
        command(append_database, "url", "table", "files"),
        copying,
    ):
        added.add_argument("--user")
        added.add_argument("--connections", type=int, default=Database.connections)
    for added in (hiring, exporting, inferring):
        added.add_argument(
            "--allow-empty", action="store_true", help="without files, empty the table"
        )
    for added in (rebuilding, inferring):
        added.add_argument(
            "--max-columns",
            type=int,
            default=MAX_TABLE_COLUMNS,
            help="fail on more names",
        )


def _add_stream_commands(command: Callable[..., ArgumentParser]) -> None:
    publishing_files = command(publish, "sources")
    publishing_files.add_argument("--to", required=True, **POSITIONAL_ARGS["topics"])
    publishing_files.add_argument(
        "--limit", type=int, help="only this many records from the top of a file"
    )
    publishing_files.add_argument(
        "--no-keys", dest="keyed", action="store_false", help="spread them evenly"
    )

    streaming = command(stream, "job", "topics", "folder")
    streaming.add_argument(
        "--to", help="where a job that writes topics puts them; default: its folder"
    )
    streaming.add_argument(
        "--rename",
        type=_pair,
        action="append",
        metavar="TOPIC=NAME",
        help="use NAME instead",
    )
    streaming.add_argument(
        "--follow", nargs="+", default=feeds.FEED_TOPICS, help="the topics for tail"
    )
    streaming.add_argument(
        "--lanes",
        type=int,
        help="for contested, share every zone among this many tasks",
    )
    streaming.add_argument(
        "--keep-days", type=int, default=archiving.RETENTION_DAYS, help="for archive"
    )
    chaining = command(count_clean, "topics", "folder")
    chaining.add_argument(
        "--to", help="a broker for the written topics; default: the job's folder"
    )
    for name in fields(chain.TopicNames):
        chaining.add_argument(
            f"--{name.name.replace('_', '-')}", default=name.default, metavar="TOPIC"
        )
    ranking = command(top_zones, "topics", "folder", tables=True)
    ranking.add_argument("--zone-table", default=warehouse.Warehouse.zones)
    ranking.add_argument("--top", type=int, default=questions.TOP_COUNT)
    watching = command(watch, "source", "table", "folder", tables=True)
    watching.add_argument("--start", type=checked_month, default=FIRST_MONTH)
    for added in (
        streaming,
        chaining,
        ranking,
        watching,
        command(count_files, "sources", "folder"),
    ):
        added.add_argument(
            "--interval", default=TRIGGER_INTERVAL, help="the time between batches"
        )
        mode = added.add_mutually_exclusive_group()
        mode.add_argument(
            "--drain", action="store_true", help="end once the input is used up"
        )
        mode.add_argument(
            "--peek",
            action="store_true",
            help="only show what the job has stored so far",
        )
        added.add_argument(
            "--display", type=int, default=0, help="rows to print of every batch"
        )


def _build_warehouse(args: Namespace) -> warehouse.Warehouse:
    return warehouse.Warehouse(args.zone_table, args.trip_table)


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    return StreamJob(
        spark, args.folder, args.interval, args.drain, args.display, args.peek
    )


def _build_database(args: Namespace) -> Database:
    return Database(
        args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.connections
    )


def _build_topics(
    spark: SparkSession, address: str, renamed: Sequence[tuple[str, str]] | None = None
) -> Topics:
    if renamed:
        return RenamedTopics(_build_topics(spark, address), dict(renamed))
    if address.startswith(KAFKA_PREFIX):
        servers, _, options = address.removeprefix(KAFKA_PREFIX).partition("?")
        return KafkaTopics(spark, servers, dict(parse_qsl(options)))
    return TopicFolder(spark, address)


def _write_or_show(result: DataFrame | None, args: Namespace) -> None:
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in discover_dataset_jobs().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbflow").setLevel(logging.INFO)
    try:
        _write_or_show(
            args.action(build_session({**args.settings, **dict(args.conf)}), args), args
        )
    except AnalysisException as error:
        sys.exit(f"curbflow: {error.getMessage()}")
    except NoFilesError as error:
        sys.exit(f"curbflow: {error}")
    except KeyboardInterrupt:
        sys.exit(128 + signal.SIGINT)
