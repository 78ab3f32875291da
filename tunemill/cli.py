"""Command-line interface: ``python -m tunemill JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tunemill.operators.skew import MAX_TASKS
from tunemill.plans import (
    loads,
    lookups,
    matching,
    matrices,
    models,
    networks,
    planning,
    release,
    reports,
    responses,
    similarities,
    upkeep,
)
from tunemill.session import build_session
from tunemill.sources import folders
from tunemill.sources.database import import_database
from tunemill.sources.outputs import Outputs
from tunemill.sources.schemas import INPUT_TABLES
from tunemill.sources.store import Store
from tunemill.sources.tables import DataDir, find_table_paths
from tunemill.streaming import backlog, monitors
from tunemill.streaming import loads as stream_loads
from tunemill.streaming.landing import Landing, get_stream_status

log = logging.getLogger(__name__)

# Kept small because Parquet data expands several times over when decoded and shuffled.
INPUT_BYTES_PER_PARTITION = 32 * 2**20

_MODULES = (
    loads,
    responses,
    planning,
    matrices,
    similarities,
    matching,
    upkeep,
    lookups,
    release,
    reports,
    networks,
    models,
    stream_loads,
    monitors,
    backlog,
)


def _find_functions_by_params(*leading_params: str) -> dict[str, Callable]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if tuple(inspect.signature(function).parameters)[: len(leading_params)]
        == leading_params
    }


JOBS = _find_functions_by_params("spark", "data_dir")
STREAMS = _find_functions_by_params("landing")


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and stream, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tunemill", description="Load crawled music data and analyse it on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, function in (JOBS | STREAMS).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            action="append",
            required=True,
            help="folder of tables; may be repeated",
        )
        subparser.add_argument(
            "--output", required=True, help="folder for all that the job writes"
        )
        for option in _get_job_options(function):
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=type(option.default),
                default=option.default,
                help="default: %(default)s",
            )
        if name in STREAMS:
            subparser.add_argument(
                "--landing", required=True, help="folder in which response files land"
            )
            subparser.add_argument(
                "--interval", help="keep running with this trigger, such as '1 minute'"
            )
            subparser.add_argument("--max-files-per-batch", type=int)

    summary = inspect.getdoc(import_database).splitlines()[0]
    subparser = subparsers.add_parser(
        "import_database", help=summary, description=summary
    )
    subparser.add_argument("--url", required=True, help="JDBC address of the database")
    subparser.add_argument("--output", required=True, help="folder for the tables")
    subparser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME[=SOURCE]",
        help="default: all four",
    )
    subparser.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the password",
    )

    summary = "Fetch stored comments or users by key, through the indexes that stored_key_lookup keeps."
    subparser = subparsers.add_parser("lookup", help=summary, description=summary)
    subparser.add_argument(
        "--output",
        required=True,
        help="output folder of stored_key_lookup; it is only read",
    )
    subparser.add_argument("--by", required=True, choices=lookups.TABLE_OF_KEY)
    keys_group = subparser.add_mutually_exclusive_group(required=True)
    keys_group.add_argument("--keys", nargs="+", type=int)
    keys_group.add_argument(
        "--keys-from", help="Parquet table with a column named as in --by"
    )
    subparser.add_argument(
        "--save", help="new folder for all rows; without it the first 20 are shown"
    )

    summary = (
        "Print, as JSON, the last batch of every stream and whether it has stopped."
    )
    subparser = subparsers.add_parser("status", help=summary, description=summary)
    subparser.add_argument(
        "--output", required=True, help="output folder of the streams; it is only read"
    )
    return parser


def estimate_shuffle_partitions(spark: SparkSession, data_dir: DataDir) -> int:
    """Estimate the shuffle partition count from the largest input table. AQE coalesces any excess partitions."""
    table_sizes = (
        sum(
            folders.size(spark, path)
            for path in find_table_paths(spark, data_dir, name)
        )
        for name in INPUT_TABLES
    )
    return min(
        max(
            max(table_sizes) // INPUT_BYTES_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        ),
        MAX_TASKS,
    )


def _import_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source_tables = {
        name: source or name
        for name, _, source in (table.partition("=") for table in arguments.table)
    }
    properties = (
        json.loads(arguments.properties.read_bytes()) if arguments.properties else None
    )
    for name, n_rows in import_database(
        spark, arguments.url, arguments.output, source_tables, properties
    ).items():
        log.info("%s: %d rows copied", name, n_rows)


def _look_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.keys:
        keys_df = spark.createDataFrame(arguments.keys, "bigint").toDF(arguments.by)
    else:
        keys_df = spark.read.parquet(arguments.keys_from)
    result = lookups.lookup_rows(
        Outputs(spark, arguments.output), arguments.by, keys_df
    )
    if arguments.save:
        result.rows.write.parquet(arguments.save)
    else:
        result.rows.orderBy(arguments.by, "id").show(truncate=False)
    log.info(
        "%d of %d keys found by reading %d rows",
        result.keys_found,
        result.keys_asked,
        result.rows_read,
    )


def _print_status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(json.dumps(get_stream_status(Outputs(spark, arguments.output)), indent=2))


_UTILITY_COMMANDS = {
    "import_database": _import_tables,
    "lookup": _look_up,
    "status": _print_status,
}


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command. A job's result is saved as the next version of ``results/<job>``."""
    if arguments.command in _UTILITY_COMMANDS:
        _UTILITY_COMMANDS[arguments.command](spark, arguments)
        return
    if arguments.command in STREAMS:
        store = Store(spark, arguments.input, arguments.output)
        landing = Landing(
            store, arguments.landing, arguments.interval, arguments.max_files_per_batch
        )
        landing.run(STREAMS[arguments.command])
        return
    job = JOBS[arguments.command]
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = arguments.output
    results_table = Outputs(spark, arguments.output).versions(
        "results", arguments.command
    )
    written_df = results_table.write(job(spark, arguments.input, **options))
    log.info(
        "%s: %d rows in %s",
        arguments.command,
        written_df.count(),
        results_table.latest_folder(),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the command in a new Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tunemill").setLevel(logging.INFO)
    with build_session(f"tunemill {arguments.command}") as spark:
        if "input" in arguments and not spark.sparkContext.getConf().contains(
            "spark.sql.shuffle.partitions"
        ):
            spark.conf.set(
                "spark.sql.shuffle.partitions",
                estimate_shuffle_partitions(spark, arguments.input),
            )
        run(spark, arguments)
