"""The command line: run a load from a settings file, or run one of the ready-made queries."""

import argparse
import difflib
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tripmill.catalog import PACKAGES, get_all_queries, get_package_queries
from tripmill.errors import SettingsError, TripmillError
from tripmill.plans.job import Job
from tripmill.plans.settings import load_settings
from tripmill.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (TripmillError, AnalysisException) as error:
        print(f"tripmill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    load_parser = subparsers.add_parser(
        "load", help="ingest, clean, transform and load as a settings file says"
    )
    load_parser.add_argument("settings", help="path of a TOML file")
    load_parser.add_argument(
        "--run-id", help="name of the run; that of a stopped run resumes it"
    )
    load_parser.add_argument(
        "--replace",
        action="store_true",
        help="run all stages of that run anew instead of resuming it",
    )
    load_parser.set_defaults(command=_run_load)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query_parser.add_argument("name", help="see the list command")
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, 20 rows are shown",
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="show the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run_load(arguments: argparse.Namespace) -> None:
    settings = load_settings(arguments.settings)
    job = Job(
        _get_or_create_session(arguments),
        settings,
        arguments.run_id,
        replace=arguments.replace,
    )
    job.run()
    job.outputs().orderBy("step").show(truncate=False)


def _query(arguments: argparse.Namespace) -> None:
    queries = get_all_queries()
    if arguments.name not in queries:
        suggestions = difflib.get_close_matches(arguments.name, queries, cutoff=0)
        raise SettingsError(
            f"there is no query {arguments.name}; the nearest are {', '.join(suggestions)}"
        )
    result_df = queries[arguments.name](
        _get_or_create_session(arguments), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _list_queries(arguments: argparse.Namespace) -> None:
    for package in PACKAGES:
        print(f"\n{package}")
        for name, query in get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in arguments.conf)
    }
    return SparkSession.getActiveSession() or build_session(arguments.master, conf)
