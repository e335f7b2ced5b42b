"""Publish, merge and analyse spreadsheets of monthly price indexes."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from indexframe.config import STANDARD_CONFIG, Config, load_config
from indexframe.jobs import ingest
from indexframe.jobs.handouts import export_workbook_csvs
from indexframe.jobs.incremental import IncrementalPublisher
from indexframe.jobs.merge import merge_workbooks
from indexframe.jobs.publish import TABLES, publish_locations
from indexframe.plans.catalogue import get_all_queries, describe_query, parse_parameters
from indexframe.session import build_session
from indexframe.sinks.files import write_parquet
from indexframe.sources.lookups import read_lookup, read_lookup_folder
from indexframe.sources.old_reports import read_report_folder
from indexframe.sources.workbooks import read_workbooks
from indexframe.streaming.downloads import publish_folder

_WORKBOOKS_HELP = "an XLSX file, a folder of them, or a .parquet table of them"
_LOOKUP_HELP = "a .csv file or a Parquet table"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return
    if args.command == "describe":
        print(describe_query(get_all_queries()[args.name]))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if args.save:
        result = write_parquet(result, f"{args.save}/result")
    result.show(args.show, truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write three long tables and two wide reports for every workbook."""
    lookup_paths = args.group_lookup, args.food_lookup
    return publish_locations(
        spark, args.input, *lookup_paths, args.output, args.tables, args.config
    )


def _export_csvs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the three long tables as separate CSV files for each workbook."""
    group_labels = read_lookup(spark, args.group_lookup, "groups")
    food_labels = read_lookup(spark, args.food_lookup, "foods")
    workbooks = read_workbooks(spark, args.input)
    return export_workbook_csvs(
        workbooks, group_labels, food_labels, args.output, args.config.layout
    )


def _publish_incremental(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the workbooks that arrived since the last run to the stored long tables."""
    publisher = IncrementalPublisher(spark, args.output, args.config.layout)
    labels = read_lookup(spark, args.group_lookup, "groups")
    run_no = publisher.run(read_workbooks(spark, args.input), labels)
    return publisher.read("ledger").filter(f"run_no = {run_no}")


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge workbooks into the stored table of each area's latest values."""
    workbooks = read_workbooks(spark, args.input)
    return merge_workbooks(workbooks, args.output, args.batch, args.config.layout)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream arriving workbooks into one long table."""
    return publish_folder(
        spark, args.input, args.output, args.config.layout, args.interval
    )


def _check_intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Accept or quarantine each workbook."""
    return ingest.check_intake(
        read_workbooks(spark, args.input), args.output, args.config.layout
    )


def _scan_cells(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode sheets into a table of cells."""
    sheet_names = args.sheets or args.config.layout.sheet_names
    return ingest.scan_workbooks(
        read_workbooks(spark, args.input), sheet_names, args.output
    )


def _scan_lookups(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read lookup files and list those that are malformed."""
    return ingest.scan_lookups(read_lookup_folder(spark, args.input), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill long-format series from historical wide reports."""
    return ingest.backfill_reports(read_report_folder(spark, args.input), args.output)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the listed queries on an archive."""
    query = get_all_queries()[args.name]
    parameters = parse_parameters(query, args.parameters)
    if "output" in inspect.signature(query).parameters:
        parameters["output"] = args.output
    return query(spark, args.input, **parameters)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="indexframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, input_help: str, needs_output: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument(
            "--output", required=needs_output, help="folder for the job's files"
        )
        subparser.add_argument(
            "--save", help="folder in which to store the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    def add_workbook_command(
        name: str, handler: Callable, input_help: str = _WORKBOOKS_HELP
    ) -> ArgumentParser:
        subparser = add_command(name, handler, input_help)
        subparser.add_argument(
            "--config",
            type=_parse_config_arg,
            default=STANDARD_CONFIG,
            help="TOML file of layouts",
        )
        return subparser

    publish_parser = add_workbook_command("publish", _publish)
    publish_parser.add_argument(
        "--group-lookup", help=f"for the groups tables: {_LOOKUP_HELP}"
    )
    publish_parser.add_argument(
        "--food-lookup", help=f"for the foods tables: {_LOOKUP_HELP}"
    )
    publish_parser.add_argument(
        "--tables", nargs="+", choices=TABLES, default=TABLES, help="default: all"
    )
    export_parser = add_workbook_command("hand-out", _export_csvs)
    export_parser.add_argument("--group-lookup", required=True, help=_LOOKUP_HELP)
    export_parser.add_argument("--food-lookup", required=True, help=_LOOKUP_HELP)
    incremental_parser = add_workbook_command("publish-new", _publish_incremental)
    incremental_parser.add_argument("--group-lookup", required=True, help=_LOOKUP_HELP)
    merge_parser = add_workbook_command("merge", _merge)
    merge_parser.add_argument(
        "--batch", required=True, help="name under which the batch is recorded"
    )
    watch_parser = add_workbook_command(
        "watch", _watch, "a folder in which XLSX files arrive"
    )
    watch_parser.add_argument(
        "--interval", help="keep watching at this interval, such as '1 minute'"
    )
    add_workbook_command("intake", _check_intake)
    cells_parser = add_workbook_command("cells", _scan_cells)
    cells_parser.add_argument(
        "--sheets", nargs="+", help="exact names; default: the two index sheets"
    )
    add_command("lookups", _scan_lookups, "a folder of CSV lookups")
    add_command("backfill", _backfill, "a folder of wide CSV reports")
    query_parser = add_command(
        "query", _run_query, "the folder of an archive", needs_output=False
    )
    query_parser.add_argument(
        "name", choices=list(get_all_queries()), metavar="name", help="see 'list'"
    )
    query_parser.add_argument(
        "parameters", nargs="*", default=(), help="such as base_year=2023"
    )
    subparsers.add_parser("list", help="List the queries.")
    describe_parser = subparsers.add_parser(
        "describe", help="Explain one query and its parameters."
    )
    describe_parser.add_argument(
        "name", choices=list(get_all_queries()), metavar="name", help="see 'list'"
    )
    return parser


def _parse_config_arg(path: str) -> Config:
    try:
        return load_config(path)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
