"""Command-line interface. Run with ``python -m tieout``, or ``spark-submit tieout/__main__.py`` on a cluster."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout import queries
from tieout.functions.similarity import DEFAULT_THRESHOLD
from tieout.operators.name_index import NameIndex
from tieout.plans.reconciliation import STAGE_TABLE, reconcile, reconcile_workbooks
from tieout.session import build_session
from tieout.sources.exports import read_export
from tieout.sources.formats import FORMATS
from tieout.sources.layouts import LAYOUTS
from tieout.sources.results import Result
from tieout.sources.workbooks import workbook_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the paths of its output tables."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    spark = build_session()
    result = (
        _reconcile(spark, options)
        if options.command == "reconcile"
        else _run_query(spark, options)
    )
    for name in result.names:
        print(f"{name}: {result.path(name)}")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`tieout.queries` that take ``spark`` and ``folder`` first, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "folder"]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> Result:
    layouts = tuple(
        layout.with_headers(
            **{
                column: header
                for kind, column, header in options.header
                if kind == layout.kind
            }
        )
        for layout in LAYOUTS
    )
    paths = (options.usage, options.roles, options.crm)
    common_args = (options.result, options.threshold, options.output_format)
    index = NameIndex(spark, options.name_index) if options.name_index else None
    if options.input_format == "xlsx":
        workbook_dfs = (
            workbook_files(spark, path, layout.kind)
            for path, layout in zip(paths, layouts)
        )
        return reconcile_workbooks(
            *workbook_dfs, *common_args, layouts=layouts, index=index
        )
    export_dfs = (
        read_export(spark, path, options.input_format, not options.one_line_per_row)
        for path in paths
    )
    return reconcile(
        *(layout.rename(df) for df, layout in zip(export_dfs, layouts)),
        *common_args,
        index=index,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> Result:
    df = discover_queries()[options.query](spark, options.exports)
    return Result(spark, options.result).save(
        {STAGE_TABLE: df}, file_format=options.output_format
    )


def _header(text: str) -> tuple[str, str, str]:
    qualified_column, _, header = text.partition("=")
    kind, _, column = qualified_column.partition(".")
    if not header or not any(
        layout.kind == kind and column in layout.headers for layout in LAYOUTS
    ):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form usage.account_id=Header"
        )
    return kind, column, header


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--result",
        required=True,
        help="the folder to save to; its earlier result is replaced",
    )
    output_parser.add_argument("--output-format", choices=FORMATS, default="parquet")

    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile product usage with a CRM."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    reconcile_parser = subparsers.add_parser(
        "reconcile",
        parents=[output_parser],
        help="write the tables Accounts and Contacts",
    )
    for layout in LAYOUTS:
        reconcile_parser.add_argument(
            f"--{layout.kind}",
            required=True,
            help=f"the {layout.kind} export: a file, folder or glob",
        )
    reconcile_parser.add_argument(
        "--input-format",
        choices=("xlsx", "parquet", "csv", "json", "orc"),
        default="xlsx",
    )
    reconcile_parser.add_argument(
        "--one-line-per-row",
        action="store_true",
        help="no CSV value holds a line break, which saves a pass over the files",
    )
    reconcile_parser.add_argument(
        "--name-index",
        metavar="FOLDER",
        help="keep the CRM's name index in this folder, so that later runs prepare only the names that are new",
    )
    reconcile_parser.add_argument(
        "--threshold",
        type=int,
        choices=range(101),
        default=DEFAULT_THRESHOLD,
        metavar="0..100",
        help="the lowest name score that counts as a match (default: %(default)s)",
    )
    reconcile_parser.add_argument(
        "--header",
        type=_header,
        action="append",
        default=[],
        metavar="EXPORT.COLUMN=HEADER",
        help="a header that your export words differently; may be repeated",
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser],
        help="run one query and save its rows as the table Result",
    )
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--exports", required=True, help="the folder of the export tables"
    )
    subparsers.add_parser("list", help="list the queries")
    return parser
