"""Command-line interface: `python -m dialmart <query> --data <folder> ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from types import ModuleType

from dialmart.academy import queries as academy
from dialmart.calls import queries as calls
from dialmart.extracts import queries as extracts
from dialmart.models import queries as models
from dialmart.plans import queries as plans
from dialmart.quality import queries as quality
from dialmart.reports import queries as reports
from dialmart.session import build_session
from dialmart.sources.files import FILE_FORMATS, write_files
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming import queries as streaming

_MODULES = (plans, calls, academy, streaming, quality, reports, models, extracts)


def discover_queries(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Return the public query functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one query, and write its result to a new directory or show its first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    query, output, file_format = (
        options.pop(name) for name in ("query", "output", "format")
    )
    database = options.pop("database", None)
    location = options.pop("location", None)

    spark = build_session()
    if database:
        options["warehouse"] = Warehouse.open(spark, database, location)
    result = query(spark, **options)
    if output:
        write_files(result, output, file_format)
    else:
        result.show()


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dialmart")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries(modules).items():
        summary = inspect.getdoc(query).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the data folder"
        )
        subparser.add_argument("--output", help="new folder for the result")
        subparser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "warehouse":
        parser.add_argument(
            "--database", help="where to keep the tables (default: a scratch one)"
        )
        parser.add_argument("--location", help="the folder of that database")
        return
    kwargs_by_type = {
        datetime: {"type": _instant},
        bool: {"action": argparse.BooleanOptionalAction},
        Sequence[str]: {"nargs": "*"},
    }
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help="default: %(default)s",
        **kwargs_by_type.get(parameter.annotation, {"type": parameter.annotation}),
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
