"""Command-line interface to list the queries, or run one and print or write its result."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from tallymill.analyses import queries as analyses
from tallymill.audits import queries as audits
from tallymill.incremental import queries as incremental
from tallymill.learning import queries as learning
from tallymill.plans import build, catalog, export, integrity, quarantine, staging
from tallymill.reports import queries as reports
from tallymill.session import get_session
from tallymill.settings import Settings
from tallymill.sources import queries as sources
from tallymill.sources.books import Books
from tallymill.sources.connections import Connection, Sources
from tallymill.sources.stores import Catalog, Folder
from tallymill.streaming import queries as streaming

Query = Callable[..., DataFrame]

_MODULES = (
    build,
    catalog,
    integrity,
    quarantine,
    export,
    staging,
    sources,
    reports,
    audits,
    analyses,
    learning,
    incremental,
    streaming,
)
_CATALOG_PREFIX = "catalog:"
_LOCATION_HELP = (
    "where the tables are kept; without a target they are gone when the run ends"
)


def available_queries() -> dict[str, Query]:
    """Return all public ``(spark, source, ...) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                signature = inspect.signature(function)
                takes_source = list(signature.parameters)[:2] == ["spark", "source"]
                if takes_source and signature.return_annotation is DataFrame:
                    queries[name] = function
    return queries


def read_config(path: str) -> tuple[Sources, Settings]:
    """Load the ``[[connections]]`` and ``[settings]`` sections of a TOML file."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    settings = Settings(**config.pop("settings", {}))
    connections = [
        _build_connection(**entry) for entry in config.pop("connections", [])
    ]
    return Sources(connections, **config), settings


def _build_connection(location: str, **options: Any) -> Connection:
    store = _parse_location(location)
    if isinstance(store, str):
        folder_fields = [
            field.name for field in dataclasses.fields(Folder) if field.name in options
        ]
        store = Folder(store, **{name: options.pop(name) for name in folder_fields})
    return Connection(store, **options)


def _parse_location(location: str) -> Catalog | str:
    is_catalog = location.startswith(_CATALOG_PREFIX)
    return Catalog(location.removeprefix(_CATALOG_PREFIX)) if is_catalog else location


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a query parameter, inferring its type from the default or annotation."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.annotation is datetime and default is parameter.empty:
        parser.add_argument(
            flag, type=datetime.fromisoformat, required=True, help="UTC by default"
        )
    elif default is None or default is parameter.empty:
        converter = (
            _parse_location if Catalog in get_args(parameter.annotation) else str
        )
        parser.add_argument(
            flag, type=converter, required=default is not None, help=_LOCATION_HELP
        )
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help="default: %(default)s"
        )
    elif isinstance(default, date | datetime | int | float | str):
        converter = getattr(type(default), "fromisoformat", type(default))
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallymill", description="General-ledger analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        _, source, *parameters = inspect.signature(query).parameters.values()
        if Books in get_args(source.annotation):
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--source", help="a folder with each table as <name>.parquet"
            )
            source_group.add_argument(
                "--config", help="a TOML file with connections and settings"
            )
        else:
            _add_option(subparser, source)
            subparser.set_defaults(config=None)
        subparser.add_argument("--output", help="a new Parquet folder for the result")
        for parameter in parameters:
            if Settings not in get_args(parameter.annotation):
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``. Write the result to ``--output``, or print its first rows."""
    queries = available_queries()
    parser = _build_parser(queries)
    options = vars(parser.parse_args(argv))
    name, source, config_path, output_path = map(
        options.pop, ("query", "source", "config", "output")
    )
    try:
        config = read_config(config_path) if config_path else None
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{config_path}: {error}")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or get_session()
    result = queries[name](
        spark, Books(spark, *config) if config else source, **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=40)
