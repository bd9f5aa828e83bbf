"""Command-line interface with one subcommand per query and options generated from its keyword-only parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from airtally.functions.audit import AuditContext
from airtally.periods import Period
from airtally.queries.registry import QUERIES, Query
from airtally.runtime import StepFailed, build_session

log = logging.getLogger(__name__)

# Scheduled runs default to today. Other dates must be passed explicitly so they never fall back to the example values.
_OPTIONS_DEFAULTING_TO_TODAY = ("run_date", "load_date")


def period(text: str) -> Period:
    """Parse a period in FIRST..LAST format."""
    return Period(*map(date.fromisoformat, text.split("..")))


def dates(text: str) -> list[date]:
    """Parse a comma-separated list of ISO dates."""
    return [date.fromisoformat(part) for part in text.split(",")]


_DATE_OPTION_PARSERS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    date | None: (date.fromisoformat, "YYYY-MM-DD"),
    Period: (period, "FIRST..LAST"),
    Sequence[date]: (dates, "DAY,DAY,..."),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered query."""
    parser = argparse.ArgumentParser(
        prog="airtally", description="Jobs and reports on prepaid mobile lines."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in _get_keyword_params(query):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and return the exit code: 0 on success, 1 if the job failed."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    query = QUERIES[args["query"]]
    audit_options = {
        field.name: args[field.name]
        for field in fields(AuditContext)
        if field.name in args
    }
    args["context"] = AuditContext(**audit_options)
    query_kwargs = {
        parameter.name: args[parameter.name] for parameter in _get_keyword_params(query)
    }
    try:
        result_df = query(
            build_session(f"airtally {args['query']}"), args["data_dir"], **query_kwargs
        )
    except (StepFailed, FileNotFoundError, ValueError):
        log.exception("%s failed", args["query"])
        return 1
    if args["save"]:
        result_df.write.parquet(args["save"])
        result_df = result_df.sparkSession.read.parquet(args["save"])
    if args["show"]:
        result_df.show(args["show"])
    return 0


def _get_keyword_params(query: Query) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = _to_cli_flag(parameter.name)
    param_type = parameter.annotation
    if parameter.name == "context":
        audit_group = subparser.add_argument_group("audit record")
        for field in fields(AuditContext):
            converter = datetime.fromisoformat if field.type is datetime else str
            audit_group.add_argument(
                _to_cli_flag(field.name), type=converter, default=argparse.SUPPRESS
            )
    elif parameter.name == "output_dir":
        subparser.add_argument(
            flag, required=True, help="folder for the tables that the job stores"
        )
    elif parameter.name in _OPTIONS_DEFAULTING_TO_TODAY:
        converter, metavar = _DATE_OPTION_PARSERS[param_type]
        subparser.add_argument(
            flag,
            type=converter,
            default=date.today(),
            metavar=metavar,
            help="default: today",
        )
    elif param_type in _DATE_OPTION_PARSERS:
        converter, metavar = _DATE_OPTION_PARSERS[param_type]
        subparser.add_argument(
            flag,
            type=converter,
            required=parameter.default is not None,
            metavar=metavar,
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif param_type in (int, float):
        subparser.add_argument(
            flag,
            type=param_type,
            default=parameter.default,
            help=f"default: {parameter.default}",
        )
    else:
        subparser.add_argument(flag, default=parameter.default)
