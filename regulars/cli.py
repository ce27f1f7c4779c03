"""Command-line interface that runs any job, exposing its keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from regulars.catalog import JOBS, Job
from regulars.session import build_session
from regulars.sources import scratch


def _parse_int_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    float: {"type": float, "metavar": "X"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": _parse_int_or_all, "metavar": "N|all"},
    str: {"metavar": "TEXT"},
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
}


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "regulars"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "data_dir", help="folder of the input tables, or catalog:<database>"
        )
        if _writes_tables(job):
            subparser.add_argument(
                "out_dir", help="folder of the tables that the job stores"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="else print N rows"
        )
        for param in _get_keyword_params(job):
            _add_options(subparser, param.name, param.annotation, param.default)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, write or print its result, and clean up its scratch space."""
    job, parsed_args = options.function, vars(options)
    dirs = (
        [options.data_dir, options.out_dir]
        if _writes_tables(job)
        else [options.data_dir]
    )
    kwargs = {
        p.name: _get_option_value(parsed_args, p.name, p.annotation)
        for p in _get_keyword_params(job)
    }
    with scratch.scope():
        result = job(spark, *dirs, **kwargs)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(options.show, truncate=40)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "regulars",
) -> None:
    parser = build_parser(jobs, program)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regulars").setLevel(logging.INFO)
    try:
        run(build_session(), options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog} {options.job}: {error}\n")


def _writes_tables(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_options(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    """Add one option for a plain parameter, or one per field for a dataclass such as `Rules`."""
    if dataclasses.is_dataclass(param_type):
        for field, field_type in get_type_hints(param_type).items():
            _add_options(parser, field, field_type, getattr(default, field))
    else:
        default_label = "all" if default is None else default
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            default=default,
            help=f"default: {default_label}",
            **_ARGPARSE_KWARGS_BY_TYPE[param_type],
        )


def _get_option_value(parsed_args: dict[str, Any], name: str, param_type: Any) -> Any:
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{field: parsed_args[field] for field in get_type_hints(param_type)}
        )
    return parsed_args[name]
