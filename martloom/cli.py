"""Command-line interface: ``python -m martloom JOB DATA_DIR [options]``. Options map to a job's keyword-only parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from martloom import plans
from martloom.folders import materialize
from martloom.session import build_session

_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}
_METAVARS = {date: "DAY", datetime: "TIME", timedelta: "SECONDS", int: "N", float: "X"}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the :mod:`martloom.plans` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in members
                if job.__module__ == module_info.name and name[0] != "_"
            }
    return jobs


def get_required_options(job: Callable[..., DataFrame]) -> list[str]:
    return [
        option.name for option in _get_options(job) if option.default is option.empty
    ]


def _get_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martloom", description="Marketing analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        command = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        command.add_argument(
            "--fail-if",
            metavar="SQL",
            help="exit with status 1 if a result row meets this condition",
        )
        for option in _get_options(job):
            command.add_argument(
                f"--{option.name.replace('_', '-')}", **_build_argument_kwargs(option)
            )
    return parser


def _build_argument_kwargs(option: inspect.Parameter) -> dict:
    required = option.default is option.empty
    kwargs = {"required": required, "default": argparse.SUPPRESS}
    arg_type = (
        get_args(option.annotation)[0]
        if get_origin(option.annotation) is UnionType
        else option.annotation
    )
    if arg_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Sequence:
        (arg_type,), kwargs["nargs"] = get_args(arg_type), "*"
    elif not required and option.default is not None:
        kwargs["help"] = f"default: {option.default}"
    return kwargs | {
        "type": _ARG_PARSERS.get(arg_type, arg_type),
        "metavar": _METAVARS.get(arg_type),
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, output_path, fail_if = (
        options.pop(name) for name in ("job", "save", "fail_if")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martloom").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if fail_if:
        result = materialize(result)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
    if fail_if and (failed_count := result.filter(fail_if).count()):
        raise SystemExit(f"Rows where {fail_if}: {failed_count}")
