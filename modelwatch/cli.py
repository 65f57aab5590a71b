"""Run one job from the command line: ``python -m modelwatch JOB --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from modelwatch.catalog import discover_jobs
from modelwatch.config import build_kwargs, load_config_file
from modelwatch.runtime import build_session
from modelwatch.storage.tables import FILE_FORMATS


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run one of the ``offered`` jobs and return the exit code: 1 if any result row matches ``--fail-if``, else 0."""
    parser = _build_parser(offered or discover_jobs())
    args = parser.parse_args(argv)
    config = load_config_file(args.config) if args.config else {}
    try:
        job_kwargs = build_kwargs(args.job, {**config, **dict(args.set)})
    except ValueError as error:
        parser.error(str(error))
    if getattr(args, "output", None):
        job_kwargs["output"] = args.output

    result_df = args.job(build_session(), args.data, **job_kwargs)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show(args.rows, truncate=60)
    return int(bool(args.fail_if) and not result_df.filter(args.fail_if).isEmpty())


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelwatch", description="Run one modelwatch job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_settings_help(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                help="folder for the tables, models and reports that the job keeps",
            )
        subparser.add_argument("--config", help="JSON or YAML document of settings")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parse_assignment,
            metavar="NAME=VALUE",
        )
        subparser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="format for --save",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        subparser.add_argument(
            "--fail-if",
            metavar="CONDITION",
            help="exit with 1 if a result row meets this SQL",
        )
    return parser


def _format_settings_help(job: Callable) -> str | None:
    parameters = inspect.signature(job).parameters.values()
    lines = [
        f"  {param.name} = {param.default!r}"
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    ]
    return "\n".join(["settings:", *lines]) if lines else None


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
