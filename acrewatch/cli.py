"""Command-line interface: ``python -m acrewatch JOB --input FOLDER [--output FOLDER] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, is_dataclass, replace
from datetime import date

from acrewatch.jobs import JOBS
from acrewatch.session import build_session
from acrewatch.sources.inputs import site_table, substitute_input
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import run_folder

_COMMON_HELP = {
    "start": "first UTC day of the observations",
    "end": "the day after the last one",
    "half_width": "degrees from a site to the edges of its box",
    "cloud_limit": "optical scenes need less cloud than this, in percent",
    "table": "name of the site-year table in the input folder, or NAME.csv",
    "site": "a site to use in place of the site file; repeat it for more, which are numbered from 1",
    "points": "longitude and latitude of each site in turn, in place of the site file",
    "choices": "the figures to look up, each as CROP:STATISTIC:UNIT",
    "replay_batches": "batches to replay the input in, or 0 to take in only its new files",
}


def _get_optional_defaults(job: Callable) -> dict:
    """Return the defaults of a job's keyword-only parameters."""
    return dict(job.__kwdefaults__ or {})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "acrewatch", description="Crop monitoring and yield analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        job_parser.add_argument("--output", help="folder to store the results in")
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            help="result rows to print (default: %(default)s)",
        )
        site_kwargs = {
            "type": float,
            "nargs": 2,
            "action": "append",
            "metavar": ("LON", "LAT"),
        }
        job_parser.add_argument("--site", help=_COMMON_HELP["site"], **site_kwargs)

        options = _get_optional_defaults(job)
        options.pop("out_dir", None)
        for group in [
            option for option, default in options.items() if is_dataclass(default)
        ]:
            options |= asdict(options.pop(group))
        for option, default in options.items():
            if isinstance(default, bool):
                option_kwargs = {"action": argparse.BooleanOptionalAction}
            elif isinstance(default, tuple):
                option_kwargs = {
                    "type": type(default[0]) if default else float,
                    "nargs": "+",
                }
            else:
                option_kwargs = {
                    "type": (
                        date.fromisoformat
                        if isinstance(default, date)
                        else type(default)
                    )
                }
            flag = "--" + option.replace("_", "-")
            help_text = _COMMON_HELP.get(option, option.replace("_", " "))
            job_parser.add_argument(
                flag,
                default=default,
                help=f"{help_text} (default: {default})",
                **option_kwargs,
            )
    return parser


def run(args: argparse.Namespace) -> None:
    job, params = JOBS[args.job], vars(args) | {"out_dir": args.output}
    for group, default in _get_optional_defaults(job).items():
        if is_dataclass(default):
            params[group] = replace(
                default, **{option: params[option] for option in asdict(default)}
            )
    spark = build_session()
    with run_folder(spark), ExitStack() as stack:
        if args.site:
            stack.enter_context(
                substitute_input("sites", site_table(spark, args.site).coalesce(1))
            )
        result_df = job(
            spark,
            args.input,
            **{name: params[name] for name in _get_optional_defaults(job)},
        )
        if args.output and "out_dir" not in _get_optional_defaults(job):
            result_df = Store(spark, args.output).write(args.job, result_df)
        if args.show:
            result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("acrewatch").setLevel(logging.INFO)
    try:
        run(args)
    except ValueError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    return 0
