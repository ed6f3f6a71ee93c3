"""Command-line interface: ``python -m metatrail <job> <source> [options]``.

A job's options come from its function's keyword-only parameters, and its help from the docstring.
With ``--output``, the CLI finishes by printing each published output and its current directory.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from metatrail.plans import (
    catalog,
    copies,
    export,
    folders,
    lineage,
    migration,
    profiles,
    quality,
    search,
    usage,
)
from metatrail.session import build_session
from metatrail.sources.jdbc import restart_on_stale_read
from metatrail.sources.output import Output
from metatrail.sources.scratch import scratch_scope
from metatrail.streaming import jobs as streams

Jobs = Mapping[str, Callable[..., DataFrame]]

_MODULES = (
    *(search, folders, export, catalog, quality, usage),
    *(lineage, migration, copies, profiles, streams),
)


def discover_jobs(modules: Sequence[types.ModuleType] = _MODULES) -> Jobs:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="metatrail", description="Run one job.")
    commands = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in (jobs or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="Parquet folder, db:<connection> or tables:<namespace>"
        )
        _add_job_options(command, job)
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, source, save, show = (
        options.pop(name) for name in ("job", "source", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("metatrail").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope():
        result = restart_on_stale_read(lambda: job(spark, source, **options))
        if save:
            result.write.parquet(save)
        elif show:
            result.show(show, truncate=80)
    if options.get("output"):
        for name, folder in Output(spark, options["output"]).current_folders().items():
            print(f"{name}\t{folder}")


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        is_list = typing.get_origin(param_type) is Sequence
        required = parameter.default is parameter.empty
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=typing.get_args(param_type)[0] if is_list else param_type,
            nargs="+" if is_list else None,
            required=required,
            default=None if required else parameter.default,
            help="required" if required else "default: %(default)s",
        )
