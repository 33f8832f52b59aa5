"""Run any job from the command line, or from a scheduler.

The exit status is 0 on success and 1 if the job or an error-severity check failed.
"""

import argparse
import ast
import datetime
import importlib
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from farehouse import plans, streaming
from farehouse.plans.ingest.load import RejectedFile
from farehouse.plans.warehouse.build import ChecksFailed
from farehouse.session import start_session
from farehouse.storage.lease import WriterConflict
from farehouse.storage.tables import Namespace

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

TRIP_PACKAGES = (plans, streaming)


def find_jobs(packages: Sequence[ModuleType] = TRIP_PACKAGES) -> dict[str, Job]:
    """Return the ``(spark, data_dir, ...)`` functions in each module's ``JOBS``, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``. The value is a date, a Python literal or, failing that, a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return name, datetime.date.fromisoformat(value)
    try:
        return name, ast.literal_eval(
            value.capitalize() if value in ("true", "false") else value
        )
    except (SyntaxError, ValueError):
        return name, value


def build_parser(
    packages: Sequence[ModuleType] = TRIP_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job, root=None)
        parameters = inspect.signature(job).parameters
        job_params = [
            key for key in parameters if key not in ("spark", "data_dir", "namespace")
        ]
        command.add_argument(
            "data_dir", help="a folder of inputs, or the folder of a namespace"
        )
        command.add_argument(
            "settings",
            nargs="*",
            type=parse_setting,
            metavar="name=value",
            help=f"parameters of the job: {', '.join(job_params) or 'none'}",
        )
        if "namespace" in parameters:
            command.add_argument(
                "--root", help="where namespaces are kept; without it, a dry run"
            )
            command.add_argument(
                "--namespace", default="dev", help="dev (the default) or prod"
            )
        command.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = TRIP_PACKAGES
) -> int:
    parser = build_parser(packages)
    args = parser.parse_args(argv)
    settings = dict(args.settings)
    signature = inspect.signature(args.job)
    if "fail_on_error" in signature.parameters:
        settings.setdefault("fail_on_error", True)
    try:
        signature.bind(None, args.data_dir, **settings)
    except TypeError as exc:
        parser.error(f"{args.job.__name__}: {exc}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    spark = start_session()
    if args.root is not None:
        settings["namespace"] = Namespace(spark, args.namespace, args.root)
    try:
        result_df = args.job(spark, args.data_dir, **settings)
    except (ChecksFailed, RejectedFile, WriterConflict, FileNotFoundError) as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1

    if args.output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(args.output)
    return 0
