"""Command-line interface: ``python -m flowprep JOB DATA_DIR [options]``.

Every job is a function with the signature ``(spark, data_dir, ...)``. Its remaining parameters become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowprep.models.base import Learner
from flowprep.plans import (
    audits,
    captures,
    cleaning,
    comparison,
    component_sets,
    components,
    curves,
    evaluation,
    preparation,
    prepared,
    sampling,
    scoring,
    statistics,
    training,
)
from flowprep.runtime import build_session
from flowprep.streaming import alerts, ingest, learning, monitoring

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    captures,
    cleaning,
    sampling,
    statistics,
    components,
    preparation,
    component_sets,
)
_MODEL_MODULES = (training, prepared, comparison, scoring, evaluation, curves, audits)
_STREAM_MODULES = (ingest, alerts, monitoring, learning)
JOB_MODULES = (*_BATCH_MODULES, *_MODEL_MODULES, *_STREAM_MODULES)

# Help text for shared options. Job-specific options are documented in each job's docstring.
_HELP = {
    "output_dir": "a new or empty folder, or that of an earlier run (default: a new one under spark.checkpoint.dir)",
    "model_dir": "the folder of a saved model (default: the data folder)",
    "every": "keep running at an interval such as '30 seconds' (default: catch up and return)",
    "discover_features": "take the features from the headers instead of the flow table",
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the job functions defined in ``modules``, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="flowprep", description="Run one job on a folder of data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "data_dir", help="the folder of tables or capture files to read"
        )
        for param in _get_option_parameters(job):
            argparse_kwargs = {
                "help": _HELP.get(param.name),
                **_get_argparse_kwargs(param.default),
            }
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **argparse_kwargs
            )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the returned table as Parquet to this new path",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="print this many rows (default: 20)",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_pair,
            action="append",
            help="a Spark setting",
        )
    return parser


def get_job_options(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""
    params = _get_option_parameters(args.function)
    return {
        param.name: _resolve_option_value(getattr(args, param.name), param.default)
        for param in params
    }


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write or print its result as requested."""
    result_df = args.function(spark, args.data_dir, **get_job_options(args))
    if args.result:
        result_df.write.parquet(args.result)
        result_df = spark.read.parquet(args.result)
    if args.show:
        result_df.show(args.show, truncate=40)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    try:
        get_job_options(args)
    except (TypeError, ValueError) as error:
        parser.error(f"invalid learner setting: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowprep").setLevel(logging.INFO)
    with build_session(
        f"flowprep {args.job}", args.master, dict(args.conf or ())
    ) as spark:
        run(spark, args)


def _is_job(func: Callable[..., Any]) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not func.__name__.startswith("_")


def _get_option_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argparse_kwargs(default: Any) -> dict[str, Any]:
    """Infer argparse settings from an option's default. Mappings take a subset of keys; learners take overrides."""
    if default is None:
        return {}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, Mapping):
        return {
            "nargs": "+",
            "choices": list(default),
            "default": list(default),
            "help": "default: all",
        }
    if isinstance(default, Learner):
        return {
            "nargs": "+",
            "metavar": "KEY=VALUE",
            "type": _pair,
            "default": [],
            "help": f"changes to {default}",
        }
    return {"type": type(default), "default": default, "help": f"default: {default}"}


def _resolve_option_value(parsed: Any, default: Any) -> Any:
    if isinstance(default, Mapping):
        return {key: default[key] for key in parsed}
    if isinstance(default, Learner):
        return replace(default, **{key: json.loads(value) for key, value in parsed})
    return parsed


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
