"""Command-line interface: ``python -m lossframe JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import ModuleType

from pyspark.sql import DataFrame

from lossframe.models.boosting import SETTING_PURPOSES, BoostingSettings
from lossframe.plans import (
    accuracy,
    books,
    exploration,
    ingestion,
    pipelines,
    predictions,
    preparation,
    reserving,
    scenarios,
    streams,
    training,
    validation,
)
from lossframe.session import build_session

_JOB_MODULES = (
    ingestion,
    exploration,
    preparation,
    training,
    accuracy,
    books,
    validation,
    predictions,
    pipelines,
    scenarios,
    reserving,
    streams,
)
_BOOSTING_DEFAULTS = asdict(BoostingSettings())

# A job exposes the options that match its parameters, plus the boosting hyperparameters if it takes ``settings``.
_OPTIONS = {
    "output_dir": (
        str,
        "where the job keeps what it saves; give the same folder again to resume or update",
    ),
    "model_dir": (str, "the saved models to use instead of those in the data folder"),
    "every": (
        str,
        "keep running, and look for new files at this interval, such as '1 minute'",
    ),
    "set_aside": (bool, "leave out malformed records instead of failing"),
    "test_size": (float, "the share of claims to hold out"),
    "folds": (int, "into how many parts to divide the claims"),
    "buckets": (
        int,
        "into how many files to divide each table, instead of going by their size",
    ),
    "portfolio_size": (int, "how many claims to draw for the portfolio"),
    "sample_size": (int, "how many claims to draw for review"),
    "trials": (int, "how many possible outcomes to simulate"),
    "resamples": (int, "how often to resample the claims"),
    **{
        name: (type(default), SETTING_PURPOSES[name])
        for name, default in _BOOSTING_DEFAULTS.items()
    },
}


def discover_jobs(
    areas: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules that have a ``spark`` parameter, keyed by name."""
    return {
        name: job
        for module in areas
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = vars(_build_parser(areas).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lossframe").setLevel(logging.INFO)

    job = discover_jobs(areas)[args["job"]]
    parameters = inspect.signature(job).parameters
    options = {name: args[name] for name in _OPTIONS if name in parameters}
    if "settings" in parameters:
        options["settings"] = BoostingSettings(
            **{name: args[name] for name in _BOOSTING_DEFAULTS}
        )
    result = job(build_session(args["master"]), args["data_dir"], **options)
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show()


def _build_parser(areas: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lossframe", description="Run a job on a folder of tables with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(areas).items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, the top is shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        defaults = {
            option: parameter.default
            for option, parameter in inspect.signature(job).parameters.items()
        }
        if "settings" in defaults:
            defaults |= _BOOSTING_DEFAULTS
        for option, (option_type, description) in _OPTIONS.items():
            if option not in defaults:
                continue
            flag = "--" + option.replace("_", "-")
            default = defaults[option]
            if default is inspect.Parameter.empty:
                subparser.add_argument(
                    flag, type=option_type, required=True, help=description
                )
            elif option_type is bool:
                subparser.add_argument(flag, action="store_true", help=description)
            else:
                help_text = (
                    description
                    if default is None
                    else f"{description} (default: {default})"
                )
                subparser.add_argument(
                    flag, type=option_type, default=default, help=help_text
                )
    return parser
