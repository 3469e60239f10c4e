"""Command-line interface: ``python -m plantshift JOB DATA_DIR [options]``. Options map to job keyword arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame

from plantshift.operators.regressors import ModelSettings
from plantshift.plans import (
    end_to_end,
    exchange,
    features,
    maintenance,
    moves,
    outlook,
    predictions,
    preparation,
    recommendations,
    reports,
    retraining,
    routes,
    scenarios,
    training,
)
from plantshift.session import session_builder
from plantshift.sources.csv_tables import write_csv
from plantshift.streaming import jobs as streams

JOB_MODULES = (
    exchange,
    preparation,
    reports,
    routes,
    features,
    training,
    retraining,
    predictions,
    scenarios,
    recommendations,
    moves,
    outlook,
    maintenance,
    streams,
    end_to_end,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(job)
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    description: str = "Decide which factory should make each product.",
) -> int:
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs, description).parse_args(argv))
    job = jobs[options["job"]]
    job_kwargs = {
        name: _build_model_settings(options) if name == "settings" else options[name]
        for name in list(inspect.signature(job).parameters)[1:]
    }
    try:
        result_df = job(
            session_builder(f"plantshift {options['job']}").getOrCreate(), **job_kwargs
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if options["csv"]:
        write_csv(result_df, options["csv"])
    elif options["parquet"]:
        result_df.write.parquet(options["parquet"])
    elif "report_text" in result_df.columns:
        for row in result_df.take(options["show"]):
            title = " | ".join(
                row[name]
                for name in ("product_name", "priority")
                if name in result_df.columns
            )
            print(f"== {title}\n{row.report_text}\n")
    else:
        result_df.show(options["show"], truncate=False)
    return 0


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_model_settings(options: dict) -> ModelSettings:
    return ModelSettings(
        **{field.name: options[field.name] for field in fields(ModelSettings)}
    )


def _build_parser(
    jobs: dict[str, Callable[..., DataFrame]], cli_description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plantshift", description=cli_description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
        output.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the result to a new folder of CSV files",
        )
        output.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="write the result to a new folder of Parquet files",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is ModelSettings:
        for setting in inspect.signature(ModelSettings).parameters.values():
            _add_parameter(parser, setting)
    elif parameter.default is False:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is None:
        parser.add_argument(
            flag, nargs="+" if parameter.annotation == list[str] | None else None
        )
    else:
        parser.add_argument(
            flag,
            type=type(parameter.default),
            default=parameter.default,
            help="default: %(default)s",
        )
