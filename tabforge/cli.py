"""Command-line interface: run a job on the given paths, or a query on a directory of tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tabforge import plans, streaming
from tabforge.models.base import NoTrainingRows
from tabforge.plans.exchange import deliveries
from tabforge.plans.studies import (
    adaptive,
    durations,
    ensembles,
    handoff,
    imbalance,
    linear,
    neural,
    overfitting,
    preparation,
    trees,
    tuning,
)
from tabforge.session import build_session
from tabforge.sources.outputs import JobOutput
from tabforge.sources.schemas import UnusableInput
from tabforge.streaming import listings, monitors

JOBS = {
    "prepare-dataset": preparation.run,
    "linear-study": linear.run,
    "tree-study": trees.run,
    "ensemble-study": ensembles.run,
    "neural-study": neural.run,
    "schema-driven-study": adaptive.run,
    "grid-search": tuning.run,
    "overfit-study": overfitting.run,
    "duration-study": durations.run,
    "imbalance-study": imbalance.run,
    "label-deliveries": deliveries.label_deliveries,
    "prepare": handoff.prepare,
    "train": handoff.train,
    "prepare-then-train": handoff.run,
    "upsert-catalogue": listings.upsert_catalogue,
    "prepare-feed": listings.prepare_features,
    "score-feed": listings.score_listings,
    "monitor-classifiers": monitors.monitor_classifiers,
    "monitor-regressors": monitors.monitor_regressors,
}

# Maps each job parameter to its CLI option and argparse settings.
OPTIONS = {
    "input_path": (
        "--input",
        {"help": "a Parquet table, or CSV if the name ends in .csv"},
    ),
    "input_paths": (
        "--input",
        {"nargs": "+", "help": "candidates; the first usable one is read"},
    ),
    "catalogue_path": (
        "--catalogue",
        {"help": "the catalogue to start from or learn from"},
    ),
    "feed_path": (
        "--feed",
        {"help": "the folder in which Parquet files of changes arrive"},
    ),
    "scores_path": (
        "--scores",
        {"help": "the folder in which Parquet files of scores arrive"},
    ),
    "output_dir": ("--output", {"help": "the folder for the job's files"}),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in ``plans`` and ``streaming``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries |= get_module_queries(importlib.import_module(module.name))
    return dict(sorted(queries.items()))


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def summary(function: Callable) -> str:
    """Return the first line of a job's or query's docstring."""
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabforge").setLevel(logging.INFO)
    try:
        JOBS.get(command, _run_query)(build_session(), **options).show(truncate=40)
    except (UnusableInput, NoTrainingRows) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    query = discover_queries()[name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output_dir) if writes_files else query(spark, data_dir)
    )
    return (
        JobOutput(spark, output_dir).parquet("result", result) if output_dir else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabforge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            option, settings = OPTIONS[parameter]
            command.add_argument(
                option, dest=parameter, required=True, metavar="PATH", **settings
            )
    subparsers.add_parser("list", help="List the queries.")
    query = subparsers.add_parser("query", help="Run one query on a folder of tables.")
    query.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    query.add_argument("--data", dest="data_dir", required=True, metavar="PATH")
    query.add_argument(
        "--output", dest="output_dir", metavar="PATH", help="keep the results here"
    )
    return parser


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_query_params and signature.return_annotation is DataFrame
