"""Command-line interface. Each command runs one job, with arguments derived from its signature."""

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import (
    backtest,
    deliveries,
    erase,
    evaluate,
    factorize,
    features,
    ingest,
    journeys,
    prepare,
    recommend,
    refresh_model,
    reports,
    reproduce,
    train,
)
from aislewise.session import build_session
from aislewise.sources.scratch import release_scratch
from aislewise.sources.tables import write_table
from aislewise.streaming import arrivals, counters, online_model, visits


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of `aislewise.queries` on a data folder, for example `exploration.top_items`."""
    module_name, _, function_name = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"aislewise.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"There is no query {name}") from None
    return query(spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "audit": ingest.audit,
    "ingest": ingest.ingest,
    "convert": ingest.convert,
    "load-csv": ingest.load_csv,
    "export-csv": ingest.export_csv,
    "describe-csv": ingest.describe_csv,
    "explore": reports.explore,
    "report": reports.report,
    "visits": journeys.visits,
    "attribute": journeys.attribute,
    "retention": journeys.retention,
    "bought-together": journeys.bought_together,
    "prepare": prepare.prepare,
    "features": features.make_features,
    "train": train.train,
    "evaluate": evaluate.evaluate,
    "promote": evaluate.promote,
    "reproduce": reproduce.reproduce,
    "tune": train.tune,
    "retrain-full": reproduce.retrain_full,
    "train-more": refresh_model.train_more,
    "train-exact": refresh_model.train_exact,
    "fine-tune": refresh_model.fine_tune,
    "watch-drift": refresh_model.watch_drift,
    "evaluate-production": evaluate.evaluate_production,
    "compare-versions": evaluate.compare_versions,
    "compare-runs": evaluate.compare_runs,
    "backtest": backtest.backtest,
    "factorize": factorize.factorize,
    "learn-ranking": factorize.learn_ranking,
    "learn-pairwise": factorize.learn_pairwise,
    "bucket-model": recommend.bucket_model,
    "score": recommend.score,
    "recommend": recommend.recommend,
    "hit-rate": recommend.hit_rate,
    "deliver": deliveries.deliver,
    "erase": erase.erase,
    "stream-interactions": arrivals.load_interactions,
    "stream-users": arrivals.supported_users,
    "stream-visits": visits.visitor_sessions,
    "stream-funnel": counters.daily_funnel,
    "stream-top-items": counters.daily_top_items,
    "stream-pairs": counters.pair_ratings,
    "stream-errors": counters.daily_errors,
    "stream-scores": online_model.score_events,
    "stream-model": online_model.update_model,
    "query": run_query,
}


def _cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the parameters exposed on the CLI: all but the SparkSession and keyword-only ones."""
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.annotation is not SparkSession
        and parameter.kind != parameter.KEYWORD_ONLY
    ]


def _argument_converter(annotation: Any) -> Callable[[str], Any]:
    """Return an argparse converter for the annotated type. Optional types also accept `none`."""
    if not get_args(annotation):
        return annotation

    def value_or_none(text: str) -> Any:
        return None if text.lower() == "none" else get_args(annotation)[0](text)

    return value_or_none


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable, defaults: Any = None
) -> None:
    """Add required parameters as positionals and the rest as options, flattening dataclasses."""
    for parameter in _cli_parameters(job):
        name = parameter.name
        annotation = parameter.annotation
        default = getattr(defaults, name, parameter.default)
        option = "--" + name.replace("_", "-")
        if is_dataclass(annotation):
            _add_arguments(parser, annotation, default)
        elif default is parameter.empty:
            parser.add_argument(name, type=_argument_converter(annotation))
        elif annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=_argument_converter(annotation),
                default=default,
                help="default: %(default)s",
            )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        parameter.name: (
            parameter.annotation(**_build_job_kwargs(parameter.annotation, args))
            if is_dataclass(parameter.annotation)
            else getattr(args, parameter.name)
        )
        for parameter in _cli_parameters(job)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="aislewise")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="also store the result as Parquet"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command and return its result."""
    job = COMMANDS[args.command]
    result_df = job(spark, **_build_job_kwargs(job, args))
    return write_table(result_df, args.save) if args.save else result_df


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args).show(truncate=60)
        except (FileNotFoundError, FileExistsError, ValueError) as error:
            print(f"aislewise {args.command}: {error}", file=sys.stderr)
            return 1
        finally:
            release_scratch(spark)
    return 0
