"""Command-line interface: ``python -m starlode <command> ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from starlode.jobs import (
    interactions,
    load,
    models,
    predictions,
    refresh,
    reviews,
    summaries,
)
from starlode.jobs.output import JobOutput
from starlode.jobs.streams import STREAMED_TABLES, run_stream
from starlode.queries.catalog import all_queries
from starlode.session import get_session, get_submitted_settings

CommandAdder = Callable[..., argparse.ArgumentParser]


class TablePath(str):
    """Path to a Parquet table that is read and passed to the job as a DataFrame."""


def run_query(spark: SparkSession, name: str, folder: str, output_path: str) -> None:
    """Run a predefined query on a data directory and write the result as Parquet."""
    output = JobOutput(spark, output_path)
    all_queries()[name](spark, folder).write.parquet(output.path(name))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's parameter names and defaults."""
    parser = argparse.ArgumentParser(
        prog="starlode", description="Mine review data on Spark."
    )
    add_command = make_command_adder(parser)
    _add_file_commands(add_command)
    _add_table_commands(add_command)

    stream_parser = add_command(
        "stream", run_stream, name=STREAMED_TABLES, folder=str, state_path=str
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument("--every")
    add_command("query", run_query, name=all_queries(), folder=str, output_path=str)
    return parser


def make_command_adder(parser: argparse.ArgumentParser) -> CommandAdder:
    """Return a function that registers a subcommand from its name, job and argument types."""
    return partial(
        _add_command, parser.add_subparsers(required=True, metavar="command")
    )


def _add_command(
    commands: Any, title: str, job: Callable[..., Any], **positional: type | dict
) -> argparse.ArgumentParser:
    help_text = inspect.getdoc(job).replace("``", "")
    subparser = commands.add_parser(
        title,
        help=help_text.splitlines()[0],
        description=help_text,
        argument_default=argparse.SUPPRESS,
    )
    subparser.set_defaults(job=job)
    for arg_name, arg_spec in positional.items():
        if isinstance(arg_spec, dict):
            subparser.add_argument(
                arg_name, choices=arg_spec, metavar=arg_name, help="%(choices)s"
            )
        else:
            subparser.add_argument(arg_name, type=arg_spec)
    return subparser


def _add_file_commands(add_command: CommandAdder) -> None:
    path_args = {"input_path": str, "output_path": str}
    add_command("profile", reviews.report_profile, **path_args)
    state_args = {"review_path": str, "business_path": str, "output_path": str}
    add_command("state-stars", reviews.report_state_stars, **state_args)
    add_command("export-states", reviews.export_state_ratings, **state_args)

    frequent_parser = add_command(
        "frequent-sets",
        interactions.report_frequent_sets,
        case=int,
        support=int,
        **path_args,
    )
    active_parser = add_command(
        "active-sets",
        interactions.report_active_user_sets,
        larger_than=int,
        support=int,
        **path_args,
    )
    for subparser in (frequent_parser, active_parser):
        subparser.add_argument("--chunks", type=int)

    similar_parser = add_command(
        "similar", interactions.report_similar_businesses, **path_args
    )
    similar_parser.add_argument("--threshold", type=float)
    similar_parser.add_argument("--method", choices=interactions.SEARCH_METHODS)

    predict_parser = add_command(
        "predict",
        predictions.report_predictions,
        training_path=str,
        request_path=str,
        case=int,
        output_path=str,
    )
    predict_parser.add_argument("--min-weight", type=float)

    add_command("load-reviews", load.load_reviews, **path_args)
    add_command("load-businesses", load.load_businesses, **path_args)
    add_command("load-ratings", load.load_ratings, **path_args)


def _add_table_commands(add_command: CommandAdder) -> None:
    add_command(
        "encode", models.store_encoded_ratings, ratings=TablePath, output_path=str
    )
    add_command("train", models.store_model, ratings=TablePath, model_path=str)
    add_command("add-users", models.add_new_users, ratings=TablePath, model_path=str)
    add_command(
        "score",
        models.score_requests,
        model_path=str,
        request_path=str,
        output_path=str,
    )
    recommend_parser = add_command(
        "recommend", models.store_recommendations, ratings=TablePath, output_path=str
    )
    nearest_parser = add_command(
        "nearest", models.store_nearest_businesses, ratings=TablePath, output_path=str
    )
    for subparser in (recommend_parser, nearest_parser):
        subparser.add_argument("-k", type=int)

    add_command(
        "signatures",
        summaries.store_signatures,
        interactions=TablePath,
        output_path=str,
    )
    add_command(
        "sketches", summaries.store_monthly_sketches, reviews=TablePath, output_path=str
    )

    refresh_args = {"delivery": TablePath, "number": int, "store_path": str}
    add_command(
        "refresh-sets", refresh.refresh_frequent_sets, **refresh_args, support=int
    )
    similar_parser = add_command(
        "refresh-similar", refresh.refresh_similar_businesses, **refresh_args
    )
    similar_parser.add_argument("--threshold", type=float)


def run_job(spark: SparkSession, job: Callable[..., Any], **parsed_args: Any) -> Any:
    """Call a job with parsed arguments, reading table paths and passing ``spark`` if accepted."""
    job_kwargs = {
        name: spark.read.parquet(str(value)) if isinstance(value, TablePath) else value
        for name, value in parsed_args.items()
    }
    if "spark" in inspect.signature(job).parameters:
        job_kwargs["spark"] = spark
    return job(**job_kwargs)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a session if none is provided."""
    parsed_args = vars(build_parser().parse_args(argv))
    run_job(spark or get_session(settings=get_submitted_settings()), **parsed_args)
