"""Run a job or a predefined query from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fenceline.domain.posts import POST_RULES
from fenceline.domain.specimens import SPECIMEN_TASK
from fenceline.jobs.customer_value import run_customer_value
from fenceline.jobs.file_scoring import score_folder
from fenceline.jobs.post_analysis import run_post_analysis
from fenceline.jobs.post_inbox import PostInbox
from fenceline.jobs.post_updates import PostDelivery, PostStore
from fenceline.jobs.training import run_classifier
from fenceline.model.bundle import load_bundle
from fenceline.model.task import Task
from fenceline.model.training import Boosting
from fenceline.plans import (
    classifier,
    customer_loads,
    customers,
    post_distributions,
    post_loads,
    post_profiles,
    requests,
    streams,
)
from fenceline.session import build_session
from fenceline.sources.catalog import SCHEMAS
from fenceline.sources.csv_files import read_records
from fenceline.sources.table import Table
from fenceline.streaming.serving import serve

_QUERY_MODULES = (
    customers,
    customer_loads,
    post_loads,
    post_profiles,
    post_distributions,
    classifier,
    requests,
    streams,
)


def discover_queries(
    modules: Sequence[ModuleType] = _QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _customer_value(
    spark: SparkSession, args: argparse.Namespace
) -> Sequence[DataFrame]:
    """Load customer CSV files and compare the acquisition channels."""
    return [
        run_customer_value(spark, args.input, args.output).orderBy("panel", "sort_no")
    ]


def _post_analysis(
    spark: SparkSession, args: argparse.Namespace
) -> Sequence[DataFrame]:
    """Load post CSV files and report their nulls, outliers, distributions and daily totals."""
    return run_post_analysis(spark, args.input, args.output, args.time_format)


def _add_posts(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Add a new delivery of post CSV files to the stored posts and count the rejected records."""
    store = PostStore(spark, args.output)
    write_delivery = store.upsert if args.replace_known else store.append
    write_delivery(
        PostDelivery.of(
            read_records(spark, args.input, POST_RULES.names),
            args.input,
            args.time_format,
        )
    )
    return [store.refused_records().groupBy("delivery", "reason").count()]


def _post_inbox(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Ingest a delivery from a drop folder into the stored posts and count the records by outcome."""
    inbox = PostInbox(spark, args.input, args.output)
    inbox.take_delivery(time_formats=args.time_format)
    return [
        inbox.outcomes()
        .groupBy("delivery_no", "outcome")
        .count()
        .orderBy("delivery_no", ascending=False)
    ]


def _classifier(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Train and save a model, or restore it and score the exported test set."""
    task = Task(args.key, args.label, features=(), scaled=args.scale)
    params = Boosting(
        args.rounds,
        args.max_depth,
        partitions=args.partitions,
        sample_rows=args.sample_rows,
    )
    run = run_classifier(
        spark, args.mode, args.test_set, args.model, args.dataset, task, params
    )
    scores = (
        Table(spark, args.output).replace(run.scores) if args.output else run.scores
    )
    return [scores if run.metrics is None else run.metrics]


def _score_folder(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Score each CSV file in a folder with a saved model."""
    bundle = load_bundle(spark, args.model)
    return [
        score_folder(
            spark, args.input, bundle, args.output, bundle.inputs or bundle.features
        )
    ]


def _serve(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Stream scoring requests from files in a folder and respond to each exactly once."""
    bundle = load_bundle(spark, args.model)
    request_stream = spark.readStream.load(
        args.input, args.format, SCHEMAS["score_requests"]
    )
    return [
        serve(
            request_stream,
            bundle,
            args.output,
            args.interval,
            bundle.inputs or bundle.features,
        ).result()
    ]


def _query(spark: SparkSession, args: argparse.Namespace) -> Sequence[DataFrame]:
    """Run a predefined query on a folder of input tables."""
    query = discover_queries()[args.name]
    if args.location and "location" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} stores nothing, so it takes no location.")
    result = query(
        spark, args.input, **({"location": args.location} if args.location else {})
    )
    return [Table(spark, args.output).replace(result) if args.output else result]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fenceline", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of each result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_post_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "input", "output")
        subparser.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="a further one, as 'M/d/yyyy h:mm a'",
        )
        return subparser

    add_command("customer-value", _customer_value, "input", "output")
    add_post_command("post-analysis", _post_analysis)
    add_post_command("post-inbox", _post_inbox)

    subparser = add_post_command("add-posts", _add_posts)
    subparser.add_argument(
        "--replace-known",
        action="store_true",
        help="replace stored posts instead of refusing them",
    )

    subparser = add_command("classifier", _classifier)
    subparser.add_argument("mode", choices=["train", "serve"])
    subparser.add_argument("--dataset", help="labelled CSV files to train on")
    subparser.add_argument(
        "--test-set",
        required=True,
        help="where the unlabelled validation rows are exported",
    )
    subparser.add_argument("--model", required=True, help="where the model is saved")
    subparser.add_argument("--output", help="where to store the scores of the test set")
    subparser.add_argument(
        "--key",
        default=SPECIMEN_TASK.key,
        help="orders the rows; file order if there is none",
    )
    subparser.add_argument("--label", default=SPECIMEN_TASK.label)
    subparser.add_argument(
        "--scale",
        nargs="*",
        default=SPECIMEN_TASK.scaled,
        help="the features to standardise",
    )
    subparser.add_argument("--rounds", type=int, default=Boosting.rounds)
    subparser.add_argument("--max-depth", type=int, default=Boosting.max_depth)
    subparser.add_argument(
        "--partitions", type=int, help="the number of parallel training tasks"
    )
    subparser.add_argument(
        "--sample-rows",
        type=int,
        help="grow the trees on a sample of about so many labelled rows",
    )

    add_command("score-folder", _score_folder, "model", "input", "output")

    subparser = add_command("serve", _serve, "model", "input", "output")
    subparser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    subparser.add_argument(
        "--interval",
        help="such as '10 seconds'; without it, stop when all requests are answered",
    )

    subparser = add_command("query", _query)
    subparser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    subparser.add_argument("input")
    subparser.add_argument("--output", help="where to store the result")
    subparser.add_argument(
        "--location",
        help="where a load or stream keeps its tables; give it again to resume",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        for result in args.run(
            SparkSession.getActiveSession() or build_session(), args
        ):
            result.show(args.show, truncate=60)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
