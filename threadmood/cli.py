"""Command-line interface for the batch job, individual queries, delivery merges and streams."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from threadmood import plans
from threadmood.functions.ratings import MAIN_TARGET, TARGETS
from threadmood.operators.classifiers import Classifiers
from threadmood.plans.deliveries import run_delivery
from threadmood.plans.job import run_job
from threadmood.runtime import start_session
from threadmood.sources.dump import Dump
from threadmood.streaming import learning, records, sentiment
from threadmood.streaming.base import StreamJob, read_text_stream, read_parquet_stream

_SHOWN_ROWS = 50

_SCORING_STREAMS = {
    "scores": sentiment.ScoredComments,
    "days": sentiment.DayReport,
    "states": sentiment.StateWindows,
    "top": sentiment.TopSubmissions,
}

# Required options for each stream.
_STREAM_NEEDS = {
    "ingest": [],
    "latest": [],
    "examples": ["ratings_inbox"],
    "retrain": ["dump"],
    "refreshed-scores": ["dump", "classifiers"],
} | {name: ["dump"] for name in _SCORING_STREAMS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find public :mod:`threadmood.plans` functions requiring only ``spark`` and ``data_dir``."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            continue
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries


def _list(_: argparse.Namespace) -> None:
    """List the queries and what they are for."""
    for name, query in discover_queries().items():
        print(f"{name}\n    {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run one query over a dump or a job's folder, and show its first rows or store all of them."""
    query = discover_queries()[options.name]
    dirs = {"output_dir": options.output, "classifier_dir": options.classifiers}
    query_kwargs = {name: path for name, path in dirs.items() if path}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"The query {options.name} does not take these folders.")
    result = query(start_session(), options.dump, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_SHOWN_ROWS, truncate=60)


def _job(options: argparse.Namespace) -> None:
    """Load, train, score and write the six reports, skipping the stages that are complete."""
    run = run_job(
        start_session(),
        options.input,
        options.output,
        options.sample,
        targets=options.targets,
        classifier_dir=options.classifiers,
        train=options.train,
    )
    for target in options.targets:
        print(target)
        run.outputs(target).show()


def _merge(options: argparse.Namespace) -> None:
    """Merge raw comment and submission files into a job's folder, and update its reports."""
    dirs = options.delivery, options.job, options.dump, options.classifiers
    reports_df = run_delivery(start_session(), *dirs)
    if reports_df is not None:
        daily_df = reports_df.where("report = 'time_data'").drop("report", "title")
        daily_df.orderBy("item", ascending=False).show(_SHOWN_ROWS)


def _stream(options: argparse.Namespace) -> None:
    """Work through the files that have arrived in an inbox, or keep doing so."""
    for name in _STREAM_NEEDS[options.name]:
        if not getattr(options, name):
            raise SystemExit(
                f"The stream {options.name} needs --{name.replace('_', '-')}."
            )
    job, *streams = _build_stream_with_sources(start_session(), options)
    job.start(*streams, every=options.every).awaitTermination()
    job.result().show(_SHOWN_ROWS, truncate=60)


def _build_stream_with_sources(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[StreamJob, *tuple[DataFrame, ...]]:
    name = options.name
    input_dir = options.inbox
    output_dir = options.folder
    dump = Dump(spark, options.dump)
    if name == "ingest":
        return records.DeduplicationJob(spark, output_dir), read_text_stream(
            spark, input_dir
        )
    if name == "retrain":
        return learning.RetrainingJob(output_dir, dump.comments), read_parquet_stream(
            spark, input_dir, "hand_labels"
        )

    comments = read_parquet_stream(spark, input_dir, "forum_comments")
    if name == "latest":
        return records.UpsertJob(spark, output_dir), comments
    if name == "examples":
        ratings = read_parquet_stream(spark, options.ratings_inbox, "hand_labels")
        return learning.TrainingExamplesJob(spark, output_dir), comments, ratings
    if name == "refreshed-scores":
        return (
            learning.LatestModelScoringJob(
                output_dir, dump.submissions, options.classifiers
            ),
            comments,
        )
    classifiers = Classifiers.load(spark, options.classifiers or options.dump)
    return _SCORING_STREAMS[name](output_dir, dump.submissions, classifiers), comments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "threadmood", description="Sentiment of forum comments."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    job = add_command("job", _job)
    job.add_argument("input", help="folder with raw files or stored tables")
    job.add_argument(
        "output", help="folder for Parquet copies, classifiers and reports"
    )
    job.add_argument(
        "--sample", type=float, help="score only this fraction of the comments"
    )
    job.add_argument("--targets", nargs="+", choices=TARGETS, default=[MAIN_TARGET])
    job.add_argument(
        "--classifiers", help="saved classifiers, if not those in the input"
    )
    job.add_argument(
        "--train", action="store_true", help="ignore classifiers in the input"
    )

    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "dump", help="folder with stored tables, or the output folder of a job"
    )
    query.add_argument(
        "--output", help="folder for the reports or classifiers that it writes"
    )
    query.add_argument(
        "--classifiers", help="for sentiment_by_target_and_day: saved classifiers"
    )
    query.add_argument("--save", help="new folder for the result as Parquet")

    merge = add_command("merge", _merge)
    merge.add_argument("delivery", help="folder with raw files")
    merge.add_argument("job", help="the output folder of a job, or a new folder")
    merge.add_argument(
        "--dump", help="stored tables to start from, if no job has run there"
    )
    merge.add_argument(
        "--classifiers", help="saved classifiers, if not those of the job or dump"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAM_NEEDS)
    stream.add_argument(
        "inbox", help="folder in which comments (for retrain: ratings) arrive"
    )
    stream.add_argument("folder", help="folder for the stream's checkpoint and tables")
    stream.add_argument(
        "--dump", help="folder with the stored tables that the stream joins"
    )
    stream.add_argument(
        "--classifiers", help="saved classifiers, if not those in the dump"
    )
    stream.add_argument(
        "--ratings-inbox", help="for examples: folder in which ratings arrive"
    )
    stream.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    return parser
