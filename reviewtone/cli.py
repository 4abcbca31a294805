"""Sentiment analytics over product reviews: one command per stage, or any job over a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reviewtone.functions.labels import LABEL_ENCODINGS
from reviewtone.model import PRESETS
from reviewtone.operators.examples import TRAIN, filter_splits, prepare_examples
from reviewtone.operators.reports import FEEDS, dashboard_feeds
from reviewtone.operators.training import train_from_seed, train_pipeline
from reviewtone.plans.catalog import JOBS
from reviewtone.plans.ingest import split_exports
from reviewtone.plans.training import tune_on_splits
from reviewtone.schemas import REJECT_SCHEMA
from reviewtone.session import build_session
from reviewtone.sources import importing
from reviewtone.sources.batches import BatchTable
from reviewtone.sources.json_lines import read_lines, read_reviews, read_splits
from reviewtone.sources.models import load_model, save_model
from reviewtone.sources.stores import open_records, open_store, read_predictions
from reviewtone.sources.topics import (
    Topic,
    open_topic,
    publish_lines,
    read_review_stream,
)
from reviewtone.streaming.archive import archive_folder, archive_stream
from reviewtone.streaming.feeds import FeedKeeper
from reviewtone.streaming.monitor import Monitor
from reviewtone.streaming.runner import DEFAULT_INTERVAL, StreamJob, stop_signal
from reviewtone.streaming.scoring import score_topic


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reviewtone").setLevel(logging.INFO)
    options.command(options)


def list_jobs(options: argparse.Namespace) -> None:
    """List the jobs that run over a folder of tables."""
    for name, job in JOBS.items():
        print(f"{name}\n    {_get_docstring_summary(job)}")


def run(options: argparse.Namespace) -> None:
    """Run one job over a folder of tables, and show or save its result."""
    job = JOBS[options.job]
    given = {
        name: getattr(options, name)
        for name in ("out", "model_name")
        if getattr(options, name)
    }
    for name in given.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}.")
    result = job(build_session(), options.data, **given)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def import_data(options: argparse.Namespace) -> None:
    """Fill a folder of tables, for the run command, from exports, a topic, stores or a model."""
    spark = build_session()
    if options.exports:
        importing.import_exports(spark, options.exports, options.data)
    if options.topic:
        importing.import_topic(_open_topic_from_options(spark, options), options.data)
    for store in options.store:
        importing.import_store(spark, store, options.data)
    if options.model:
        importing.import_model(
            spark, load_model(spark, options.model, options.coding), options.data
        )


def split(options: argparse.Namespace) -> None:
    """Split JSON Lines exports 80/10/10 into <out>/splits."""
    split_exports(build_session(), options.exports, options.out).groupBy(
        "split"
    ).count().orderBy("split").show()


def train(options: argparse.Namespace) -> None:
    """Train a model with preset settings on the train split, and save it."""
    spark = build_session()
    examples = prepare_examples(
        filter_splits(read_splits(spark, options.splits), TRAIN)
    )
    save_model(
        spark,
        train_pipeline(examples, PRESETS[options.preset], options.preset),
        options.model,
    )


def tune(options: argparse.Namespace) -> None:
    """Cross-validate the default grid on the train split, then validate and save the best model."""
    results = tune_on_splits(
        read_splits(build_session(), options.splits), options.model
    )
    results.show(results.count())


def publish(options: argparse.Namespace) -> None:
    """Publish every valid line of JSON Lines files to a topic."""
    spark = build_session()
    sent, rejected = publish_lines(
        read_lines(spark, options.files), _open_topic_from_options(spark, options)
    )
    rejected.write.mode("append").parquet(options.rejects)
    print(
        f"Published {sent} messages. Lines that are not JSON were added to {options.rejects}."
    )


def archive(options: argparse.Namespace) -> None:
    """Archive a topic as JSON Lines, from its earliest message."""
    spark = build_session()
    checkpoint, rejects = _get_checkpoint_and_rejects(spark, options)
    messages = read_review_stream(
        _open_topic_from_options(spark, options), checkpoint, "earliest"
    )
    _run_streaming_job(
        archive_stream(
            messages,
            archive_folder(spark, options.archive).write,
            rejects.write,
            checkpoint,
        ),
        options,
    )


def score(options: argparse.Namespace) -> None:
    """Score a topic's reviews and store the predictions."""
    spark = build_session()
    if options.model:
        model = load_model(spark, options.model, options.coding)
    else:
        model = train_from_seed(read_reviews(spark, options.seed))
    checkpoint, rejects = _get_checkpoint_and_rejects(spark, options)
    topic = _open_topic_from_options(spark, options)
    store = open_store(spark, options.store)
    monitor = _create_monitor(spark, options)
    _run_streaming_job(
        score_topic(
            model, topic, store, rejects.write, checkpoint, options.start, monitor
        ),
        options,
    )


def watch(options: argparse.Namespace) -> None:
    """Show a scorer's latest batch reports, and the preview of its newest records."""
    monitor = _create_monitor(build_session(), options)
    monitor.batches.read(max(monitor.batches.next_batch_id() - 20, 0)).orderBy(
        "batch_id"
    ).show()
    monitor.preview.read(monitor.preview.next_batch_id() - 1).orderBy("position").show(
        truncate=40
    )


def feeds(options: argparse.Namespace) -> None:
    """Keep the dashboards' JSON files in a folder current from a scorer's store."""
    spark = build_session()
    keeper = FeedKeeper(
        spark, open_records(spark, options.store), options.out, options.state
    )
    with stop_signal() as told_to_stop:
        keeper.refresh()
        while not (options.drain or told_to_stop.wait(options.seconds)):
            keeper.refresh()


def report(options: argparse.Namespace) -> None:
    """Print a dashboard's feed for a prediction store: a JSON array with one entry per class or day."""
    feeds = dashboard_feeds(read_predictions(build_session(), options.store))
    print(dict(feeds.collect())[options.feed])


def _open_topic_from_options(spark: SparkSession, options: argparse.Namespace) -> Topic:
    return open_topic(spark, options.topic, dict(options.kafka_option))


def _get_checkpoint_and_rejects(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[str, BatchTable]:
    return f"{options.state}/checkpoint", BatchTable(
        spark, f"{options.state}/rejects", REJECT_SCHEMA
    )


def _create_monitor(spark: SparkSession, options: argparse.Namespace) -> Monitor:
    return Monitor(spark, f"{options.state}/monitor")


def _run_streaming_job(job: StreamJob, options: argparse.Namespace) -> None:
    if options.drain:
        job.drain()
    else:
        job.serve(options.interval)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewtone", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    meanings = {
        "archive": "folder for the JSON Lines archive",
        "data": "folder of Parquet tables",
        "exports": "JSON Lines file, or folder of them",
        "files": "JSON Lines file, or folder of them",
        "model": "folder of the saved model",
        "out": "output folder",
        "rejects": "folder for the lines that are not JSON",
        "splits": "the splits folder that the split command wrote",
        "state": "the state folder of a scorer",
        "store": "folder, or mongodb:// URI",
        "topic": "folder, or kafka://<servers>/<name>",
    }

    def add(
        command: Callable, *arguments: str, name: str | None = None
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name or command.__name__,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        sub.set_defaults(command=command)
        for argument in arguments:
            sub.add_argument(argument, help=meanings[argument.lstrip("-")])
        if {"topic", "--topic"} & set(arguments):
            sub.add_argument(
                "--kafka-option",
                nargs=2,
                action="append",
                default=[],
                metavar=("KEY", "VALUE"),
            )
        return sub

    add(list_jobs, name="list")
    importer = add(
        import_data, "data", "--exports", "--topic", "--model", name="import"
    )
    importer.add_argument(
        "--store",
        action="append",
        default=[],
        help=f"{meanings['store']}; may be repeated",
    )
    runner = add(run)
    runner.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    runner.add_argument("data", help=meanings["data"])
    runner.add_argument(
        "--out", help="output folder, by default a new one under spark.checkpoint.dir"
    )
    runner.add_argument("--model-name", help="saved model to use instead of 'tuned'")
    runner.add_argument(
        "--save", help="a new folder to write the result to, instead of showing it"
    )

    add(split, "exports", "out")
    add(train, "splits", "model").add_argument(
        "--preset", choices=PRESETS, default="baseline"
    )
    add(tune, "splits", "model")
    add(publish, "files", "topic", "rejects")

    archiver = add(archive, "topic", "archive")
    scorer = add(score, "topic", "store")
    for stream in (archiver, scorer):
        stream.add_argument(
            "--state",
            required=True,
            help="folder for the job's checkpoint and rejected messages",
        )
        stream.add_argument(
            "--interval", default=DEFAULT_INTERVAL, help="time between micro-batches"
        )
        stream.add_argument(
            "--drain", action="store_true", help="stop once the backlog is done"
        )
    scorer.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="latest",
        help="where a first run begins",
    )
    source = scorer.add_mutually_exclusive_group(required=True)
    source.add_argument("--model", help="a saved model or MLlib pipeline")
    source.add_argument(
        "--seed", help="a few JSON Lines reviews to fit a stopgap model on"
    )
    for loader in (importer, scorer):
        loader.add_argument(
            "--coding",
            choices=LABEL_ENCODINGS,
            default="standard",
            help="class codes of an MLlib pipeline",
        )

    add(watch, "state")
    keeper = add(feeds, "store", "out")
    keeper.add_argument("--state", required=True, help="folder for the counts so far")
    keeper.add_argument(
        "--seconds", type=float, default=2, help="time between looks at the store"
    )
    keeper.add_argument(
        "--drain", action="store_true", help="stop once the feeds are current"
    )
    add(report, "store").add_argument("feed", choices=FEEDS)
    return parser
