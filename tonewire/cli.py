"""Word statistics and sentiment classification for a stream of messages."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path, PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tonewire import app
from tonewire.learning.classifiers import ALL_MODELS, DEFAULT_MODELS
from tonewire.learning.store import ModelStore, ModelTables
from tonewire.operators import evaluation
from tonewire.operators.labelling import attach_labels
from tonewire.operators.prepare import with_numeric_classes
from tonewire.plans.catalogue import discover_jobs
from tonewire.sources import storage, streams
from tonewire.sources.labelled import (
    LabelledFolder,
    read_labelled_predictions,
    read_training_files,
)
from tonewire.sources.output import OutputFolder
from tonewire.sources.tables import Tables
from tonewire.streaming import recovery

MAX_DISPLAY_ROWS = 100


def _build_model_source(options: argparse.Namespace) -> app.ModelSource:
    stop_words = (
        options.stop_words and options.stop_words.read_text("utf-8").lower().split()
    )
    return app.ModelSource(
        options.models, options.classifiers, options.training, stop_words=stop_words
    )


def _output(spark: SparkSession, options: argparse.Namespace) -> OutputFolder:
    return OutputFolder(spark, options.output, files=options.files)


def _deliver(result: DataFrame, target: str | None) -> None:
    if target is None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)
    else:
        result.write.parquet(target)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train or load the models, count and classify a feed for some minutes, and consolidate."""
    if options.socket and options.catch_up:
        raise ValueError("a socket keeps no backlog to catch up on")
    if options.socket:
        feed = streams.read_socket_stream(spark, *options.socket)
        start = app.Start.ONCE
    else:
        feed = streams.read_file_stream(spark, options.inbox)
        start = app.Start.ANEW if options.new_run else app.Start.RESUME
    models = _build_model_source(options)
    output = _output(spark, options)
    follow = not options.until_drained
    app.run_application(
        feed, options.minutes, models, output, follow, start, options.catch_up
    )


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save whatever the model store lacks."""
    models = _build_model_source(options).open(spark, options.refit)
    if options.export:
        ModelTables(Tables(spark, options.export)).save(models)


def evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report accuracy, precision, recall and F1 from hand-labelled predictions."""
    paths = {
        PurePosixPath(path).stem.removeprefix("model="): path for path in options.files
    }
    if len(paths) < len(options.files):
        raise ValueError(
            "each file's name stands for its model, so the names must differ"
        )
    scored = with_numeric_classes(read_labelled_predictions(spark, paths))
    _deliver(
        evaluation.compare_models(scored).orderBy("model", "class_label"), options.to
    )


def label(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the logged predictions the classes known for their texts, ready to be evaluated."""
    logged = OutputFolder(spark, options.output).logged_predictions()
    storage.check_no_path_overlap(spark, options.target, options.classes)
    labelled = attach_labels(logged, read_training_files(spark, options.classes))
    LabelledFolder(spark, options.target).write(labelled)


def consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the word report and the merged predictions from the logs."""
    _output(spark, options).consolidate()


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of the word log with one row per run and word."""
    OutputFolder(spark, options.output).word_log.compact_into(options.target)


def retry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the batches that were set aside once more, and consolidate."""
    output = _output(spark, options)
    models = _build_model_source(options).open(spark)
    recovery.retry_failed_batches(output, app.build_default_sinks(output, models))
    output.consolidate(models.names)


def replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify the messages of unquoted error files under their original times."""
    output = _output(spark, options)
    models = _build_model_source(options).open(spark)
    lines = recovery.read_error_files(spark, options.errors, options.run_id)
    recovery.replay_failed_lines(lines, models, output).groupBy("status").count().show()
    output.merge_predictions()


def rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify all logged messages again with the current models, into another output folder."""
    storage.check_no_path_overlap(spark, options.target, options.output)
    logged = OutputFolder(spark, options.output).logged_predictions()
    target = OutputFolder(spark, options.target, files=options.files)
    recovery.rescore_predictions(
        logged, _build_model_source(options).open(spark), target
    )
    target.merge_predictions()


def convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill the model store from feature stages and classifiers that were saved by MLlib."""
    store = ModelStore(spark, options.models)
    store.import_saved(options.stages, options.folder, options.classifiers)


def job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a folder of Parquet tables."""
    _deliver(discover_jobs()[options.name](spark, options.tables), options.to)


def _positive_whole(text: str) -> int:
    if not (text.isascii() and text.isdecimal() and int(text) > 0):
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _host_and_port(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form HOST:PORT")
    return host, _positive_whole(port)


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--models", default="models", help="model store (default: %(default)s)"
    )
    parser.add_argument(
        "--training",
        default="dataset/train.csv",
        help="CSV file or folder for models that are missing (default: %(default)s)",
    )
    parser.add_argument(
        "--classifiers",
        nargs="+",
        default=DEFAULT_MODELS,
        help=f"any of {', '.join(ALL_MODELS)}, or other models that the store holds",
    )
    parser.add_argument(
        "--stop-words", type=Path, help="local file to replace the English list"
    )


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", default="output", help="output folder (default: %(default)s)"
    )


def _add_files_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files", type=_positive_whole, help="exact number of files per output"
    )


def _add_target_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--to", help="new Parquet folder for the result, instead of showing it"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonewire", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable, *shared: Callable, **settings) -> argparse.ArgumentParser:
        about = inspect.getdoc(action)
        command = commands.add_parser(
            action.__name__, help=about, description=about, **settings
        )
        command.set_defaults(action=action)
        for add_options in shared:
            add_options(command)
        return command

    command = add(run, _add_model_options, _add_output_option, _add_files_option)
    command.add_argument(
        "minutes", type=_positive_whole, help="how long to consume the feed"
    )
    feed = command.add_mutually_exclusive_group(required=True)
    feed.add_argument(
        "--inbox", help="folder in which text files arrive, one message per line"
    )
    feed.add_argument(
        "--socket", type=_host_and_port, metavar="HOST:PORT", help="TCP feed"
    )
    command.add_argument(
        "--until-drained", action="store_true", help="do not wait for new files"
    )
    command.add_argument(
        "--catch-up", action="store_true", help="finish the backlog at the end"
    )
    command.add_argument(
        "--new-run", action="store_true", help="read the inbox from its start"
    )

    command = add(train, _add_model_options)
    command.add_argument(
        "--refit", action="store_true", help="replace features and classifiers"
    )
    command.add_argument(
        "--export", help="folder in which to save the models as plain tables"
    )

    command = add(evaluate, _add_target_option)
    command.add_argument(
        "files", nargs="+", help="one headed CSV per model, named after it"
    )

    command = add(label, _add_output_option)
    command.add_argument(
        "classes", help="CSV file or folder of true classes, as for training"
    )
    command.add_argument(
        "target", help="folder for the labelled and the unlabelled predictions"
    )

    add(consolidate, _add_output_option, _add_files_option)
    add(compact, _add_output_option).add_argument("target", help="folder to replace")
    add(retry, _add_model_options, _add_output_option, _add_files_option)

    command = add(replay, _add_model_options, _add_output_option, _add_files_option)
    command.add_argument(
        "errors", help="folder with one numbered subfolder per failure"
    )
    command.add_argument(
        "run_id", type=int, help="number that tells this run's errors from others"
    )

    command = add(rescore, _add_model_options, _add_output_option, _add_files_option)
    command.add_argument("target", help="output folder for the new predictions")

    command = add(convert)
    command.add_argument(
        "stages", help="the saved PipelineModel that computes the features"
    )
    command.add_argument(
        "folder", help="folder with one saved classifier per name, such as RF"
    )
    command.add_argument("models", help="model store to fill")
    command.add_argument(
        "--classifiers", nargs="+", choices=ALL_MODELS, help="default: all there"
    )

    jobs = discover_jobs()
    listing = "\n".join(
        f"  {name}\n      {inspect.getdoc(jobs[name])}" for name in jobs
    )
    formatter = argparse.RawDescriptionHelpFormatter
    command = add(
        job, _add_target_option, epilog=f"jobs:\n{listing}", formatter_class=formatter
    )
    command.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    command.add_argument("tables", help="folder of the tables")
    return parser


def _configure_logging() -> None:
    logger = logging.getLogger("tonewire")
    if not logger.hasHandlers():
        handler = logging.StreamHandler()
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )
        logger.addHandler(handler)
    logger.setLevel(logging.INFO)


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    _configure_logging()
    options.action(SparkSession.builder.appName("tonewire").getOrCreate(), options)
