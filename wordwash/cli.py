"""Command-line interface for running the cleaning stream, other streaming jobs and built-in jobs."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wordwash.plans.catalog import JOBS
from wordwash.plans.live import LIVE_JOBS, open_job
from wordwash.sources.topics import open_topic
from wordwash.streaming.cleaning import CleaningStream
from wordwash.streaming.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Set the master, memory and other Spark options through ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wordwash").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordwash", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    stream = subparsers.add_parser(
        "stream", help="clean a topic, with settings from the environment"
    )
    stream.set_defaults(command=_run_cleaning_stream)

    watch = subparsers.add_parser(
        "watch", help="keep a streaming job's tables current from a topic"
    )
    watch.add_argument(
        "job", choices=LIVE_JOBS, metavar="job", help=", ".join(LIVE_JOBS)
    )
    watch.add_argument(
        "address", help="the Kafka servers, or the folder that holds the topic"
    )
    watch.add_argument("topic")
    watch.add_argument("data_dir", help="the folder of input tables")
    watch.add_argument(
        "job_dir", help="the job's tables and checkpoint; the same at every start"
    )
    watch.add_argument(
        "--batch-limit", type=int, help="most records (Kafka) or files per batch"
    )
    watch.set_defaults(command=_run_stream_job)

    for subparser in (stream, watch):
        trigger_group = subparser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--until-drained", action="store_true", help="end when nothing is left"
        )
        trigger_group.add_argument(
            "--every", help="the time between batches, such as '1 minute'"
        )

    run = subparsers.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'list' shows"
    )
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument("result_dir", help="a folder that doesn't exist yet")
    run.set_defaults(command=_run_batch_job)

    subparsers.add_parser("list", help="show the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_cleaning_stream(options: argparse.Namespace) -> None:
    try:
        settings = Settings.from_environment()
    except ValueError as error:
        raise SystemExit(f"wordwash: {error}") from error
    spark = SparkSession.builder.appName(settings.app_name).getOrCreate()
    with _graceful_shutdown(spark):
        CleaningStream(spark, settings).run(**_trigger(options))


def _run_stream_job(options: argparse.Namespace) -> None:
    spark = SparkSession.builder.appName(options.job).getOrCreate()
    topic = open_topic(spark, options.address, options.topic, options.batch_limit)
    job = open_job(spark, options.job, options.data_dir, options.job_dir)
    with _graceful_shutdown(spark):
        job.run(topic.stream(), **_trigger(options))


def _run_batch_job(options: argparse.Namespace) -> None:
    spark = SparkSession.builder.appName(options.job).getOrCreate()
    JOBS[options.job](spark, options.data_dir).write.parquet(options.result_dir)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _trigger(options: argparse.Namespace) -> dict[str, object]:
    if options.until_drained:
        return {"availableNow": True}
    return {"processingTime": options.every} if options.every else {}


@contextmanager
def _graceful_shutdown(spark: SparkSession) -> Iterator[None]:
    """Stop active streaming queries gracefully on SIGINT (Ctrl-C) or SIGTERM."""
    finished = threading.Event()

    def stop_queries() -> None:
        logging.getLogger(__name__).info("stopping on request")
        # Keep polling, since the signal may arrive before the query has started.
        while not finished.wait(0.1):
            for query in spark.streams.active:
                query.stop()

    def on_signal(*_: object) -> None:
        # Use a separate thread: the main thread is blocked in a JVM call and can't make another.
        threading.Thread(target=stop_queries).start()

    previous_handlers = {
        sig: signal.signal(sig, on_signal) for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        finished.set()
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
