"""The main job: read JSON posts from a topic, clean them, and write them to one or more sinks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwash.operators.cleaning import Cleaner
from wordwash.operators.records import RECORD_KEY, decode
from wordwash.sources import connectors, files
from wordwash.sources.connectors import Connector
from wordwash.sources.topics import FolderTopic, KafkaTopic, open_topic
from wordwash.streaming.settings import Settings
from wordwash.streaming.sinks import FolderTarget, Sink, build_sinks
from wordwash.streaming.writer import QueryWriter

_log = logging.getLogger(__name__)


class CleaningStream:
    """Cleans each post once and writes it to every sink. Sinks default to those in the settings.

    Sinks receive ``topic_partition, record_offset, record_time, author_id, text``. They can change
    between runs: the stream resumes from its checkpoint, and a new sink receives posts from that
    point on. The exception is a file sink used as the only sink: it is tied to its checkpoint, and
    starting with one but not the other raises an error.

    Invalid records are dropped silently. To track how many, each batch's progress report includes
    the observed metrics ``received`` (records, texts) and ``cleaned`` (posts).
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        cleaner: Cleaner | None = None,
        sinks: Sequence[Sink] | None = None,
        topic: KafkaTopic | FolderTopic | None = None,
    ):
        self._spark = spark
        self._settings = settings
        self._cleaner = cleaner or Cleaner()
        self.sinks = list(sinks or build_sinks(spark, settings))
        self._topic = topic or open_topic(
            spark, settings.source_address, settings.input_topic, settings.batch_limit
        )
        self._query: StreamingQuery | None = None

    def run(self, **trigger: object) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        query = self.start(**trigger)
        try:
            query.awaitTermination()
        finally:
            self.stop()

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background. Without a trigger, batches run back to back."""
        sink_names = "_".join(sink.name for sink in self.sinks)
        checkpoint = self._progress_folder()
        writer = QueryWriter(
            f"{self._settings.app_name}_{sink_names}_writer", checkpoint, trigger
        )
        posts = self._cleaned_posts(checkpoint)
        match self.sinks:
            case [Sink(shape=transform, target=FolderTarget(path=path))]:
                self._query = writer.to_connector(
                    transform(posts), connectors.parquet(path)
                )
            case [Sink(shape=transform, target=Connector(streams=True) as connector)]:
                self._query = writer.to_connector(transform(posts), connector)
            case [Sink(shape=transform, target=target)]:
                self._query = writer.for_each_batch(transform(posts), target.write)
            case _:
                self._query = writer.for_each_batch(posts, self._fan_out)
        _log.info("started %s with checkpoint %s", self._query.name, checkpoint)
        return self._query

    def stop(self) -> None:
        """Stop the query. This runs during shutdown, so errors are logged rather than raised."""
        try:
            if self._query is not None:
                self._query.stop()
        except Exception:
            _log.exception("could not stop the writer of %s", self._settings.app_name)

    def _progress_folder(self) -> str:
        """Return the checkpoint location, raising if using it would lose or duplicate data."""
        root = self._settings.checkpoint
        file_targets = [
            sink.target for sink in self.sinks if isinstance(sink.target, FolderTarget)
        ]
        is_single_file_sink = len(file_targets) == len(self.sinks) == 1
        dir_name = f"only-{self.sinks[0].name}" if is_single_file_sink else "progress"
        existing = {
            path.split("/")[-2]
            for path in files.glob_paths(self._spark, f"{root}/*/metadata")
        }
        if existing - {dir_name}:
            raise ValueError(
                f"{root} holds the progress of other sinks ({', '.join(sorted(existing))}), which "
                "these can't resume; restore the sinks, or start a new stream for the new ones"
            )
        for target in file_targets:
            has_conflicting_log = target.has_sink_log() and not (
                is_single_file_sink and existing
            )
            if has_conflicting_log or (is_single_file_sink and not target.is_new()):
                raise ValueError(
                    f"{target.path} was filled under another checkpoint than {root}"
                )
        return f"{root}/{dir_name}"

    def _cleaned_posts(self, checkpoint: str) -> DataFrame:
        topic = self._topic
        from_latest = self._settings.starting_position == "latest"
        records = (
            topic.stream_from_latest(checkpoint) if from_latest else topic.stream()
        )
        posts = decode(records.select(*RECORD_KEY, "record_time", "value")).observe(
            "received", F.count("*").alias("records"), F.count("text").alias("texts")
        )
        return self._cleaner.clean(posts).observe(
            "cleaned", F.count("*").alias("posts")
        )

    def _fan_out(self, posts: DataFrame, label: str) -> None:
        """Write a batch to every sink.

        If a sink fails, the whole batch is replayed; file sinks that already committed it skip it.
        """
        posts.persist()
        try:
            for sink in self.sinks:
                sink.target.write(sink.shape(posts), label)
        finally:
            posts.unpersist()
