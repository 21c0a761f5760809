"""Start named, checkpointed streaming queries."""

import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordwash.session import session_settings
from wordwash.sources.connectors import Connector

# Default to the off-heap RocksDB state store unless the session configures another provider.
# Row count tracking is disabled because it adds a lookup to every write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class QueryWriter:
    """Starts queries with a name, checkpoint and trigger (``DataStreamWriter.trigger`` arguments).

    The name ends in a hash of the checkpoint path, so one session can run a job for several topics.
    """

    def __init__(self, name: str, checkpoint: str, trigger: Mapping[str, object]):
        self._name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
        self._checkpoint = checkpoint
        self._trigger = trigger

    def to_connector(self, stream: DataFrame, connector: Connector) -> StreamingQuery:
        """Write a stream to the connector's native streaming sink in append mode."""
        writer = stream.writeStream.format(connector.format).options(
            **connector.options
        )
        return self._start(stream, writer, "append")

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch, label)`` for every micro-batch.

        A batch keeps its label when it is retried after a crash. The label includes the query ID,
        so a run with a new checkpoint isn't mistaken for a retry.
        """
        streams = stream.sparkSession.streams

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            (query,) = (
                active for active in streams.active if active.name == self._name
            )
            handler(batch, f"{query.id}_{batch_id}")

        return self._start(stream, stream.writeStream.foreachBatch(process_batch), mode)

    def _start(
        self, stream: DataFrame, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        spark = stream.sparkSession
        if self._trigger:
            writer = writer.trigger(**self._trigger)
        state_conf = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        with session_settings(spark, state_conf):
            return writer.start(
                outputMode=mode,
                queryName=self._name,
                checkpointLocation=self._checkpoint,
            )
