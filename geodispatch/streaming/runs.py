"""Configure and start streaming queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geodispatch.sources import files
from geodispatch.sources.topics import BrokerTopic
from geodispatch.workspace import scratch_scope


class CheckpointMismatchError(ValueError):
    """Raised when an output belongs to a stream with a different checkpoint."""


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    ``checkpoint`` is the durable checkpoint directory. ``batch_limit`` caps each micro-batch, in messages for a
    broker and in files for a directory. Unless ``follow`` is set, the query stops after processing available data.
    """

    checkpoint: str
    batch_limit: int | None = None
    follow: bool = False

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError(
                "A stream needs a checkpoint folder, or a restart would skip or repeat messages."
            )

    def for_topic(self, topic: str) -> "StreamRun":
        """Return a copy of this configuration with a separate checkpoint subdirectory for ``topic``."""
        return replace(self, checkpoint=f"{self.checkpoint}/{topic}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, or resume it from its checkpoint."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (writer if self.follow else writer.trigger(availableNow=True)).start()

    def claim(self, spark: SparkSession, output: str) -> None:
        """Bind an output directory that stores batch IDs to this checkpoint, or raise if it is bound to another.

        A new checkpoint restarts batch IDs at zero, so its batches would be mistaken for ones already written.
        """
        stream_id, owner_id = (
            files.read_marker(spark, f"{path}/_stream_id")
            for path in (self.checkpoint, output)
        )
        if owner_id and owner_id != stream_id:
            raise CheckpointMismatchError(
                f"{output} was written with another checkpoint. Use that one, or a new output."
            )
        if not stream_id:
            files.write_marker(
                spark, f"{self.checkpoint}/_stream_id", stream_id := uuid.uuid4().hex
            )
        if not owner_id:
            files.write_marker(spark, f"{output}/_stream_id", stream_id)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        owning: str | None = None,
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)``, which must be idempotent, for each micro-batch of a stateless stream.

        If the handler stores batch IDs, set ``owning`` to that output location (see :meth:`claim`). Intermediate
        results are deleted after each batch so that a long-running stream does not fill the shared directory.
        """

        def scoped_handler(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        if owning and not BrokerTopic.parse(owning):
            self.claim(stream.sparkSession, owning)
        return self.start(stream.writeStream.foreachBatch(scoped_handler))
