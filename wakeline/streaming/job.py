"""Streaming job definitions that pair a stream writer with its output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.sources.files import join
from wakeline.sources.stored import StoredTable
from wakeline.sources.workspace import freeing_scratch


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. If rebuilt on the same folder, it resumes from its checkpoint."""

    writer: DataStreamWriter
    table_dir: str
    _read: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "90 seconds") -> StreamingQuery:
        """Start a long-running query that processes one micro-batch per trigger interval."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self._read()


def build_append_job(stream: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends to a Parquet table, exactly once, through Spark's file sink."""
    table_dir = join(folder, "table")
    writer = (
        _create_checkpointed_writer(stream, folder)
        .format("parquet")
        .option("path", table_dir)
    )
    reader = stream.sparkSession.read.schema(stream.schema)
    return StreamJob(writer, table_dir, lambda: reader.parquet(table_dir))


def build_foreach_batch_job(
    stream: DataFrame,
    folder: str,
    table_dir: str,
    apply_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    """Build a job that passes new and updated rows to ``apply_batch``.

    The callback maintains the ``StoredTable`` at ``table_dir``. It must be idempotent, because
    Spark can replay the last micro-batch after a restart.
    """
    spark = stream.sparkSession

    def read_after_drain() -> DataFrame:
        # A source with no files triggers no micro-batch and leaves no table, so create an empty one.
        if not StoredTable(spark, table_dir).exists:
            apply_batch(spark.createDataFrame([], stream.schema), -1)
        return StoredTable(spark, table_dir).read()

    def apply_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with freeing_scratch(spark):
            apply_batch(batch, batch_id)

    writer = (
        _create_checkpointed_writer(stream, folder)
        .outputMode("update")
        .foreachBatch(apply_batch_with_cleanup)
    )
    return StreamJob(writer, table_dir, read_after_drain)


def _create_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", join(folder, "checkpoint"))
