"""Shared base for streaming jobs: output layout, query startup and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from idlemast.sources.versioned import AppendTable
from idlemast.workspace import scratch_scope


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    Spark's streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task.
    Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


class StreamJob(ABC):
    """Base class for jobs that update ``table``, and any supporting tables in ``output_dir``, from a stream.

    Spark checkpoints the stream's offsets and state under ``progress``. Micro-batch *n* writes version *n* + 1 of
    the job's tables and reads only earlier versions; version 0 is the initial state. After a restart, Spark
    replays the unfinished batch with the same rows and rewrites the same version, which gives exactly-once
    results. Late data is never dropped.
    """

    output_mode = "append"
    table: AppendTable

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query plan."""
        return stream

    def side_outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Return side output streams, keyed by the subfolder that each is appended to."""
        return {}

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def result(self) -> DataFrame:
        """Return the current contents of the job's table."""
        return self.table.read()

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        main_writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writers = {"batches": main_writer.foreachBatch(self._apply_batch)}
        for name, side_output in self.side_outputs(stream).items():
            writers[name] = side_output.writeStream.format("parquet").option(
                "path", f"{self.output_dir}/{name}"
            )
        checkpoint_dir = (
            f"{self.output_dir}/progress/{self.table.path.rpartition('/')[2]}"
        )
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .start()
            for name, writer in writers.items()
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id + 1)
