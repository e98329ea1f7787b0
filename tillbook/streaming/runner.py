"""Start checkpointed streaming queries and await their termination."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.filesystem import read_json_metadata, write_note
from tillbook.session import overriding
from tillbook.sinks.snapshots import SnapshotTable

STATE_PARTITIONS_SETTING = "spark.tillbook.state_partitions"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAM_METADATA_FILE = "_stream.json"

# State in complete output mode is small, so more partitions would only add files to each batch.
_SMALL_STATE_PARTITIONS = 32

# Keep unbounded state on disk in RocksDB, and checkpoint only the changelog after each batch.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream.

    The number is fixed for the stream's lifetime, so it is not derived from the core count.
    """
    return int(
        spark.conf.get(STATE_PARTITIONS_SETTING, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for running a streaming job.

    Attributes:
        checkpoint_path: checkpoint directory on shared storage. A job restarted with the same
            checkpoint and outputs resumes where it stopped.
        interval: trigger interval, such as "5 minutes". If omitted, the job processes all
            available data and then stops, which suits scheduled runs.
    """

    checkpoint_path: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint_path=f"{self.checkpoint_path}/{name}")

    def own_copy(self, df: DataFrame, name: str) -> DataFrame:
        """Snapshot a static table in the checkpoint directory to isolate it from source reloads."""
        snapshot = SnapshotTable(df.sparkSession, f"{self.checkpoint_path}/{name}")
        snapshot.replace(df)
        return snapshot.read()

    def for_each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
        adds_to: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch.

        The callback must be idempotent, because the last batch may be replayed. If it builds on
        the output of earlier batches, pass that output directory as `adds_to`.
        """
        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        num_partitions = state_partitions(df.sparkSession)
        if output_mode == "complete":
            num_partitions = min(num_partitions, _SMALL_STATE_PARTITIONS)
        return self._start(
            df.sparkSession,
            writer,
            {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)},
            adds_to,
        )

    def append_to_folder(
        self, df: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Start appending to a Parquet directory, with exactly-once semantics for Spark readers."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        conf = {
            _SHUFFLE_PARTITIONS_SETTING: str(state_partitions(df.sparkSession)),
            **_LARGE_STATE_CONFIG,
        }
        return self._start(df.sparkSession, writer, conf, path)

    def _require_own(self, spark: SparkSession, output_path: str) -> None:
        """Raise if the output was written with a different checkpoint.

        Batch IDs restart with a new checkpoint, which would lose or duplicate output rows.
        """
        output_metadata = read_json_metadata(
            spark, f"{output_path}/{_STREAM_METADATA_FILE}"
        )
        checkpoint_metadata = (
            read_json_metadata(spark, f"{self.checkpoint_path}/metadata") or {}
        )
        if output_metadata and output_metadata["id"] != checkpoint_metadata.get("id"):
            raise ValueError(
                f"{output_path} was written with other saved progress than {self.checkpoint_path}. "
                "Restore that progress, or start with a new output as well."
            )

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        conf: dict[str, str],
        output_path: str | None,
    ) -> StreamingQuery:
        if output_path:
            self._require_own(spark, output_path)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint_path).trigger(
            **trigger
        )
        # A query copies the session config at startup and keeps its state partition count.
        with overriding(spark, conf):
            query = writer.start()
        if output_path:
            write_note(
                spark, f"{output_path}/{_STREAM_METADATA_FILE}", {"id": query.id}
            )
        return query


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
