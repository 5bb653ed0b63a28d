"""Streaming file sources, and helpers for replaying a stored table as a file stream."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from starcast.errors import DataCheckError
from starcast.operators.checks import checksum
from starcast.sources.files import count_matches
from starcast.sources.scratch import materialize, temporary_scratch
from starcast.sources.versions import list_complete_versions, new_version

# Default to off-heap RocksDB state with changelog checkpointing, so each batch uploads only its
# changes. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileSource:
    """A streaming input folder with its rate limit and trigger settings.

    With a trigger `interval` such as '1 minute', the query runs indefinitely. Without one, it
    processes the available files and stops; a restart picks up any files added since.

    `state_partitions` sets the number of state store partitions and defaults to the session's
    shuffle partition count. It is fixed on the first run, so size it for expected state growth.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(
        self, spark: SparkSession, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the files as a stream, in a copy of the session with the state store settings."""
        settings = _STATE_DEFAULTS | spark.conf.getAll
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        session = spark.newSession()
        for name, value in settings.items() - session.conf.getAll.items():
            session.conf.set(name, value)
        reader = session.readStream.schema(schema).format(file_format)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).load(self.path)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        checkpoint_path: str,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`, which must be idempotent."""

        @temporary_scratch()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Counting commits the state of every partition, even if the handler skips the batch.
            batch_df.persist().count()
            try:
                handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger)
        return writer.foreachBatch(process_batch).start()


@temporary_scratch()
def replay(
    rows: DataFrame, folder: str, file_format: str = "parquet", batches: int = 3
) -> FileSource:
    """Write a stored table as files to be streamed in approximately `batches` micro-batches.

    Files from earlier calls are kept because a resumed stream tracks them by name; only rows added
    since then are written. A stream cannot retract rows, so this raises `DataCheckError` if any
    previously written row was deleted or updated.
    """
    spark = rows.sparkSession
    n_rows, table_checksum = rows.agg(count("*"), checksum(rows.columns)).first()
    tag = f"{n_rows}-{int(table_checksum) % 2**64:x}"
    versions = list_complete_versions(spark, folder)
    if not versions or versions[-1].tag != tag:
        if versions:
            existing_df = spark.read.load(
                [path for _, _, path in versions], file_format, rows.schema
            )
            rows = materialize(rows.exceptAll(existing_df))
            n_rows = n_rows - existing_df.count()
            if rows.count() != n_rows:
                raise DataCheckError(
                    f"Rows replayed from {folder} are gone; use a new folder"
                )
        rows_per_file = max(math.ceil(n_rows / batches), 1)
        with new_version(spark, folder, tag) as path:
            rows.write.option("maxRecordsPerFile", rows_per_file).format(
                file_format
            ).save(path)
    paths = [version.path for version in list_complete_versions(spark, folder)]
    version_names = ",".join(path.rsplit("/", 1)[1] for path in paths)
    n_latest_files = count_matches(spark, f"{paths[-1]}/part-*")
    return FileSource(
        f"{folder}/{{{version_names}}}", max(n_latest_files // batches, 1)
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop the rest if one fails or the wait is interrupted."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
