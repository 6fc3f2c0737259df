"""A streaming source for the landing folder, and the sinks that write streams to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from meterlake.errors import WriterConflictError
from meterlake.logs import log
from meterlake.operators.conform import conform_to_schema
from meterlake.schemas import FILE_MONTH, PUBLISHED_COLUMNS, to_ddl
from meterlake.sources import files
from meterlake.sources.landing import COMPLETE_FILE_GLOB, LandingZone, with_file_month
from meterlake.sources.pending import PendingChange
from meterlake.sources.tables import (
    ROW_GROUP_OPTION,
    ROW_GROUP_ROWS,
    MonthlyTable,
    Table,
)

LOG_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class FileStreamSource:
    """Streams complete files with the current schema as they land.

    ``files_per_batch`` caps the Parquet part files per micro-batch, which may split a month across batches.
    ``poll_every`` is the trigger interval, such as ``"5 minutes"``. If it is unset, queries stop once they have
    processed all available data.
    """

    landing: LandingZone
    files_per_batch: int | None = None
    poll_every: str | None = None

    def scan(self) -> DataFrame:
        """Return a stream of rows in the source schema, with the file month added."""
        reader = self.landing.spark.readStream.schema(to_ddl(PUBLISHED_COLUMNS))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files a week older than the newest, which can drop copies that keep their mtime.
        reader = reader.option("maxFileAge", "36500d")
        return with_file_month(
            reader.parquet(f"{self.landing.folder}/{COMPLETE_FILE_GLOB}")
        )

    def records(self) -> DataFrame:
        """Return a stream of rows conformed to the bronze schema."""
        return conform_to_schema(self.scan(), keep=[FILE_MONTH])

    def append_to(self, table: MonthlyTable, stream_df: DataFrame) -> StreamingQuery:
        """Append exactly once using Spark's file sink, whose metadata log hides uncommitted files.

        Readers only see files listed in that log, so a table cannot mix streaming and batch writes.
        """
        _raise_if_batch_loaded(table)
        writer = (
            table.typed(stream_df)
            .writeStream.format("parquet")
            .partitionBy(table.spec.month_column)
        )
        with _limit_row_group_size(stream_df.sparkSession):
            return self._start(writer.option("path", table.location), table)

    def append_compactable(
        self, table: MonthlyTable, stream_df: DataFrame, compaction: PendingChange
    ) -> StreamingQuery:
        """Append exactly once without a metadata log, so that files can be compacted between micro-batches.

        Readers may see a partial batch while its files are being renamed into place.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            compaction.finish()
            if not table.append_once(batch_df, f"batch-{batch_id}"):
                # Consume a replayed batch anyway, so that it reports its metrics.
                batch_df.write.format("noop").mode("append").save()

        _raise_if_batch_loaded(table)
        table.refuse_if_logged()
        files.touch(table.spark, f"{table.location}/{table.STREAM_MARKER}")
        return self.maintain(table, stream_df, write_batch)

    def maintain(
        self,
        table: Table,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows and its ID to ``write_batch``, which must be idempotent."""
        return self._start(
            stream_df.writeStream.outputMode("update").foreachBatch(write_batch), table
        )

    def _start(self, writer: DataStreamWriter, table: Table) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        checkpoint_path = f"{table.location}_progress"
        return (
            writer.queryName(table.name)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate, logging each batch. If one fails, stop the others and raise its error."""
    last_logged = {query.id: -1 for query in queries}
    running = list(queries)
    try:
        while running:
            query = running.pop(0)
            if not query.awaitTermination(LOG_INTERVAL_SECONDS):
                running.append(query)
            for progress in query.recentProgress:
                if progress.batchId > last_logged[query.id] and progress.numInputRows:
                    last_logged[query.id] = progress.batchId
                    _log_batch(progress)
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _limit_row_group_size(spark: SparkSession) -> Iterator[None]:
    """Limit the row group size of file sinks started in this block, unless the session already sets a limit.

    The sink ignores the limit as a write option. It reads Parquet settings from the session once, at startup.
    """
    if spark.conf.get(ROW_GROUP_OPTION, None) is not None:
        yield
        return
    spark.conf.set(ROW_GROUP_OPTION, ROW_GROUP_ROWS)
    try:
        yield
    finally:
        spark.conf.unset(ROW_GROUP_OPTION)


def _raise_if_batch_loaded(table: MonthlyTable) -> None:
    if table.months() and not table.is_fed_by_stream():
        raise WriterConflictError(
            f"{table.name} holds batch-loaded months, which a stream would hide or double"
        )


def _log_batch(progress: StreamingQueryProgress) -> None:
    metrics = {name: row.asDict() for name, row in progress.observedMetrics.items()}
    log.info(
        "%s, batch %d: read %d rows %s",
        progress.name,
        progress.batchId,
        progress.numInputRows,
        metrics or "",
    )
