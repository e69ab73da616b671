"""Shared source, late-data handling and exactly-once sinks for all streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wiretally.functions.times import SECOND, as_utc_instant
from wiretally.schema import EDR_SCHEMA
from wiretally.session import scoped_settings
from wiretally.sources.catalog import Table
from wiretally.sources.files import Folder

BatchWriter = Callable[[DataFrame, int], None]

_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class OnTimeBatchHandler:
    """Defines how a job processes the on-time records in each micro-batch.

    Records are filtered by ``wanted``, projected to ``columns`` and passed to ``write``, which may
    receive an empty DataFrame.
    """

    write: BatchWriter
    columns: Sequence[Column | str]
    wanted: Column | bool = True


@dataclass(frozen=True)
class Stream:
    """Source, sink and checkpoint configuration for a streaming job.

    ``checkpoint`` and the tables in ``database`` must be retained or reset together.
    Without a trigger ``interval``, such as "5 minutes", the job processes available data and stops.
    A backlog is processed oldest file first, in batches of at most ``max_batch_bytes``. Tables are
    compacted every ``compact_every`` batches to remove old row versions.
    """

    spark: SparkSession
    inbox: str
    database: str
    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int | None = 2**36
    compact_every: int = 72

    def records(self) -> DataFrame:
        """Stream usage records from the Parquet files in ``inbox`` and its subdirectories."""
        reader = self.spark.readStream.schema(EDR_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(self.inbox)

    def on_time_records(self, lateness: timedelta) -> DataFrame:
        """Return records loaded between ``start_time`` and ``start_time + lateness``."""
        return self.records().filter(_is_on_time(lateness))

    def table(self, name: str, *partition_by: str, rebalance: bool = True) -> Table:
        """Register and return an output table. Raise if it was written under another checkpoint."""
        table = Table(f"{self.database}.{name}", partition_by, rebalance=rebalance)
        marker_folder = Folder(self.spark, self.checkpoint) / "tables"
        if not (marker_folder / table.name).exists():
            # Batch IDs would restart at 0 and collide with those already written.
            if table.exists(self.spark):
                raise ValueError(
                    f"Table {table.name} doesn't belong to {self.checkpoint}"
                )
            marker_folder.add_marker(table.name)
        return table

    def start(
        self,
        name: str,
        rows: DataFrame,
        batch_writer: BatchWriter,
        summarize: Callable[[DataFrame], DataFrame] | None = None,
        direct: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``rows`` to ``batch_writer``.

        ``summarize``, if given, is applied first. Batches are cached to avoid recomputation, and
        empty ones are skipped. With ``direct``, the writer receives every batch uncached instead,
        and must consume it fully and exactly once.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Stateful queries disable AQE. Re-enable it, since this write runs as a batch query.
            with scoped_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                batch = summarize(batch) if summarize else batch
                if direct:
                    batch_writer(batch, batch_id)
                    return
                with _cache_batch(batch):
                    # Consume the whole batch, even on replay, so that Spark commits its state.
                    if batch.count():
                        batch_writer(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_writer = (
            rows.writeStream.queryName(f"{self.database}.{name}")
            .outputMode("update")
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        # No output waits for the watermark, so no-data micro-batches would only add overhead.
        with scoped_settings(self.spark, {_NO_DATA_BATCHES: "false"}):
            return stream_writer.start()

    def start_stateless(
        self, job_name: str, lateness: timedelta, handler: OnTimeBatchHandler
    ) -> list[StreamingQuery]:
        """Start a stateless job, routing late or invalid records to its quarantine table."""
        if (Folder(self.spark, self.checkpoint) / f"{job_name}_set_aside").exists():
            # Queries originally started separately must keep their own checkpoints and batch IDs.
            df = (
                self.on_time_records(lateness)
                .filter(F.lit(handler.wanted))
                .select(*handler.columns)
            )
            return [
                self.start(job_name, df, handler.write),
                self.start_set_aside(job_name, lateness),
            ]
        return [self.start_set_aside(job_name, lateness, handler)]

    def start_set_aside(
        self,
        job_name: str,
        lateness: timedelta,
        handler: OnTimeBatchHandler | None = None,
    ) -> StreamingQuery:
        """Start a query that quarantines late or invalid records in ``<job_name>_set_aside``.

        If given, ``handler`` processes on-time records in the same query, so each file is read once.
        """
        name = f"{job_name}_set_aside"
        reason = (
            F.when(F.col("start_time").isNull(), "no_start_time")
            .when(F.col("loaded_at") < F.col("start_time"), "starts_after_load")
            .otherwise("too_late")
        )
        records_df = self.records().withColumn("reason", reason)
        is_quarantined = ~_is_on_time(lateness)
        table = self.table(name, "batch_id", rebalance=False)
        table.create_for(with_batch_id(records_df, 0))
        write_quarantine = partial(append_batch, table)
        if handler is None:
            return self.start(
                name, records_df.filter(is_quarantined), write_quarantine, direct=True
            )

        def route_batch(batch: DataFrame, batch_id: int) -> None:
            with _cache_batch(batch):
                handler.write(batch.filter("aside IS NULL").drop("aside"), batch_id)
                write_quarantine(
                    batch.filter("aside IS NOT NULL").select("aside.*"), batch_id
                )

        # Only quarantined records are cached with all their columns.
        quarantine_struct = F.when(is_quarantined, F.struct(*records_df.columns)).alias(
            "aside"
        )
        df = records_df.filter(is_quarantined | handler.wanted).select(
            *handler.columns, quarantine_struct
        )
        return self.start(job_name, df, route_batch, direct=True)


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries and a function that reads its current output."""

    queries: list[StreamingQuery]
    result: Callable[[SparkSession], DataFrame]

    def await_termination(self) -> None:
        """Wait until all queries have stopped. If one fails, stop the others and raise."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self.queries:
                query.stop()


def with_watermark(df: DataFrame, time_col: str, lateness: timedelta) -> DataFrame:
    """Derive ``event_time`` from ``time_col`` and watermark it to evict state past ``lateness``.

    Records arrive in load order and never start after their load time, so an on-time record is
    never behind this watermark.
    """
    delay = f"{lateness // SECOND + 1} seconds"
    events_df = df.withColumn("event_time", as_utc_instant(F.col(time_col)))
    return events_df.withWatermark("event_time", delay)


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append to a table partitioned by ``batch_id``; a replayed batch overwrites its partition."""
    table.replace_partitions(with_batch_id(rows, batch_id))


def get_time_bounds(batch: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the batch's minimum and maximum ``time_col`` as literals for partition pruning."""
    min_time, max_time = batch.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    return F.lit(min_time).cast("timestamp_ntz"), F.lit(max_time).cast("timestamp_ntz")


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[None]:
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def _is_on_time(lateness: timedelta) -> Column:
    start_time = F.col("start_time")
    return F.coalesce(
        F.col("loaded_at").between(start_time, start_time + F.lit(lateness)),
        F.lit(False),
    )
