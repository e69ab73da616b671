"""Streaming sessionization of usage records into visits per subscriber and domain."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.times import HOUR, floor_time
from wiretally.functions.urls import truncate_url_after_domain
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_domain,
    with_total_bytes,
)
from wiretally.operators.sequences import sessionize_intervals, session_slot
from wiretally.schema import DOMAIN, DOWNLINK, SUBSCRIBER, TOTAL_BYTES, UPLINK, URL
from wiretally.streaming.live_table import LiveTable, with_compaction
from wiretally.streaming.stream import (
    OnTimeBatchHandler,
    Stream,
    StreamingJob,
    get_time_bounds,
)
from wiretally.workspace import checkpoint


def start_domain_visits(
    stream: Stream,
    gap: timedelta = timedelta(minutes=5),
    lateness: timedelta = timedelta(hours=2),
) -> StreamingJob:
    """Maintain a table of visits, sessionized by subscriber and domain with inactivity ``gap``.

    An out-of-order record can extend a visit in either direction or merge two visits. Each batch
    reads only the recent visits for its subscribers and domains, and writes only those that change.
    Spark's built-in session windows would not emit a visit until the watermark had passed it.
    """
    columns = [
        SUBSCRIBER,
        truncate_url_after_domain(F.col(URL)).alias(URL),
        "start_time",
        DOWNLINK,
        UPLINK,
    ]
    schema_df = _to_single_hit_visits(stream.on_time_records(lateness))

    def aggregate_by_slot(hits_df: DataFrame) -> DataFrame:
        return _merge_visits(hits_df, session_slot("visit_start", gap))

    def sessionize_visits(partial_visits_df: DataFrame) -> DataFrame:
        sessionized_df = sessionize_intervals(
            partial_visits_df, [SUBSCRIBER, DOMAIN], gap, "visit_start", "visit_end"
        )
        return with_end_hour(_merge_visits(sessionized_df, F.col("session_start")))

    def with_end_hour(visits_df: DataFrame) -> DataFrame:
        return visits_df.withColumn("end_hour", floor_time(F.col("visit_end"), HOUR))

    key_cols = ["end_hour", SUBSCRIBER, DOMAIN, "visit_end"]
    table = LiveTable(stream, "domain_visits", with_end_hour(schema_df), key_cols)

    def upsert_visits(records_df: DataFrame, batch_id: int) -> None:
        min_start_time, _ = get_time_bounds(records_df, "start_time")
        partition_filter = F.col("end_hour") >= floor_time(
            min_start_time - F.lit(gap), HOUR
        )
        # Records past this cutoff start more than ``gap`` after the end of every stored visit.
        merge_candidates_df = records_df.filter(
            F.col("start_time") < table.last_period() + F.lit(HOUR + gap)
        )
        candidate_visits_df = _to_single_hit_visits(merge_candidates_df)
        existing_df = checkpoint(
            table.before(
                batch_id, candidate_visits_df, [SUBSCRIBER, DOMAIN], partition_filter
            )
        )
        partial_visits_df = aggregate_by_slot(_to_single_hit_visits(records_df))
        table.revise(
            existing_df,
            sessionize_visits(
                existing_df.drop("end_hour").unionByName(partial_visits_df)
            ),
            batch_id,
        )

    handler = OnTimeBatchHandler(with_compaction(upsert_visits, table), columns)
    return StreamingJob(
        stream.start_stateless("domain_visits", lateness, handler), table.read
    )


def _to_single_hit_visits(records_df: DataFrame) -> DataFrame:
    """Convert each record that has a subscriber and a domain into a single-hit visit."""
    return with_total_bytes(
        filter_with_domain(filter_not_null(records_df, SUBSCRIBER))
    ).select(
        SUBSCRIBER,
        DOMAIN,
        F.col("start_time").alias("visit_start"),
        F.col("start_time").alias("visit_end"),
        F.lit(1).cast("long").alias("hits"),
        F.col(TOTAL_BYTES).alias("tonnage"),
    )


def _merge_visits(partial_visits_df: DataFrame, period: Column) -> DataFrame:
    """Aggregate partial visits into one visit per subscriber, domain and ``period``."""
    return (
        partial_visits_df.groupBy(SUBSCRIBER, DOMAIN, period.alias("period"))
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("hits").alias("hits"),
            F.sum("tonnage").alias("tonnage"),
        )
        .drop("period")
    )
