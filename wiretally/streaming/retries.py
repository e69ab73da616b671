"""Track server errors in the stream and whether the subscriber's retry succeeded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.functions.headers import reply_class
from wiretally.functions.texts import digest_of
from wiretally.functions.times import HOUR, floor_time, time_bucket_index
from wiretally.operators.cleanse import filter_not_null
from wiretally.operators.joins import semi_join
from wiretally.operators.sequences import with_nearest
from wiretally.schema import REPLY_CODE, SUBSCRIBER, URL
from wiretally.sources.catalog import Table, build_partition_filter
from wiretally.streaming.live_table import LiveTable, with_compaction
from wiretally.streaming.stream import (
    OnTimeBatchHandler,
    Stream,
    StreamingJob,
    get_time_bounds,
)
from wiretally.workspace import checkpoint

_FAILURE_COLUMNS = ["failed_hour", "record_id", SUBSCRIBER, URL, "failed_at"]


def start_failed_request_retries(
    stream: Stream,
    within: timedelta = timedelta(seconds=60),
    lateness: timedelta = timedelta(hours=2),
) -> StreamingJob:
    """Maintain a table of 5xx requests and their first successful retry by subscriber and URL.

    ``recovered_at`` is null unless the retry starts ``within`` the given interval. A retry may
    arrive before its failure, so each success is stored once, as a hash and a timestamp, for the
    allowed lateness. A stream-stream outer join would delay unrecovered failures by that long.
    """
    status_class = reply_class(F.col(REPLY_CODE))
    columns = [
        "record_id",
        SUBSCRIBER,
        URL,
        "start_time",
        (status_class == 5).alias("failed"),
    ]
    template_df = stream.on_time_records(lateness).select(*columns)
    failures_table = LiveTable(
        stream, "failed_requests", _select_failures(template_df), _FAILURE_COLUMNS
    )
    successes_table = stream.table("recent_successes", "slot", rebalance=False)
    num_slots = lateness // HOUR + 2
    successes_table.create_for(_select_successes(template_df, num_slots))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_not_null(batch_df, SUBSCRIBER, URL)
        min_time, max_time = get_time_bounds(valid_df, "start_time")
        partition_filter = F.col("failed_hour") >= floor_time(
            min_time - F.lit(within), HOUR
        )
        # Later attempts cannot be duplicates or retries of a stored failure.
        candidates_df = valid_df.filter(
            F.col("start_time") < failures_table.last_period() + F.lit(HOUR + within)
        )
        old_df = checkpoint(
            failures_table.before(
                batch_id, candidates_df, [SUBSCRIBER, URL], partition_filter
            )
        )
        batch_successes_df = _select_successes(valid_df, num_slots)
        prior_successes_df = successes_table.read(valid_df.sparkSession).filter(
            F.col("start_time") >= min_time
        )
        new_df = _match_recoveries(
            old_df.unionByName(_select_failures(valid_df)),
            prior_successes_df.unionByName(batch_successes_df),
            within,
        )
        failures_table.revise(old_df, new_df, batch_id)
        _store_recent_successes(
            successes_table,
            batch_successes_df,
            F.col("start_time") >= max_time - F.lit(lateness),
        )

    def read_failures(spark: SparkSession) -> DataFrame:
        return failures_table.read(spark).drop("failed_hour")

    handler = OnTimeBatchHandler(
        with_compaction(write_batch, failures_table),
        columns,
        wanted=status_class.isin(2, 5),
    )
    return StreamingJob(
        stream.start_stateless("failed_requests", lateness, handler), read_failures
    )


def _select_failures(attempts_df: DataFrame) -> DataFrame:
    time_cols = {
        "failed_at": F.col("start_time"),
        "failed_hour": floor_time(F.col("start_time"), HOUR),
    }
    recovered_at = F.lit(None).cast("timestamp_ntz").alias("recovered_at")
    return (
        attempts_df.filter("failed")
        .withColumns(time_cols)
        .select(*_FAILURE_COLUMNS, recovered_at)
    )


def _select_successes(attempts_df: DataFrame, num_slots: int) -> DataFrame:
    slot = (time_bucket_index(F.col("start_time"), HOUR) % num_slots).alias("slot")
    request_hash = digest_of(SUBSCRIBER, URL).alias("request")
    return attempts_df.filter("NOT failed").select(request_hash, "start_time", slot)


def _match_recoveries(
    failures_df: DataFrame, successes_df: DataFrame, within: timedelta
) -> DataFrame:
    """Deduplicate failures and match each one to its earliest successful retry.

    Successes for unrelated requests are filtered out first to avoid sorting them.
    """
    keyed_failures_df = failures_df.withColumns(
        {"request": digest_of(SUBSCRIBER, URL), "start_time": F.col("failed_at")}
    )
    retries_df = semi_join(
        successes_df.drop("slot"), keyed_failures_df, ["request"]
    ).distinct()
    return (
        with_nearest(
            keyed_failures_df.distinct(), retries_df, ["request"], within, "retry"
        )
        .groupBy(*_FAILURE_COLUMNS)
        .agg(F.min(F.least("recovered_at", "retry.start_time")).alias("recovered_at"))
    )


def _store_recent_successes(
    table: Table, successes_df: DataFrame, is_unexpired: Column
) -> None:
    """Write successes to a ring buffer of hourly partitions, overwriting fully expired slots."""
    is_active_slot = build_partition_filter(
        table.read(successes_df.sparkSession).filter(is_unexpired), "slot"
    )
    table.append(successes_df.filter(is_unexpired & is_active_slot))
    table.replace_partitions(successes_df.filter(is_unexpired & ~is_active_slot))
