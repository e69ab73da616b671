"""Streaming reports that are updated incrementally as records arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.functions.times import MINUTE, floor_time, from_utc_instant
from wiretally.operators.aggregate import add_totals, grouped_sums
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_start_hour,
    with_total_bytes,
)
from wiretally.operators.enrich import explode_by_gateway
from wiretally.operators.joins import upsert
from wiretally.operators.ranking import dense_rank_by_measure, unpivot_measures
from wiretally.plans import reports
from wiretally.schema import (
    TIME_KEYS,
    DOMAIN,
    DOWNLINK,
    GATEWAY,
    CONTENT_TYPE_HEADER,
    SUBSCRIBER,
    TOTAL_BYTES,
    UPLINK,
)
from wiretally.streaming.live_table import LiveTable, with_compaction
from wiretally.streaming.stream import Stream, StreamingJob, with_watermark
from wiretally.workspace import checkpoint

_LEADERBOARD_SIZE = 10
_LEADERBOARD_MEASURES = {"downlink": DOWNLINK, "uplink": UPLINK, "total": TOTAL_BYTES}


def start_domain_tonnage(stream: Stream) -> StreamingJob:
    """Start the streaming domain tonnage report. Late records are never dropped.

    The grouping keys contain no date, so state grows with the number of domains, not over time.
    """
    report_df = reports.domain_tonnage(stream.records())
    table = LiveTable(stream, "live_domain_tonnage", report_df, [*TIME_KEYS, DOMAIN])
    query = stream.start(
        "domain_tonnage", report_df, with_compaction(table.upsert, table)
    )
    return StreamingJob([query], table.read)


def start_content_share(
    stream: Stream, lookup: DataFrame, lateness: timedelta = timedelta(hours=24)
) -> StreamingJob:
    """Start the streaming content share report, grouped by each record's start minute.

    Records are deduplicated across batches. Each new record updates the percentages of all
    categories for its domain and minute.
    """
    records_df = stream.on_time_records(lateness)
    records_df = records_df.withColumn(
        "minute_start", floor_time(F.col("start_time"), MINUTE)
    )
    records_df = with_watermark(records_df, "minute_start", lateness + MINUTE)
    tonnage_df = (
        reports.content_tonnage(
            records_df, lookup, time_keys=["event_time", "minute_start"]
        )
        .drop("event_time")
        .withColumn("usage_date", F.col("minute_start").cast("date"))
    )
    group_keys = ["usage_date", "minute_start", DOMAIN]
    share_expr = f"try_divide(tonnage, sum(tonnage) OVER (PARTITION BY {', '.join(group_keys)})) * 100"
    keys = [*group_keys, CONTENT_TYPE_HEADER]
    table = LiveTable(
        stream,
        "live_content_share",
        tonnage_df,
        keys,
        {"percent_tonnage": share_expr},
        group_keys,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits streaming state only after the batch has been fully consumed.
            batch_df.count()
        else:
            table.upsert(batch_df, batch_id)

    queries = [
        stream.start(
            "content_share",
            tonnage_df,
            with_compaction(write_batch, table),
            direct=True,
        ),
        stream.start_set_aside("content_share", lateness),
    ]
    return StreamingJob(queries, table.read)


def start_gateway_load(
    stream: Stream, gateways: DataFrame, lateness: timedelta = timedelta(hours=2)
) -> StreamingJob:
    """Aggregate hits and bytes per gateway over 15-minute windows sliding every 5 minutes."""
    records_df = explode_by_gateway(
        with_total_bytes(stream.on_time_records(lateness)), gateways
    )
    windowed_df = (
        with_watermark(records_df, "start_time", lateness)
        .groupBy(GATEWAY, F.window("event_time", "15 minutes", "5 minutes"))
        .agg(F.count("*").alias("hits"), F.sum(TOTAL_BYTES).alias("tonnage"))
        .withColumn("window_start", from_utc_instant(F.col("window.start")))
        .withColumn("usage_date", F.col("window_start").cast("date"))
        .drop("window")
    )
    table = LiveTable(
        stream,
        "live_gateway_load",
        windowed_df,
        ["usage_date", GATEWAY, "window_start"],
    )
    queries = [
        stream.start("gateway_load", windowed_df, with_compaction(table.upsert, table)),
        stream.start_set_aside("gateway_load", lateness),
    ]
    return StreamingJob(queries, table.read)


def start_top_subscribers(stream: Stream) -> StreamingJob:
    """Maintain an hourly top-ten subscriber leaderboard by downlink, uplink and total bytes.

    Lateness is unbounded, so all hourly subscriber totals are stored in a table rather than in
    Spark's state store. Each batch ranks its updated subscribers against the current leaderboard.
    Rows with a null subscriber are stored and occupy a rank, but are excluded from the result.
    """
    keys = ["hour_start", SUBSCRIBER]
    hour_keys = ["hour_start"]
    records_df = with_total_bytes(filter_with_start_hour(stream.records()))
    records_df = records_df.select(*keys, *reports.BYTE_MEASURES)

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return grouped_sums(df, keys, reports.BYTE_MEASURES, prefix="")

    def unpivot_totals(totals_df: DataFrame) -> DataFrame:
        return unpivot_measures(totals_df, keys, _LEADERBOARD_MEASURES)

    template_df = aggregate_hourly(records_df)
    totals_table = LiveTable(stream, "live_subscriber_hours", template_df, keys)
    leaderboard = LiveTable(
        stream,
        "live_top_subscribers",
        _rank_top_subscribers(unpivot_totals(template_df)),
        [*keys, "measure"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = checkpoint(
            add_totals(totals_table.before(batch_id, batch_df, keys), batch_df, keys)
        )
        totals_table.upsert(updated_df, batch_id)
        old_df = checkpoint(leaderboard.before(batch_id, batch_df, hour_keys))
        candidates_df = upsert(
            old_df.drop("subscriber_rank"), unpivot_totals(updated_df), keys
        )
        new_df = checkpoint(_rank_top_subscribers(candidates_df))
        if not (rerank_hours_df := _find_hours_to_rerank(old_df, new_df)).isEmpty():
            all_subscribers_df = unpivot_totals(
                totals_table.before(batch_id, rerank_hours_df, hour_keys)
            )
            new_df = _rank_top_subscribers(
                upsert(all_subscribers_df, candidates_df, [*keys, "measure"])
            )
        leaderboard.revise(old_df, new_df, batch_id)

    def read_leaderboard(spark: SparkSession) -> DataFrame:
        return filter_not_null(leaderboard.read(spark), SUBSCRIBER)

    query = stream.start(
        "top_subscribers",
        records_df,
        with_compaction(write_batch, totals_table, leaderboard),
        aggregate_hourly,
    )
    return StreamingJob([query], read_leaderboard)


def _rank_top_subscribers(amounts_df: DataFrame) -> DataFrame:
    group_keys = ["hour_start", "measure"]
    return dense_rank_by_measure(
        amounts_df, group_keys, "amount", _LEADERBOARD_SIZE, "subscriber_rank"
    )


def _find_hours_to_rerank(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the hours whose leaderboard cutoff dropped, so unchanged subscribers may now qualify.

    This happens when two ranked subscribers become tied, or a negative byte count lowers a total.
    """
    old_cutoff_df, new_cutoff_df = (
        df.filter(F.col("subscriber_rank") == _LEADERBOARD_SIZE).alias(alias)
        for df, alias in ((old_df, "was"), (new_df, "now"))
    )
    key_conditions = [
        F.col(f"was.{key}") == F.col(f"now.{key}") for key in ("hour_start", "measure")
    ]
    return old_cutoff_df.join(
        new_cutoff_df,
        [*key_conditions, F.col("now.amount") >= F.col("was.amount")],
        "left_anti",
    )
