"""Gateway load over time, for capacity planning and outage detection.

Records are pre-aggregated by gateway and time bucket. Window partitions then hold one row per
bucket, so their size depends on the time range rather than on a gateway's traffic volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import percent, int_div
from wiretally.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    time_bucket_index,
    time_bucket_start,
)
from wiretally.operators.aggregate import tonnage_by_keys
from wiretally.operators.cleanse import (
    filter_not_null,
    filter_with_start_hour,
    filter_with_traffic,
    filter_with_usage_date,
)
from wiretally.operators.enrich import explode_by_gateway
from wiretally.operators.ranges import explode_range
from wiretally.operators.running import with_running_totals
from wiretally.schema import DOWNLINK, GATEWAY, TOTAL_BYTES, UPLINK

_RATE_SLOT = timedelta(minutes=5)


def hourly_hits(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Count records per gateway and start hour, omitting hours without records."""
    records = explode_by_gateway(filter_with_start_hour(edr), gateways)
    return records.groupBy(GATEWAY, "hour_start").agg(F.count("*").alias("hits"))


def gateway_silent_periods(
    edr: DataFrame, gateways: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between the start times of a gateway's records."""
    active_minutes = (
        explode_by_gateway(filter_not_null(edr, "start_time"), gateways)
        .select(GATEWAY, time_bucket_index(F.col("start_time"), MINUTE).alias("slot"))
        .distinct()
    )
    gap_start = F.lag("slot").over(Window.partitionBy(GATEWAY).orderBy("slot")) + 1
    return active_minutes.select(
        GATEWAY,
        time_bucket_start(gap_start, MINUTE).alias("silent_from"),
        time_bucket_start(F.col("slot"), MINUTE).alias("silent_until"),
        (F.col("slot") - gap_start).alias("silent_minutes"),
    ).filter(F.col("silent_minutes") >= min_minutes)


def gateway_busy_hour(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Find each gateway's busiest 60-minute window within each day, taking the earliest on ties."""
    day_keys = [GATEWAY, "usage_date"]
    records = explode_by_gateway(
        filter_with_traffic(filter_with_usage_date(edr)), gateways
    )
    minute_totals = tonnage_by_keys(
        records.withColumn("slot", time_bucket_index(F.col("start_time"), MINUTE)),
        [*day_keys, "slot"],
    )
    # The earliest peak window either starts at midnight or ends on a minute with traffic.
    trailing_hour = Window.partitionBy(*day_keys).orderBy("slot").rangeBetween(-59, 0)
    midnight = F.col("usage_date").cast("timestamp_ntz")
    start = F.greatest(time_bucket_start(F.col("slot") - 59, MINUTE), midnight)
    return (
        minute_totals.withColumn("load", F.sum("tonnage").over(trailing_hour))
        .groupBy(*day_keys)
        .agg(
            F.max_by(start, F.struct("load", -F.col("slot"))).alias("busy_start"),
            F.max("load").alias("busy_tonnage"),
            F.sum("tonnage").alias("day_tonnage"),
        )
        .withColumn("busy_percent", percent("busy_tonnage", "day_tonnage"))
    )


def gateway_p95_load(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Compute each gateway's daily p95, peak and mean bit rate over five-minute buckets."""
    directions = {"downlink": DOWNLINK, "uplink": UPLINK}
    buckets_per_day = DAY // _RATE_SLOT
    buckets_above_p95 = buckets_per_day * 5 // 100
    to_bps = 8 / _RATE_SLOT.total_seconds()

    bucket_totals = (
        explode_by_gateway(filter_with_usage_date(edr), gateways)
        .groupBy(
            GATEWAY, "usage_date", time_bucket_index(F.col("start_time"), _RATE_SLOT)
        )
        .agg(
            *(
                F.sum(F.greatest(column, F.lit(0))).alias(name)
                for name, column in directions.items()
            )
        )
        .unpivot([GATEWAY, "usage_date"], list(directions), "direction", "bytes")
    )
    # Empty buckets have no rows, so index the percentile in descending order.
    p95 = F.get(F.sort_array(F.collect_list("bytes"), asc=False), buckets_above_p95)
    return bucket_totals.groupBy(GATEWAY, "usage_date", "direction").agg(
        (F.zeroifnull(p95) * to_bps).alias("p95_bps"),
        (F.max("bytes") * to_bps).alias("peak_bps"),
        (F.sum("bytes") * to_bps / buckets_per_day).alias("mean_bps"),
    )


def gateway_traffic_spikes(
    edr: DataFrame, gateways: DataFrame, baseline_hours: int = 24, z_threshold: int = 3
) -> DataFrame:
    """Find hours where a gateway's hit z-score, against a trailing baseline, exceeds the threshold."""
    baseline_window = (
        Window.partitionBy(GATEWAY)
        .orderBy(time_bucket_index(F.col("hour_start"), HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    # Scale by the number of hours to compare integers and avoid floating-point rounding errors.
    hits = F.col("hits").cast("decimal(14, 0)")
    total = F.col("total")
    sum_squares = F.col("squares")
    scaled_excess = hits * baseline_hours - total
    scaled_variance = sum_squares * baseline_hours - total * total
    return (
        hourly_hits(edr, gateways)
        .withColumn("total", F.sum(hits).over(baseline_window))
        .withColumn("squares", F.sum(hits * hits).over(baseline_window))
        .filter(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
        )
        .withColumn("baseline_mean", total.cast("double") / baseline_hours)
        .withColumn("baseline_stddev", F.sqrt(scaled_variance) / baseline_hours)
        .drop("total", "squares")
    )


def prorated_minute_tonnage(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Compute bytes per gateway and minute, prorating each transfer evenly over its duration.

    Each transfer produces at most three event rows regardless of duration, holding the bytes in
    its first and last minutes and the deltas that start and end a constant rate in between. A
    running sum of the deltas gives the rate for each minute.
    """
    records = explode_by_gateway(
        filter_with_traffic(filter_not_null(edr, "start_time")), gateways
    )
    gateway_window = Window.partitionBy(GATEWAY).orderBy("slot")
    events = (
        _build_transfer_events(records)
        .groupBy(GATEWAY, "slot")
        .agg(
            F.sum("share").alias("share"),
            F.count("share").alias("shares"),
            F.sum("switch").alias("switch"),
            F.sum(F.signum("switch").cast("long")).alias("switches"),
        )
        .withColumns(
            {
                "flow": F.zeroifnull(F.sum("switch").over(gateway_window)).cast(
                    "double"
                ),
                "flowing": F.zeroifnull(F.sum("switches").over(gateway_window)),
                "next_slot": F.lead("slot").over(gateway_window),
            }
        )
    )
    end_bucket = F.when(F.col("flowing") > 0, F.col("next_slot") - 1).otherwise(
        F.col("slot")
    )

    def event_value_or_zero(column: str) -> Column:
        return F.zeroifnull(F.when(F.col("minute") == F.col("slot"), F.col(column)))

    return explode_range(events, F.col("slot"), end_bucket, "minute").select(
        GATEWAY,
        time_bucket_start(F.col("minute"), MINUTE).alias("minute_start"),
        (F.col("flow") + event_value_or_zero("share")).alias("tonnage"),
        (F.col("flowing") + event_value_or_zero("shares")).alias("transactions"),
    )


def _build_transfer_events(records: DataFrame) -> DataFrame:
    """Explode transfers into ``(slot, share, switch)`` rows: minute, prorated bytes, rate delta."""
    minute_us = MINUTE // MICROSECOND
    start, end, first, last = (
        F.col(name) for name in ("start", "end", "first", "last")
    )
    # Clamp the duration to at least 1 microsecond, so a transfer without one falls in one minute.
    intervals = (
        records.withColumn("start", time_bucket_index(F.col("start_time"), MICROSECOND))
        .withColumn("end", time_bucket_index(F.col("end_time"), MICROSECOND))
        .withColumn("end", F.greatest(end, start + 1))
        .withColumns(
            {"first": int_div(start, minute_us), "last": int_div(end - 1, minute_us)}
        )
    )

    def prorate_bytes(duration: Column | int) -> Column:
        return F.col(TOTAL_BYTES) * (duration / (end - start))

    def build_event(
        bucket: Column, share: Column | None = None, delta: Column | None = None
    ) -> Column:
        return F.struct(
            bucket.alias("slot"),
            F.lit(share).alias("share"),
            F.lit(delta).alias("switch"),
        )

    # Use decimals so that adding and subtracting a large rate leaves no rounding error in small ones.
    rate = prorate_bytes(minute_us).cast("decimal(28, 18)")
    first_event = build_event(
        first, prorate_bytes(F.least(end, (first + 1) * minute_us) - start)
    )
    last_bytes = prorate_bytes(end - last * minute_us)
    events = (
        F.when(last == first, F.array(first_event))
        .when(last == first + 1, F.array(first_event, build_event(last, last_bytes)))
        .otherwise(
            F.array(
                first_event,
                build_event(first + 1, delta=rate),
                build_event(last, last_bytes, -rate),
            )
        )
    )
    return intervals.select(GATEWAY, F.inline(events))


def peak_open_transactions(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return peak transaction concurrency per gateway and hour, and when it was first reached.

    Concurrency is measured whenever a transaction starts. Start and end times are both inclusive.
    """
    records = explode_by_gateway(
        edr.filter(F.col("start_time") <= F.col("end_time")), gateways
    )
    event_counts = (
        records.unpivot(GATEWAY, ["start_time", "end_time"], "edge", "time")
        .groupBy(GATEWAY, "time")
        .agg(
            F.count_if(F.col("edge") == "start_time").alias("starts"),
            F.count_if(F.col("edge") == "end_time").alias("ends"),
        )
    )
    delta = F.col("starts") - F.col("ends")
    return (
        with_running_totals(event_counts, ["time"], {"change": delta}, [GATEWAY])
        .filter(F.col("starts") > 0)
        .withColumn("open", F.col("running_change") + F.col("ends"))
        .groupBy(GATEWAY, floor_time(F.col("time"), HOUR).alias("hour_start"))
        .agg(
            F.sum("starts").alias("started"),
            F.max("open").alias("peak_open"),
            F.min_by("time", F.struct(-F.col("open"), "time")).alias("peak_at"),
        )
    )
