"""Fair-use alerts on daily usage per subscriber."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.operators.aggregate import add_totals, tonnage_by_keys
from wiretally.operators.running import with_running_totals
from wiretally.plans.subscribers import SUBSCRIBER_DAY, subscriber_records
from wiretally.schema import SUBSCRIBER, TOTAL_BYTES
from wiretally.streaming.live_table import LiveTable, with_compaction
from wiretally.streaming.stream import Stream, StreamingJob, append_batch, with_batch_id
from wiretally.workspace import checkpoint

FAIR_USE_THRESHOLDS = (5_000_000, 20_000_000, 100_000_000)


def start_usage_alerts(
    stream: Stream, thresholds: Sequence[int] = FAIR_USE_THRESHOLDS
) -> StreamingJob:
    """Append one alert when a subscriber's running daily byte total first reaches each threshold.

    Lateness is unbounded, so running totals are stored in a table. Each batch appends only the
    totals that it updates.
    """
    records_df = subscriber_records(stream.records()).filter(F.col(TOTAL_BYTES) > 0)
    records_df = records_df.select(*SUBSCRIBER_DAY, "loaded_at", TOTAL_BYTES)
    keys = ["usage_date", SUBSCRIBER]
    totals_table = LiveTable(
        stream, "usage_alert_totals", tonnage_by_keys(records_df, keys), keys
    )
    alerts_table = stream.table("usage_alerts", "batch_id")
    template_df = records_df.select(
        *SUBSCRIBER_DAY,
        F.col(TOTAL_BYTES).alias("threshold_bytes"),
        F.col("loaded_at").alias("alerted_at"),
    )
    alerts_table.create_for(with_batch_id(template_df, 0))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_df = checkpoint(totals_table.before(batch_id, batch_df, keys))
        append_batch(
            alerts_table,
            _find_threshold_crossings(prior_df, batch_df, thresholds),
            batch_id,
        )
        totals_table.upsert(
            add_totals(prior_df, batch_df.drop("loaded_at"), keys), batch_id
        )

    sum_by_load = partial(tonnage_by_keys, keys=[*SUBSCRIBER_DAY, "loaded_at"])
    query = stream.start(
        "usage_alerts",
        records_df,
        with_compaction(write_batch, totals_table),
        summarize=sum_by_load,
    )
    return StreamingJob([query], alerts_table.read_all)


def _find_threshold_crossings(
    prior_df: DataFrame, loads_df: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return one row for each threshold that a subscriber's daily total reaches in ``loads_df``."""
    loads_df = with_running_totals(
        loads_df, ["loaded_at"], {"bytes": F.col("tonnage")}, SUBSCRIBER_DAY
    )
    daily_total = F.zeroifnull("earlier_bytes") + F.col("running_bytes")
    threshold = F.col("threshold_bytes")
    return (
        loads_df.join(
            prior_df.withColumnRenamed("tonnage", "earlier_bytes"),
            [*SUBSCRIBER_DAY],
            "left",
        )
        .withColumn(
            "threshold_bytes", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter(
            (daily_total - F.col("tonnage") < threshold) & (threshold <= daily_total)
        )
        .select(*SUBSCRIBER_DAY, threshold, F.col("loaded_at").alias("alerted_at"))
    )
