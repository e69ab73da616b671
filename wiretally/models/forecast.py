"""Day-ahead forecast of hourly requests per gateway.

Each gateway's hourly profile is estimated from its recent history, which is noisy for low-traffic
gateways. The profile is therefore shrunk toward the network-wide profile, scaled to the gateway's
volume, by the fraction of their difference explained by day-to-day noise (empirical Bayes
shrinkage).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import sum_or_zero
from wiretally.functions.times import DAY, HOUR, timestamp_ntz_literal
from wiretally.plans.capacity import hourly_hits
from wiretally.schema import GATEWAY
from wiretally.workspace import checkpoint

_BASELINE_DAYS = 6


def gateway_load_forecast(
    edr: DataFrame,
    gateways: DataFrame,
    forecast_date: date,
    half_life_days: float = 5.0,
) -> DataFrame:
    """Return forecast, six-day mean and actual hits per gateway and hour of ``forecast_date``.

    The model is fit on earlier records only, and a day's weight halves every ``half_life_days``.
    """
    midnight = timestamp_ntz_literal(forecast_date)
    observed = edr.filter(F.col("start_time") < midnight + F.lit(DAY))
    hourly_counts = checkpoint(
        hourly_hits(observed, gateways).select(
            GATEWAY,
            F.hour("hour_start").alias("hour"),
            F.datediff(midnight.cast("date"), F.col("hour_start").cast("date")).alias(
                "age"
            ),
            "hits",
        )
    )
    age, hits = F.col("age"), F.col("hits")
    weight, effective_days = _day_weights(hourly_counts, half_life_days)
    hourly_stats = hourly_counts.groupBy(GATEWAY, "hour").agg(
        sum_or_zero(F.when(age == 0, hits)).alias("actual_hits"),
        sum_or_zero(F.when(age.between(1, _BASELINE_DAYS), hits)).alias("recent_hits"),
        sum_or_zero(weight * hits).alias("mean"),
        sum_or_zero(weight * hits * hits).alias("mean_square"),
    )
    gateway_hours = (
        hourly_counts.filter(age > 0)
        .select(GATEWAY)
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(hourly_stats, [GATEWAY, "hour"], "left")
        .fillna(0)
    )
    return _with_forecast(gateway_hours, effective_days).select(
        GATEWAY,
        (midnight + F.lit(HOUR) * F.col("hour")).alias("hour_start"),
        "actual_hits",
        (F.col("recent_hits") / _BASELINE_DAYS).alias("baseline_hits"),
        "forecast_hits",
    )


def _day_weights(
    hourly_counts: DataFrame, half_life_days: float
) -> tuple[Column, float]:
    """Return weights normalized over past days with traffic, and the effective sample size."""
    weight = F.when(F.col("age") > 0, F.pow(0.5, F.col("age") / half_life_days))
    days = hourly_counts.select("age").distinct()
    total, sum_squares = days.agg(
        sum_or_zero(weight), sum_or_zero(weight * weight)
    ).first()
    return (
        (weight / total, total * total / sum_squares)
        if sum_squares
        else (F.lit(0.0), 0.0)
    )


def _with_forecast(gateway_hours: DataFrame, effective_days: float) -> DataFrame:
    """Add ``forecast_hits`` from the weighted ``mean`` and ``mean_square`` of all gateway-hours."""
    window = Window.partitionBy(GATEWAY)
    mean = F.col("mean")
    pooled = F.col("pooled")
    network_share = F.try_divide("network", F.sum("network").over(window))
    noise = F.greatest(F.col("mean_square") - mean * mean, F.lit(0)) / max(
        effective_days - 1, 1
    )
    noise_ratio = F.try_divide(
        F.sum(noise).over(window), F.sum((mean - pooled) ** 2).over(window)
    )
    shrinkage = F.least(noise_ratio, F.lit(1.0))
    return (
        gateway_hours.withColumn(
            "network", F.sum(mean).over(Window.partitionBy("hour"))
        )
        .withColumn("pooled", F.sum(mean).over(window) * F.zeroifnull(network_share))
        .withColumn("forecast_hits", mean * (1 - shrinkage) + pooled * shrinkage)
    )
