"""Detect anomalies in daily subscriber usage, such as shared logins and heavy uploaders."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.plans.subscribers import SUBSCRIBER_DAY, subscriber_records
from wiretally.schema import DOMAIN, DOWNLINK, UPLINK
from wiretally.workspace import checkpoint

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47


def unusual_subscribers(
    edr: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each subscriber-day by its squared Mahalanobis distance from the global mean.

    Features are the log-scaled record count, downlink and uplink bytes, and distinct domain count.
    """
    metrics = {
        "records": F.count("*"),
        "downlink": F.sum(F.greatest(DOWNLINK, F.lit(0))),
        "uplink": F.sum(F.greatest(UPLINK, F.lit(0))),
        "domains": F.count_distinct(DOMAIN),
    }
    daily_usage = checkpoint(
        subscriber_records(edr)
        .groupBy(*SUBSCRIBER_DAY)
        .agg(*(F.log1p(metric).alias(name) for name, metric in metrics.items()))
    )
    features = list(metrics)
    means, precision = _fit_gaussian(daily_usage, features)
    centered = [F.col(name) - float(mean) for name, mean in zip(features, means)]
    score = sum(
        centered[i] * centered[j] * float(p) for (i, j), p in np.ndenumerate(precision)
    )
    scored = daily_usage.select(*SUBSCRIBER_DAY, score.alias("score"))
    return scored.withColumn("is_unusual", F.col("score") > threshold)


def _fit_gaussian(df: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and the pseudo-inverse of the population covariance matrix."""
    means = [F.zeroifnull(F.avg(name)) for name in features]
    covariances = [F.zeroifnull(F.covar_pop(a, b)) for a in features for b in features]
    mean, covariance = df.agg(F.array(*means), F.array(*covariances)).first()
    matrix = np.reshape(covariance, (len(features), len(features)))
    # The rcond cutoff avoids amplifying floating-point error when the matrix is singular.
    return np.array(mean), np.linalg.pinv(matrix, rcond=1e-12, hermitian=True)
