"""SparkSession builders for the CLI, and config overrides scoped to one step of a job.

The library itself runs in any session that the caller provides.
"""

import os
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Use the Hive catalog and keep streaming state off the executor heap, unless overridden through
# spark-submit.
CLUSTER_DEFAULTS = {
    "spark.sql.catalogImplementation": "hive",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_JVM_OPTIONS = ["-XX:+UseParallelGC", "-XX:MetaspaceSize=256m"]
if sys.platform == "linux":
    _LOCAL_JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")

LOCAL_SETTINGS = {
    # Without its native library, Hadoop starts a chmod process for every local file it creates.
    # Skipping checksum files and starting processes with vfork speeds up partitioned writes.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    # Allow sessions cloned by streaming queries to share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(overrides: Mapping[str, str]) -> dict[str, str]:
    """Return the cluster defaults with any matching ``overrides`` applied."""
    return {
        key: overrides.get(key, default) for key, default in CLUSTER_DEFAULTS.items()
    }


def cluster_session(app_name: str) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    conf = SparkConf().setAppName(app_name).setAll(JOB_SETTINGS.items())
    submitted_conf = dict(SparkContext.getOrCreate(conf).getConf().getAll())
    return SparkSession.builder.config(
        map=cluster_settings(submitted_conf)
    ).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with ``cores`` threads; ``settings`` override the defaults."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "4g",
    }
    merged_settings = {
        **JOB_SETTINGS,
        **LOCAL_SETTINGS,
        **resource_settings,
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("wiretally")
    return builder.config(map=merged_settings).getOrCreate()


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library's import root to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, install the library on the workers or ship it with ``--py-files``.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
