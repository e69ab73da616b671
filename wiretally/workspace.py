"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wiretally.sources.files import Folder

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder that lasts as
    long as the application.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wiretally-")
        Folder(spark, checkpoint_dir).remove_at_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def allocate_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder in shared storage without creating it."""
    return (
        Folder(spark, get_shared_folder(spark))
        / f"wiretally-{label}-{uuid.uuid4().hex}"
    )


def create_database(spark: SparkSession) -> str:
    """Create an empty catalog database in shared storage and return its name."""
    name = f"wiretally_{uuid.uuid4().hex}"
    path = allocate_folder(spark, "db").path
    spark.sql(f"CREATE DATABASE {name} LOCATION {{path}}", path=path)
    logger.info("Created database %s in %s", name, path)
    return name


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that all later actions see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, removed on exit, and read it back.

    A checkpoint inherits the planner's size estimate, which grows without bound in iterative
    self-joins. Reading from Parquet resets the estimate to the actual size, and enables column
    pruning as well as partition pruning on ``partition_by``.
    """
    spark = df.sparkSession
    folder = allocate_folder(spark, "spool")
    df.write.partitionBy(*partition_by).parquet(folder.path)
    folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)
