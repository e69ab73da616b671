"""Spark session setup for the corpus operators."""

from pyspark.sql import SparkSession

from wiretally.session import configure_worker_pythonpath

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Make the library importable on workers and cap the Arrow batch size unless already set.

    Small batches limit memory use, since the executor and its Python worker hold several off-heap
    copies of each batch of texts.
    """
    configure_worker_pythonpath(spark)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, "4m"))
