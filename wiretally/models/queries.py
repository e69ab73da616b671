"""Entry points that fit models on a data directory and save artifacts to new shared storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.models import anomalies, categories, forecast, segments
from wiretally.sources.catalog import Table
from wiretally.sources.datasets import load, load_all
from wiretally.sources.lookup_csv import write_lookup
from wiretally.workspace import checkpoint, create_database, allocate_folder


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into five segments by their content category shares."""
    shares = segments.compute_category_shares(
        *load_all(spark, data_dir, "edr", "content_types")
    )
    return segments.learn_segments(
        shares, Table(f"{create_database(spark)}.segment_means")
    )


def categorize_unknown_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unknown content types and also write them to a lookup file."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    predictions = checkpoint(categories.categorize_unknown_types(edr, lookup))
    proposals = predictions.filter(F.col("kind") == "unknown")
    path = allocate_folder(spark, "proposals").path
    write_lookup(proposals.withColumnRenamed("predicted_category", "category"), path)
    return predictions


def infer_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out records and records without a usable header."""
    edr, lookup = load_all(spark, data_dir, "edr", "content_types")
    if edr.isEmpty():
        null_category = F.lit(None).cast("string")
        return edr.select("record_id").withColumns(
            {"true_category": null_category, "predicted_category": null_category}
        )
    model_path = allocate_folder(spark, "model").path
    categories.train_category_model(edr, lookup, model_path)
    return categories.infer_missing_category(edr, lookup, model_path)


def gateway_load_forecast(
    spark: SparkSession, data_dir: str, forecast_date: date = date(2024, 1, 3)
) -> DataFrame:
    """Return forecast and actual hourly requests per gateway for ``forecast_date``."""
    edr, gateways = load_all(spark, data_dir, "edr", "gateways")
    return forecast.gateway_load_forecast(edr, gateways, forecast_date)


def unusual_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each subscriber-day."""
    return anomalies.unusual_subscribers(load(spark, data_dir, "edr"))
