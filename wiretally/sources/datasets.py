"""Readers for a data directory, which holds one ``<table>.parquet`` dataset per input table."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.sources.files import Folder


def dataset_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(dataset_path(data_dir, table))


def load_optional(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """Read a table from the data directory, or return ``None`` if it does not exist."""
    exists = Folder(spark, dataset_path(data_dir, table)).exists()
    return load(spark, data_dir, table) if exists else None


def load_all(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the data directory."""
    return [load(spark, data_dir, table) for table in tables]


def register_external_table(
    spark: SparkSession, data_dir: str, table: str, database: str
) -> str:
    """Register a dataset as an external table without copying it, and return the qualified name."""
    name = f"{database}.{table}"
    spark.catalog.createTable(
        name, path=dataset_path(data_dir, table), source="parquet"
    )
    return name
