"""Queries that run the readers and writers against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.operators.aggregate import tonnage_by_keys
from wiretally.operators.cleanse import with_total_bytes
from wiretally.schema import GATEWAY_IP, TIME_KEYS, DOWNLINK, SUBSCRIBER, UPLINK
from wiretally.sources import catalog
from wiretally.sources.datasets import load, register_external_table
from wiretally.sources.lookup_csv import parse_lookup_files
from wiretally.workspace import create_database


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hour, subscriber and byte counts of all records through the catalog."""
    table_name = register_external_table(spark, data_dir, "edr", create_database(spark))
    return catalog.scan_table(spark, table_name, ["hour", SUBSCRIBER, DOWNLINK, UPLINK])


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tonnage per minute and gateway IP to an hour-partitioned ORC table; read it back."""
    tonnage_df = tonnage_by_keys(
        with_total_bytes(load(spark, data_dir, "edr")), [*TIME_KEYS, GATEWAY_IP]
    )
    table = catalog.Table(f"{create_database(spark)}.tonnage_per_address", ("hour",))
    table.append(tonnage_df)
    return table.read_all(spark).select(*tonnage_df.columns)


def scan_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the content-type lookup files into one row per non-blank line."""
    return parse_lookup_files(
        load(spark, data_dir, "content_type_files").select("file_id", "body")
    )
