"""Ingestion jobs for lookup and gateway files."""

from pyspark.sql import DataFrame

from wiretally.plans.lookups import gateway_rule_history, merge_lookup_files
from wiretally.sources.catalog import Table
from wiretally.sources.gateway_xml import parse_gateway_files, rejected_files
from wiretally.sources.lookup_csv import write_lookup
from wiretally.workspace import checkpoint


def rejected_files_table(database: str) -> Table:
    """Return the table of XML files that failed to parse, with their reject reasons."""
    return Table(f"{database}.rejected_gateway_files")


def write_merged_lookup(lookup: DataFrame, files: DataFrame, path: str) -> DataFrame:
    """Merge change files into the lookup, write it to a new CSV directory, and return it."""
    merged = checkpoint(merge_lookup_files(lookup, files))
    write_lookup(merged, path)
    return merged


def ingest_gateway_files(files: DataFrame, database: str) -> DataFrame:
    """Parse and checkpoint the incoming XML files, and record rejected files in a table."""
    parsed = checkpoint(parse_gateway_files(files))
    rejected_files_table(database).replace_partitions(rejected_files(parsed))
    return parsed


def write_rule_history(files: DataFrame, database: str) -> Table:
    """Rebuild the gateway rule history from all delivered XML files."""
    table = Table(f"{database}.gateway_rule_history")
    table.replace_partitions(
        gateway_rule_history(ingest_gateway_files(files, database))
    )
    return table
