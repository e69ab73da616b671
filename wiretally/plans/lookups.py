"""Content-type lookup upserts and gateway rule history, built from the delivered files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiretally.operators.cleanse import filter_not_null
from wiretally.operators.enrich import gateway_addresses, lookup_entries
from wiretally.operators.running import with_running_totals
from wiretally.schema import GATEWAY_IP, GATEWAY
from wiretally.sources.gateway_xml import explode_gateways
from wiretally.sources.lookup_csv import parse_lookup_files


def merge_lookup_files(lookup: DataFrame, files: DataFrame) -> DataFrame:
    """Return the content-type lookup with the delivered CSV ``files`` upserted into it.

    A key's categories are replaced by those of the latest file containing it, which is recorded in
    ``source_file_id``. Other keys are unchanged, and rows with a missing field are ignored.
    """
    updates = filter_not_null(
        parse_lookup_files(files), "content_type", "category"
    ).select(
        "content_type", "category", F.struct("received_at", "file_id").alias("version")
    )
    entries = updates.distinct().unionByName(
        lookup_entries(lookup), allowMissingColumns=True
    )
    version_window = Window.partitionBy("content_type").orderBy(
        F.desc_nulls_last("version")
    )
    return (
        entries.withColumn("rank", F.rank().over(version_window))
        .filter(F.col("rank") == 1)
        .select(
            "content_type", "category", F.col("version.file_id").alias("source_file_id")
        )
    )


def gateway_rule_history(parsed_files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of gateway-address pairs from the parsed XML files.

    ``valid_to`` is exclusive, and null while the pair is in the latest version. Rejected files are
    ignored. If files share a ``valid_from``, the one with the highest ``file_id`` is used.
    """
    valid_files = (
        parsed_files.filter(F.col("reject_reason").isNull())
        .groupBy("valid_from")
        .agg(F.max_by("elements", "file_id").alias("elements"))
    )
    versions = with_running_totals(
        valid_files, ["valid_from"], {"rows": F.lit(1)}
    ).select(F.col("running_rows").alias("edition"), "valid_from", "elements")
    end_times = versions.select(
        (F.col("edition") - 1).alias("last_edition"),
        F.col("valid_from").alias("valid_to"),
    )
    # Gaps and islands: version minus row number is constant over a pair's consecutive versions.
    row_number = F.row_number().over(
        Window.partitionBy(GATEWAY, GATEWAY_IP).orderBy("edition")
    )
    return (
        gateway_addresses(explode_gateways(versions))
        .withColumn("missed", F.col("edition") - row_number)
        .groupBy(GATEWAY, GATEWAY_IP, "missed")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("edition").alias("last_edition"),
        )
        .join(end_times, "last_edition", "left")
        .select(GATEWAY, GATEWAY_IP, "valid_from", "valid_to")
    )
