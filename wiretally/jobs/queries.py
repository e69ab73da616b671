"""Queries that run each batch job from a data directory into a new database and read the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wiretally.jobs import (
    backfill,
    compaction,
    expiry,
    exports,
    late_records,
    lookups,
    reports,
    restatement,
    staging,
)
from wiretally.jobs.loads import get_distinct_dates, filter_by_dates
from wiretally.operators.enrich import flatten_gateway_rules
from wiretally.plans import domains, estimates
from wiretally.schema import (
    GATEWAY_IP,
    DOMAIN,
    DOWNLINK,
    GATEWAY,
    SUBSCRIBER,
    TOTAL_BYTES,
    UPLINK,
)
from wiretally.sources.catalog import Table
from wiretally.sources.datasets import load, load_all, register_external_table
from wiretally.sources.gateway_xml import explode_gateways, write_gateways
from wiretally.sources.lookup_csv import write_lookup
from wiretally.workspace import checkpoint, create_database, allocate_folder


def domain_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of bytes and successful hits per domain and minute."""
    return _run_and_read_report(spark, data_dir, "domain_tonnage")


def content_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of content category shares per domain and minute."""
    return _run_and_read_report(spark, data_dir, "content_share")


def gateway_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of bytes per gateway and minute."""
    return _run_and_read_report(spark, data_dir, "gateway_tonnage")


def top_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of the top ten subscribers per hour."""
    return _run_and_read_report(spark, data_dir, "top_subscribers")


def top_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of the top five categories per subscriber and minute."""
    return _run_and_read_report(spark, data_dir, "top_content_types")


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the domain report and return its top ten domains per hour."""
    return domains.top_domains(domain_tonnage(spark, data_dir))


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five reports, simulating a restart after two, and return their control totals."""
    database = create_database(spark)
    names = list(reports.REPORTS)
    inputs = _prepare_report_inputs(spark, data_dir, database, names)
    reports.run_reports(spark, names[:2], inputs, database)
    reports.run_reports(spark, names, inputs, database)
    return reports.control_totals(spark, names, database)


def domain_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily domain report after a partial backfill, a resume and a last-date rerun."""
    edr = load(spark, data_dir, "edr")
    database = create_database(spark)
    dates = get_distinct_dates(edr, "start_time")
    backfill.backfill_domain_report(edr, database, dates[: len(dates) // 2])
    backfill.backfill_domain_report(edr, database, dates)
    backfill.backfill_domain_report(edr, database, dates[-1:], rerun=True)
    return _read_partition_columns_first(spark, backfill.daily_domain_table(database))


def gateway_report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the gateway report for each daily load, then compact and return it."""
    edr, gateways = load_all(spark, data_dir, "edr", "gateways")
    database = create_database(spark)
    compaction.append_gateway_reports(
        edr, gateways, database, get_distinct_dates(edr, "loaded_at")
    )
    compaction.compact_gateway_report(spark, database)
    return _read_partition_columns_first(
        spark, compaction.gateway_loads_table(database)
    ).drop("load_date")


def subscriber_usage_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage per subscriber after merging each load and replaying the last one."""
    edr = load(spark, data_dir, "edr")
    database = create_database(spark)
    load_dates = get_distinct_dates(edr, "loaded_at")
    late_records.merge_usage_loads(edr, database, load_dates)
    late_records.merge_usage_loads(edr, database, load_dates[-1:])
    return _read_partition_columns_first(
        spark, late_records.daily_usage_table(database)
    )


def top_subscribers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly top ten from earlier loads, then refresh it with the latest daily load."""
    edr = load(spark, data_dir, "edr")
    database = create_database(spark)
    load_dates = get_distinct_dates(edr, "loaded_at")
    late_records.build_hourly_top(
        filter_by_dates(edr, "loaded_at", load_dates[:-1]), database
    )
    late_records.refresh_hourly_top(
        edr, filter_by_dates(edr, "loaded_at", load_dates[-1:]), database
    )
    return _read_partition_columns_first(spark, late_records.hourly_top_table(database))


def load_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines and return the parsed values or reject reason for each."""
    database = create_database(spark)
    staging.load_staged_records(load(spark, data_dir, "edr_staging"), database)
    typed_columns = ["start_time", "end_time", "hour", "minute", DOWNLINK, UPLINK]
    accepted = (
        staging.loaded_table(database)
        .read_all(spark)
        .select("line_id", "record_id", *typed_columns)
    )
    rejected = staging.quarantine_table(database).read_all(spark)
    return rejected.select("line_id", "record_id", "reject_reason").unionByName(
        accepted, allowMissingColumns=True
    )


def upsert_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records into a copy of the usage table and return the result."""
    database = create_database(spark)
    staging.copy_usage_table(load(spark, data_dir, "edr"), database)
    staging.upsert_staged_records(load(spark, data_dir, "edr_staging"), database)
    merged = staging.merged_table(database).read_all(spark)
    return merged.select(
        "record_id", SUBSCRIBER, "start_time", DOWNLINK, UPLINK, "outcome"
    )


def write_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the usage table partitioned by year and return its control totals."""
    edr = load(spark, data_dir, "edr")
    table = exports.write_by_year(edr, f"{create_database(spark)}.usage_by_year")
    return exports.year_totals(table.read_all(spark))


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned, enriched usage table and return its derived columns."""
    inputs = load_all(spark, data_dir, "edr", "content_types", "gateways")
    table = exports.write_enriched_records(*inputs, create_database(spark))
    derived_columns = [DOMAIN, "content_type", "categories", "ggsn_names", TOTAL_BYTES]
    return table.read_all(spark).select("record_id", *derived_columns)


def sample_records_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a sample of the records, weighted to estimate total tonnage."""
    table = exports.write_record_sample(
        load(spark, data_dir, "edr"), create_database(spark)
    )
    return table.read_all(spark).drop("load_date")


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and rolling-day subscribers per gateway from stored hourly summaries."""
    edr, gateways = load_all(spark, data_dir, "edr", "gateways")
    table = exports.write_subscriber_summaries(edr, gateways, create_database(spark))
    return estimates.approx_active_subscribers(table.read_all(spark))


def merge_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge change files into the content-type lookup, write it as CSV, and return it."""
    lookup, files = load_all(spark, data_dir, "content_types", "content_type_files")
    return lookups.write_merged_lookup(
        lookup, files, allocate_folder(spark, "lookup").path
    )


def scan_gateway_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway name and IP address of each condition in the well-formed XML files."""
    files = load(spark, data_dir, "gateway_files")
    parsed = lookups.ingest_gateway_files(files, create_database(spark))
    return flatten_gateway_rules(explode_gateways(parsed)).select(
        "file_id", GATEWAY, GATEWAY_IP
    )


def gateway_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of IP-to-gateway mappings with their validity periods."""
    files = load(spark, data_dir, "gateway_files")
    return lookups.write_rule_history(files, create_database(spark)).read_all(spark)


def gateway_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly gateway report before and after restating it for late rule versions."""
    edr, files = load_all(spark, data_dir, "edr", "gateway_files")
    database = create_database(spark)
    rule_versions = lookups.ingest_gateway_files(files, database)
    table = restatement.hourly_report_table(database)
    on_time_versions = restatement.with_late_flag(rule_versions).filter("NOT is_late")
    restatement.build_hourly_report(edr, on_time_versions, database)
    original_report = checkpoint(table.read_all(spark))
    restatement.restate_hourly_report(edr, rule_versions, database)
    return restatement.compare_versions(original_report, table.read_all(spark))


def expire_usage_records(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2023, 12, 30),
    second_cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Return summarized and retained usage after two expiry runs.

    The first run sees only records loaded before ``first_cutoff``.
    """
    edr = load(spark, data_dir, "edr")
    database = create_database(spark)
    load_dates = get_distinct_dates(edr, "loaded_at")
    expiry.store_loads(edr, database, [day for day in load_dates if day < first_cutoff])
    expiry.expire_records(spark, database, first_cutoff)
    expiry.store_loads(edr, database, load_dates)
    expiry.expire_records(spark, database, second_cutoff)
    return expiry.usage_by_tier(spark, database)


def _run_and_read_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    database = create_database(spark)
    inputs = _prepare_report_inputs(spark, data_dir, database, [name])
    return _read_partition_columns_first(
        spark, reports.run_report(spark, name, inputs, database)
    )


def _prepare_report_inputs(
    spark: SparkSession, data_dir: str, database: str, names: list[str]
) -> reports.ReportInputs:
    """Register the usage table and write the lookup files required by the named reports."""
    lookup_path = gateways_path = None
    if any(reports.REPORTS[name].needs_lookup for name in names):
        lookup_path = allocate_folder(spark, "lookup").path
        write_lookup(load(spark, data_dir, "content_types"), lookup_path)
    if any(reports.REPORTS[name].needs_gateways for name in names):
        gateways_path = allocate_folder(spark, "gateways").path
        write_gateways(load(spark, data_dir, "gateways"), gateways_path)
    usage_table = register_external_table(spark, data_dir, "edr", database)
    return reports.ReportInputs(usage_table, lookup_path, gateways_path)


def _read_partition_columns_first(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table with its partition columns first."""
    df = table.read_all(spark)
    data_columns = [name for name in df.columns if name not in table.partition_by]
    return df.select(*table.partition_by, *data_columns)
