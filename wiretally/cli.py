"""Command-line interface with one subcommand per job. Run ``python -m wiretally --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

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
from wiretally.jobs.loads import filter_by_dates
from wiretally.registry import QUERIES
from wiretally.session import cluster_session, local_session
from wiretally.sources.gateway_xml import read_gateways
from wiretally.sources.lookup_csv import read_lookup
from wiretally.streaming import alerts, landing, retries, visits
from wiretally.streaming import reports as live_reports
from wiretally.streaming.stream import Stream

logger = logging.getLogger(__name__)

_STREAMS = {
    "domain-tonnage": live_reports.start_domain_tonnage,
    "content-share": live_reports.start_content_share,
    "gateway-load": live_reports.start_gateway_load,
    "top-subscribers": live_reports.start_top_subscribers,
    "drop-resent-records": landing.start_drop_resent_records,
    "domain-visits": visits.start_domain_visits,
    "usage-alerts": alerts.start_usage_alerts,
    "failed-request-retries": retries.start_failed_request_retries,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG = {"action": "store_true"}

# A command's options are the parameters of its function; those without a default are required.
_OPTIONS = {
    "usage_table": {"help": "catalog table of usage records"},
    "staging_table": {"help": "catalog table of staged text records"},
    "files_table": {
        "help": "catalog table of delivered files, with their text in 'body'"
    },
    "lookup": {"help": "path of the content-type lookup (CSV)"},
    "gateways": {"help": "path of the gateway rules (XML)"},
    "database": {"help": "existing database to write to"},
    "output": {"help": "new folder to write to"},
    "replace": {**_FLAG, "help": "replace the partitions written instead of appending"},
    "time_keys": {"nargs": "+", "help": "columns to use in place of hour and minute"},
    "dedupe": {
        "choices": ["records", "lookup"],
        "help": "'lookup' counts every transaction",
    },
    "top": {"type": int, "help": "number of ranks to list (default: %(default)s)"},
    "rerun": {**_FLAG, "help": "also redo dates that are finished"},
    "names": {
        "nargs": "+",
        "choices": list(reports.REPORTS),
        "help": "reports to write",
    },
    "dates": {
        **_DATE,
        "nargs": "+",
        "help": "start dates of the records; by default all",
    },
    "load_date": {**_DATE, "help": "date on which the records were loaded"},
    "cutoff": {**_DATE, "help": "first usage date whose records are kept"},
    "job": {"choices": list(_STREAMS), "help": "streaming job to run"},
    "inbox": {"help": "folder in which Parquet files of usage records arrive"},
    "checkpoint": {"help": "shared folder for the stream's progress and state"},
    "interval": {
        "help": "time between batches; by default, work off what has arrived and stop"
    },
    "max_batch_bytes": {
        "type": int,
        "help": "most input in one batch (default: %(default)s)",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with a <table>.parquet for each input table"},
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def domain_tonnage(spark, usage_table, database, replace=False, time_keys=None):
    """Write bytes and successful hits per domain and minute."""
    inputs = reports.ReportInputs(usage_table)
    reports.run_report(spark, "domain_tonnage", inputs, database, replace, time_keys)


@_command
def content_share(
    spark,
    usage_table,
    lookup,
    database,
    replace=False,
    time_keys=None,
    dedupe="records",
):
    """Write each content category's share of a domain's bytes per minute."""
    inputs = reports.ReportInputs(usage_table, lookup_path=lookup)
    reports.run_report(
        spark, "content_share", inputs, database, replace, time_keys, dedupe=dedupe
    )


@_command
def gateway_tonnage(
    spark, usage_table, gateways, database, replace=False, time_keys=None
):
    """Write bytes per gateway and minute."""
    inputs = reports.ReportInputs(usage_table, gateways_path=gateways)
    reports.run_report(spark, "gateway_tonnage", inputs, database, replace, time_keys)


@_command
def top_subscribers(
    spark, usage_table, database, replace=False, time_keys=None, top=10
):
    """Write each hour's top ten subscribers."""
    inputs = reports.ReportInputs(usage_table)
    reports.run_report(
        spark, "top_subscribers", inputs, database, replace, time_keys, k=top
    )


@_command
def top_content_types(
    spark,
    usage_table,
    lookup,
    database,
    replace=False,
    time_keys=None,
    dedupe="records",
    top=5,
):
    """Write each subscriber's top five content categories per minute."""
    inputs = reports.ReportInputs(usage_table, lookup_path=lookup)
    options = {"dedupe": dedupe, "k": top}
    reports.run_report(
        spark, "top_content_types", inputs, database, replace, time_keys, **options
    )


@_command
def all_reports(
    spark,
    usage_table,
    database,
    lookup=None,
    gateways=None,
    names=tuple(reports.REPORTS),
):
    """Write the reports to an empty database, or resume a partial run, and show control totals."""
    reports.run_reports(
        spark, names, reports.ReportInputs(usage_table, lookup, gateways), database
    )
    reports.control_totals(spark, names, database).show()


@_command
def backfill_domains(spark, usage_table, database, dates=None, rerun=False):
    """Backfill the date-partitioned domain report."""
    backfill.backfill_domain_report(spark.table(usage_table), database, dates, rerun)


@_command
def append_gateway_load(spark, usage_table, gateways, load_date, database):
    """Append the gateway report for one load date."""
    rules = read_gateways(spark, gateways)
    compaction.append_gateway_reports(
        spark.table(usage_table), rules, database, [load_date]
    )


@_command
def compact_gateway_loads(spark, database):
    """Compact the appended gateway reports to one row per key."""
    compaction.compact_gateway_report(spark, database)


@_command
def merge_usage(spark, usage_table, load_date, database):
    """Merge one day's load into the daily usage per subscriber."""
    late_records.merge_usage_loads(spark.table(usage_table), database, [load_date])


@_command
def hourly_top(spark, usage_table, database, load_date=None):
    """Build the hourly top ten or, given a load date, refresh the hours affected by that load."""
    edr = spark.table(usage_table)
    if load_date is None:
        late_records.build_hourly_top(edr, database)
    else:
        late_records.refresh_hourly_top(
            edr, filter_by_dates(edr, "loaded_at", [load_date]), database
        )


@_command
def load_staged(spark, staging_table, database):
    """Load valid staged records and quarantine invalid ones."""
    staging.load_staged_records(spark.table(staging_table), database)


@_command
def upsert_staged(spark, usage_table, staging_table, database):
    """Upsert staged records into a copy of the usage table, created on the first run."""
    staging.copy_usage_table(spark.table(usage_table), database)
    staging.upsert_staged_records(spark.table(staging_table), database)


@_command
def write_by_year(spark, usage_table, database):
    """Copy the usage table into a table partitioned by year."""
    exports.write_by_year(spark.table(usage_table), f"{database}.usage_by_year")


@_command
def enrich(spark, usage_table, lookup, gateways, database):
    """Write the usage records with their domain, categories, gateways and total bytes."""
    lookup_df = read_lookup(spark, lookup)
    rules = read_gateways(spark, gateways)
    exports.write_enriched_records(spark.table(usage_table), lookup_df, rules, database)


@_command
def summarize_load(spark, usage_table, gateways, load_date, database):
    """Idempotently add one day's load to the weighted sample and hourly subscriber summaries."""
    load_df = filter_by_dates(spark.table(usage_table), "loaded_at", [load_date])
    exports.write_record_sample(load_df, database)
    exports.write_subscriber_summaries(
        load_df, read_gateways(spark, gateways), database
    )


@_command
def merge_lookup(spark, lookup, files_table, output):
    """Write the content-type lookup with the delivered CSV changes applied."""
    lookups.write_merged_lookup(
        read_lookup(spark, lookup), spark.table(files_table), output
    )


@_command
def rule_history(spark, files_table, database):
    """Rebuild the history of the gateway rules from the delivered XML files."""
    lookups.write_rule_history(spark.table(files_table), database)


@_command
def hourly_gateways(spark, usage_table, files_table, database):
    """Build the hourly gateway report using the rule version in effect at each point in time."""
    rule_versions = lookups.ingest_gateway_files(spark.table(files_table), database)
    restatement.build_hourly_report(spark.table(usage_table), rule_versions, database)


@_command
def restate_hourly_gateways(spark, usage_table, files_table, database):
    """Restate the hourly gateway report for hours affected by late-arriving rule versions."""
    rule_versions = lookups.ingest_gateway_files(spark.table(files_table), database)
    restatement.restate_hourly_report(spark.table(usage_table), rule_versions, database)


@_command
def keep_load(spark, usage_table, load_date, database):
    """Add one day's load to the records retained until expiry."""
    expiry.store_loads(spark.table(usage_table), database, [load_date])


@_command
def expire(spark, cutoff, database):
    """Aggregate records before the cutoff into a summary without subscriber IDs and delete them."""
    expiry.expire_records(spark, database, cutoff)


@_command
def stream(
    spark,
    job,
    inbox,
    database,
    checkpoint,
    interval=None,
    max_batch_bytes=Stream.max_batch_bytes,
    lookup=None,
    gateways=None,
):
    """Run a streaming job; content-share needs --lookup, and gateway-load --gateways."""
    inputs = {}
    if lookup:
        inputs["lookup"] = read_lookup(spark, lookup)
    if gateways:
        inputs["gateways"] = read_gateways(spark, gateways)
    config = Stream(spark, inbox, database, checkpoint, interval, max_batch_bytes)
    _STREAMS[job](config, **inputs).await_termination()


@_command
def query(spark, name, data_dir, output=None):
    """Run any query on a data folder, and show its first rows or write it as Parquet."""
    result = QUERIES[name](spark, data_dir)
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="wiretally", description="Jobs on HTTP usage records."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[parameter.name],
            )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command, log any exception, and return the exit status."""
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    try:
        _COMMANDS[args.command](spark, **options)
    except Exception:
        logger.exception("Command %s failed", args.command)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wiretally").setLevel(logging.INFO)
    app_name = f"wiretally {args.command}"
    with (
        local_session(args.local) if args.local else cluster_session(app_name)
    ) as spark:
        return run_command(spark, args)
