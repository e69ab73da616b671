"""Jobs that write the five standard reports to ORC tables from the usage table and lookup files."""

import dataclasses
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.functions.numbers import sum_or_zero
from wiretally.plans import reports
from wiretally.schema import (
    GATEWAY_IP,
    TIME_KEYS,
    DOWNLINK,
    CONTENT_TYPE_HEADER,
    REPLY_CODE,
    SUBSCRIBER,
    UPLINK,
    URL,
)
from wiretally.sources.catalog import Table, scan_table
from wiretally.sources.gateway_xml import read_gateways
from wiretally.sources.lookup_csv import read_lookup

logger = logging.getLogger(__name__)

# Table property that tracks a report's status ('started' or 'finished') so a run can resume.
_PROGRESS_PROPERTY = "wiretally.progress"


@dataclass(frozen=True)
class ReportInputs:
    """Input locations for the reports. Each path is required only by the reports that use it."""

    usage_table: str
    lookup_path: str | None = None
    gateways_path: str | None = None


@dataclass(frozen=True)
class Report:
    """A report's plan, output table, and required inputs beyond the time keys and byte counts."""

    plan: Callable[..., DataFrame]
    table_name: str
    columns: tuple[str, ...]
    time_keys: tuple[str, ...] = TIME_KEYS
    needs_lookup: bool = False
    needs_gateways: bool = False

    def table(self, database: str) -> Table:
        return Table(f"{database}.{self.table_name}", self.time_keys)

    def rows(self, spark: SparkSession, inputs: ReportInputs, **options) -> DataFrame:
        """Build the report DataFrame. Raises if a required input or column is missing."""
        columns = [*self.time_keys, DOWNLINK, UPLINK, *self.columns]
        sources = [scan_table(spark, inputs.usage_table, columns)]
        if self.needs_lookup:
            sources.append(
                read_lookup(
                    spark, _require_path(inputs.lookup_path, "content-type lookup")
                )
            )
        if self.needs_gateways:
            sources.append(
                read_gateways(
                    spark, _require_path(inputs.gateways_path, "gateway rules")
                )
            )
        return self.plan(*sources, time_keys=self.time_keys, **options)


REPORTS = {
    "domain_tonnage": Report(
        reports.domain_tonnage, "edr_tonnage_per_domain_table", (URL, REPLY_CODE)
    ),
    "content_share": Report(
        reports.content_share,
        "edr_tonnage_per_content_table",
        (URL, CONTENT_TYPE_HEADER),
        needs_lookup=True,
    ),
    "gateway_tonnage": Report(
        reports.gateway_tonnage,
        "edr_tonnage_per_ggsn_table",
        (GATEWAY_IP,),
        needs_gateways=True,
    ),
    "top_subscribers": Report(
        reports.top_subscribers,
        "edr_top_subs_table",
        (SUBSCRIBER,),
        time_keys=("hour",),
    ),
    "top_content_types": Report(
        reports.top_content_types,
        "edr_top_content_type_table",
        (SUBSCRIBER, CONTENT_TYPE_HEADER),
        needs_lookup=True,
    ),
}


def run_report(
    spark: SparkSession,
    name: str,
    inputs: ReportInputs,
    database: str,
    replace: bool = False,
    time_keys: Sequence[str] | None = None,
    **options,
) -> Table:
    """Append one report to its table in ``database``, creating the table if it does not exist.

    Reruns append duplicate rows; set ``replace`` to overwrite the affected partitions instead.
    ``time_keys`` overrides the grouping and partition columns. ``options``, such as ``k`` or
    ``dedupe``, are passed to the report's plan.
    """
    with _log_task(f"Report {name}"):
        report = _get_report(name)
        if time_keys:
            report = dataclasses.replace(report, time_keys=tuple(time_keys))
        table = report.table(database)
        write = table.replace_partitions if replace else table.append
        write(report.rows(spark, inputs, **options))
    return table


def run_reports(
    spark: SparkSession, names: Sequence[str], inputs: ReportInputs, database: str
) -> list[str]:
    """Write each report once to a dedicated database and return the names written by this call.

    All inputs are validated before anything is written. On restart, finished reports are skipped
    and any partial output from the interrupted report is overwritten.
    """
    with _log_task("Check of the inputs"):
        results = {name: _get_report(name).rows(spark, inputs) for name in names}
        pending = [
            name
            for name in results
            if _is_pending(spark, REPORTS[name].table(database))
        ]
    for name in pending:
        with _log_task(f"Report {name}"):
            table = REPORTS[name].table(database)
            write = table.replace_partitions if table.exists(spark) else table.append
            table.create_for(results[name], {_PROGRESS_PROPERTY: "started"})
            write(results[name])
            table.set_properties(spark, {_PROGRESS_PROPERTY: "finished"})
    return pending


def control_totals(
    spark: SparkSession, names: Sequence[str], database: str
) -> DataFrame:
    """Return each stored report's row count, partition count, and total tonnage or list length."""

    def compute_totals(name: str) -> DataFrame:
        table = _get_report(name).table(database)
        df = table.read_all(spark)
        is_ranking = set(reports.TOP_LISTS) <= set(df.columns)
        amount = sum(map(F.size, reports.TOP_LISTS)) if is_ranking else F.col("tonnage")
        partition_totals = df.groupBy(*table.partition_by).agg(
            F.count("*").alias("rows"), F.sum(amount).alias("amount")
        )
        return partition_totals.agg(
            F.lit(name).alias("report"),
            sum_or_zero("rows").alias("row_count"),
            F.count("*").alias("partition_count"),
            sum_or_zero("amount").alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, names))


def _get_report(name: str) -> Report:
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name]


def _require_path(path: str | None, description: str) -> str:
    if path is None:
        raise ValueError(f"This report needs the path of the {description}")
    return path


def _is_pending(spark: SparkSession, table: Table) -> bool:
    if not table.exists(spark):
        return True
    progress = table.properties(spark).get(_PROGRESS_PROPERTY)
    if progress is None:
        raise ValueError(
            f"Table {table.name} was written by another job; use an empty database"
        )
    return progress != "finished"


@contextmanager
def _log_task(task: str) -> Iterator[None]:
    try:
        yield
    except Exception:
        logger.exception("%s failed", task)
        raise
    logger.info("%s finished", task)
