"""Jobs that parse raw staged records and load them into typed usage tables."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import parse_integer, sum_or_zero
from wiretally.functions.times import parse_month_first
from wiretally.operators.cleanse import replace_columns, with_load_date
from wiretally.schema import DOWNLINK, EDR_COLUMNS, UPLINK
from wiretally.sources.catalog import Table, build_partition_filter
from wiretally.sources.journal import Journal
from wiretally.workspace import spool

logger = logging.getLogger(__name__)

# Maps each reject reason to its (column, parser), in validation order.
_FIELDS = {
    "start_time": ("start_time", parse_month_first),
    "end_time": ("end_time", parse_month_first),
    "downlink": (DOWNLINK, parse_integer),
    "uplink": (UPLINK, parse_integer),
}
_PARSED_COLUMNS = {column: f"parsed_{column}" for column, _ in _FIELDS.values()}


@dataclass(frozen=True)
class LoadCounts:
    """Counts of staged lines in the loaded and quarantine tables."""

    accepted: int
    rejected: int


def loaded_table(database: str) -> Table:
    """Return the table of accepted usage records, with their source ``line_id``."""
    return Table(f"{database}.loaded_records", ("usage_year",), rebalance=False)


def quarantine_table(database: str) -> Table:
    """Return the table of raw lines rejected by the load, with their reject reasons."""
    return Table(f"{database}.quarantined_lines")


def merged_table(database: str) -> Table:
    """Return the usage table copy, with each row's staged ``version`` and last ``outcome``."""
    return Table(f"{database}.merged_records", ("load_date",), rebalance=False)


def merge_quarantine_table(database: str) -> Table:
    """Return the table of raw lines rejected by the upsert, with their reject reasons."""
    return Table(f"{database}.unusable_lines")


def split_staged_lines(
    staging: DataFrame, checks: Sequence[str] = tuple(_FIELDS)
) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed usage records and raw rejected lines with their ``reject_reason``.

    The reject reason is the first of ``checks`` whose field fails to parse. The start time is
    required; other fields are nullable. Records keep their ``line_id``.
    """
    parsed = staging.withColumns(
        {
            _PARSED_COLUMNS[column]: parse(F.col(column))
            for column, parse in _FIELDS.values()
        }
    )
    reasons = [F.when(F.col("start_time").isNull(), "start_time")]
    for reason in checks:
        column, _ = _FIELDS[reason]
        reasons.append(
            F.when(
                F.col(column).isNotNull() & F.col(_PARSED_COLUMNS[column]).isNull(),
                reason,
            )
        )
    lines = parsed.withColumn("reject_reason", F.coalesce(*reasons))

    is_rejected = F.col("reject_reason").isNotNull()
    derived_columns = {
        "hour": F.hour("start_time"),
        "minute": F.minute("start_time"),
        "loaded_at": F.col("received_at"),
    }
    records = replace_columns(lines.filter(~is_rejected), _PARSED_COLUMNS).withColumns(
        derived_columns
    )
    return records.select(*EDR_COLUMNS, "line_id"), lines.filter(is_rejected).drop(
        *_PARSED_COLUMNS.values()
    )


def load_staged_records(staging: DataFrame, database: str) -> LoadCounts:
    """Append valid lines to the usage table and invalid lines to the quarantine table.

    Lines already in their target table are skipped, so an interrupted load is safe to rerun.
    Raises if reconciliation does not find every input line in exactly one of the two tables.
    """
    spark = staging.sparkSession
    accepted, rejected = split_staged_lines(staging)
    tables = loaded_table(database), quarantine_table(database)
    _append_new_lines(
        tables[0], accepted.withColumn("usage_year", F.year("start_time"))
    )
    _append_new_lines(tables[1], rejected)

    counts = _reconcile_counts(staging, *(table.read(spark) for table in tables))
    logger.info("Loaded %d lines and quarantined %d", counts.accepted, counts.rejected)
    return counts


def copy_usage_table(edr: DataFrame, database: str) -> None:
    """Initialize the upsert target with a copy of the usage table, unless already copied."""
    null_version = F.lit(None).cast(
        "struct<received_at: timestamp_ntz, line_id: bigint>"
    )
    snapshot = with_load_date(edr.select(*EDR_COLUMNS)).withColumns(
        {"version": null_version, "outcome": F.lit("kept")}
    )
    table = merged_table(database)
    table.create_for(snapshot)
    journal = Journal(edr.sparkSession, table)
    if not journal.is_finished("copy"):
        table.replace_partitions(snapshot)
        journal.mark_finished("copy")


def upsert_staged_records(staging: DataFrame, database: str) -> None:
    """Upsert the latest valid staged version of each record into the usage table copy.

    A stored row is only updated by a newer ``version``, so the upsert is idempotent. Updated rows
    keep their ``loaded_at`` and therefore their partition; only changed partitions are rewritten.
    An invalid end time does not cause a line to be rejected.
    """
    spark = staging.sparkSession
    accepted, rejected = split_staged_lines(
        staging, ["start_time", "downlink", "uplink"]
    )
    _append_new_lines(merge_quarantine_table(database), rejected)

    table = merged_table(database)
    journal = Journal(spark, table)
    journal.recover()
    merged = _merge_affected_partitions(
        table.read(spark), spool(_get_latest_versions(accepted))
    )
    journal.replace_partitions(f"upsert-{uuid.uuid4().hex}", merged)


def _reconcile_counts(
    staged: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> LoadCounts:
    """Reconcile staged lines against accepted and rejected lines in one pass over the line IDs."""
    sources = {"staged": staged, "accepted": accepted, "rejected": rejected}
    tagged_ids = [
        df.select("line_id", F.lit(name).alias("place")) for name, df in sources.items()
    ]
    totals = (
        reduce(DataFrame.union, tagged_ids)
        .groupBy("line_id")
        .agg(*(F.count_if(F.col("place") == name).alias(name) for name in sources))
        .filter("staged > 0")
        .agg(
            F.count_if(F.col("accepted") + F.col("rejected") != F.col("staged")).alias(
                "amiss"
            ),
            *(sum_or_zero(name).alias(name) for name in sources),
        )
        .first()
    )
    counts = LoadCounts(totals.accepted, totals.rejected)
    if totals.amiss:
        raise RuntimeError(
            f"{counts} don't add up to the {totals.staged} staged lines: "
            f"{totals.amiss} are missing or stored more than once"
        )
    return counts


def _merge_affected_partitions(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the merged rows of every partition in which ``latest`` updates or inserts a record."""
    is_newer = F.coalesce(
        F.col("staged.version") > F.col("version"), F.col("staged").isNotNull()
    )

    # Detect changes from three narrow columns before reading full stored records.
    versions = stored.select("record_id", "load_date", "version").distinct()
    changes = spool(latest.join(versions, "record_id", "left").filter(is_newer))
    new_records = changes.filter(F.col("load_date").isNull()).select("staged.*")
    inserts = with_load_date(new_records).withColumn("outcome", F.lit("inserted"))
    affected_dates = changes.select("load_date").union(inserts.select("load_date"))

    update_columns = [
        name for name in EDR_COLUMNS if name not in ("record_id", "loaded_at")
    ]
    update_exprs = {
        name: F.col("staged")[name] for name in [*update_columns, "version"]
    }
    update_exprs["outcome"] = F.lit("updated")
    affected_partitions = stored.filter(
        build_partition_filter(affected_dates, "load_date")
    )
    merged = affected_partitions.join(latest, "record_id", "left").withColumns(
        {
            name: F.when(is_newer, value).otherwise(F.col(name))
            for name, value in update_exprs.items()
        }
    )
    return merged.drop("staged").unionByName(inserts)


def _get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each ``record_id`` as a ``staged`` struct column."""
    version = F.struct(F.col("loaded_at").alias("received_at"), "line_id")
    record = F.struct(*EDR_COLUMNS, version.alias("version"))
    return records.groupBy("record_id").agg(F.max_by(record, version).alias("staged"))


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    spark = lines.sparkSession
    if table.exists(spark):
        lines = lines.join(table.read(spark), "line_id", "left_anti")
    table.append(lines)
