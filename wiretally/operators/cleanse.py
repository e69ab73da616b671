"""Filters and derived columns for cleansing usage records. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.functions import headers
from wiretally.functions.numbers import parse_integer
from wiretally.functions.times import HOUR, floor_time, parse_month_first
from wiretally.functions.urls import url_domain
from wiretally.schema import (
    DOMAIN,
    DOWNLINK,
    CONTENT_TYPE_HEADER,
    REPLY_CODE,
    TOTAL_BYTES,
    UPLINK,
    URL,
)


def filter_not_null(records: DataFrame, *columns: str) -> DataFrame:
    """Keep records where all ``columns`` are non-null. Empty strings are kept."""
    # Unlike dropna, separate isNotNull predicates are pushed down to the file scan.
    for column in columns:
        records = records.filter(F.col(column).isNotNull())
    return records


def filter_successful_hits(
    records: DataFrame,
    pattern: str = headers.SUCCESS_CODE_PATTERN,
    column: str = REPLY_CODE,
) -> DataFrame:
    """Keep records whose reply code matches ``pattern``, by default a plain 2xx."""
    return records.filter(F.col(column).cast("string").rlike(pattern))


def replace_columns(records: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """For each ``raw: derived`` pair, overwrite ``raw`` with ``derived``, then drop ``derived``."""
    replacement_exprs = {raw: F.col(derived) for raw, derived in replacements.items()}
    return records.withColumns(replacement_exprs).drop(*replacements.values())


def with_domain(records: DataFrame) -> DataFrame:
    """Add ``domain_name``, which is ``''`` if the URL has no domain and null if the URL is null."""
    return records.withColumn(DOMAIN, url_domain(F.col(URL)))


def filter_with_domain(records: DataFrame) -> DataFrame:
    """Add ``domain_name`` and keep records where it is non-empty."""
    return with_domain(filter_not_null(records, URL)).filter(F.col(DOMAIN) != "")


def with_total_bytes(
    records: DataFrame,
    left_col: str = DOWNLINK,
    right_col: str = UPLINK,
    output: str = TOTAL_BYTES,
) -> DataFrame:
    """Add the 64-bit sum of two byte count columns, or null if either is null."""
    return records.withColumn(
        output, F.col(left_col).cast("long") + F.col(right_col).cast("long")
    )


def filter_with_traffic(records: DataFrame) -> DataFrame:
    """Add the total bytes column and keep records where it is positive."""
    return with_total_bytes(records).filter(F.col(TOTAL_BYTES) > 0)


def filter_with_usage_date(records: DataFrame) -> DataFrame:
    """Keep records with a non-null ``start_time`` and add its date as ``usage_date``."""
    valid_records = filter_not_null(records, "start_time")
    return valid_records.withColumn("usage_date", F.col("start_time").cast("date"))


def with_load_date(records: DataFrame) -> DataFrame:
    """Add ``load_date``, the date on which each record was loaded."""
    return records.withColumn("load_date", F.col("loaded_at").cast("date"))


def filter_with_start_hour(records: DataFrame) -> DataFrame:
    """Keep records with a non-null ``start_time`` and truncate it to the hour as ``hour_start``."""
    valid_records = filter_not_null(records, "start_time")
    return valid_records.withColumn("hour_start", floor_time(F.col("start_time"), HOUR))


def normalize_content_type(
    records: DataFrame, column: str = CONTENT_TYPE_HEADER
) -> DataFrame:
    """Lowercase a Content-Type header column and strip its parameters."""
    return records.withColumn(column, headers.media_type(F.col(column)))


def strip_quotes(records: DataFrame, column: str = CONTENT_TYPE_HEADER) -> DataFrame:
    """Remove one leading and one trailing double quote from a string column."""
    return records.withColumn(column, headers.unquote(F.col(column)))


def with_content_type(records: DataFrame) -> DataFrame:
    """Add ``content_type``, the normalized header used as the join key for the lookup table."""
    copied = records.withColumn("content_type", F.col(CONTENT_TYPE_HEADER))
    return strip_quotes(normalize_content_type(copied, "content_type"), "content_type")


def flag_valid_integers(records: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """For each ``flag: column`` pair, flag whether the column parses as a 32-bit integer."""
    return records.withColumns(
        {
            flag: parse_integer(F.col(column)).isNotNull()
            for flag, column in flags.items()
        }
    )


def flag_success_codes(records: DataFrame, column: str = REPLY_CODE) -> DataFrame:
    """Add ``is_success`` (numeric check) and the stricter ``is_plain_2xx`` (string match)."""
    code = F.col(column).cast("string")
    return records.withColumns(
        {
            "is_success": headers.is_numeric_success(code),
            "is_plain_2xx": headers.is_plain_success(code),
        }
    )


def parse_timestamps(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse month-first string columns as timestamps (null if invalid) and move them to the end."""
    other_columns = [name for name in records.columns if name not in columns]
    parsed = [parse_month_first(F.col(name)).alias(name) for name in columns]
    return records.select(*other_columns, *parsed)
