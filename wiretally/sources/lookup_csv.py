"""Read and write the content-type lookup as headerless ``content_type,category`` CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.functions.texts import without_byte_order_mark
from wiretally.schema import LOOKUP_SCHEMA

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"(?![^,\r\n])|[^,\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file or directory. Missing fields are null, and ``""`` is an empty string.

    Quoted fields may contain line breaks. Unlike in Spark's ``multiLine`` mode, line breaks are
    preserved exactly, and an unclosed quote corrupts only its own line.
    """
    text = without_byte_order_mark(F.col("value"))
    # Spark's default nullValue is the empty string, which would also parse "" as null.
    fields = F.from_csv("entry", LOOKUP_SCHEMA, {"nullValue": "\0", **_CSV_OPTIONS})
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.explode(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)).alias(
                "entry"
            )
        )
        .filter(F.col("entry").rlike(r"\S"))
        .select(F.inline(F.array(fields)))
    )


def write_lookup(lookup: DataFrame, path: str) -> None:
    """Write a lookup to a new directory, as one sorted file unless it is too large for one task."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    columns = ["content_type", "category"]
    sorted_df = lookup.select(columns).hint("rebalance").sortWithinPartitions(columns)
    sorted_df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(path)


def parse_lookup_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's CSV ``body`` into one row per non-blank line.

    Other columns are preserved. Empty and missing fields become null, fields after the second
    are ignored, and whitespace is not trimmed.
    """
    file_cols = [name for name in files_df.columns if name != "body"]
    text = without_byte_order_mark(F.col("body"))
    return (
        files_df.select(*file_cols, F.explode(F.split(text, r"\r?\n")).alias("line"))
        .filter(F.trim("line") != "")
        .select(
            *file_cols, F.from_csv("line", LOOKUP_SCHEMA, _CSV_OPTIONS).alias("fields")
        )
        .select(*file_cols, _extract_field("content_type"), _extract_field("category"))
    )


def _extract_field(name: str) -> Column:
    return F.nullif(F.col("fields")[name], F.lit("")).alias(name)
