"""Column expressions for parsing HTTP content-type headers and reply codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wiretally.functions.numbers import parse_integer

# Patterns end in \z because $ would also accept a trailing line break.
THREE_DIGIT_PATTERN = r"\A[0-9]{3}\z"
SUCCESS_CODE_PATTERN = r"\A2[0-9]{2}\z"


def media_type(header: Column) -> Column:
    """Lowercase a content-type header and strip its parameters, preserving whitespace."""
    return F.lower(F.substring_index(header, ";", 1))


def unquote(text: Column) -> Column:
    """Strip at most one double quote from each end of a string, even if unpaired."""
    return F.when(text.contains('"'), F.regexp_replace(text, r'\A"|"\z', "")).otherwise(
        text
    )


def reply_class(code: Column) -> Column:
    """Return the first digit of a reply code, or null unless the code is exactly three digits."""
    return F.when(
        code.rlike(THREE_DIGIT_PATTERN), F.substring(code, 1, 1).try_cast("int")
    )


def is_plain_success(code: Column) -> Column:
    """Check whether a reply code is exactly three digits starting with 2. Never returns null."""
    return F.coalesce(code.rlike(SUCCESS_CODE_PATTERN), F.lit(False))


def is_numeric_success(code: Column) -> Column:
    """Check whether a reply code parses to 200-299 (e.g. ``+200``). Never returns null."""
    return F.coalesce(parse_integer(code).between(200, 299), F.lit(False))
