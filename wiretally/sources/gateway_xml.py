"""Read and write gateway rules as XML.

    <gateways>
      <ggsn name="gw-a"><rule><condition value="192.0.2.1"/></rule></ggsn>
    </gateways>

The schema explicitly declares rules and conditions as arrays. An inferred schema would vary with
the number of rules and conditions in each file.
"""

from xml.etree import ElementTree

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.functions.texts import without_byte_order_mark
from wiretally.schema import GATEWAY, RULES_TYPE

_RULE_ELEMENTS = "array<struct<condition: array<struct<`@value`: string>>>>"
_GGSN_FIELDS = f"`@name` string, rule {_RULE_ELEMENTS}"

# Element names cannot start with @, so attributes never collide with child elements.
_OPTIONS = {"attributePrefix": "@", "ignoreSurroundingSpaces": "false"}


def read_gateways(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules file or directory into one ``(ggsn_name, rules)`` row per gateway.

    Validation is eager: an empty, truncated or otherwise malformed file raises immediately.
    """
    _validate_xml_files(spark, path)
    reader = spark.read.schema(_GGSN_FIELDS).options(
        rowTag="ggsn", mode="FAILFAST", **_OPTIONS
    )
    return reader.xml(path).select(*_gateway_columns())


def write_gateways(gateways: DataFrame, path: str) -> None:
    """Write ``(ggsn_name, rules)`` rows to a new directory as a single rules file."""
    elements_df = gateways.select(
        F.col(GATEWAY).alias("@name"), F.col("rules").cast(_RULE_ELEMENTS).alias("rule")
    )
    if elements_df.isEmpty():
        # Spark would write a file with no root element, which would be treated as corrupt.
        gateways.sparkSession.sql("SELECT '<gateways/>'").write.text(path)
    else:
        elements_df.coalesce(1).write.options(
            rootTag="gateways", rowTag="ggsn", **_OPTIONS
        ).xml(path)


def parse_gateway_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's XML ``body``, replacing it with ``elements`` and ``reject_reason``.

    Missing or malformed files get a reject reason and null elements, because a partially parsed
    truncated file would look like a valid version with fewer gateways.
    """
    document = F.from_xml(
        "plain_xml",
        f"ggsn array<struct<{_GGSN_FIELDS}>>",
        {"mode": "FAILFAST", **_OPTIONS},
    )
    reject_reason = F.when(F.col("body").isNull(), "no_body").when(
        F.col("plain_xml").isNull(), "not_well_formed"
    )
    return (
        files_df.withColumn("plain_xml", _normalize_xml(F.col("body")))
        .withColumns({"elements": document["ggsn"], "reject_reason": reject_reason})
        .drop("body", "plain_xml")
    )


def explode_gateways(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one ``(ggsn_name, rules)`` row per gateway, plus file columns."""
    file_cols = [
        name for name in parsed_df.columns if name not in ("elements", "reject_reason")
    ]
    return parsed_df.select(*file_cols, F.inline("elements")).select(
        *file_cols, *_gateway_columns()
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed parsing, with their ``reject_reason``."""
    return parsed_df.where(F.col("reject_reason").isNotNull()).drop("elements")


def _validate_xml_files(spark: SparkSession, path: str) -> None:
    """Raise a ``ValueError`` if a rules file is missing, empty or malformed.

    Spark's XML reader only validates the gateway elements it finds, and skips empty files.
    """
    files_df = spark.read.text(path, wholetext=True)
    has_root = F.xpath_boolean(without_byte_order_mark(F.col("value")), F.lit("/*"))
    try:
        valid_count = files_df.where(has_root).count()
    except Py4JJavaError as error:
        raise ValueError(f"A rules file in {path} could not be read as XML") from error
    if valid_count < max(len(files_df.inputFiles()), 1):
        raise ValueError(f"A rules file in {path} is empty or missing")


def _gateway_columns() -> list[Column]:
    return [
        F.col("@name").alias(GATEWAY),
        F.col("rule").cast(RULES_TYPE).alias("rules"),
    ]


def _normalize_xml(body: Column) -> Column:
    """Strip text content and the root namespace from an XML document; return null if malformed.

    ``from_xml`` stops at the root's closing tag, so it does not detect invalid trailing content.
    """

    @F.pandas_udf("string")
    def normalize_xml_udf(bodies: pd.Series) -> pd.Series:
        def normalize_document(text: str) -> str | None:
            try:
                root = ElementTree.fromstring(text)
            except ElementTree.ParseError:
                return None
            root_namespace = "".join(root.tag.rpartition("}")[:2])
            for element in root.iter():
                element.tag = element.tag.removeprefix(root_namespace)
                element.text = element.tail = None
            return ElementTree.tostring(root, encoding="unicode")

        return bodies.map(normalize_document, na_action="ignore")

    return normalize_xml_udf(body)
