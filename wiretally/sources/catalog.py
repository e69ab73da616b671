"""Catalog tables: the usage table that jobs read and the partitioned tables that they write."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.session import scoped_settings

# Per-file overhead dominates write time, so keep parallelism high even for small outputs.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = sorted(name for name in set(columns) if name.lower() not in present)
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def scan_table(spark: SparkSession, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns from a catalog table."""
    df = spark.table(name)
    require_columns(df, columns, f"Table {name}")
    return df.select(*columns)


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching the partition values in ``df``, including null.

    Values are collected as literals so that Spark prunes other partitions without listing or
    reading them. This collects one value per partition, which the catalog holds in memory anyway.
    """
    dtype = df.schema[column].dataType
    distinct_df = df.select(column).distinct().select(F.col(column).cast("string"))
    values = [value for (value,) in distinct_df.collect()]
    predicate = F.col(column).isin(
        [F.lit(v).cast(dtype) for v in values if v is not None]
    )
    return (predicate | F.col(column).isNull()) if None in values else predicate


@dataclass(frozen=True)
class Table:
    """A catalog table that is created on first use. Its partition columns are stored last.

    With ``rebalance``, writes produce one file per small partition and split large partitions
    across tasks. Disable it to avoid the shuffle when each write targets a few large partitions.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "orc"
    rebalance: bool = True

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def create_for(
        self, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create an empty table with the schema of ``df`` if it does not already exist."""
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING {self.file_format}",
            "OPTIONS (partitionOverwriteMode 'dynamic')",
        ]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if properties:
            clauses.append(_properties_clause(properties))
        df.sparkSession.sql(" ".join(clauses))

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table. Partition filters limit which directories are listed."""
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table for a full scan.

        Files are listed eagerly with one task per core. By default, Spark would launch one task
        per partition, and there may be thousands of partitions.
        """
        parallelism = str(spark.sparkContext.defaultParallelism)
        config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        with scoped_settings(spark, {config_key: parallelism}):
            df = self.read(spark)
            df.isEmpty()
        return df

    def last_period(self, spark: SparkSession) -> Column:
        """Return the latest partition value of a time-partitioned table as a literal, or null.

        Uses catalog metadata only, so no data files are read.
        """
        ts = F.url_decode(F.regexp_extract("partition", "=([^/]*)", 1)).try_cast(
            "timestamp_ntz"
        )
        partitions_df = spark.sql(f"SHOW PARTITIONS {self.name}").coalesce(1)
        return F.lit(partitions_df.agg(F.max(ts).cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name."""
        self._insert(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert(df, overwrite=True)

    def clear_partition(self, spark: SparkSession, value: object) -> None:
        """Truncate partitions whose first partition column is ``value``. Managed tables only."""
        partition_spec = f"{self.partition_by[0]} = {json.dumps(str(value))}"
        spark.sql(f"TRUNCATE TABLE {self.name} PARTITION ({partition_spec})")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the table's partition columns if ``rebalance`` is enabled."""
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def location(self, spark: SparkSession) -> str:
        return self._describe(spark)["location"]

    def properties(self, spark: SparkSession) -> dict[str, str]:
        return self._describe(spark).get("table_properties", {})

    def set_properties(
        self, spark: SparkSession, properties: Mapping[str, str]
    ) -> None:
        spark.sql(f"ALTER TABLE {self.name} SET {_properties_clause(properties)}")

    def _describe(self, spark: SparkSession) -> dict:
        return json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        spark = df.sparkSession
        self.create_for(df)
        metadata = self._describe(spark)
        columns = [column["name"] for column in metadata["columns"]]
        if sorted(columns) != sorted(df.columns):
            raise ValueError(
                f"Table {self.name} has the columns {columns}, not {df.columns}"
            )
        if tuple(metadata.get("partition_columns", ())) != tuple(self.partition_by):
            raise ValueError(
                f"Table {self.name} is not partitioned by {self.partition_by}"
            )
        with scoped_settings(spark, _WRITE_SETTINGS):
            self.arrange(df.select(*columns)).write.insertInto(
                self.name, overwrite=overwrite
            )


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{json.dumps(key)} = {json.dumps(value)}" for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
