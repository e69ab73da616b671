"""A keyed merge-on-read table that a stream updates by appending each batch's changed rows.

Rows are stored in ``<name>_versions`` with their ``batch_id``, and the ``<name>`` view returns the
latest version of each key. Replaying a batch is idempotent: it can only append duplicates of
existing versions, which leaves the view unchanged.

Periodic compaction rewrites partitions whose row count has doubled, dropping superseded versions.
This bounds amortized write amplification by a constant factor.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.operators.joins import semi_join
from wiretally.sources.catalog import build_partition_filter
from wiretally.sources.journal import Journal
from wiretally.streaming.stream import BatchWriter, Stream, with_batch_id

_COMPACTED_BATCH_ID = -1


class LiveTable:
    """A table with the schema of ``template_df``, unique on ``keys``, partitioned by the first key.

    ``derived_cols`` maps additional view columns to SQL expressions. If these are window functions
    over small groups of leading keys, pass those keys as ``group`` to avoid a second shuffle.
    """

    def __init__(
        self,
        stream: Stream,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        derived_cols: Mapping[str, str] | None = None,
        group: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._columns = template_df.columns
        self._spark = stream.spark
        self._compact_every = stream.compact_every
        self._age = (
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY batch_id DESC)"
        )
        self._view = f"{stream.database}.{name}"
        self._versions = stream.table(f"{name}_versions", keys[0])
        self._versions.create_for(
            with_batch_id(template_df.withColumn("is_deleted", F.lit(False)), 0)
        )
        self._journal = Journal(stream.spark, self._versions)

        select_exprs = [
            *self._columns,
            *(f"{expr} AS {alias}" for alias, expr in (derived_cols or {}).items()),
        ]
        source_sql = self._versions.name
        if group:
            source_sql = (
                f"(SELECT * FROM {source_sql} DISTRIBUTE BY {', '.join(group)})"
            )
        stream.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self._view} AS SELECT {", ".join(select_exprs)}
            FROM (SELECT *, {self._age} AS age FROM {source_sql})
            WHERE age = 1 AND NOT is_deleted"""
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest version of each key, excluding deleted rows."""
        spark.catalog.refreshTable(self._versions.name)
        return spark.table(self._view)

    def last_period(self) -> Column:
        """Return the latest partition value as a literal, or null. The first key must be a time."""
        return self._versions.last_period(self._spark)

    def before(
        self,
        batch_id: int,
        keys_df: DataFrame,
        on: Sequence[str],
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the latest rows before ``batch_id`` matching ``keys_df`` on the join keys ``on``.

        Scans only the partitions present in ``keys_df``, or those matching ``predicate`` if given.
        """
        predicate = (
            build_partition_filter(keys_df, self._keys[0])
            if predicate is None
            else predicate
        )
        versions_df = self._versions.read(keys_df.sparkSession).filter(predicate)
        prior_df = semi_join(
            versions_df.filter(F.col("batch_id") < batch_id), keys_df, on
        )
        return self._latest(prior_df).filter("NOT is_deleted").select(*self._columns)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, in which case writing it is a no-op."""
        return self._journal.is_finished(f"batch-{batch_id}")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of ``df`` as the latest versions of their keys."""
        self._append(df.withColumn("is_deleted", F.lit(False)), batch_id)

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the existing rows in ``old_df`` with ``new_df``, writing only the differences."""
        row_struct = F.struct(*self._columns)
        combined_df = old_df.select(*self._keys, row_struct.alias("old")).unionByName(
            new_df.select(*self._keys, row_struct.alias("new")),
            allowMissingColumns=True,
        )
        changes_df = (
            combined_df.groupBy(*self._keys)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter("old IS DISTINCT FROM new")
            .select(
                F.coalesce("new", "old").alias("row"),
                F.isnull("new").alias("is_deleted"),
            )
        )
        self._append(changes_df.select("row.*", "is_deleted"), batch_id)

    def compact_before(self, batch_id: int) -> None:
        """Run compaction if it is due. Batches before ``batch_id`` can no longer be replayed."""
        cycle = batch_id // self._compact_every
        if not cycle or not self._journal.pending([step := f"compaction-{cycle}"]):
            return
        versions_df = self._versions.read(self._spark)
        has_doubled = F.count("*") >= 2 * F.count_if(
            F.col("batch_id") == _COMPACTED_BATCH_ID
        )
        partitions_df = versions_df.groupBy(self._keys[0]).agg(
            has_doubled.alias("doubled")
        )
        eligible_df = versions_df.filter(
            build_partition_filter(partitions_df.filter("doubled"), self._keys[0])
        )
        # Retain tombstones for one compaction so that fully deleted partitions are overwritten.
        retained_df = eligible_df.filter(
            ~F.col("is_deleted") | (F.col("batch_id") != _COMPACTED_BATCH_ID)
        )
        self._journal.replace_partitions(
            step, with_batch_id(self._latest(retained_df), _COMPACTED_BATCH_ID)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.withColumn("age", F.expr(self._age))
            .filter("age = 1")
            .drop("age")
        )

    def _append(self, versions_df: DataFrame, batch_id: int) -> None:
        if not self.has_batch(batch_id):
            self._versions.append(with_batch_id(versions_df, batch_id))
            self._journal.mark_finished(f"batch-{batch_id}")


def with_compaction(write_batch: BatchWriter, *tables: LiveTable) -> BatchWriter:
    """Wrap ``write_batch`` to complete any pending compaction of ``tables`` before each batch."""

    def compact_and_write(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.compact_before(batch_id)
        write_batch(batch_df, batch_id)

    return compact_and_write
