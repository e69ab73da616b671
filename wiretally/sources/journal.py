"""A write-ahead journal for crash-safe, exactly-once updates to a partitioned table.

Spark's partition overwrite is not atomic: it deletes the partition, then moves the new files in.
A job that merges new and existing rows would lose data if it failed in between, and double-count
rows if it were rerun after the write. To prevent this, merged rows are staged first, then copied
into the table, and only then is the step marked as finished. The copy is idempotent.

The journal is stored in the table's ``_journal`` directory, which table readers ignore. Concurrent
writers to the same table are not supported.
"""

import dataclasses
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wiretally.sources.catalog import Table, build_partition_filter
from wiretally.sources.files import Folder

_SAVED_MARKER = "_SAVED"
_FURTHER_STEPS = "_STEPS"

Step = TypeVar("Step")


class Journal:
    """Tracks the finished write steps of an existing table."""

    def __init__(self, spark: SparkSession, table: Table):
        if not table.partition_by:
            raise ValueError(f"Table {table.name} needs partitions to keep a journal")
        journal_dir = Folder(spark, table.location(spark)) / "_journal"
        self._spark = spark
        self._table = table
        self._finished = journal_dir / "finished"
        self._drafts = journal_dir / "drafts"

    def finished_steps(self) -> set[str]:
        return set(self._finished.names())

    def is_finished(self, step: str) -> bool:
        return (self._finished / step).exists()

    def mark_finished(self, step: str) -> None:
        self._finished.add_marker(step)

    def pending(self, steps: Iterable[Step]) -> list[Step]:
        """Run recovery, then return the sorted unfinished ``steps``, identified by ``str(step)``."""
        self.recover()
        return [step for step in sorted(set(steps)) if not self.is_finished(str(step))]

    def replace_partitions(
        self, step: str, df: DataFrame, also: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions in ``df``, then mark ``step`` and those in ``also`` as finished.

        The data is staged first, so ``df`` can safely read from the target table.
        """
        staging_dir = self._drafts / f"{step}.{uuid.uuid4().hex}"
        self._table.arrange(df).write.parquet(staging_dir.path)
        for extra_step in also:
            (staging_dir / _FURTHER_STEPS).add_marker(extra_step)
        staging_dir.add_marker(_SAVED_MARKER)
        self._publish(step, staging_dir)
        staging_dir.remove()

    def recover(self) -> None:
        """Publish any staged but unfinished step. Call this before reading or writing the table."""
        for name in self._drafts.names():
            step = name.rpartition(".")[0]
            staging_dir = self._drafts / name
            if (staging_dir / _SAVED_MARKER).exists() and not self.is_finished(step):
                self._publish(step, staging_dir)

    def _publish(self, step: str, staging_dir: Folder) -> None:
        schema = self._spark.table(self._table.name).schema
        staged_df = self._spark.read.schema(schema).parquet(staging_dir.path)
        dataclasses.replace(self._table, rebalance=False).replace_partitions(staged_df)
        for finished_step in (*(staging_dir / _FURTHER_STEPS).names(), step):
            self.mark_finished(finished_step)


def merge_once(
    table: Table,
    step: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    also: Sequence[str] = (),
) -> bool:
    """Merge ``changes_df`` into ``table`` unless ``step`` is finished; return whether it ran.

    ``merge_fn(existing_df, changes_df)`` receives the existing rows of the affected partitions,
    matched on the first partition column, and returns the new contents of those partitions.
    ``also`` lists additional steps covered by the same changes.
    """
    spark = changes_df.sparkSession
    table.create_for(changes_df)
    journal = Journal(spark, table)
    journal.recover()
    if journal.is_finished(step):
        return False
    existing_df = table.read(spark).filter(
        build_partition_filter(changes_df, table.partition_by[0])
    )
    journal.replace_partitions(step, merge_fn(existing_df, changes_df), also)
    return True
