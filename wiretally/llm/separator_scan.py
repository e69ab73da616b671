"""Per-document token counts from flat, unindexed token files.

Files are split into fixed-size blocks, so many tasks can scan one large file in parallel. Each
block is searched for separators independently. A prefix scan over the blocks then computes, for
each block, the number of preceding documents and the start offset of its first document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div, int_div
from wiretally.llm.batches import to_list_array
from wiretally.llm.storage import resolve
from wiretally.session import shuffle_partitions
from wiretally.workspace import spool

_BLOCK_SCHEMA = (
    "file string, block long, file_tokens long, found long, ends array<int>, last long"
)


def scan_documents(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 2**22,
    stretch_blocks: int = 1024,
) -> DataFrame:
    """Return one row per document in the files of raw ``dtype`` token IDs under ``path``.

    The columns are ``file``, ``document`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated`` (whether it ends with a separator).
    Only a file's last document can be unterminated. Adjacent separators produce a document of 0
    tokens. An empty file or directory produces no rows. A truncated token ID fails the scan.
    """
    block_bytes = block_tokens * np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    block_indices = F.sequence(F.lit(0), ceil_div(F.col("length"), block_bytes) - 1)
    blocks = spool(
        files.select("path", "length", F.explode(block_indices).alias("block"))
        .repartition(shuffle_partitions(files))
        .mapInArrow(
            partial(_find_separators, separator, np.dtype(dtype), block_tokens),
            _BLOCK_SCHEMA,
        )
    )

    documents = _add_document_offsets(blocks, stretch_blocks).select(
        "file",
        "file_tokens",
        "documents_before",
        F.posexplode(F.arrays_zip("ends", "previous")).alias("index", "bounds"),
    )
    start = F.col("bounds.previous") + 1
    end = F.col("bounds.ends")
    return documents.select(
        "file",
        (F.col("documents_before") + F.col("index")).alias("document"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )


def _add_document_offsets(blocks: DataFrame, stretch_blocks: int) -> DataFrame:
    """Add ``documents_before`` and the file offsets of each document's end and ``previous`` end.

    The prefix scan has two levels, within and across groups of ``stretch_blocks`` blocks, so no
    single task has to process all blocks of a file.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    file_window = (
        Window.partitionBy("file").orderBy("stretch").rowsBetween(*preceding_rows)
    )
    group_window = (
        Window.partitionBy("file", "stretch")
        .orderBy("block")
        .rowsBetween(*preceding_rows)
    )
    blocks = blocks.withColumn("stretch", int_div(F.col("block"), stretch_blocks))
    group_offsets = blocks.groupBy("file", "stretch").agg(
        F.zeroifnull(F.sum(F.sum("found")).over(file_window)).alias("found_before"),
        F.max(F.max("last")).over(file_window).alias("last_before"),
    )
    with_offsets = blocks.join(group_offsets, ["file", "stretch"]).withColumns(
        {
            "documents_before": F.col("found_before")
            + F.zeroifnull(F.sum("found").over(group_window)),
            "last_before": F.greatest(
                "last_before", F.max("last").over(group_window), F.lit(-1)
            ),
            "ends": F.transform("ends", lambda distance: F.col("last") - distance),
        }
    )
    previous_ends = F.concat(
        F.array("last_before"), F.slice("ends", 1, F.size("ends") - 1)
    )
    return with_offsets.withColumn("previous", previous_ends)


def _find_separators(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's ``last`` document end offset and every end's distance from it.

    Blocks in which no document ends are skipped.
    """
    for batch in batches:
        for file, file_bytes, block in zip(*batch.to_pydict().values()):
            file_tokens, trailing_bytes = divmod(file_bytes, dtype.itemsize)
            if trailing_bytes:
                raise ValueError(f"{file} ends inside an id of {dtype.itemsize} bytes")
            block_start = block * block_tokens
            n_tokens = min(block_tokens, file_tokens - block_start)
            file_system, path = resolve(file)
            with file_system.open_input_file(path) as source:
                data = source.read_at(
                    n_tokens * dtype.itemsize, block_start * dtype.itemsize
                )
            tokens = np.frombuffer(data, dtype, n_tokens)

            ends = np.flatnonzero(tokens == separator)
            if block_start + n_tokens == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, n_tokens)
            if len(ends):
                yield pa.record_batch(
                    {
                        "file": [file],
                        "block": [block],
                        "file_tokens": [file_tokens],
                        "found": [len(ends)],
                        "ends": to_list_array(
                            (ends[-1] - ends).astype(np.int32), [len(ends)]
                        ),
                        "last": block_start + ends[-1:],
                    }
                )
