"""Best-fit packing of documents into training sequences, splitting only oversized documents.

Only a histogram of lengths is collected to the driver; :mod:`wiretally.llm.packing_plan` turns it
into placement runs. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiretally.functions.numbers import int_div
from wiretally.llm.batches import sizes_to_offsets, spans, text_chunk_slices
from wiretally.llm.frames import unwrap_row, wrap_row
from wiretally.llm.packing_plan import PlacementRun, plan_runs
from wiretally.llm.tokens import CHUNK_BYTES, broadcast_tokenizer, worker_encoder
from wiretally.operators.running import with_running_totals
from wiretally.session import shuffle_partitions
from wiretally.workspace import spool

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_SALT_BUCKETS_PER_TASK = 32


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it only if it is longer than ``capacity``.

    Returns the ``key``, a zero-based ``piece`` index, the ``start`` offset in the document,
    ``length``, and the token ``ids`` as little-endian 32-bit integers. Only a document's first piece
    can be shorter than ``capacity``. A null or empty text produces one piece containing ``end_id``.
    Null and duplicate keys are treated like any other.
    """
    df = documents.select(key, text)
    schema = StructType([df.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    return df.mapInArrow(
        partial(_tokenize_and_split_batches, tokenizer, capacity, end_id, schema.names),
        schema,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, groups: int = 384, large_share: float = 0.3
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``; both are zero-based and leave no gaps.

    Pieces whose ``length`` exceeds ``large_share`` of the capacity are rounded up within ``groups``
    equal-sized groups and packed by solving the configuration LP. Once their actual lengths are
    substituted back, the small pieces are packed by best-fit decreasing.

    Duplicate rows each get their own slot. A row whose length is null, below 1 or above the capacity
    gets nulls. Other columns pass through and are shuffled once. Empty input produces empty output.
    """
    is_valid_length = F.col("length").between(1, capacity)
    df = wrap_row(
        pieces,
        length=F.col("length").cast("long"),
        serial=F.monotonically_increasing_id(),
    )
    df = spool(df)
    histogram = dict(df.filter(is_valid_length).groupBy("length").count().collect())
    runs = np.array(plan_runs(histogram, capacity, groups, large_share), np.int64)
    runs = pa.table(
        list(runs.reshape(-1, len(PlacementRun._fields)).T), names=PlacementRun._fields
    )
    runs = pieces.sparkSession.createDataFrame(runs).withColumnRenamed(
        "length", "run_length"
    )

    rank_in_run = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("run_length"))
        & (rank_in_run >= 0)
        & (rank_in_run < F.col("pieces"))
    )
    # Safe to broadcast: capacity and group count limit the runs to a few thousand for any corpus.
    placed = _rank_within_length(df, histogram).join(
        F.broadcast(runs), join_condition, "left"
    )
    return unwrap_row(
        placed,
        sequence_id=F.col("first_sequence")
        + int_div(rank_in_run, F.col("per_sequence")),
        offset=F.col("first_offset")
        + rank_in_run % F.col("per_sequence") * F.col("length"),
    )


def assemble_sequences(packed_pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``keys`` and ``lengths`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", key, "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces")[key].alias("keys"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _rank_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    One length may hold most of the tokens, so each length is salted in proportion to its token
    count to avoid skew.
    """
    token_counts = {length: length * n_pieces for length, n_pieces in histogram.items()}
    tokens_per_bucket = (
        sum(token_counts.values()) // (_SALT_BUCKETS_PER_TASK * shuffle_partitions(df))
        + 1
    )
    buckets_by_length = [
        token_counts.get(length, 0) // tokens_per_bucket + 1
        for length in range(max(token_counts, default=0) + 1)
    ]
    n_buckets = F.get(
        F.lit(np.array(buckets_by_length)), F.col("length").try_cast("int")
    )
    n_buckets = F.coalesce(
        F.when(F.col("length") > 0, n_buckets), F.lit(shuffle_partitions(df))
    )
    df = df.withColumn("lane", F.pmod(F.xxhash64("serial"), n_buckets))
    counts = df.groupBy("length", "lane").count()
    bucket_offsets = with_running_totals(
        counts, ["lane"], {"count": F.col("count")}, ["length"]
    ).select(
        "length", "lane", (F.col("running_count") - F.col("count")).alias("before")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("serial")) - 1
    )
    return (
        df.withColumn("rank", rank_in_bucket)
        .join(bucket_offsets, ["length", "lane"], "left")
        .withColumn("rank", F.col("before") + F.col("rank"))
    )


def _tokenize_and_split_batches(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.columns
        for chunk in text_chunk_slices(texts, CHUNK_BYTES):
            ids, offsets = worker_encoder(tokenizer.value).encode(texts[chunk])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1

            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = spans(0, piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            buffers = [
                None,
                pa.py_buffer(4 * sizes_to_offsets(end - start)),
                pa.py_buffer(ids),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            )
            columns = [
                piece_idx.astype(np.int32),
                start,
                end - start,
                token_ids.cast(pa.binary()),
            ]
            yield pa.record_batch([keys[chunk].take(doc_idx), *columns], names=names)
