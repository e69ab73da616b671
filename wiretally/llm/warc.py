"""Deterministic, sharded WARC writer and a reader for committed archives.

Records are range-partitioned by URL into shards whose boundaries depend only on the data. The same
rows therefore produce byte-identical files on any cluster and in any input order.

Each task attempt writes uniquely named staging files, so failed or retried attempts are safe. Files
from the attempts that Spark accepted are then renamed, and the manifest is committed last, in one
rename. An archive without a manifest is incomplete, and rerunning the writer completes it.
"""

import hashlib
import io
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wiretally.functions.numbers import sum_or_zero
from wiretally.llm.frames import broadcast_if_small, apply_text_metric
from wiretally.llm.storage import resolve
from wiretally.llm.warc_records import (
    Capture,
    RecordFormat,
    digest,
    parse_http,
    parse_records,
)
from wiretally.session import shuffle_partitions
from wiretally.sources.files import Folder
from wiretally.workspace import spool

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)
_SORT_KEY_URL_BYTES = 256
_HEAD_BYTES = 500
_SAMPLES_PER_SHARD = 16
_BUFFER_BYTES = 2**22


@dataclass(frozen=True)
class ShardingConfig:
    """Shard and file sizing. Each task writes a shard of about ``shard_bytes`` uncompressed.

    The writer rolls over to a new file before exceeding ``file_bytes`` compressed; only a single
    oversized record can exceed that limit. ``max_shards`` also bounds the number of keys sampled
    to compute shard boundaries.
    """

    file_bytes: int = 10**9
    shard_bytes: int = 2**32
    min_shards: int = 24
    max_shards: int = 25_000


def write_archives(
    pages: DataFrame,
    destination: str,
    min_revisit_bytes: int | None = 0,
    sharding: ShardingConfig = ShardingConfig(),
    record_format: RecordFormat = RecordFormat(),
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to ``destination`` and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    integer key becomes the response record and the rest become revisit records. None disables this.
    Ties are broken by URL, and only one of a set of duplicate rows becomes the response.

    A null payload is treated as empty, a null key sorts first, and a null or empty URL becomes
    ``about:blank``. Whitespace and control characters in URLs are percent-encoded. Empty input
    produces an empty manifest. Only the key, URL and payload columns are read.

    Never overwrites: fails if a committed archive or a conflicting output file already exists.
    """
    folder = Folder(pages.sparkSession, destination)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{destination} already holds a finished archive")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(key_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    ).withColumn("order", _sort_key())
    index = spool(records.drop("payload"))
    boundaries = _compute_shard_boundaries(index, sharding)
    shard_id = apply_text_metric(partial(bisect_left, boundaries), "order", "int")

    staging = folder / f"_temporary-{uuid.uuid4().hex}"
    staging.create()
    try:
        staged_files = spool(
            _with_originals(records, index, min_revisit_bytes)
            .withColumn("shard", shard_id)
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("order", "url", "sha1")
            .drop("order")
            .mapInArrow(
                partial(
                    _write_staging_files,
                    staging.uri,
                    sharding.file_bytes,
                    record_format,
                ),
                f"{_MANIFEST_SCHEMA}, draft string",
            )
        )
        published = staged_files.mapInArrow(
            partial(_publish, folder.uri), _MANIFEST_SCHEMA
        )
        # A single partition is enough: the manifest has only one row per file.
        published.repartition(1).sortWithinPartitions("file").write.json(
            (staging / MANIFEST).path
        )
        (staging / MANIFEST).move_to(folder / MANIFEST)
    finally:
        staging.remove()
    return read_manifest(pages.sparkSession, destination)


def read_manifest(spark: SparkSession, archive: str) -> DataFrame:
    """Return each committed ``file`` with its page ``records`` count, ``bytes`` and ``sha256``."""
    path = (Folder(spark, archive) / MANIFEST).path
    return spark.read.schema(_MANIFEST_SCHEMA).json(path, mode="FAILFAST")


def read_archives(spark: SparkSession, archive: str) -> DataFrame:
    """Read the response and revisit records from the files listed in an archive's manifest.

    A revisit has a null ``payload``, the original payload's size and digest, and the original page
    ID in ``refers_to``. The read fails on a digest mismatch or if a file's record count differs
    from the manifest.
    """
    manifest = read_manifest(spark, archive)
    read_partition = partial(_read_files, Folder(spark, archive).uri)
    files = manifest.repartition(shuffle_partitions(manifest))
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _sort_key() -> Column:
    """Build a sort key from the URL prefix and page ID, so a hot URL can span multiple shards."""
    url_prefix = F.substring(
        F.coalesce("url", F.lit("")).cast("binary"), 1, _SORT_KEY_URL_BYTES
    )
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    return F.concat(
        url_prefix, F.lit(b"\0"), F.coalesce(F.unhex(unsigned_id), F.lit(b""))
    )


def _compute_shard_boundaries(
    index: DataFrame, sharding: ShardingConfig
) -> list[bytes]:
    """Return the inclusive upper-bound sort key of every shard except the last.

    Keys are sampled by hash, weighted by record size, because the sampling in Spark's built-in
    range partitioning is nondeterministic.
    """
    size = F.col("payload_bytes") + _HEAD_BYTES
    total = index.agg(sum_or_zero(size)).first()[0]
    shards = min(
        max(-(-total // sharding.shard_bytes), sharding.min_shards), sharding.max_shards
    )
    step = total // (shards * _SAMPLES_PER_SHARD) + 1
    sampled = index.where(F.pmod(F.xxhash64("order"), F.lit(step)) < size)
    sample = sorted(
        sampled.groupBy("order").agg(F.sum(F.greatest(size, F.lit(step)))).collect()
    )
    if not sample:
        return []
    cum_weights = np.cumsum([weight for _, weight in sample])
    split_indices = np.searchsorted(
        cum_weights, np.arange(1, shards) * (cum_weights[-1] / shards)
    )
    return [bytes(sample[i][0]) for i in np.unique(split_indices)]


def _with_originals(
    records: DataFrame, index: DataFrame, min_bytes: int | None
) -> DataFrame:
    """Add the ``original`` capture for duplicate payloads and null out revisit payloads."""
    capture = F.struct("page_id", "url")
    originals = spool(
        index.where(F.col("payload_bytes") >= F.lit(min_bytes))
        .groupBy("sha1")
        .agg(F.max(capture).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    needs_payload = F.col("original").isNull() | (F.col("original") == capture)
    joined = records.join(broadcast_if_small(originals), "sha1", "left")
    return joined.withColumn("payload", F.when(needs_payload, F.col("payload")))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            yield from batch.slice(offset, 256).to_pylist()


def _iter_gzip_members(
    rows: Iterable[dict], record_format: RecordFormat
) -> Iterator[bytes]:
    for capture_key, duplicates in groupby(rows, itemgetter("page_id", "url", "sha1")):
        for copy_index, row in enumerate(duplicates):
            capture = Capture(*capture_key, copy_index)
            original = (
                Capture(**row["original"], sha1=row["sha1"])
                if row["original"]
                else capture
            )
            if capture == original:
                yield record_format.response(capture, row["payload"])
            else:
                yield record_format.revisit(capture, row["payload_bytes"], original)


def _assign_members_to_files(
    rows: Iterable[dict], file_bytes: int, record_format: RecordFormat
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(file name, gzip member)`` pairs, rolling over to a new file at ``file_bytes``."""
    for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
        file_index, remaining_bytes = 0, 0
        for member in _iter_gzip_members(shard_rows, record_format):
            if len(member) > remaining_bytes:
                name = f"shard-{shard_id:05d}-{file_index:05d}.warc.gz"
                warcinfo = record_format.info(name)
                file_index = file_index + 1
                remaining_bytes = file_bytes - len(warcinfo)
                yield name, warcinfo
            remaining_bytes -= len(member)
            yield name, member


def _write_staging_files(
    staging: str,
    file_bytes: int,
    record_format: RecordFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve(staging)
    file_members = _assign_members_to_files(
        _iter_rows(batches), file_bytes, record_format
    )
    for name, members in groupby(file_members, itemgetter(0)):
        staging_path = f"{folder}/{name}.{uuid.uuid4().hex}.open"
        checksum = hashlib.sha256()
        with file_system.open_output_stream(staging_path, None, _BUFFER_BYTES) as sink:
            for records, (_, member) in enumerate(members):
                sink.write(member)
                checksum.update(member)
            size = sink.tell()
        entry = {
            "file": name,
            "records": records,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([{**entry, "draft": staging_path}])


def _publish(
    destination: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move staging files to their final paths, skipping identical files from earlier attempts."""
    file_system, folder = resolve(destination)
    for batch in batches:
        for entry in batch.to_pylist():
            final_path = f"{folder}/{entry['file']}"
            if file_system.get_file_info(final_path).type == fs.FileType.NotFound:
                file_system.move(entry["draft"], final_path)
            elif _sha256(file_system, final_path) != entry["sha256"]:
                raise FileExistsError(f"{final_path} exists and holds other records")
        yield batch.drop_columns("draft")


def _sha256(file_system: fs.FileSystem, path: str) -> str:
    checksum = hashlib.sha256()
    with file_system.open_input_stream(path, None) as source:
        while chunk := source.read(_BUFFER_BYTES):
            checksum.update(chunk)
    return checksum.hexdigest()


def _read_files(
    archive: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in _iter_rows(batches):
        for record in _read_file(archive, entry["file"], entry["records"]):
            buffer.append(record)
            buffered_bytes += len(record["payload"] or b"") + _HEAD_BYTES
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_file(archive: str, name: str, expected_count: int) -> Iterator[dict]:
    file_system, folder = resolve(archive)
    count = 0
    with file_system.open_input_stream(f"{folder}/{name}", "gzip") as source:
        for fields, block in parse_records(io.BufferedReader(source, 2**16)):
            if fields["WARC-Type"] != "warcinfo":
                count += 1
                yield {"file": name, **_parse_page_record(fields, block)}
    if count != expected_count:
        raise ValueError(
            f"{name} has {count} records, but the manifest lists {expected_count}"
        )


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, payload = parse_http(block)
    is_response = fields["WARC-Type"] == "response"
    if is_response and digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": get_int_field("Refers-To-Page-ID"),
    }
