"""Near-duplicate detection with SimHash (Charikar, 2002).

The search finds every pair within the Hamming distance threshold. It reads texts once and never
shuffles them. Fingerprints are deduplicated first, so a large group of exact duplicates costs no
more to search than one document.
"""

from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.llm.classes import with_component_ids
from wiretally.llm.frames import (
    broadcast_if_small,
    apply_text_metric,
    unwrap_row,
    wrap_row,
)
from wiretally.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from wiretally.llm.text_statistics import iter_words
from wiretally.operators.joins import join_aggregate
from wiretally.workspace import spool

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute a signed 64-bit fingerprint of the bits set in over half of the shingle hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, and every occurrence counts. A text
    shorter than ``shingle_words`` is a single shingle, and one without words has fingerprint 0.
    """
    words = iter_words(text.lower())
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    shingles = zip(
        *(islice(iterator, offset, None) for offset, iterator in enumerate(iterators))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its cluster's lowest key).

    Clusters are connected components, with an edge between fingerprints that differ in at most
    ``max_distance`` bits. Null and wordless texts have fingerprint 0, so they count as duplicates
    of each other. Duplicate rows are preserved. Rows with null keys are clustered too, but
    ``component_id`` is null only if every key in the cluster is. Texts are never truncated, no
    other column is read, and empty input produces empty output.
    """
    clusters = _assign_clusters(
        documents, F.col(key), shingle_words, max_distance, text
    )
    fingerprint = F.col("node").alias("fingerprint")
    return clusters.select(F.col("key").alias(key), fingerprint, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the lowest key in each :func:`cluster_by_simhash` cluster, unchanged.

    Null keys sort last. Exactly one row per cluster is kept, even with duplicate keys or rows.
    """
    row_key = F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text"),
    )
    clusters = _assign_clusters(documents, row_key, shingle_words, max_distance, text)
    duplicate_keys = spool(
        clusters.groupBy("key", (F.col("key") == F.col("component_id")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_rows = wrap_row(documents, key=row_key)
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select("key")
    if not tied_keys.isEmpty():
        tied_rows = keyed_rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["key"]))
    return unwrap_row(deduplicated)


def _assign_clusters(
    documents: DataFrame, key: Column, shingle_words: int, max_distance: int, text: str
) -> DataFrame:
    fingerprint = apply_text_metric(
        partial(simhash, shingle_words=shingle_words), text, "long"
    )
    fingerprints = spool(documents.select(key.alias("key"), fingerprint.alias("node")))
    nodes = spool(fingerprints.groupBy("node").agg(F.min("key").alias("first_key")))
    clusters = with_component_ids(nodes, find_hamming_edges(nodes, max_distance))
    return join_aggregate(
        fingerprints, clusters.select("node", "component_id"), ["node"]
    )
