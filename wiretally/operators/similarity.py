"""An exact Jaccard similarity join of sets stored as ``(set, element)`` rows.

A naive self-join on element would produce every pair of sets containing a frequent one. Instead:

1. Identical sets are deduplicated to one representative.
2. Elements are ordered by frequency, and each set's most frequent ones are excluded from the join.
   Two sets with enough overlap must also share some of the rest (prefix filtering: Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008).
3. Sets are paired only if their sizes allow a match. Small sets, the vast majority, are paired only
   if they share two prefix elements in one hash bucket, which rarely happens by chance. Similar
   sets always do, as their prefixes retain one more shared element than there are buckets.
4. Bit signatures prune dissimilar pairs of small sets before they are shuffled (Sandes et al.,
   "Bitmap Filter", 2017), and a minimum match count prunes pairs of large sets.
5. The remaining candidate pairs are verified by counting their exact overlap.

No filter produces false negatives, and no large set is ever collected in a single task.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.numbers import ceil_div, int_div
from wiretally.operators.joins import join_aggregate, join_in_tiles
from wiretally.operators.running import with_running_totals
from wiretally.workspace import checkpoint, spool

_SIGNATURE_WORDS = [f"bits{index}" for index in range(4)]
_SHARED_PER_BUCKET = 4


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard index, overlap and set size for two sets to be similar.

    ``largest_small_set`` affects only performance. Sets treated as small yield fewer candidate
    pairs but need more join keys per element, especially at low Jaccard thresholds.
    """

    jaccard: Fraction
    min_shared: int = 1
    min_size: int = 1
    largest_small_set: int = 31

    def __post_init__(self) -> None:
        if not 0 < self.jaccard <= 1:
            raise ValueError(
                f"A Jaccard threshold lies above 0 and up to 1, not at {self.jaccard}"
            )

    def shared_needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum overlap for two sets of these sizes to be similar."""
        numerator, denominator = self.jaccard.as_integer_ratio()
        jaccard_overlap = ceil_div(
            (size_a + size_b) * numerator, numerator + denominator
        )
        return F.greatest(jaccard_overlap, F.lit(self.min_shared))

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a set that can be similar to one of ``size``."""
        numerator, denominator = self.jaccard.as_integer_ratio()
        return F.greatest(ceil_div(size * numerator, denominator), F.lit(self.min_size))


def find_similar_pairs(
    df: DataFrame, set_col: str, element_col: str, threshold: SimilarityThreshold
) -> DataFrame:
    """Return every pair of similar sets, with ``set_a < set_b``.

    The other columns are ``size_a``, ``size_b``, ``shared`` and ``jaccard``. Set IDs and elements
    must not be null; duplicate rows are ignored.
    """
    sets, matches = _match_distinct_sets(df, set_col, element_col, threshold)
    duplicate_sets = sets.filter(F.col("set") != F.col("representative"))
    self_matches = duplicate_sets.select(
        F.col("representative").alias("a"),
        F.col("representative").alias("b"),
        F.col("size").alias("shared"),
    ).distinct()

    def select_members(side: str) -> DataFrame:
        member = F.struct("set", "size").alias(f"member_{side}")
        return sets.select(F.col("representative").alias(side), member)

    pairs = join_in_tiles(matches.unionByName(self_matches), select_members("a"), "a")
    pairs = join_in_tiles(pairs, select_members("b"), "b")
    first = F.least("member_a", "member_b")
    second = F.greatest("member_a", "member_b")
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("member_a") < F.col("member_b"))
    ).select(
        first["set"].alias("set_a"),
        second["set"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
        (F.col("shared") / (first["size"] + second["size"] - F.col("shared"))).alias(
            "jaccard"
        ),
    )


def build_similarity_edges(
    df: DataFrame, set_col: str, element_col: str, threshold: SimilarityThreshold
) -> DataFrame:
    """Build ``(source, target)`` edges with the same connected components as all similar pairs.

    Identical sets are connected to their representative rather than pairwise.
    """
    sets, matches = _match_distinct_sets(df, set_col, element_col, threshold)
    edges = matches.select("a", "b").union(sets.select("set", "representative"))
    return edges.toDF("source", "target")


def _match_distinct_sets(
    df: DataFrame, set_col: str, element_col: str, threshold: SimilarityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the set summaries and the ``(a, b, shared)`` pairs of similar representatives."""
    set_elements = spool(
        df.select(set_col, element_col).toDF("set", "element").distinct()
    )
    sets = checkpoint(_summarize_sets(set_elements, threshold))
    representatives = sets.filter(F.col("set") == F.col("representative")).drop(
        "representative"
    )
    ordered = _rank_by_frequency(set_elements.join(representatives, "set", "left_semi"))
    candidates = _find_candidate_pairs(ordered.join(representatives, "set"), threshold)

    def select_elements(side: str) -> DataFrame:
        return ordered.select(F.col("set").alias(side), "element")

    matches = (
        candidates.join(select_elements("a"), "a")
        .join(select_elements("b"), ["b", "element"])
        .groupBy("a", "b", "needed")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
    )
    return sets, matches.drop("needed")


def _summarize_sets(
    set_elements: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Compute the size, signature and representative of each set that is large enough to match.

    Sets are treated as identical if they have the same size and 128-bit hash of their elements.
    """
    bit_index = F.pmod(F.xxhash64("element"), F.lit(64 * len(_SIGNATURE_WORDS))).cast(
        "int"
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    signature = [
        F.bit_xor(
            F.when(F.shiftright(bit_index, 6) == word_index, mask).otherwise(0)
        ).alias(word)
        for word_index, word in enumerate(_SIGNATURE_WORDS)
    ]
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "element")).alias(f"hash{seed}")
        for seed in (1, 2)
    ]
    sets = (
        set_elements.groupBy("set")
        .agg(F.count("*").alias("size"), *hashes, *signature)
        .filter(F.col("size") >= max(threshold.min_size, threshold.min_shared))
    )
    dedupe_keys = ["size", "hash1", "hash2", *_SIGNATURE_WORDS]
    representatives = sets.groupBy(*dedupe_keys).agg(
        F.min("set").alias("representative")
    )
    return join_aggregate(sets, representatives, dedupe_keys).drop("hash1", "hash2")


def _rank_by_frequency(set_elements: DataFrame) -> DataFrame:
    """Drop unshared elements and rank the rest per set as ``popularity``, most frequent first."""
    frequencies = set_elements.groupBy("element").count().filter(F.col("count") > 1)
    shared_elements = join_aggregate(set_elements, frequencies, ["element"])
    order_by = [F.desc("count"), "element"]
    ranked = with_running_totals(shared_elements, order_by, {"rows": F.lit(1)}, ["set"])
    return checkpoint(
        ranked.select("set", "element", F.col("running_rows").alias("popularity"))
    )


def _suffix_length(min_overlap: Column) -> Column:
    """Return how many of each set's most frequent elements to exclude from the join.

    Up to ``min_overlap - 1`` would be correct. A shorter suffix requires large sets to match on a
    sizeable part of their overlap, so a single chance match doesn't trigger exact verification.
    """
    return F.least(min_overlap - 1, ceil_div(min_overlap * 3, 4))


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size + 0.5))


def _band_start(band: Column) -> Column:
    return F.pow(2, band).cast("long")


def _bucket_count(band: Column, threshold: SimilarityThreshold) -> Column:
    """Return the number of element hash buckets for a pair whose smaller set is in ``band``."""
    min_overlap = threshold.shared_needed(_band_start(band), _band_start(band))
    return F.greatest(int_div(min_overlap, _SHARED_PER_BUCKET), F.lit(1))


def _find_candidate_pairs(
    ordered: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the ``(a, b, needed)`` pairs that pass all filters, where ``a`` is the smaller set."""
    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_overlap = threshold.shared_needed(size_a, size_b)
    is_small = size_a <= threshold.largest_small_set
    num_buckets = _bucket_count(_size_band(size_a), threshold)
    suffix_length = F.when(is_small, min_overlap - num_buckets - 1).otherwise(
        _suffix_length(min_overlap)
    )
    min_matches = F.when(is_small, 1).otherwise(min_overlap - suffix_length)
    # An element in only one set flips one bit, so this is a lower bound on the symmetric difference.
    hamming_distance = sum(
        F.bit_count(F.col(f"{word}_a").bitwiseXOR(F.col(f"{word}_b")))
        for word in _SIGNATURE_WORDS
    )
    return (
        _join_on_blocking_keys(ordered, threshold)
        .filter((size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b"))))
        .filter(
            (size_a >= min_overlap)
            & (hamming_distance <= size_a + size_b - 2 * min_overlap)
        )
        .filter(F.least("popularity_a", "popularity_b") > suffix_length)
        .groupBy("a", "b", min_overlap.alias("needed"), min_matches.alias("matches"))
        .count()
        .filter(F.col("count") >= F.col("matches"))
        .select("a", "b", "needed")
    )


def _join_on_blocking_keys(
    ordered: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return one row per blocking key shared by a set ``a`` and a potentially larger set ``b``."""

    def build_keys(side: str, smallest: Column) -> DataFrame:
        key_dfs = [
            builder(ordered, threshold, smallest)
            for builder in (_pair_keys, _banded_keys)
        ]
        payload_columns = ["size", "popularity", *_SIGNATURE_WORDS]
        renamed = [F.col(name).alias(f"{name}_{side}") for name in payload_columns]
        pair_keys, banded_keys = (
            df.select("key", F.col("set").alias(side), *renamed) for df in key_dfs
        )
        return pair_keys.union(banded_keys)

    size = F.col("size")
    return join_in_tiles(
        build_keys("a", size), build_keys("b", threshold.smallest_partner(size)), "key"
    )


def _pair_keys(
    ordered: DataFrame, threshold: SimilarityThreshold, smallest: Column
) -> DataFrame:
    """Build a ``key`` per pair of prefix elements in a bucket, for each eligible small-set band."""
    size, band = F.col("size"), F.col("band")
    largest = F.least(size, F.lit(threshold.largest_small_set))
    num_buckets = _bucket_count(band, threshold)
    min_overlap = threshold.shared_needed(size, F.greatest(smallest, _band_start(band)))
    prefix_elements = F.sort_array(
        F.collect_list(F.struct("popularity", "element"))
    ).alias("rare")
    # If the minimum overlap is 1, also pair each element with itself.
    start = F.col("place") + F.when(min_overlap > 1, 2).otherwise(1)
    remaining_elements = F.slice("rare.element", start, F.size("rare"))
    return (
        ordered.filter(smallest <= largest)
        .withColumn(
            "band", F.explode(F.sequence(_size_band(smallest), _size_band(largest)))
        )
        .filter(F.col("popularity") >= min_overlap - num_buckets)
        .groupBy(
            "set",
            "size",
            *_SIGNATURE_WORDS,
            "band",
            F.pmod(F.xxhash64("element"), num_buckets),
        )
        .agg(prefix_elements)
        .select("*", F.posexplode("rare").alias("place", "first"))
        .select("*", "first.popularity", F.explode(remaining_elements).alias("second"))
        .withColumn("key", F.xxhash64("band", "first.element", "second"))
    )


def _banded_keys(
    ordered: DataFrame, threshold: SimilarityThreshold, smallest: Column
) -> DataFrame:
    """Build a ``key`` per prefix element and possible size band of the pair's smaller set."""
    size = F.col("size")
    smallest = F.greatest(smallest, F.lit(threshold.largest_small_set + 1))
    return (
        ordered.filter(size >= smallest)
        .filter(
            F.col("popularity")
            > _suffix_length(threshold.shared_needed(size, smallest))
        )
        .withColumn(
            "band", F.explode(F.sequence(_size_band(smallest), _size_band(size)))
        )
        .withColumn("key", F.xxhash64("band", "element"))
    )
