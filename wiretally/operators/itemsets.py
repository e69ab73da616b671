"""Level-wise frequent itemset mining, extending itemsets by one item per iteration.

Each intermediate row holds a frequent ``prefix``, the basket suffix after it (``rest``), and the
number of ``baskets`` with that prefix and suffix. Rows are partitioned by both columns and counted
with partial aggregation, so the baskets of a very frequent item are distributed across all tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiretally.operators.aggregate import collect_members, grouped_sums
from wiretally.operators.joins import join_lookup
from wiretally.workspace import spool


def find_frequent_itemsets(baskets: DataFrame, needed: int) -> DataFrame:
    """Return all itemsets of two or more ``items`` with a support count of at least ``needed``.

    Each basket is a sorted array of distinct ``items``. There is no maximum itemset size.
    """
    rows = baskets.groupBy(F.col("items").alias("rest")).agg(
        F.count("*").alias("baskets")
    )
    rows = rows.withColumn("prefix", F.slice("rest", 1, 0))
    levels = []
    while True:
        rows = spool(_extend_prefixes(rows))
        candidates = rows.withColumn("item", F.explode("rest"))
        support_counts = grouped_sums(
            candidates, ["prefix", "item"], ["baskets"], prefix=""
        )
        levels.append(spool(support_counts.filter(F.col("baskets") >= needed)))
        if levels[-1].isEmpty():
            break
        # Apriori pruning: an item that is infrequent with a prefix stays so with any extension.
        rows = join_lookup(
            rows, collect_members(levels[-1], ["prefix"], "item", "next"), "prefix"
        )
        rows = rows.withColumn("rest", F.sort_array(F.array_intersect("rest", "next")))
    itemset = F.array_append("prefix", F.col("item")).alias("items")
    return reduce(DataFrame.unionByName, levels).select(itemset, "baskets")


def _extend_prefixes(rows: DataFrame) -> DataFrame:
    extended = rows.select("*", F.posexplode("rest").alias("place", "item")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )
    return grouped_sums(
        extended.filter("size(rest) > 0"), ["prefix", "rest"], ["baskets"], prefix=""
    )
