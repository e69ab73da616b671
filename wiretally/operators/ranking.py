"""Top-k rankings. Ties share a rank, and nulls rank last.

Each ranking window is immediately followed by its ``rank <= k`` filter. This lets Spark prune every
input partition to its local top k before the shuffle, so no task receives an entire large group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.operators.aggregate import collect_members
from wiretally.operators.cleanse import filter_not_null


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot each row into one ``(measure, amount)`` row per ``measure: column`` pair."""
    amounts = [F.col(column).alias(measure) for measure, column in measures.items()]
    return df.unpivot(list(ids), amounts, "measure", "amount")


def dense_rank_by_measure(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    k: int | None = None,
    output: str = "rank",
) -> DataFrame:
    """Dense-rank each group's rows by ``measure`` descending and keep ranks up to ``k``.

    Omit ``k`` only when groups are small.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(measure))
    ranked = df.withColumn(output, F.dense_rank().over(window))
    if k is None:
        return ranked
    _validate_k(k)
    return ranked.filter(F.col(output) <= k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], member: str, measure: str, k: int, output: str
) -> DataFrame:
    """Collect the members whose ``measure`` is among their group's top ``k`` distinct values.

    Ties can make an array longer than ``k``. Null members are ranked but omitted from the array.
    """
    return collect_members(
        dense_rank_by_measure(df, keys, measure, k), keys, member, output
    )


def combine_rankings(
    df: DataFrame, keys: Sequence[str], member: str, rankings: Mapping[str, str], k: int
) -> DataFrame:
    """Compute :func:`top_k_per_group` for each ``output column: measure`` pair in ``rankings``.

    All measures are ranked in one pass, without a join. Groups with a null key are dropped.
    """
    unpivoted = unpivot_measures(filter_not_null(df, *keys), [*keys, member], rankings)
    top_k = dense_rank_by_measure(unpivoted, [*keys, "measure"], "amount", k)
    member_exprs = {
        name: F.when(F.col("measure") == name, F.col(member)) for name in rankings
    }
    return top_k.groupBy(*keys).agg(
        *(
            F.sort_array(F.collect_set(expr)).alias(name)
            for name, expr in member_exprs.items()
        )
    )


def combine_small_rankings(
    df: DataFrame, keys: Sequence[str], member: str, rankings: Mapping[str, str], k: int
) -> DataFrame:
    """Compute :func:`combine_rankings` for a large number of small, bounded-size groups.

    Each group is ranked inside an array, which takes one shuffle and is about twice as fast.
    """
    _validate_k(k)
    entries = F.col("_entries")

    def get_cutoff(measure: str) -> Column:
        """Return the k-th highest distinct non-null value, or null if there are fewer than k."""
        return F.get(F.sort_array(F.array_distinct(entries[measure]), asc=False), k - 1)

    def get_top_members(measure: str) -> Column:
        cutoff = F.col(measure)
        top_entries = F.filter(
            entries, lambda entry: cutoff.isNull() | (entry[measure] >= cutoff)
        )
        return F.array_compact(top_entries[member])

    return (
        filter_not_null(df, *keys)
        # Repartition first: map-side aggregation would add a sort without shrinking the shuffle.
        .repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(member, *rankings.values()))).alias(
                "_entries"
            )
        )
        .withColumns({measure: get_cutoff(measure) for measure in rankings.values()})
        .select(
            *keys,
            *(
                get_top_members(measure).alias(name)
                for name, measure in rankings.items()
            ),
        )
    )


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
