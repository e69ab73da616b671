"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document has a deterministic sampling hash (``draw``) of its key and text. A source is repeated
for a number of full epochs, and documents whose hash is below a threshold get one extra copy.
Thresholds come from histograms of word counts by hash. They increase with the budget, so a larger
mix is a superset of every smaller one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiretally.functions.numbers import int_div, sum_or_zero
from wiretally.llm.frames import apply_text_metric, unwrap_row, wrap_row
from wiretally.llm.text_statistics import count_words
from wiretally.operators.joins import join_lookup
from wiretally.operators.running import with_running_totals
from wiretally.workspace import spool

_SAMPLING_HASH_BITS = 60
_PLAN_COLUMNS = ["group", "budget", "source_size", "target", "epochs"]


def draw(seed: int = 0, key: str = "doc_id", text: str = "text") -> Column:
    """Return the sampling hash that orders a document within its source. Duplicates share it."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), key, text), 64 - _SAMPLING_HASH_BITS
    )


def measure_documents(
    documents: DataFrame, seed: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Materialize each row's key, ``source``, ``size`` in words (0 for null text) and ``draw``."""
    word_count = apply_text_metric(count_words, text, "long").alias("size")
    return spool(
        documents.select(key, "source", word_count, draw(seed, key, text).alias("draw"))
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    sources = documents.select("source").distinct()
    ranked_sources = with_running_totals(
        sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    weight_index = ((F.col("running_rank") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    document_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and ``threshold`` per source and budget.

    A budget is a multiple of the corpus size, allocated to sources by ``weight``. Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed to the others. Null
    counts as its own source, and a source without a weight gets no allocation. Documents are never
    split, so a source misses its target by at most half a document. When duplicate rows hash
    exactly to the threshold, ``ties`` is the number of them that get an extra copy.
    """
    document_stats = document_stats.select(_null_safe_source_key(), "size", "draw")
    sources = spool(
        document_stats.select("group", "size")
        .unionByName(
            weights.select(_null_safe_source_key(), "weight"), allowMissingColumns=True
        )
        .groupBy("group")
        .agg(
            sum_or_zero("size").alias("source_size"),
            sum_or_zero("weight").alias("weight"),
        )
    )
    allocations = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            _allocate_target_size(sources, budget, max_epochs).alias("target"),
        )
        for budget in set(budgets)
    ]
    target_words = F.round("target").cast("long")
    epoch_words = F.greatest("source_size", F.lit(1))
    targets = sources.select(
        "group", "source_size", F.inline(F.array(*allocations))
    ).withColumns(
        {
            "epochs": int_div(target_words, epoch_words),
            "wanted": target_words % epoch_words,
            "bucket": F.lit(0),
        }
    )

    zero_columns = [F.lit(0).alias(name) for name in ("threshold", "ties")]
    resolved = [targets.filter("wanted = 0").select(*_PLAN_COLUMNS, *zero_columns)]
    unresolved = targets.filter("wanted > 0")
    shift = _SAMPLING_HASH_BITS
    while not unresolved.isEmpty():
        next_shift = max(shift - bucket_bits, 0)
        boundaries = spool(
            _refine_boundary_buckets(document_stats, unresolved, shift, next_shift)
        )
        resolved.append(_resolve_boundary_ties(boundaries.filter("lowest = highest")))
        unresolved = boundaries.filter("lowest < highest")
        shift = next_shift
    return (
        reduce(DataFrame.unionByName, resolved)
        .select("group.source", "*")
        .drop("group")
    )


def with_copy_counts(
    documents: DataFrame, plan: DataFrame, sampling_hash: Column, budget: float = 1.0
) -> DataFrame:
    """Add ``source_size``, ``target`` and each row's number of ``copies`` for the given budget."""
    planned_rows = _join_plan(documents, plan, sampling_hash, budget)
    return unwrap_row(
        planned_rows,
        **{name: F.col(name) for name in ("source_size", "target", "copies")},
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Resample documents according to :func:`plan_mix`, emitting one unchanged row per copy.

    The result is deterministic regardless of input partitioning. Null or empty text counts as zero
    words but is sampled normally, as are rows with a null key. All columns pass through, whatever
    their names. Empty input produces empty output.
    """
    plan = plan_mix(
        measure_documents(documents, seed, key, text), weights, [budget], max_epochs
    )
    planned_rows = _join_plan(documents, plan, draw(seed, key, text), budget)
    return unwrap_row(
        planned_rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null join keys compare as equal."""
    return F.struct("source").alias("group")


def _join_plan(
    documents: DataFrame, plan: DataFrame, sampling_hash: Column, budget: float
) -> DataFrame:
    budget_plan = plan.filter(F.col("budget") == budget).select(
        _null_safe_source_key(), *_PLAN_COLUMNS[2:], "threshold", "ties"
    )
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")
    planned_rows = join_lookup(
        wrap_row(documents, group=_null_safe_source_key(), draw=sampling_hash),
        budget_plan,
        "group",
        "left",
    )
    planned_rows = planned_rows.withColumn("copies", F.zeroifnull(copies).cast("int"))
    return (
        planned_rows
        if budget_plan.filter("ties > 0").isEmpty()
        else _break_ties(planned_rows)
    )


def _break_ties(planned_rows: DataFrame) -> DataFrame:
    """Add a copy to the first ``ties`` rows at each threshold, numbering the rows in parallel."""
    is_tied = F.col("draw").eqNullSafe(F.col("threshold")) & (F.col("ties") > 0)
    # Sort by a hash of the full row first, so the selection doesn't depend on partitioning.
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    tied_rows = spool(planned_rows.filter(is_tied).withColumns(sort_keys))
    numbered_rows = with_running_totals(
        tied_rows, list(sort_keys), {"rows": F.lit(1)}, ["group"]
    )
    copies = F.col("copies") + (F.col("running_rows") <= F.col("ties")).cast("int")
    resolved_rows = numbered_rows.withColumn("copies", copies).select(
        planned_rows.columns
    )
    return planned_rows.filter(~is_tied).unionByName(resolved_rows)


def _resolve_boundary_ties(boundaries: DataFrame) -> DataFrame:
    """For each single-hash bucket, select the number of duplicates closest to ``wanted`` words."""
    size = F.col("size")
    n_selected = int_div(2 * F.col("wanted") + size, 2 * size)
    all_selected = n_selected * size >= F.col("words")
    return boundaries.select(
        *_PLAN_COLUMNS,
        (F.col("lowest") + all_selected.cast("long")).alias("threshold"),
        F.when(all_selected, 0).otherwise(n_selected).alias("ties"),
    )


def _allocate_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Increase the words per unit of weight until the budget is met or all sources are capped."""
    max_words = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(F.when(is_capped, max_words)),
            sum_or_zero(F.when(~is_capped, F.col("weight").cast("double"))),
        ).first()
        next_words_per_weight = (
            (total_words * budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return F.least(max_words, words_per_weight * F.col("weight"))
        words_per_weight = next_words_per_weight


def _refine_boundary_buckets(
    document_stats: DataFrame, unresolved: DataFrame, shift: int, next_shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where cumulative words pass ``wanted``."""
    in_bucket = F.shiftright("draw", shift) == F.col("bucket")
    buckets = unresolved.select(*_PLAN_COLUMNS, "wanted", "bucket")
    histogram = (
        join_lookup(
            document_stats.filter("size > 0"), buckets, "group", condition=in_bucket
        )
        .groupBy(
            *_PLAN_COLUMNS, "wanted", F.shiftright("draw", next_shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.max("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("group", "budget").orderBy("bucket")
    )
    remainders = histogram.withColumn(
        "wanted", F.col("wanted") - cumulative_words + F.col("words")
    )
    return remainders.filter("wanted >= 0 AND wanted < words")
