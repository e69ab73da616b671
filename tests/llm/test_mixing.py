"""Tests that hash-threshold sampling selects exactly the same documents as sorting each source."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_extra_columns
from tests.tables import read_table
from wiretally.llm import mixing, queries


def make_corpus_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)


def weights(spark, source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    ).coalesce(1)


def reference_targets(sizes, source_weights, budget):
    targets, remaining = {}, dict(sizes)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(
            source_weights[source] for source in remaining
        )
        capped_sources = [
            source
            for source in remaining
            if scale * source_weights[source] > 3 * remaining[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * source_weights[source] for source in remaining
            }
        targets |= {source: 3.0 * remaining.pop(source) for source in capped_sources}
    return targets


def reference_copy_counts(rows, target):
    epochs, remaining = divmod(int(target + 0.5), sum(row.size for row in rows))
    for row in sorted(rows, key=lambda row: row.draw):
        yield row.doc_id, epochs + (2 * remaining >= row.size)
        remaining -= row.size


def test_threshold_samples_match_sorting_and_are_nested_across_budgets(
    spark, as_if_large
):
    rng = random.Random(0)
    source_weights = {"hot": 1, "mid": 2, "tiny": 3, None: 1}
    sources = rng.choices(list(source_weights), [60, 18, 2, 20], k=600)
    rows = [(n, "w " * rng.randint(1, 60), source) for n, source in enumerate(sources)]
    measured_df = mixing.measure_documents(make_corpus_df(spark, rows))
    budgets = [0.1, 1.0, 1.7, 5.0]
    plan = mixing.plan_mix(
        measured_df, weights(spark, source_weights), budgets, bucket_bits=4
    )

    rows_by_source = defaultdict(list)
    for row in measured_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    previous_counts = Counter()
    for budget in budgets:
        targets = reference_targets(sizes, source_weights, budget * sum(sizes.values()))
        actual = mixing.with_copy_counts(
            measured_df, plan, F.col("draw"), budget
        ).collect()
        assert {row.source: row.target for row in actual} == pytest.approx(targets)
        copy_counts = Counter({row.doc_id: row.copies for row in actual})
        expected = [
            pair
            for s, source_rows in rows_by_source.items()
            for pair in reference_copy_counts(source_rows, targets[s])
        ]
        assert_rows_equal(copy_counts.items(), expected)
        assert previous_counts <= copy_counts
        previous_counts = copy_counts
    assert set(previous_counts.values()) == {3}


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "ｚ", "😀", None]
    weights_df = mixing.assign_round_robin_weights(
        make_corpus_df(spark, [(1, "", s) for s in sorted_sources[::-1] * 2]), [1, 2, 3]
    )
    assert_rows_equal(weights_df, zip(sorted_sources, [1.0, 2.0, 3.0] * 2))


def test_mixing_preserves_edge_case_rows_and_ignores_input_order(spark):
    rare_rows = [(None, "a b", "rare"), (None, "a b", "rare"), (1, None, "rare")]
    rows = [*rare_rows, (2, "", "wordless"), (3, "w " * 20_000, "unweighted")]
    rows += [(n, "w " * 200, None) for n in range(10, 90)]
    weights_df = weights(spark, {"rare": 1, "wordless": 5, None: 1, "absent": 9})
    first, second = (
        mixing.mix_sources(
            with_extra_columns(input_df, "size", "draw", "copies", "group"), weights_df
        ).collect()
        for input_df in (
            make_corpus_df(spark, rows),
            make_corpus_df(spark, rows[::-1]).repartition(3),
        )
    )
    assert_rows_equal(first, second)
    assert {row[3:] for row in first} == {("extra",) * 5}
    assert_rows_equal([row[:3] for row in first if row.source], rare_rows * 3)
    assert sum(row.source is None for row in first) == round((36_004 - 12) / 200)


def test_splits_large_duplicate_group_to_meet_target(spark, as_if_large):
    rows = [(None, "w " * 10, "hot", n) for n in range(300)]
    rows += [(n, "v " * 10, "hot", -n) for n in range(1, 101)] + [
        (0, "w " * 4000, "unweighted", 0)
    ]
    input_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, ties int"
    )

    def count_mixed_rows(df, budget):
        return Counter(
            mixing.mix_sources(df, weights(spark, {"hot": 1}), budget).collect()
        )

    small_mix = count_mixed_rows(input_df.coalesce(2), 0.2)
    large_mix = count_mixed_rows(input_df.repartition(3), 0.3)
    assert (small_mix.total(), large_mix.total()) == (160, 240)
    assert small_mix <= large_mix and set(large_mix.values()) == {1}


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_corpus_df(spark, [])
    assert_rows_equal(
        mixing.mix_sources(empty_df, mixing.assign_round_robin_weights(empty_df, [1])),
        [],
    )


def test_query_meets_each_target_within_half_a_document(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    sizes = Counter()
    word_counts = {
        d["doc_id"]: len(d["text"].encode().split())
        for d in read_table(medium_dir, "documents")
    }
    assert_rows_equal([row[:2] for row in rows], word_counts.items())
    for row in rows:
        sizes[row.source] += row.size
    source_weights = {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(
        sizes, source_weights, sum(sizes.values())
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
