"""Test the skew-handling operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.tables import time_at
from wiretally.operators.graph import connected_components
from wiretally.operators.joins import fits_broadcast, join_in_tiles, join_lookup, upsert
from wiretally.operators.ranges import explode_range
from wiretally.operators.running import with_running_totals
from wiretally.operators.sequences import (
    find_transitions,
    with_nearest,
    with_session_start,
)
from wiretally.operators.similarity import (
    SimilarityThreshold,
    find_similar_pairs,
    build_similarity_edges,
)
from wiretally.session import scoped_settings

fast_settings = settings(max_examples=6, deadline=None, derandomize=True)
keys = st.sampled_from(["hot", "hot", "hot", "cold"])
event_times = st.integers(0, 40).map(lambda step: time_at(step * 15))


@pytest.fixture(scope="module", autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that these tests exercise partition boundaries."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@fast_settings
@given(
    st.lists(st.tuples(keys | st.none(), st.integers(-9, 9) | st.none()), min_size=20)
)
@example([])
def test_running_totals_accumulate_across_range_partitions(spark, entries):
    rows = [(key, position, value) for position, (key, value) in enumerate(entries)]
    expected = [
        (
            key,
            position,
            sum(v or 0 for k, p, v in rows if k == key and p <= position),
            sum(v or 0 for k, _, v in rows if k == key),
        )
        for key, position, _ in rows
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    totals_df = with_running_totals(df, ["position"], {"sum": F.col("value")}, ["key"])
    overall_sum = F.zeroifnull("overall_sum")
    assert_rows_equal(
        totals_df.select("key", "position", "running_sum", overall_sum), expected
    )


@fast_settings
@given(
    st.lists(st.tuples(keys, event_times, st.sampled_from([0, 0, 15, 100])), min_size=8)
)
def test_sessionization_merges_intervals_within_gap(spark, entries):
    gap = timedelta(seconds=30)
    rows = sorted(
        (key, first, first + timedelta(seconds=duration))
        for key, first, duration in entries
    )
    expected, open_sessions = [], {}
    for key, first, last in rows:
        start, end = open_sessions.get(key, (first, last))
        open_sessions[key] = (start if first <= end + gap else first, max(end, last))
        expected.append((key, first, last, open_sessions[key][0]))
    df = spark.createDataFrame(
        rows, "key string, first timestamp_ntz, last timestamp_ntz"
    )
    assert_rows_equal(with_session_start(df, ["key"], gap, "first", "last"), expected)


def assert_moves(spark, rows):
    max_gap = timedelta(seconds=45)
    expected = [
        (a[0], a[3], b[3])
        for a, b in pairwise(sorted(rows))
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= max_gap
    ]
    schema = "key string, start_time timestamp_ntz, record_id long, site string"
    assert_rows_equal(
        find_transitions(spark.createDataFrame(rows, schema), "key", "site", max_gap),
        expected,
    )


@fast_settings
@given(
    st.lists(
        st.tuples(keys, event_times, st.integers(1, 3), st.sampled_from("abc")),
        min_size=25,
    )
)
def test_finds_transitions_within_and_across_partitions(spark, rows):
    assert_moves(spark, rows)


def test_finds_transitions_with_duplicates_and_tied_timestamps(spark):
    rng = random.Random(2)
    rows = [
        ("hot", time_at(30), rng.randrange(150), rng.choice("abc")) for _ in range(200)
    ]
    rows += [("hot", time_at(30), 75, "copied")] * 200
    assert_moves(
        spark,
        rows + [(key, time_at(s), 1, key) for key in ("hot", "z") for s in (0, 70)],
    )


@pytest.mark.parametrize("seconds", [30, -30])
@fast_settings
@given(
    rows=st.lists(st.tuples(keys, event_times), min_size=10),
    events=st.lists(st.tuples(keys, event_times, st.sampled_from("ab")), min_size=15),
)
def test_finds_nearest_event_in_either_direction(spark, seconds, rows, events):
    tolerance = timedelta(seconds=seconds)

    def find_nearest(key, time):
        candidates = [
            (t, n)
            for k, t, n in events
            if k == key and 0 <= (t - time) / tolerance <= 1
        ]
        return min(
            candidates, key=lambda e: (abs(e[0] - time), e[1]), default=(None, None)
        )

    schema = "key string, start_time timestamp_ntz"
    events_df = spark.createDataFrame(events, f"{schema}, name string")
    result_df = with_nearest(
        spark.createDataFrame(rows, schema), events_df, ["key"], tolerance, "event"
    )
    expected = [(*row, *find_nearest(*row)) for row in rows]
    assert_rows_equal(
        result_df.select("key", "start_time", "event.start_time", "event.name"),
        expected,
    )


def test_explodes_ranges_in_chunks(spark):
    ranges = [(1, 10), (5, 5), (7, 6), (-3, 0), (1, 10)]
    df = spark.createDataFrame(ranges, "first long, last long")
    exploded_df = explode_range(
        df, F.col("first"), F.col("last"), "number", piece_length=3
    )
    assert_rows_equal(
        exploded_df, [(a, b, n) for a, b in ranges for n in range(a, b + 1)]
    )


@pytest.mark.parametrize("limit_bytes", [0, 10**6])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, limit_bytes):
    records_df = spark.createDataFrame(
        [("a", 1)] * 3 + [("a", 9), ("b", 1), (None, 1)], ["key", "n"]
    )
    lookup_df = spark.createDataFrame([("a", 2), ("a", 5), (None, 7)], ["key", "limit"])
    assert fits_broadcast(lookup_df, limit_bytes) == (limit_bytes > 0)

    below_limit = F.col("n") < F.col("limit")
    expected_inner = [("a", 1, 2), ("a", 1, 5)] * 3
    expected_left = expected_inner + [("a", 9, None), ("b", 1, None), (None, 1, None)]
    assert_rows_equal(
        join_lookup(records_df, lookup_df, "key", "inner", below_limit, limit_bytes),
        expected_inner,
    )
    assert_rows_equal(
        join_lookup(records_df, lookup_df, "key", "left", below_limit, limit_bytes),
        expected_left,
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    rows = [("hot", n) for n in range(40)] + [("cold", 0)]
    left_df, right_df = (spark.createDataFrame(rows, ["key", side]) for side in "ab")
    joined_df = join_in_tiles(left_df, right_df, "key", tile_rows=3)
    assert_rows_equal(
        joined_df,
        [(key, a, b) for key, a in rows for right_key, b in rows if key == right_key],
    )
    assert (
        joined_df.filter("key = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_upsert_matches_null_keys(spark):
    schema = "a int, b int, value string"
    existing_df = spark.createDataFrame([(1, None, "old"), (None, 1, "old")], schema)
    updates_df = spark.createDataFrame([(1, None, "new"), (2, 2, "new")], schema)
    expected = [(1, None, "new"), (None, 1, "old"), (2, 2, "new")]
    assert_rows_equal(upsert(existing_df, updates_df, ["a", "b"]), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = list(range(400))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:380]
    cycle = nodes[380:390]
    isolated_nodes = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle * 2),
    ]
    result_df = connected_components(
        spark.range(400), spark.createDataFrame(edges, ["source", "target"]), "id"
    )
    components = [chain, star, cycle, *([node] for node in isolated_nodes)]
    assert_rows_equal(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def make_overlapping_sets(seed):
    """Generate sets of about 1 to 600 elements, with near and exact duplicates and two frequent elements."""
    rng, sets = random.Random(seed), []
    for size in [1, 2, 3, 5, 6, 7, 10, 13, 20, 40, 150, 600]:
        base = rng.sample(range(2, 4 * size + 8), size)
        for sample_rate in (1, 1, 1, 0.9, 0.7, 0.6, 0.5, 0.4, 0.3):
            sampled = {element for element in base if rng.random() < sample_rate}
            sets.append(
                sampled | {0} | ({1} if sample_rate > 0.4 else {rng.randrange(50)})
            )
    return {f"set{index}": elements for index, elements in enumerate(sets)}


@pytest.mark.parametrize(
    "threshold",
    [
        SimilarityThreshold(Fraction(3, 10), min_shared=5),
        SimilarityThreshold(Fraction(1, 2), min_size=6),
        SimilarityThreshold(Fraction(1, 2), min_size=6, largest_small_set=255),
        SimilarityThreshold(Fraction(1, 10)),
        SimilarityThreshold(Fraction(1)),
    ],
)
def test_similarity_join_finds_exactly_the_qualifying_pairs(spark, threshold):
    sets = make_overlapping_sets(seed=3)
    expected = [
        (name_a, name_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(sorted(sets.items()), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold.jaccard
        and len(a & b) >= threshold.min_shared
        and min(len(a), len(b)) >= threshold.min_size
    ]
    members = [
        (name, element) for name, elements in sets.items() for element in elements
    ]
    df = spark.createDataFrame(members + members[:50], ["owner", "item"])
    assert expected
    assert_rows_equal(find_similar_pairs(df, "owner", "item", threshold), expected)


@pytest.mark.parametrize("largest_small_set", [20, 255])
def test_finds_borderline_pairs_sharing_only_their_most_frequent_elements(
    spark, largest_small_set
):
    sizes = [
        (a, b)
        for a in (*range(2, 70), 127, 128, 255, 256)
        for b in {a, a * 3 // 2, 2 * a}
    ]
    members, expected = [], []
    for pair_id, (size_a, size_b) in enumerate(sizes):
        min_overlap = -(-(size_a + size_b) // 3)
        expected.append((2 * pair_id, 2 * pair_id + 1, min_overlap))
        for owner, size in ((2 * pair_id, size_a), (2 * pair_id + 1, size_b)):
            members += [(owner, f"both {pair_id} {n}") for n in range(min_overlap)]
            members += [(owner, f"own {owner} {n}") for n in range(size - min_overlap)]
    df = spark.createDataFrame(members, "owner long, item string")
    threshold = SimilarityThreshold(Fraction(1, 2), largest_small_set=largest_small_set)
    pairs_df = find_similar_pairs(df, "owner", "item", threshold)
    assert_rows_equal(pairs_df.select("set_a", "set_b", "shared"), expected)


def test_connects_identical_sets_without_generating_all_pairs(spark):
    df = spark.createDataFrame(
        [(o, e) for o in range(200) for e in "abcde"], ["owner", "item"]
    )
    edges_df = build_similarity_edges(
        df, "owner", "item", SimilarityThreshold(Fraction(1, 2))
    )
    assert Counter(target for _, target in edges_df.collect()) == {0: 200}
