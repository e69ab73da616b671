"""Tests that packing places every token exactly once in a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.tables import read_table
from wiretally.llm import packing, queries
from wiretally.llm.packing_plan import build_linear_groups, plan_runs


def count_sequences(placements, capacity):
    """Count sequences, asserting ``(sequence, offset, length)`` placements fit without gaps."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values())
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return len(end_offsets)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, end in enumerate(end_offsets):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_planned_sequences(runs):
    return max(run.first_sequence + run.pieces // run.per_sequence for run in runs)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.integers(1, 12),
    st.sampled_from([0, 0.1, 0.3, 0.5]),
)
def test_plan_assigns_one_placement_per_rank(histogram, num_groups, large_share):
    runs = plan_runs(histogram, 40, num_groups, large_share)
    pieces = [
        (run, *divmod(n, run.per_sequence)) for run in runs for n in range(run.pieces)
    ]
    count_sequences(
        [
            (r.first_sequence + s, r.first_offset + n * r.length, r.length)
            for r, s, n in pieces
        ],
        40,
    )
    ranks = [
        (run.length, run.first_rank + n) for run in runs for n in range(run.pieces)
    ]
    assert_rows_equal(
        ranks,
        [(length, n) for length, count in histogram.items() for n in range(count)],
    )


def test_linear_groups_have_equal_cardinality_despite_ties():
    groups = build_linear_groups({9: 1, 7: 6, 5: 2}, 3)
    assert list(map(list, groups)) == [[(9, 1), (7, 2)], [(7, 3)], [(7, 1), (5, 2)]]


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_planned_sequences(plan_runs(histogram, 100, groups=5, large_share=1))
        == 1100
    )
    assert (
        count_planned_sequences(plan_runs(histogram, 100, groups=5, large_share=0.2))
        == 900
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    histogram = {n: int(rng.uniform(1, 2) * 10**8 * 0.999**n) for n in range(1, 2049)}
    runs = plan_runs(histogram, 2048, groups=384, large_share=0.3)
    assert len(runs) < 20_000
    assert (
        count_planned_sequences(runs)
        <= 1.002 * sum(n * count for n, count in histogram.items()) / 2048
    )


def test_packed_sequences_preserve_every_document(spark, tokenizer, as_if_large):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(0, 3000), *(prose(n, n % 7) for n in range(80))]
        )
    ]
    rows += [
        (None, prose(1)),
        (500, "a" + " a" * 62),
        (501, "a" + " a" * 63),
        *[(7, "same")] * 60,
    ]
    pieces_df = packing.tokenize_and_split(
        with_extra_columns(make_documents_df(spark, rows), "ids", "length"), capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64, groups=16)
    actual = packed_df.collect()
    assert_rows_equal([row[:5] for row in actual], expected_pieces(tokenizer, rows, 64))
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 64
    )
    assert num_sequences <= 1.01 * sum(row.length for row in actual) / 64

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in actual:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_extra_columns_pass_through_and_invalid_lengths_get_null_placement(spark):
    lengths_df = spark.createDataFrame([(8,), (None,), (0,), (9,)], "length int")
    packed_df = packing.pack_pieces(
        with_extra_columns(lengths_df, "row", "rank", "lane", "Offset"), capacity=8
    )
    assert packed_df.columns == [
        "length",
        "row",
        "rank",
        "lane",
        "a.b",
        "sequence_id",
        "offset",
    ]
    expected = [
        (8, "extra", 0, 0),
        *((length, "extra", None, None) for length in (None, 0, 9)),
    ]
    assert_rows_equal(
        packed_df.select("length", "rank", "sequence_id", "offset"), expected
    )


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(
        packing.pack_pieces(packing.tokenize_and_split(make_documents_df(spark, []))),
        [],
    )


def test_query_packs_corpus_near_optimally(spark, tokenizer, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(tokenizer, rows, 2048)
    ]
    actual = queries.packed_pieces(spark, small_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(expected)
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 2048
    )
    assert num_sequences == pytest.approx(
        sum(row.length for row in actual) / 2048, abs=2
    )
