"""Tests that the quality rules compute exact counts, keep prose and reject repetition and noise."""

import base64
import random
import re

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
from wiretally.llm import compression_bands, queries
from wiretally.llm.compression_bands import QualityRules

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = (text or "").split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        s + n
        for starts in trigram_starts.values()
        if len(starts) > 1
        for s in starts
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_noise_text(num_words):
    # Simulate an encoded attachment with random bytes.
    return " ".join(
        base64.b85encode(random.Random(n).randbytes(24)).decode()
        for n in range(num_words)
    )


def make_boilerplate_text(num_lines):
    return "\n".join(
        f"https://shop.example/catalogue/garden/furniture/{n}" for n in range(num_lines)
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*"ab é#|\n\n\r\v\x1c 😀", "a b c "]), max_size=120).map(
        "".join
    )
)
def test_counts_match_reference_implementation(text):
    verdict = QualityRules().judge(text.encode())
    assert tuple(verdict[name] for name in COUNT_COLUMNS) == reference_counts(text)


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        *((prose(n, n), None) for n in (8, 30, 300, 6000)),
        (" ".join(prose(1).split()[:50]), None),
        (" ".join(prose(1).split()[:49]), "too_short"),
        (" ".join(prose(1).split()[:75] + prose(1).split()[:25]), None),
        (" ".join(prose(1).split()[:74] + prose(1).split()[:26]), "repeated_words"),
        (make_boilerplate_text(200), "repetitive"),
        (make_noise_text(200), "incompressible"),
        (prose(1, 100) + make_boilerplate_text(80), "repetitive_chunks"),
        (prose(1, 100) + make_noise_text(130), "incompressible_chunks"),
        (prose(1, 100) + make_noise_text(20), None),
    ],
    ids=lambda value: str(value)[:16],
)
def test_reports_expected_rejection_reason(text, reason):
    verdict = QualityRules().judge(text.encode())
    assert (verdict["reason"], verdict["kept"]) == (reason, reason is None)


def test_edge_case_and_duplicate_rows_are_evaluated_independently(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(1)), *[(3, prose(2, 3000))] * 2]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "kept", "n_words", "row"
    )
    verdicts_df = compression_bands.with_quality_verdicts(input_df)
    assert_rows_equal(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(t)) for doc_id, t in rows],
    )
    filtered_df = compression_bands.drop_rejected(input_df)
    assert_rows_equal(filtered_df, [(*row, *["extra"] * 4) for row in rows[-3:]])
    assert_rows_equal(
        compression_bands.with_quality_verdicts(make_documents_df(spark, [])), []
    )


def test_fitted_bands_accept_text_from_another_domain(spark):
    listings_df = make_documents_df(
        spark, enumerate(make_boilerplate_text(n) for n in range(100, 220))
    )
    rules = QualityRules(
        bands=compression_bands.fit_bands(listings_df), max_bad_share=1
    )
    assert rules.judge(make_boilerplate_text(150).encode())["kept"]
    assert rules.judge(prose(1, 100).encode())["reason"] == "incompressible"
    assert rules.judge(prose(1).encode())["kept"]


def test_query_keeps_all_high_quality_documents_that_pass_base_rules(spark, medium_dir):
    rows = queries.compression_verdicts(spark, medium_dir).collect()
    corpus = read_table(medium_dir, "documents")
    assert_rows_equal(
        [row[:7] for row in rows],
        [(d["doc_id"], *reference_counts(d["text"])) for d in corpus],
    )
    high_quality_ids = {
        label["doc_id"]
        for label in read_table(medium_dir, "labels")
        if label["quality"]
    }
    assert all(
        row.kept != row.base_failed for row in rows if row.doc_id in high_quality_ids
    )
    assert not any(row.kept and row.base_failed for row in rows)
