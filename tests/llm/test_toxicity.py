"""Sentence-level toxicity is learned from document-level labels alone."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    random_sentence,
    with_extra_columns,
)
from tests.tables import read_table
from wiretally.llm import queries, toxicity
from wiretally.llm.sentences import split_sentences_chunked, split_sentences
from wiretally.llm.suspects import find_candidate_features

# Made-up words used as placeholders for insults.
INSULTS = ["grumbix", "zarfle", "wozzock", "fnörp"]


def make_toxic_sentence(seed):
    rng = random.Random(seed)
    words = random_sentence(rng).split()
    return " ".join([*words[:2], rng.choice(INSULTS), *words[2:]])


def make_toxic_text(seed, n_sentences=10):
    return (
        f"{prose(seed, n_sentences)} {make_toxic_sentence(seed)} {prose(seed + 1, 3)}"
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 5 + n % 30) if n % 4 else make_toxic_text(n)) for n in range(400)
    ]
    rows += [(None, "no key"), (400, None), (401, ""), (402, "unlabelled"), rows[0]]
    label_rows = [(n, int(n % 4 == 0)) for n in range(402)] + [
        (402, None),
        (None, 1),
        (0, 0),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, rows), "label", "draw", "toxic"
    )
    return toxicity.train_toxicity(
        documents_df, with_extra_columns(labels(spark, label_rows), "text")
    )


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    texts = ["One 3.5 two. Three?! \n\n four\nfive", "", "...", "😀 é. 你好。世界"]
    batch = split_sentences(texts)
    sentences = [
        texts[text_index][start:end] for text_index, start, end in zip(*batch[:3])
    ]
    assert sentences == [
        "One 3.5 two.",
        "Three?!",
        "four",
        "five",
        "😀 é.",
        "你好。",
        "世界",
    ]


@pytest.mark.parametrize("characters", [1, 7, 300])
def test_chunked_split_matches_unchunked_split(characters):
    def to_sentence_rows(batch):
        sentence_features = (
            batch.features[batch.feature_sentence == n] for n in range(len(batch.text))
        )
        return list(zip(*batch[:3], map(sorted, sentence_features)))

    texts = [
        prose(1),
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "Why?! ... 3.5 so.\r\nEnd",
        prose(2),
    ]
    chunks = split_sentences_chunked(texts, characters)
    assert sum(map(to_sentence_rows, chunks), []) == to_sentence_rows(
        split_sentences(texts)
    )


def test_word_features_ignore_position_and_case():
    word_features = set(split_sentences(["überlang"]).features)
    assert word_features < set(
        split_sentences([prose(1, 6000), "“ÜBERLANG”, again"]).features
    )


def test_counts_repeated_words_once_and_stems_once_per_word():
    stems = np.intersect1d(
        *(split_sentences([word]).features for word in ("zarf", "zarx"))
    )
    batch = split_sentences(["Zarf zarf ZARF. Fine.", "Zarf and zarx"])
    assert [column.tolist() for column in batch.occurrences(stems)] == [
        [0, 0, 0],
        [0, 2, 2],
    ]


def test_large_vocabulary_causes_no_false_positives(spark, model):
    documents_df = make_documents_df(
        spark, [(1, ". ".join(map(str, range(1_000_000))))]
    )
    assert toxicity.with_toxicity(documents_df, model).first().score == 0


def test_candidate_features_match_reference(spark, as_if_large):
    rows = [(prose(n), False) for n in range(90)] + [
        (make_toxic_text(n), True) for n in range(100, 130)
    ]
    rows += [(make_toxic_text(200, 3000), True), (None, True), ("", False)]
    doc_counts, toxic_counts = Counter(), Counter()
    for text, label in rows:
        doc_features = set(split_sentences([text or ""]).features.tolist())
        doc_counts.update(doc_features)
        toxic_counts.update(doc_features if label else ())
    base_rate = (toxic_counts.total() + 0.5) / (doc_counts.total() + 1)
    expected = {}
    for feature, n_toxic in toxic_counts.items():
        n = doc_counts[feature]
        counts = [(n_toxic, n * base_rate), (n - n_toxic, n * (1 - base_rate))]
        log_likelihood_ratio = sum(
            n_obs * math.log(n_obs / n_exp) for n_obs, n_exp in counts if n_obs
        )
        if (
            n_toxic >= 2
            and n_toxic / n >= base_rate + (1 - base_rate) / 3
            and log_likelihood_ratio >= 2
        ):
            expected[feature] = log_likelihood_ratio

    actual = dict(
        find_candidate_features(
            spark.createDataFrame(rows, "text string, label boolean")
        ).collect()
    )
    assert actual == pytest.approx(expected)
    assert max(actual, key=actual.get) in split_sentences(INSULTS).features


def test_training_is_invariant_to_duplicates_and_row_order(spark):
    def train_model(rows, n_partitions):
        labels_df = labels(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
        return toxicity.train_toxicity(
            make_documents_df(spark, rows).repartition(n_partitions), labels_df
        )

    rows = [(n, prose(n) if n % 4 else make_toxic_text(n)) for n in range(120)]
    baseline = train_model(rows, 1)
    reordered = train_model(rows[::-1], 5)
    assert np.array_equal(baseline.weights, reordered.weights)
    with_duplicates = train_model(
        rows + [(n, make_toxic_text(0)) for n in range(200, 440, 4)], 2
    )
    assert np.array_equal(baseline.features, with_duplicates.features)
    assert with_duplicates.weights == pytest.approx(baseline.weights, abs=1e-3)


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    features = split_sentences(["bad"]).features[:1]
    model = toxicity.ToxicityModel(math.log(1 / 9), features, np.log([6]))
    (row,) = toxicity.with_toxicity(
        make_documents_df(spark, [(1, "Ok. Bad bad. So bad")]), model
    ).collect()
    # The probability that a sentence is clean is 0.9 at baseline and 0.6 if it contains "bad".
    assert row.score == pytest.approx(1 - (0.6 / 0.9) ** 2)
    assert [(span.start, span.end) for span in row.offending] == [(4, 12), (13, 19)]


def test_locates_toxic_sentence_in_unseen_documents(spark, model, as_if_large):
    toxic_docs = {
        n: make_toxic_text(n, 3000 if n == 1000 else n % 40) for n in range(1000, 1060)
    }
    clean_docs = {n: prose(n, 3000 if n == 2000 else 20) for n in range(2000, 2060)}
    for row in toxicity.with_toxicity(
        make_documents_df(spark, (toxic_docs | clean_docs).items()), model
    ).collect():
        flagged_sentences = [row.text[span.start : span.end] for span in row.offending]
        assert flagged_sentences == (
            [make_toxic_sentence(row.doc_id)] if row.doc_id in toxic_docs else []
        )
        assert (row.score >= 0.5) == (row.doc_id in toxic_docs)


def test_length_alone_does_not_make_text_toxic(spark, model):
    clean_text = "All is well here. " * 200_000
    documents_df = make_documents_df(
        spark, [(1, clean_text), (2, clean_text + make_toxic_sentence(1))]
    )
    predictions_df = toxicity.with_toxicity(documents_df, model).selectExpr(
        "score >= 0.5", "size(offending)"
    )
    assert_rows_equal(predictions_df, [(False, 0), (True, 1)])


def test_unpunctuated_text_is_fully_scored_in_bounded_sentences(spark, model):
    text = "all is well " * 100_000 + "x" * 500_000 + " " + make_toxic_sentence(1)
    chunks = list(split_sentences_chunked([text]))
    sentences = [
        text[start:end]
        for chunk in chunks
        for start, end in zip(chunk.start, chunk.end)
    ]
    assert "".join(sentences) == text and max(map(len, sentences)) <= 3 * 2**16
    row = toxicity.with_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    assert row.score >= 0.5 and [span.end for span in row.offending] == [len(text)]


def test_edge_case_and_duplicate_rows_are_scored_and_retained(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(1)), (None, prose(1))]
    input_df = with_extra_columns(
        make_documents_df(spark, [*clean_rows, (99, make_toxic_text(99))]),
        "score",
        "offending",
    )
    assert_rows_equal(
        toxicity.drop_toxic(input_df, model),
        [(*row, *["extra"] * 3) for row in clean_rows],
    )
    no_words_df = toxicity.with_toxicity(input_df, model).filter("doc_id < 4")
    assert_rows_equal(
        no_words_df.select("score", "n_sentences", "offending"), [(0.0, 0, [])] * 4
    )
    assert_rows_equal(toxicity.with_toxicity(make_documents_df(spark, []), model), [])


@pytest.mark.parametrize(
    ("known", "bounds"),
    [([], {}), ([(1, 0)], {}), ([(1, 1)], {}), ([(1, 1)], {"max_bytes": 100})],
    ids=["no labels", "no toxic label", "no clean label", "no room"],
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, known, bounds):
    documents_df = make_documents_df(spark, [(1, make_toxic_text(1))])
    model = toxicity.train_toxicity(documents_df, labels(spark, known), **bounds)
    assert toxicity.with_toxicity(documents_df, model).first().score < 0.01


def test_query_detects_held_out_toxic_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(medium_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_table(medium_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * sum(label != prediction for label, prediction in pairs) <= sum(
        label for label, _ in pairs
    )
