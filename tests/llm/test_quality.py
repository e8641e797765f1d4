"""Tests for the quality rules, FTRL classifier and training sample. All spam is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.llm.ngrams import NgramFeatures
from skyledger.llm.quality_classifier import (
    Ftrl,
    FtrlSettings,
    fit_classifier,
    filter_by_quality,
    score_quality,
)
from skyledger.llm.quality_rules import apply_quality_rules, fit_rule_model
from skyledger.llm.text_statistics import compute_text_statistics
from skyledger.llm.training import (
    Calibration,
    SampleLimit,
    draw_labelled_sample,
    sigmoid,
)
from tests.builders import make_df, values
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_TEXTS = st.lists(
    st.text("ab é#|\n\n  \t\r\x1c \U0001f327", max_size=60), min_size=1
)


def generate_labelled_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    corruptions = {
        0: " | ".join,
        1: lambda words: " ".join(word.upper() + "!!" for word in words),
        2: lambda words: " ".join([max(words, key=len)] * len(words)),
    }
    for doc_id in range(count):
        text = generate_text(rng, rng.randint(60, 150))
        corrupt_fn = corruptions.get(doc_id % 12)
        rows.append(
            (
                doc_id,
                corrupt_fn(text.split()) if corrupt_fn else text,
                int(not corrupt_fn),
            )
        )
    return rows


def tables(spark, rows):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, quality) for doc_id, _, quality in rows]
    )
    return (
        create_docs_df(spark, [row[:2] for row in rows], "quality", "label"),
        labels_df,
    )


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [(900, None, 1), (901, "text", None), (None, "text", 0)]
    return tables(
        spark, generate_labelled_texts(600, seed=1) + edge_case_rows + edge_case_rows
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_classifier(*training)


@pytest.fixture(scope="module")
def rule_model(training):
    return fit_rule_model(*training)


def plain_statistics(text: str) -> list[int]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_text_statistics_match_reference(texts):
    actual = np.column_stack(
        list(compute_text_statistics(pa.array(["skipped", *texts])[1:]).values())
    )
    assert actual.tolist() == list(map(plain_statistics, texts))


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_features_are_independent_of_other_texts_in_batch(texts):
    features = NgramFeatures(word_orders=(1, 2, 3), character_orders=(2, 4), bits=12)
    weights = np.random.default_rng(1).normal(size=2**12)
    unbatched_scores = [features(pa.array([text])).dot(weights)[0] for text in texts]
    assert features(pa.array(texts)).dot(weights).tolist() == unbatched_scores


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(1)
    learner = Ftrl(6, FtrlSettings(alpha=0.5, beta=1.0, l1=0.0, l2=0.0))
    weights = np.zeros(6)
    squared_gradient_sums = np.zeros(6)
    for _ in range(50):
        indices = rng.permutation(6)[:3]
        feature_values = rng.normal(size=3)
        label = rng.random() < 0.5
        learner.update(indices, feature_values, label, 1.0)
        gradient = (sigmoid(weights[indices] @ feature_values) - label) * feature_values
        squared_gradient_sums[indices] += gradient**2
        weights[indices] -= (
            0.5 / (1 + np.sqrt(squared_gradient_sums[indices])) * gradient
        )
    assert learner.weights(slice(None)) == pytest.approx(weights)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 10, 50_000)
    labels = rng.random(len(scores)) < sigmoid(0.3 * scores - 1)
    calibration = Calibration.fit(scores, labels, np.ones(len(scores)))
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.3, -1), rel=0.05
    )


def test_sample_is_bounded_deterministic_and_weighted_to_class_proportions(
    spark, training
):
    docs_df, labels_df = training
    limit = SampleLimit(rows=40, text_bytes=20_000)
    first_sample, second_sample = (
        draw_labelled_sample(df, labels_df, col("quality") == 1, limit)
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    )
    assert first_sample.texts == second_sample.texts
    for class_mask in (first_sample.labels, ~first_sample.labels):
        texts = first_sample.texts.filter(class_mask).to_pylist()
        assert 10 < len(texts) <= 40 and len("".join(texts).encode()) <= 20_000
    assert np.average(
        first_sample.labels, weights=first_sample.weights
    ) == pytest.approx(451 / 601)


def test_both_models_classify_unseen_documents(spark, classifier, rule_model):
    rows = generate_labelled_texts(240, seed=2)
    docs_df, _ = tables(spark, rows)
    high_quality_ids = [doc_id for doc_id, _, quality in rows if quality]
    assert values(filter_by_quality(docs_df, classifier), "doc_id") == high_quality_ids
    scored_df = apply_quality_rules(docs_df, rule_model)
    assert values(scored_df.filter("kept"), "doc_id") == high_quality_ids
    assert values(scored_df.filter("probability >= 0.5"), "doc_id") == high_quality_ids


def test_l1_penalty_produces_sparse_weights(classifier):
    texts = pa.array([text for _, text, _ in generate_labelled_texts(600, seed=1)])
    assert (
        0 < len(classifier.weights) < len(set(classifier.features(texts).indexes)) / 4
    )


def test_base_rules_at_threshold_boundaries(spark, rule_model):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["ba"] * n_repeated + [f"w{i}" for i in range(n_unique)])

    rows = list(
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)]
        )
    )
    scored_df = apply_quality_rules(create_docs_df(spark, rows), rule_model)
    assert values(scored_df.filter("base_failed"), "doc_id", "kept") == [
        (0, False),
        (3, False),
    ]


def test_scores_all_edge_case_rows_and_preserves_columns(spark, classifier, rule_model):
    docs_df = create_docs_df(
        spark, make_edge_case_rows(), "kept", "n_words", "score", "_record"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_rows = apply_quality_rules(
        score_quality(docs_df, classifier), rule_model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        assert [row[name] for name in count_columns] == plain_statistics(row.text or "")
        assert (
            0 <= row.score <= 1
            and 0 <= row.probability <= 1
            and row["_record"] == "mine"
        )
        assert row.text or (row.score == sigmoid(classifier.bias) and row.kept is False)


def test_invalid_utf8_byte_counts_as_one_character(spark, rule_model):
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text"
    )
    assert values(
        apply_quality_rules(invalid_utf8_df, rule_model), "n_words", "word_chars"
    ) == [(2, 3)]


def test_models_fitted_on_empty_input_keep_all_documents(spark):
    docs_df, labels_df = tables(spark, [])
    classifier = fit_classifier(docs_df, labels_df)
    rule_model = fit_rule_model(docs_df, labels_df)
    assert apply_quality_rules(score_quality(docs_df, classifier), rule_model).isEmpty()
    single_doc_df = create_docs_df(spark, [(1, generate_text(random.Random(1), 80))])
    assert values(
        apply_quality_rules(filter_by_quality(single_doc_df, classifier), rule_model),
        "kept",
    ) == [True]


def test_models_fit_on_single_low_quality_example(spark):
    docs_df, labels_df = tables(spark, [(1, "$$$ !!!", 0)])
    assert filter_by_quality(docs_df, fit_classifier(docs_df, labels_df)).isEmpty()
    assert (
        apply_quality_rules(docs_df, fit_rule_model(docs_df, labels_df))
        .first()
        .probability
        < 0.5
    )
