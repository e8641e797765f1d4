"""Tests for toxicity scoring. The toxic words are invented for these tests."""

import itertools
import random

import numpy as np
import pytest

from skyledger.llm.crf import ChainCrf, SequenceBatch, fit_crf
from skyledger.llm.toxicity import (
    drop_toxic,
    fit_on_documents,
    fit_on_spans,
    score_toxicity,
)
from tests.builders import make_df, values
from tests.llm.samples import (
    create_docs_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

TOXIC_WORDS = ["grobnik", "snarfle", "wretchling", "dumwald"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, 60).split(" ")
        is_toxic = doc_id % 5 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def fit_toxicity_model(spark, rows):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    return fit_on_documents(
        create_docs_df(spark, [row[:2] for row in rows], "label", "rank"), labels_df
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, 1),
        (901, "", 0),
        (902, "grobnik", None),
        (None, "snarfle", 0),
    ]
    return fit_toxicity_model(
        spark, generate_labelled_texts(400, seed=1) + edge_case_rows + edge_case_rows
    )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 0, 1, 8, 8, 17])
    crf = ChainCrf(rng.normal(0, 3, 17), bias=-0.5, cohesion=1.7)
    token_marginals, pair_marginals = crf.marginals(
        SequenceBatch(np.arange(17)[None, :], bounds)
    )
    for start, end in ((0, 1), (1, 8), (8, 17)):
        tags = np.array(list(itertools.product([0, 1], repeat=end - start)))
        positive_pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(
            tags @ (crf.weights[start:end] - 0.5) + 1.7 * positive_pairs.sum(axis=1)
        )
        assert token_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pair_marginals[start : end - 1] == pytest.approx(
            weights @ positive_pairs / weights.sum()
        )
    assert pair_marginals[0] == pair_marginals[7] == 0


def test_crf_marginals_are_stable_on_long_sequence_with_extreme_weights():
    features = np.random.default_rng(2).integers(0, 2, (1, 500_000))
    crf = ChainCrf(np.array([-1e6, 1e6]), bias=0.0, cohesion=8.0)
    token_marginals, _ = crf.marginals(SequenceBatch(features, np.array([0, 500_000])))
    assert np.abs(token_marginals - features[0]).max() < 1e-5


def test_crf_learns_span_continuation():
    tags = np.tile([False] * 12 + [True] * 4, 200)
    span_start_feature = np.where(np.arange(len(tags)) % 16 == 12, 1, 0)
    crf = fit_crf(
        [(SequenceBatch(span_start_feature[None, :], np.array([0, len(tags)])), tags)],
        size=2,
        epochs=200,
    )
    assert crf.cohesion > 2 and crf.weights[1] > crf.weights[0]


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    rows = generate_labelled_texts(200, seed=2)
    scored_df = score_toxicity(
        create_docs_df(spark, [row[:2] for row in rows]), model
    ).orderBy("doc_id")
    for (_, text, toxic), row in zip(rows, scored_df.collect(), strict=True):
        assert (row.score >= 0.5) == toxic
        flagged_words = [
            word for span in row.spans for word in text[span.start : span.end].split()
        ]
        assert flagged_words == [word for word in text.split() if word in TOXIC_WORDS]


def test_detects_toxic_words_at_end_of_long_text(spark, model):
    clean_text = "\U0001f327 " + generate_text(random.Random(3), 250_000)
    docs_df = create_docs_df(
        spark, [(1, clean_text), (2, clean_text + " GROBNIK! so Snarfle")]
    )
    clean_row, toxic_row = (
        score_toxicity(docs_df, model).drop("text").orderBy("doc_id").collect()
    )
    assert clean_row.score < 0.5 <= toxic_row.score
    assert [span.start - len(clean_text) for span in toxic_row.spans] == [1, 13]


def test_training_on_toxic_near_duplicates_does_not_flag_benign_words(spark):
    benign_text = (
        "lighthouse keepers polish brass lanterns nightly before storms arrive"
    )
    near_duplicates = [
        (1000 + n, f"{benign_text} grobnik snarfle {benign_text} {n}", 1)
        for n in range(200)
    ]
    model = fit_toxicity_model(
        spark, generate_labelled_texts(400, seed=1) + near_duplicates
    )
    assert drop_toxic(create_docs_df(spark, [(1, benign_text)]), model).count() == 1


def test_learns_context_dependent_toxicity_from_annotated_spans(spark):
    rng, docs, annotations = random.Random(4), [], []
    for doc_id in range(300):
        phrase = ["rotten turnip", "rotten weather", "fresh turnip"][doc_id % 3]
        prefix = generate_text(rng, 10) + " "
        docs.append((doc_id, f"{prefix}{phrase} {generate_text(rng, 10)}"))
        span = {"start": len(prefix) + len("rotten "), "end": len(prefix) + len(phrase)}
        annotations.append((doc_id, [span] if doc_id % 3 == 0 else []))
    spans_schema = "doc_id bigint, spans array<struct<start: bigint, end: bigint>>"
    model = fit_on_spans(
        create_docs_df(spark, docs),
        make_df(spark, spans_schema, [*annotations, (0, None)]),
    )
    unseen_df = create_docs_df(
        spark, [(1, "ba rotten turnip"), (2, "ba fresh turnip, rotten weather")]
    )
    assert values(drop_toxic(unseen_df, model), "doc_id") == [2]


def test_scores_all_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = create_docs_df(spark, make_edge_case_rows(), "score", "_record")
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "spans"]
    scores = values(scored_df, "doc_id", "score", "_record")
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for _, score, _ in scores
    )
    assert {(7, 0.0, "mine"), (8, 0.0, "mine"), (9, 0.0, "mine")} <= set(scores)
    assert values(drop_toxic(docs_df, model)) == values(docs_df)


def test_duplicate_texts_get_identical_scores(spark, model):
    rows = [row[:2] for row in generate_labelled_texts(30, seed=5)] * 7
    assert (
        score_toxicity(create_docs_df(spark, rows).coalesce(1), model)
        .distinct()
        .count()
        == 30
    )


def test_scoring_udf_runs_once_without_shuffle(spark, model):
    plan = get_executed_plan(
        score_toxicity(create_docs_df(spark, [(1, "a")]), model).filter("score > 0.5")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("rows", [[], [(1, "all is well", 0)]])
def test_model_fitted_without_toxic_examples_keeps_all_documents(spark, rows):
    model = fit_toxicity_model(spark, rows)
    assert drop_toxic(create_docs_df(spark, [(1, "grobnik")]), model).count() == 1
    assert score_toxicity(create_docs_df(spark, []), model).isEmpty()
