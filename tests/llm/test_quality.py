"""Tests for the quality classifier's held-out predictions and calibration."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm.network import fit_mlp, fit_temperature
from shelfledger.llm.quality import (
    keep_good_documents,
    score_quality,
    train_quality_model,
)
from shelfledger.llm.word_vectors import DIMENSIONS, learn_word_vectors
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents_df, make_df, with_conflicting_columns

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Two synthetic vocabularies with identical word shapes, so only word vectors can distinguish them.
VOCABULARIES = (
    ["cheap", "pills", "click", "bonus", "prize"],
    ["river", "stone", "cloud", "field", "light"],
)


def generate_corpus(num_docs: int) -> list[tuple]:
    rng = random.Random(1)
    shared_words = ["about", "there", "which"]
    return [
        (
            n,
            " ".join(
                rng.choices(VOCABULARIES[n % 2] + shared_words, k=rng.randint(20, 60))
            ),
        )
        for n in range(num_docs)
    ]


def test_word_vectors_capture_shared_context_and_are_independent_of_partitioning(spark):
    vectors = learn_word_vectors(make_documents_df(spark, generate_corpus(300)))
    river, stone, cheap = vectors.pool(pa.array(["river", "stone", "cheap"]))[
        :, :DIMENSIONS
    ]
    assert river @ stone > 0.8 and river @ cheap < 0
    assert np.array_equal(
        vectors.table,
        learn_word_vectors(
            make_documents_df(spark, generate_corpus(300)[::-1], partitions=2)
        ).table,
    )


def test_scores_held_out_and_edge_case_documents_by_text_only(spark):
    rows = generate_corpus(400)
    rows += [
        (400, None),
        (401, ""),
        (None, rows[1][1]),
        rows[1],
        (403, "cheap " * 50 + "river stone " * 100_000),
    ]
    edge_case_labels = [(0, 0), (2, 1), (300, None), (301, 5), (None, 1), (9_999, 0)]
    labels_df = with_conflicting_columns(
        make_df(
            spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)] + edge_case_labels
        )
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    model = train_quality_model(docs_df, labels_df, max_examples=150)

    scored_rows = collect_sorted(score_quality(docs_df, model), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [round(scores[n]) for n in range(200, 400)] == [0, 1] * 100
    assert scores[400] == scores[401] and scores[None] == scores[1]
    filtered_df = keep_good_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scored_rows if score >= 0.5
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, generate_corpus(3))
    model = train_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert (
        collect_sorted(score_quality(docs_df, model), "score")
        == [(pytest.approx(score),)] * 3
    )


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_sorted(
            score_quality(
                docs_df,
                train_quality_model(docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1)])),
            )
        )
        == []
    )


def test_mlp_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.choice([-1.0, 1.0], (6_000, 2))
    true_probs = np.where(features[:, 0] == features[:, 1], 0.85, 0.2)
    model = fit_mlp(features, (rng.random(6_000) < true_probs).astype(float))
    assert model.probabilities(features) == pytest.approx(true_probs, abs=0.05)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 5_000)
    labels = (rng.random(5_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
