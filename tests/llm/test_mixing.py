"""Tests for temperature-based source mixing: the sampling exponent, token budgets and block order."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shelfledger.llm.mixing import (
    MixSettings,
    find_exponent,
    mix_in_reading_order,
    mix_sources,
    compute_mixture_weights,
)
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents_df, with_conflicting_columns, tokenize

TOKEN_COUNTS = np.array([900_000, 90_000, 9_000, 1_000])


def compute_mixing_weights(
    settings: MixSettings, token_counts: np.ndarray = TOKEN_COUNTS
) -> np.ndarray:
    raw_weights = token_counts ** find_exponent(
        token_counts, np.ones_like(token_counts), settings
    )
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = compute_mixing_weights(MixSettings(target_entropy=0.8, max_epochs=1_000))
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(4))
    capped_weights = compute_mixing_weights(
        MixSettings(target_entropy=0.8, max_epochs=5, budget_share=2)
    )
    assert (
        capped_weights * 2 * TOKEN_COUNTS.sum() / TOKEN_COUNTS
    ).max() == pytest.approx(5)


def test_preserves_source_proportions_when_target_entropy_is_already_met():
    assert compute_mixing_weights(MixSettings(target_entropy=0.1)) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum()
    )
    assert compute_mixing_weights(MixSettings(), np.array([5])) == [1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_source_fills_its_token_budget_with_permuted_blocks(spark):
    rng = random.Random(1)
    sources = ["web"] * 1_500 + ["books"] * 300 + [None] * 100
    rows = [
        (doc_id, "word " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    settings = MixSettings(target_entropy=0.97, max_epochs=8, block_documents=10)
    columns = ("source", "epoch", "block_order", "doc_id")
    mixed_rows = collect_sorted(
        mix_sources(make_documents_df(spark, rows), settings), *columns
    )
    assert mixed_rows == collect_sorted(
        mix_sources(make_documents_df(spark, rows[::-1], partitions=2), settings),
        *columns,
    )

    doc_lengths = [len(tokenize(text)) for _, text, _ in rows]
    input_tokens = Counter()
    sampled_tokens = Counter()
    for doc_id, source in enumerate(sources):
        input_tokens[source] += doc_lengths[doc_id]
    for source, _, _, doc_id in mixed_rows:
        sampled_tokens[source] += doc_lengths[doc_id]
    expected_budgets = dict(
        zip(
            input_tokens,
            compute_mixing_weights(settings, np.array(list(input_tokens.values())))
            * sum(doc_lengths),
        )
    )
    assert sampled_tokens == pytest.approx(expected_budgets, abs=21)
    actual_budgets = dict(
        collect_sorted(
            compute_mixture_weights(make_documents_df(spark, rows), settings),
            "source",
            "budget",
        )
    )
    assert actual_budgets == pytest.approx(expected_budgets, abs=0.5)

    sample_counts = Counter(doc_id for *_, doc_id in mixed_rows)
    for doc_id, source in enumerate(sources):
        assert sample_counts[doc_id] - expected_budgets[source] // input_tokens[
            source
        ] in (0, 1)
    first_epoch, second_epoch = (
        [row[3] for row in mixed_rows if row[:2] == (None, epoch)] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    # The downsampled source is read in whole blocks of about ten documents, not document by document.
    web_blocks = [row[2] for row in mixed_rows if row[0] == "web"]
    assert len(set(web_blocks)) < len(web_blocks) / 8


def test_reading_order_interleaves_sources_and_separates_repeated_documents(spark):
    sources = ["web"] * 3_000 + ["books"] * 600 + [None] * 400
    docs_df = make_documents_df(
        spark,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
        partitions=1,
    )
    settings = MixSettings(target_entropy=1, block_documents=4)
    ordered_rows = mix_in_reading_order(docs_df, settings).collect()
    mixed_rows = mix_sources(docs_df, settings).collect()
    assert Counter(ordered_rows) == Counter(row[:3] for row in mixed_rows)

    assert (
        sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(mixed_rows)) > 1_000
    )
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(ordered_rows)) == 0
    assert (
        len(
            {
                row.doc_id
                for row in [row for row in ordered_rows if row.source == "books"][:600]
            }
        )
        == 600
    )
    for start in range(0, 4_000, 1_000):
        source_counts = Counter(
            row.source for row in ordered_rows[start : start + 1_000]
        )
        assert source_counts == pytest.approx(dict.fromkeys(sources, 333), rel=0.3)


def test_includes_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "a b", None),
        (3, "x " * 100_000, None),
        *[(4, "c", None)] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    mixed_df = mix_sources(docs_df, MixSettings(budget_share=2), with_order=False)
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted(mixed_df)
        == collect_sorted(docs_df.union(docs_df))
        == collect_sorted(mix_in_reading_order(docs_df, MixSettings(budget_share=2)))
    )


def test_sources_with_null_doc_ids_meet_their_budgets(spark):
    rows = [(None, f"word{i}", "web" if i < 900 else "books") for i in range(1_100)]
    mixed_df = mix_sources(
        make_documents_df(spark, rows),
        MixSettings(target_entropy=1, block_documents=10),
    )
    assert collect_sorted(mixed_df.groupBy("source").count()) == [
        ("books", 550),
        ("web", 550),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(mix_sources(make_documents_df(spark, [])))
        == collect_sorted(mix_in_reading_order(make_documents_df(spark, [])))
        == []
    )


def test_rejects_budget_share_above_max_epochs():
    with pytest.raises(ValueError, match="repetition limit"):
        MixSettings(budget_share=3, max_epochs=2)
