"""Tests for repeated passage removal, checked against a brute-force count of every sliding window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfledger.llm.passages import DIFFERENCE_COVERS, remove_repeated_passages
from tests.builders import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    random_words,
    with_conflicting_columns,
    tokenize,
)
from tests.scratch_space import measure_scratch_bytes


def brute_force_remove_repeated_passages(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(tokenize(text))
    )
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        repeat_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                len(words),
                len(removed_indices),
            )
        )
    return sort_rows(result)


def cut(spark, rows: list[tuple], window: int) -> list[tuple]:
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows)), window
    ).drop("removed_spans")
    return sort_rows(
        (doc_id, tokenize(text), *counts)
        for doc_id, text, *counts in collect_sorted(result_df)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_shift(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_removes_repeats_at_every_alignment_unless_shorter_than_window(spark):
    rng, texts = random.Random(1), []
    for length in (34, 35, 36):
        for prefix_length in range(22):
            for shift in range(21):
                passage = random_words(rng, length)
                texts += [
                    random_words(rng, prefix_length) + passage,
                    random_words(rng, shift) + passage + ["end"],
                ]
    shared_passage, intra_doc_passage, long_text = (
        random_words(rng, count) for count in (50, 40, 200_000)
    )
    texts += [random_words(rng, count) + shared_passage for count in range(300)]
    texts += [
        [*intra_doc_passage, "and", *intra_doc_passage],
        ["echo"] * 35,
        ["again"] * 36,
        long_text,
        long_text[-35:],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert cut(spark, rows, 35) == brute_force_remove_repeated_passages(rows, 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3_000), (5, 6), (12, 2)])
def test_matches_brute_force_on_random_repeats_and_edge_case_rows(
    spark, window, vocabulary
):
    rng = random.Random(window)
    texts = [
        " ".join(random_words(rng, rng.randrange(40), vocabulary)) for _ in range(150)
    ]
    rows = [
        *enumerate(texts[:140]),
        *((None, text) for text in texts[140:145]),
        *((7, text) for text in texts[145:]),
    ]
    rows += [rows[0], (-1, None), (-2, ""), (-3, " \n")]
    assert cut(spark, rows, window) == brute_force_remove_repeated_passages(
        rows, window
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [
        (1, " Keep\tthis a b\nc  and é\n"),
        (2, "a\r\nb c"),
        (3, "A b c "),
        (4, None),
    ]
    actual = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in actual] == [
        (" Keep\tthis and é\n", [(2, 3)]),
        ("", [(0, 3)]),
        ("A b c ", []),
        (None, []),
    ]


def test_single_spaced_normalizes_whitespace_between_remaining_words(spark):
    texts = [
        " Keep\tthis a b\nc  and \v\f\r é\n",
        "a\r\nb c",
        None,
        "",
        " \n",
        "\x1c no\N{NO-BREAK SPACE}gap\x85 ",
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), 3, single_spaced=True
    )
    expected = ["Keep this and é", "", None, "", "", "\x1c no\N{NO-BREAK SPACE}gap\x85"]
    assert collect_sorted(result_df, "doc_id", "text") == list(enumerate(expected))


def test_exact_duplicates_are_emptied_and_still_matched_against_other_documents(spark):
    texts = [
        *["a b c d e"] * 3,
        "x b c d y",
        *["too short"] * 2,
        *["p q r s p q r t"] * 2,
    ]
    rows = [*enumerate(texts), (None, "k l m"), (None, "k l m")]
    assert cut(spark, rows, 3) == brute_force_remove_repeated_passages(rows, 3)


def test_scratch_usage_for_duplicated_corpus_stays_close_to_text_size(spark):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, 2_000)) for _ in range(200)] * 2
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert measure_scratch_bytes(
        spark, lambda: remove_repeated_passages(docs_df, 35).collect()
    ) < 1.5 * sum(map(len, texts))


def test_empty_input_returns_no_rows(spark):
    assert cut(spark, [], 35) == []
