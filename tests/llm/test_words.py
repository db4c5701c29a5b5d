"""Tests for NumPy word tokenization and hashing, checked against a regex tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.words import WordSpans, iter_chunk_slices
from tests.llm.corpus import tokenize

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "b",
        "é",
        "\x00",
        " ",
        "\t",
        "\n",
        "\x0b",
        "\r",
        "\x1c",
        "\xa0",
        "x" * 7,
        "y" * 31,
    ]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_ngrams_share_a_hash_only_if_equal(texts):
    words = WordSpans.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert words.strings(np.arange(len(words))) == expected
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    for length in (1, 3):
        ngrams = [
            tuple(expected[start : start + length])
            for start in range(len(expected) - length + 1)
        ]
        hashes = words.run_hashes(np.arange(len(ngrams)), length).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_chunks_cover_every_text_once():
    texts = pa.array([None, "a" * 5_000, "", "b", "c" * 900, "d"])
    chunks = list(iter_chunk_slices(texts, 1_000))
    assert len(chunks) > 2
    assert [
        text for chunk in chunks for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()
    assert not list(iter_chunk_slices(texts[:0]))
