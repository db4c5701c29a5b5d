"""Tests that sequence packing preserves each document's tokens exactly."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfledger.llm.packing import assemble_sequences, pack_documents
from shelfledger.llm.tokenizing import TOKEN_ID, TextEncoder
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents_df, random_words, with_conflicting_columns

END, PAD, LENGTH = 2, 7, 64
TEXT_FRAGMENTS = [
    "It's",
    "ΟΔΟΣ",
    "İ",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING TILDE}",
    "日本語",
    "12",
    "?!",
    "<|endoftext|>",
]
SEPARATORS = [
    "",
    "",
    " ",
    "  ",
    "\t",
    "\r\n",
    "\x0b",
    "\x0c",
    "\x1c",
    "\x00",
    "\xa0",
    "\N{LINE SEPARATOR}",
]


def get_vocabulary_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, TOKEN_ID).tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_even_when_word_cache_overflows(name, by_word):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    encoder = TextEncoder(tokenizer.to_str(), cache_slots=64, cache_ids=2_000)
    assert encoder.by_word == by_word
    for _ in range(60):
        fragments = TEXT_FRAGMENTS + random_words(rng, 3)
        texts = [
            "".join(
                rng.choice(fragments) + rng.choice(SEPARATORS) for _ in range(count)
            )
            for count in (0, 9, 30)
        ]
        ids, offsets = encoder.encode(pa.array([None, *texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in ["", *texts]
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sequences_are_full_and_documents_round_trip(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path()))
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40))))
        for doc_id in range(200)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        rows[0],
        (-3, "a " * 63),
        (-4, "very long " * 20_000),
    ]
    segments_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows, partitions=4)),
        get_vocabulary_path(),
        END,
        LENGTH,
    )
    sequences = (
        assemble_sequences(segments_df, PAD, LENGTH).orderBy("sequence_id").collect()
    )

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {LENGTH}
    unpacked = []
    for sequence in sequences:
        expected_offset = 0
        for offset, doc_id, start, length in sequence.boundaries:
            if start == 0:
                unpacked.append((doc_id, []))
            assert (offset, start) == (
                expected_offset,
                len(unpacked[-1][1]),
            ) and length > 0
            unpacked[-1][1].extend(
                unpack_token_ids(sequence.ids)[offset : offset + length]
            )
            expected_offset += length
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, END)
        for doc_id, text in rows
    ]
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked) == Counter(expected)


@pytest.mark.parametrize(("count", "padding"), [(3, 5), (4, 0)])
def test_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, count, padding
):
    segments_df = pack_documents(
        make_documents_df(spark, [(doc_id, None) for doc_id in range(count)]),
        get_vocabulary_path(),
        END,
        8,
    )
    assert (
        unpack_token_ids(assemble_sequences(segments_df, PAD, 8).first().ids)
        == [END] * count + [PAD] * padding
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            pack_documents(make_documents_df(spark, []), get_vocabulary_path(), END)
        )
        == []
    )
