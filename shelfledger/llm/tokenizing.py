"""Batch-encode texts to token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfledger.llm.words import WordSpans, lengths_to_offsets, concat_ranges

TOKEN_ID = np.dtype("<u4")

# Contains every kind of word separator, to detect whether a tokenizer is whitespace-sensitive.
_WHITESPACE_PROBE = (
    " It's  one,\ttwo\n3 \r\né\x0b\N{COMBINING ACUTE ACCENT}x\x0c!? end "
)


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    A tokenizer that discards whitespace encodes each word independently. In that case token ids are cached
    in a fixed-size table keyed by the word's 64-bit hash, which makes encoding several times faster.
    """

    def __init__(
        self, definition: str, cache_slots: int = 2**21, cache_ids: int = 2**23
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = np.array_equal(
            self._encode_each([_WHITESPACE_PROBE])[0],
            self._encode_each(_WHITESPACE_PROBE.split())[0],
        )
        self._slots = np.zeros(
            cache_slots,
            [("hash", np.uint64), ("first", np.int32), ("length", np.int32)],
        )
        self._ids = np.zeros(
            cache_ids, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._ids_used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null texts produce no tokens."""
        if not self.by_word:
            raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            ids, lengths = self._encode_each(
                [raw_text.decode(errors="replace") for raw_text in raw_texts]
            )
            return ids, lengths_to_offsets(lengths)

        words = WordSpans.of(texts)
        slot_indices = (words.hashes % np.uint64(len(self._slots))).astype(np.intp)
        entries = self._slots.take(slot_indices)
        cache_misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, first_indices, inverse_indices = np.unique(
            words.hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        new_ids, new_lengths = self._encode_words(words.strings(unique_misses))

        start = self._ids_used
        end = self._ids_used + len(new_ids)
        entries["hash"] = words.hashes
        entries["first"][cache_misses] = (
            start + lengths_to_offsets(new_lengths)[inverse_indices]
        )
        entries["length"][cache_misses] = new_lengths[inverse_indices]
        if end <= len(self._ids):
            id_buffer = self._ids
            (
                self._ids[start:end],
                self._slots[slot_indices[unique_misses]],
                self._ids_used,
            ) = (new_ids, entries[unique_misses], end)
        else:
            id_buffer = np.concatenate([self._ids[:start], new_ids])
            self._slots["hash"], self._ids_used = 0, 0
        ids = id_buffer[concat_ranges(entries["first"], entries["length"])]
        return ids.astype(TOKEN_ID), lengths_to_offsets(entries["length"])[words.bounds]

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_words(
        self, words: Sequence[str], batch_size: int = 256
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoded.word_ids, np.intp), minlength=len(batch)
            )
        return np.array(ids, TOKEN_ID), lengths


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer, so its word cache is reused across tasks."""
    return TextEncoder(definition)
