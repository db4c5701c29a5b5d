"""Learn word vectors by random indexing and pool them into document features.

Every term has a sparse random index vector. Its learnt vector is the sum of the index vectors of its
neighbours, over the whole corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Each word maps
to two terms: the word itself, hashed into a fixed-size table, and its shape, which provides a signal
even for out-of-vocabulary words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from shelfledger.llm.support import prepare_python_tasks
from shelfledger.llm.words import WordSpans, iter_chunk_slices, mix64, run_start_mask

DIMENSIONS = 32
WORD_TERMS = 2**15
# A text's mean word vector and mean shape vector, their two norms, and three word-count features.
POOLED_WIDTH = 2 * DIMENSIONS + 5

# A word's shape combines the classes of its first and last bytes with its length. Unlisted bytes are class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_NUM_LENGTH_BUCKETS = 16
_NUM_TERMS = WORD_TERMS + _NUM_BYTE_CLASSES**2 * _NUM_LENGTH_BUCKETS

# Positions of the +1 and -1 entries in each term's index vector, as a left and as a right neighbour.
_RANDOM_INDEX = (
    (mix64(np.arange(1, 4 * _NUM_TERMS + 1, dtype=np.uint64)) % DIMENSIONS)
    .astype(np.uint8)
    .reshape(2, 2, _NUM_TERMS)
)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table (about 4 MB) with one unit vector per term, or a zero vector for terms with no neighbours."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's words into one feature vector. Texts that are null or have no words produce zeros."""
        pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
        for chunk in iter_chunk_slices(texts):
            words = WordSpans.of(texts[chunk])
            counts = np.maximum(words.counts, 1)
            (word_means, distinct_counts), (shape_means, _) = (
                self._means(words, term_ids) for term_ids in _get_term_ids(words)
            )
            adjacent_repeats = np.bincount(
                words.owners[~run_start_mask(words.hashes, words.owners)],
                minlength=len(counts),
            )
            norms = (
                np.linalg.norm(means, axis=1) for means in (word_means, shape_means)
            )
            pooled[chunk] = np.column_stack(
                [
                    word_means,
                    shape_means,
                    *norms,
                    distinct_counts / counts,
                    adjacent_repeats / counts,
                    np.log1p(words.counts),
                ]
            )
        return pooled

    def _means(
        self, words: WordSpans, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean term vector and distinct term count."""
        pairs, term_counts = np.unique(
            words.owners * _NUM_TERMS + term_ids, return_counts=True
        )
        text_indices = pairs // _NUM_TERMS
        weighted = self.table.take(pairs % _NUM_TERMS, axis=0)
        weighted *= (term_counts / words.counts[text_indices]).astype(np.float32)[
            :, None
        ]
        group_starts = np.flatnonzero(run_start_mask(text_indices))
        means = np.zeros((len(words.counts), DIMENSIONS), np.float32)
        means[text_indices[group_starts]] = np.add.reduceat(weighted, group_starts)
        return means, np.bincount(text_indices, minlength=len(means))


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn word vectors from the `text` column. Integer sums make the result independent of partitioning."""
    prepare_python_tasks(docs.sparkSession)
    partial_sums_df = docs.select("text").mapInArrow(
        _sum_contexts, "term long, context array<long>"
    )
    elementwise_sum = array(*(F.sum(col("context")[dim]) for dim in range(DIMENSIONS)))
    context_sums = (
        partial_sums_df.groupBy("term")
        .agg(elementwise_sum.alias("context"))
        .toArrow()
        .sort_by("term")
    )

    table = np.zeros((_NUM_TERMS, DIMENSIONS), np.float32)
    term_ids = context_sums["term"].to_numpy()
    contexts = _l2_normalize(
        pc.list_flatten(context_sums["context"]).to_numpy().reshape(-1, DIMENSIONS)
    )
    for term_mask in (term_ids < WORD_TERMS, term_ids >= WORD_TERMS):
        if term_mask.any():
            # Subtract the mean: the most frequent neighbours add the same uninformative component to every vector.
            table[term_ids[term_mask]] = _l2_normalize(
                contexts[term_mask] - contexts[term_mask].mean(axis=0)
            )
    return WordVectors(table)


def _get_term_ids(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word and of its shape."""
    boundary_classes = (
        _BYTE_TO_CLASS[words.data[words.starts]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[words.data[words.ends - 1]]
    )
    shape_ids = (
        boundary_classes * _NUM_LENGTH_BUCKETS
        + np.minimum(words.ends - words.starts, _NUM_LENGTH_BUCKETS)
        - 1
    )
    return (words.hashes % np.uint64(WORD_TERMS)).astype(
        np.int64
    ), WORD_TERMS + shape_ids


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's context vectors to one row per term, so frequent words don't become hot keys."""
    sums = np.zeros(_NUM_TERMS * DIMENSIONS, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = WordSpans.of(batch["text"][chunk])
            in_same_text = words.owners[1:] == words.owners[:-1]
            for term_ids in _get_term_ids(words):
                left = term_ids[:-1][in_same_text]
                right = term_ids[1:][in_same_text]
                for targets, neighbours, (positive_dims, negative_dims) in (
                    (right, left, _RANDOM_INDEX[0]),
                    (left, right, _RANDOM_INDEX[1]),
                ):
                    np.add.at(sums, targets * DIMENSIONS + positive_dims[neighbours], 1)
                    np.add.at(
                        sums, targets * DIMENSIONS + negative_dims[neighbours], -1
                    )
    contexts = sums.reshape(_NUM_TERMS, DIMENSIONS)
    nonzero_terms = np.flatnonzero(contexts.any(axis=1))
    context_lists = pa.FixedSizeListArray.from_arrays(
        contexts[nonzero_terms].ravel(), DIMENSIONS
    ).cast(pa.list_(pa.int64()))
    yield pa.record_batch({"term": nonzero_terms, "context": context_lists})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
