"""Builders and reference implementations for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfledger.llm.words import WORD_PATTERN

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "bucket component count draw epoch fraction identity ids kept label listed_id n_shingles owner part place plan"
    " pseudonyms rank replaced score shard slot stratum tokens use"
).split()


def make_df(
    spark: SparkSession,
    schema: pa.Schema,
    rows: Iterable[Sequence],
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from `rows`, filling missing trailing values with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in tokenize(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= threshold_percent * len(left | right):
            min_label, max_label = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
