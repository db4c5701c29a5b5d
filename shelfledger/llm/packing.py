"""Pack documents into training sequences by concatenating all tokens and splitting at a fixed length.

The first pass tokenizes each partition and computes partition-local token offsets. Prefix sums over
the partition totals make those offsets global, and the second pass splits the tokens into sequences.
Neither text nor tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from shelfledger.llm.support import prepare_python_tasks
from shelfledger.llm.tokenizing import TOKEN_ID, shared_encoder
from shelfledger.llm.words import to_binary_array, iter_chunk_slices
from shelfledger.runtime import materialize

_ID_BYTES = TOKEN_ID.itemsize


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    sequence_length: int = 4096,
) -> DataFrame:
    """Concatenate tokenized documents, each followed by `eos_id`, and split every `sequence_length` tokens.

    Returns one row per document piece: `doc_id`, `start` and `length` within the document, `ids` as
    little-endian 32-bit integers, `doc_tokens`, `sequence_id`, and `offset` within that sequence.
    Input order is preserved, and only the last sequence can be short.

    A null or empty text yields only the EOS token. Every row is packed, even with a null or duplicate id.
    Other columns are ignored. The tokenizer file only needs to exist on the driver.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    # Checkpoint so that each document's partition and position stay stable across task retries.
    tokenized = materialize(_tokenize(docs, tokenizer_file, eos_id))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = tokenized.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    # Small enough to broadcast: one row per partition.
    partition_offsets = broadcast(
        partition_totals.select(
            "part", zeroifnull(F.sum("tokens").over(preceding_window)).alias("base")
        )
    )

    with_offsets = tokenized.join(partition_offsets, "part").withColumn(
        "first", col("base") + col("before")
    )
    sequence_ids = expr(
        f"sequence(first div {sequence_length:d}, (first + doc_tokens - 1) div {sequence_length:d})"
    )
    sequence_start = col("sequence_id") * sequence_length - col("first")
    start = greatest(sequence_start, lit(0))
    length = least(sequence_start + sequence_length, col("doc_tokens")) - start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, padded `ids`, `n_tokens` and the `boundaries` of its pieces.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return grouped.select(
        "sequence_id",
        call_function(
            "rpad", ids, (padded_length * _ID_BYTES).cast("int"), padding
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _tokenize(docs: DataFrame, tokenizer_file: str | Path, eos_id: int) -> DataFrame:
    """Return each document's token ids, partition id (`part`) and token offset within the partition (`before`)."""
    prepare_python_tasks(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_broadcast.value)
        total_tokens = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": to_binary_array(ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "part": np.full(len(offsets) - 1, TaskContext.get().partitionId()),
                    "before": total_tokens + offsets[:-1],
                }
                yield pa.record_batch(columns)
                total_tokens += len(ids)

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, ids binary, doc_tokens long, part long, before long",
    )
