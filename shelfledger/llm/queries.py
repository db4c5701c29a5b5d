"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, sha2

from shelfledger.llm.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from shelfledger.llm.metric_tree import exact_neighbours
from shelfledger.llm.mixing import MixSettings, mix_sources
from shelfledger.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from shelfledger.llm.packing import pack_documents
from shelfledger.llm.passages import remove_repeated_passages
from shelfledger.llm.prefix_forest import approximate_neighbours
from shelfledger.llm.pseudonyms import pseudonymize
from shelfledger.llm.quality import QualityModel, score_quality, train_quality_model
from shelfledger.llm.sharding import assign_shards

MIX_SETTINGS = MixSettings(target_entropy=0.99, max_epochs=2.0, budget_share=0.9)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 4096
NUM_SHARDS = 40

# Spark redacts the value of any config key that contains "secret".
PSEUDONYM_KEY_SETTING = "spark.shelfledger.pseudonym.secret"
# Anyone can reverse pseudonyms generated with this key. Use it only to try the jobs on non-sensitive data.
DEMO_KEY = "demonstration"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key, falling back to the demo key with a warning."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "Anyone can undo these pseudonyms. Set %s to a key of your own.",
            PSEUDONYM_KEY_SETTING,
        )
    return key


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on `docs` using the labels in `data_dir`, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with an `ids_crc32` checksum.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    segments = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a similarity threshold of 0.85 on sets of five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateSettings(similarity=0.85)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 approximate nearest neighbours of each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a document mixture that is 90% of the corpus size and nearly balanced across sources."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIX_SETTINGS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return per-document word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35, single_spaced=True
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the exact top 10 integer inner products of each vector whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10, scale=1024
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its tokens."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards with equal row counts. Record size is the text size plus a 16-byte header."""
    text = coalesce("text", lit(""))
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by pseudonyms."""
    return pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on markup-labelled pages and common layouts."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, build_quality_model(docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
