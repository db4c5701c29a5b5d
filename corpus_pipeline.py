"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema.

    spark-submit --properties-file corpus.conf corpus_pipeline.py hdfs:///data/tables hdfs:///data/corpus
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from shelfledger.llm import queries
from shelfledger.llm.mixing import mix_in_reading_order
from shelfledger.llm.near_duplicates import drop_near_duplicates
from shelfledger.llm.packing import assemble_sequences
from shelfledger.llm.pseudonyms import pseudonymize
from shelfledger.llm.quality import keep_good_documents
from shelfledger.llm.saving import write_once
from shelfledger.llm.support import unique_column_name
from shelfledger.runtime import create_session, new_work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, queries.build_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, adjusting `n_chars` when a replaced date changes the text length."""
    original_length_col = unique_column_name(docs, "length_before")
    pseudonymized = pseudonymize(
        docs.withColumn(original_length_col, length("text")),
        queries.get_pseudonym_key(spark),
        report=None,
    )
    if "n_chars" in docs.columns:
        pseudonymized = pseudonymized.withColumn(
            "n_chars",
            col("n_chars") + zeroifnull(length("text") - col(original_length_col)),
        )
    return pseudonymized.drop(original_length_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources, upsample small ones and interleave them. Repeated documents keep their ids."""
    return mix_in_reading_order(docs, queries.MIX_SETTINGS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments that pack into fixed-length sequences."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result as Parquet.

    Results are written to `output_folder`, or by default to a new directory in the shared folder. Reusing
    an output folder resumes after its last completed stage, so new input requires a new folder.
    """
    folder = output_folder or new_work_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then assemble the packed segments into padded training sequences."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's table and the sequences; name it again to resume",
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=queries.END_OF_DOCUMENT_ID,
        help="fills the last sequence",
    )
    args = parser.parse_args(argv)
    spark = create_session("corpus pipeline")
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None):
        parser.error(f"set {queries.PSEUDONYM_KEY_SETTING} to a secret key")
    segments = run(spark, args.data, args.output)
    assemble = partial(
        assemble_sequences, segments, args.pad_id, queries.SEQUENCE_LENGTH
    )
    write_once(spark, f"{args.output}/sequences", assemble)


if __name__ == "__main__":
    main()
