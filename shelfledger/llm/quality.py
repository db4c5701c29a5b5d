"""Document quality classifier: a small calibrated MLP over pooled random-indexing word vectors.

Word vectors are learned from all documents, and every document is scored. Only the MLP is trained on
a sample, of at most `max_examples` labelled documents. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from shelfledger.llm.network import MLPClassifier, fit_mlp
from shelfledger.llm.saving import load_arrays, save_arrays
from shelfledger.llm.support import prepare_python_tasks
from shelfledger.llm.word_vectors import POOLED_WIDTH, WordVectors, learn_word_vectors
from shelfledger.llm.words import to_binary_array, flatten_binary_array


@dataclass(frozen=True)
class QualityModel:
    """The word vectors and classifier needed for scoring. The model has a fixed size of about 4 MB."""

    vectors: WordVectors
    network: MLPClassifier

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later crawls can be scored consistently."""
        save_arrays(
            spark, folder, {"word_vectors": self.vectors.table, **vars(self.network)}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a saved model from `folder`."""
        arrays = load_arrays(spark, folder)
        vectors = WordVectors(arrays.pop("word_vectors"))
        temperature = float(arrays.pop("temperature"))
        return cls(vectors, MLPClassifier(**arrays, temperature=temperature))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from the text in `docs`, joined on `doc_id`.

    Null, invalid and conflicting labels are dropped, as are labels with no matching document.
    Duplicate labels count once. If no labels remain, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_binary_array(
                vectors_bc.value.pool(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * POOLED_WIDTH,
            )
            yield batch.select(["draw", "label"]).append_column("features", features)

    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample = (
        valid_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .mapInArrow(extract_features, "draw long, label double, features binary")
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    vectors_bc.unpersist()
    features = flatten_binary_array(examples["features"], np.float32).reshape(
        -1, POOLED_WIDTH
    )
    return QualityModel(vectors, fit_mlp(features, examples["label"].to_numpy(), seed))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability of label 1, to every row. Null text is scored as empty text."""
    return docs.withColumn("score", _score(docs.sparkSession, model))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= min_score)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    prepare_python_tasks(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model_bc.value.network.probabilities(model_bc.value.vectors.pool(texts))
        )

    return quality_score("text")
