"""Tests for model persistence and resumable pipeline runs. All texts and keys are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from shelfledger.llm.crf import LinearChainCRF, Item, fit_crf
from shelfledger.llm.quality import QualityModel, score_quality, train_quality_model
from shelfledger.llm.queries import PSEUDONYM_KEY_SETTING
from shelfledger.llm.saving import write_once
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents_df, make_df


def crash(*_):
    raise RuntimeError("interrupted")


@pytest.fixture
def with_key(spark):
    spark.conf.set(PSEUDONYM_KEY_SETTING, "a key for tests")
    yield
    spark.conf.unset(PSEUDONYM_KEY_SETTING)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, ("BUY NOW!!! ", "A quiet river. ")[n % 2] * n) for n in range(40)]
    )
    labels_df = make_df(
        spark,
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
        [(n, n % 2) for n in range(40)],
    )
    model = train_quality_model(docs_df, labels_df)
    model.save(spark, str(tmp_path))
    assert collect_sorted(
        score_quality(docs_df, QualityModel.load(spark, str(tmp_path)))
    ) == collect_sorted(score_quality(docs_df, model))


def test_crf_model_round_trips_and_is_never_overwritten(spark, tmp_path):
    model = fit_crf(
        [([Item(["menu"], 0), Item(["prose", "long"], 0)], [False, True])], 1
    )
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        LinearChainCRF({}, []).save(spark, str(tmp_path))
    assert LinearChainCRF.load(spark, str(tmp_path)) == model


def test_write_once_retries_incomplete_write_and_reuses_completed_output(
    spark, tmp_path
):
    spark.range(100, 103).write.parquet(str(tmp_path / "attempt-1"))
    with pytest.raises(SparkRuntimeException):
        write_once(
            spark,
            str(tmp_path),
            lambda: spark.range(3).filter("assert_true(id < 2) is null"),
        )
    assert collect_sorted(write_once(spark, str(tmp_path), lambda: spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert collect_sorted(write_once(spark, str(tmp_path), crash)) == [(0,), (1,)]
    assert spark.read.parquet(str(tmp_path / "attempt-1")).count() == 3


@pytest.mark.usefixtures("with_key")
def test_cli_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, crash) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(RuntimeError, match="interrupted"):
        corpus_pipeline.main([small_dir, str(tmp_path)])
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    corpus_pipeline.main([small_dir, str(tmp_path)])

    total_tokens = sum(
        row.length
        for row in corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    )
    sequences = collect_sorted(
        spark.read.parquet(str(tmp_path / "sequences/attempt-1")),
        "sequence_id",
        "n_tokens",
    )
    assert (
        sequences
        == [
            (start // 4096, min(4096, total_tokens - start))
            for start in range(0, total_tokens, 4096)
        ]
        != []
    )


@pytest.mark.usefixtures("spark")
def test_cli_requires_pseudonym_key(small_dir, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([small_dir, str(tmp_path)])
    assert not list(tmp_path.iterdir())
