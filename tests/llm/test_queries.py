"""Tests for the corpus queries and pipeline, run on the sample tables."""

from __future__ import annotations

import html
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfledger.llm import queries
from tests.builders import collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.corpus import brute_force_duplicate_groups, with_conflicting_columns

PII_PATTERN = re.compile(
    r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
)


def read_column_mapping(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_mapping(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.exact_top_scores,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    sql = (
        Path(queries.__file__)
        .with_name(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    assert_matches_sql(query(spark, sample_dir).toArrow(), sql, sample_dir)


def test_nearest_neighbours_meet_recall_target(spark, sample_dir):
    vectors = read_column_mapping(sample_dir, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = collect_sorted(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_accuracy_of_quality_scores_on_held_out_labels(spark, sample_dir, texts):
    labels = read_column_mapping(sample_dir, "labels", "doc_id", "quality")
    scored_rows = collect_sorted(
        queries.quality_scores(spark, sample_dir), "doc_id", "held_out", "predicted"
    )
    assert [row[:2] for row in scored_rows] == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(texts)
    ]
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, predicted in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_extracted_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
            ).split()
        )

    pages = read_column_mapping(sample_dir, "pages", "page_id", "html")
    actual = collect_sorted(
        queries.page_main_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, extract_article_text(page), len(extract_article_text(page)))
        for page_id, page in sorted(pages.items())
    ]


def test_pseudonymization_changes_only_pii(spark, sample_dir, texts):
    pseudonymized = dict(
        collect_sorted(
            queries.pseudonymized_documents(spark, sample_dir), "doc_id", "text"
        )
    )
    assert pseudonymized != texts
    for doc_id, text in texts.items():
        assert PII_PATTERN.split(pseudonymized[doc_id]) == PII_PATTERN.split(text)
        assert not [
            value
            for value in PII_PATTERN.findall(text)
            if value in pseudonymized[doc_id]
        ]


def test_packed_piece_checksums_match_tokenizer_output(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    texts = read_column_mapping(small_dir, "documents", "doc_id", "text")
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for n, text in texts.items()
    }
    pieces = collect_sorted(queries.packed_pieces(spark, small_dir))
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        assert offset + length <= 4096


def test_shard_manifest_lists_sizes_checksums_and_slots(spark, sample_dir, texts):
    manifest = collect_sorted(queries.stratified_shards(spark, sample_dir))
    encoded = [(doc_id, text.encode()) for doc_id, text in sorted(texts.items())]
    assert [row[:4] for row in manifest] == [
        (n, len(text) + 16, zlib.crc32(text), "rows") for n, text in encoded
    ]
    assert sorted(row[4:6] for row in manifest) == [
        divmod(position, len(texts) // 40) for position in range(len(texts))
    ]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    source_df = queries.read_table(spark, sample_dir, "documents")
    edge_cases_df = spark.createDataFrame(
        [(None,) * 5, (-1, "", None, None, 0), (None, *source_df.first()[1:])],
        source_df.schema,
    )
    docs_df = with_conflicting_columns(
        source_df.union(edge_cases_df).union(source_df.filter("doc_id < 5"))
    )
    columns, stage_inputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_inputs.append(collect_sorted(docs_df, "doc_id", "text"))
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    raw, filtered, deduplicated, pseudonymized, sampled = stage_inputs

    assert set(filtered) < set(raw)
    assert [row[0] for row in deduplicated] == [
        row[0]
        for row in brute_force_duplicate_groups(list(set(filtered)), 80)
        if row[3]
    ]
    assert (
        len(deduplicated) == len(pseudonymized) < len(filtered)
        and pseudonymized != deduplicated
    )
    assert set(sampled) < set(pseudonymized)
    assert collect_sorted(docs_df.filter("start = 0"), "doc_id") == [
        row[:1] for row in sampled
    ]


def test_character_counts_are_updated_after_pseudonymization(spark, small_dir):
    # The birth dates are synthetic.
    texts = [f"Born on {day} May 1984." for day in range(1, 10)]
    docs_df = spark.createDataFrame(
        [(text, len(text)) for text in texts] + [(None, 0)], "text string, n_chars long"
    )
    actual = corpus_pipeline.replace_personal_data(spark, docs_df, small_dir).collect()
    assert (
        all(n_chars == len(text or "") for text, n_chars in actual)
        and len({row.n_chars for row in actual}) > 2
    )


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for file_name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(f"{small_dir}/{file_name}")),
            tmp_path / file_name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
