"""Main text extraction from web pages, using a conditional random field to classify each block.

A labelled page has an `html` column and a `main_text` column with one block per line. Pages can be
labelled by hand, or by `label_by_markup` when they contain an `article` element.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelfledger.llm.crf import LinearChainCRF, Item, fit_crf
from shelfledger.llm.page_blocks import parse_page
from shelfledger.llm.page_features import (
    LINK_KINDS,
    extract_block_features,
    trace_ancestry,
)
from shelfledger.llm.page_layouts import generate_synthetic_pages
from shelfledger.llm.support import prepare_python_tasks

# For training only, a page's blocks are split into chains of at most this length.
MAX_CHAIN_BLOCKS = 48

_ITEM_TYPE = pa.struct({"features": pa.list_(pa.string()), "link": pa.int32()})
_CHAIN_SCHEMA = pa.schema(
    {"items": pa.list_(_ITEM_TYPE), "labels": pa.list_(pa.bool_())}
)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a `text` column: the blocks of the full `html` classified as main content, joined by single spaces.

    Character references are decoded and whitespace within a block is collapsed. A null or empty page
    yields an empty string. Rows are processed independently, so duplicates and other columns have no effect.
    """
    prepare_python_tasks(pages.sparkSession)

    def extract_page_text(html: str) -> str:
        blocks, elements = parse_page(html)
        labels = model.decode(extract_block_features(blocks, elements))
        return " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)

    @arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_page_text, _iter_texts(htmls)), pa.string(), size=len(htmls)
        )

    return pages.withColumn("text", main_text_udf("html"))


def label_by_markup(pages: DataFrame, max_pages: int = 200, seed: int = 0) -> DataFrame:
    """Label a seeded sample of at most `max_pages` pages that contain an `article` element.

    The main text is the article's content, excluding elements that the markup identifies as boilerplate.
    """
    prepare_python_tasks(pages.sparkSession)

    @arrow_udf("string")
    def article_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(html) for html in _iter_texts(htmls)], pa.string()
        )

    article_pages = pages.select("html").where(col("html").rlike(r"(?i)<article[\s>]"))
    sample_key = xxhash64(lit(seed), "html").alias("draw")
    # Sample on the hashes alone, so tasks don't shuffle full pages that would be discarded.
    selected_keys = broadcast(
        article_pages.select(sample_key).distinct().orderBy("draw").limit(max_pages)
    )
    sample = (
        article_pages.select("html", sample_key)
        .join(selected_keys, "draw", "semi")
        .select("html")
        .distinct()
    )
    # Mark the UDF nondeterministic, or Spark would push a label filter below the sampling and parse every page.
    return sample.withColumn("main_text", article_text_udf.asNondeterministic()("html"))


def train_extractor(
    labelled_pages: DataFrame,
    max_chains: int = 300,
    num_synthetic: int = 600,
    seed: int = 0,
) -> LinearChainCRF:
    """Fit the model on at most `max_chains` block chains from labelled pages, plus `num_synthetic` synthetic pages.

    Pages with a null `html` or `main_text` are dropped. Without labelled pages, the synthetic pages suffice.
    """
    prepare_python_tasks(labelled_pages.sparkSession)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in zip(
                _iter_texts(batch["html"]), _iter_texts(batch["main_text"])
            ):
                if page_chains := _build_training_chains(*page):
                    yield pa.record_batch(list(zip(*page_chains)), schema=_CHAIN_SCHEMA)

    featurized = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .mapInArrow(featurize, from_arrow_schema(_CHAIN_SCHEMA))
    )
    sample = (
        featurized.orderBy(xxhash64(lit(seed), "items", "labels"))
        .limit(max_chains)
        .collect()
    )
    chains = [([Item(*item) for item in items], labels) for items, labels in sample]
    chains += [
        chain
        for page in generate_synthetic_pages(num_synthetic, seed)
        for chain in _build_training_chains(*page)
    ]
    return fit_crf(chains, len(LINK_KINDS))


def _build_training_chains(
    html: str, main_text: str
) -> list[tuple[list[Item], list[bool]]]:
    blocks, elements = parse_page(html)
    main_blocks = {" ".join(line.split()) for line in main_text.split("\n")}
    items = extract_block_features(blocks, elements)
    labels = [block.text in main_blocks for block in blocks]
    chunks = (
        slice(start, start + MAX_CHAIN_BLOCKS)
        for start in range(0, len(blocks), MAX_CHAIN_BLOCKS)
    )
    return [(items[chunk], labels[chunk]) for chunk in chunks]


def _extract_article_text(html: str) -> str:
    blocks, elements = parse_page(html)
    ancestries = trace_ancestry(blocks, elements)
    article_elements = {
        element
        for element, ancestry in ancestries.items()
        if "article" in ancestry.tags and not ancestry.is_furniture
    }
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )


def _iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return (
        (scalar.as_py() or b"").decode(errors="replace")
        for scalar in texts.cast(pa.large_binary())
    )
