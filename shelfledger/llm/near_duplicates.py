"""Near-duplicate document clustering using LSH banding over HyperMinHash sketches.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign representatives that match on a band of registers to the same bucket.
3. Compare each bucket's most central document (the pivot) with the other members. This resolves a
   cluster of near duplicates of any size with one comparison per member.
4. In buckets that still span multiple components, use the members outside the largest component as
   probes for further matches, pruning those with too many unique shingles to reach the threshold.
   If there are many probes, first compare each with one block of members, then compare those still
   outside the largest component with all members.

Comparisons run in tiles of bounded size, first on sketches and then, if the collision-corrected
estimate allows a match, on full shingle sets. Each tile emits a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfledger.llm.hyperminhash import (
    NUM_REGISTERS,
    LSHBanding,
    ShingleSets,
    estimate_similarities,
)
from shelfledger.llm.singletons import Fingerprints, find_singletons
from shelfledger.llm.support import explode_range, filter_by_id, prepare_python_tasks
from shelfledger.llm.words import (
    to_binary_array,
    flatten_binary_array,
    iter_chunk_slices,
    lengths_to_offsets,
)
from shelfledger.operators.components import find_connected_components
from shelfledger.operators.grouping import union_all
from shelfledger.runtime import materialize, materialize_with_metrics

_TILE_KEYS = ("hub", "seeker_block", "member_block")
_TILE_MEMBER_COLUMNS = (*_TILE_KEYS, "seeks", "doc_id", "component", "n_shingles")


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `similarity`. `miss_rate` bounds the false negative rate of the banding, or of the estimate, for a
    pair exactly at that threshold; the rate drops steeply for more similar pairs. The block limits
    control tile size and do not affect results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-7
    block_documents: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must be above 0 and at most 1, and a shingle needs a word."
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10**6)


def group_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` for each input row.

    A text that is null or has no words has no shingles and no matches. A row with a null id has no matches
    and no component, and is kept. Rows that share an id count as one document. Other columns are ignored.
    """
    prepare_python_tasks(docs.sparkSession)
    tasks = _ExecutorTasks(
        settings, LSHBanding.for_similarity(settings.similarity, settings.miss_rate)
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        texts.mapInArrow(
            tasks.band,
            "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
        )
    )
    duplicate_edges = _link_identical_shingle_sets(sketches)
    members = _find_candidate_buckets(sketches, duplicate_edges)
    # Registers and full shingle sets are large, so recompute them only for candidate documents.
    candidates = filter_by_id(texts, members.select("doc_id").distinct(), "semi")
    shingled = candidates.mapInArrow(
        tasks.describe, "doc_id long, registers binary, shingles binary"
    )
    shingle_sets = materialize(shingled.filter(length("shingles") > 0))

    def find_edges(groups: DataFrame, all_blocks: bool = True) -> DataFrame:
        tile_rows = _assign_tiles(groups, all_blocks)
        sketch_tiles = tile_rows.join(shingle_sets.drop("shingles"), "doc_id").groupBy(
            *_TILE_KEYS
        )
        filtered = sketch_tiles.applyInArrow(
            lambda tile: _filter_candidates(tile, tasks.banding),
            tile_rows.schema.simpleString(),
        )
        shingle_tiles = filtered.join(shingle_sets.drop("registers"), "doc_id").groupBy(
            *_TILE_KEYS
        )
        return shingle_tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, settings.threshold),
            "high long, low long",
        )

    def get_unresolved_groups(components: DataFrame) -> tuple[DataFrame, int]:
        return _with_block_counts(
            _build_unresolved_groups(
                _with_component(members, components), shingle_sets, settings.threshold
            ),
            settings,
        )

    groups, _ = _with_block_counts(_build_pivot_groups(members), settings)
    partial_components = find_connected_components(find_edges(groups))
    groups, max_probe_blocks = get_unresolved_groups(partial_components)
    if max_probe_blocks > 1:
        partial_components = find_connected_components(
            union_all([partial_components, find_edges(groups, all_blocks=False)])
        )
        groups, max_probe_blocks = get_unresolved_groups(partial_components)
    remaining_edges = [find_edges(groups)] if max_probe_blocks else []
    components = find_connected_components(
        union_all([duplicate_edges, partial_components, *remaining_edges])
    )
    return _with_component(sketches.select("doc_id", "n_shingles"), components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates` with all columns, deduplicated by id and text."""
    id_counts = (
        group_near_duplicates(docs, settings)
        .filter("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids, metrics = materialize_with_metrics(
        id_counts.filter("not kept or count > 1"), repeated="count_if(kept)"
    )
    unique_docs = filter_by_id(docs, duplicate_ids, "anti")
    if not metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        filter_by_id(docs, duplicate_ids.filter("kept"), "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the minimum document id with the same shingle set."""
    fingerprints = sketches.filter("n_shingles > 0").select(
        col("doc_id").alias("high"), "fingerprint"
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    edges = fingerprints.join(
        materialize(groups.filter("low < last")), "fingerprint"
    ).filter("high > low")
    return materialize(edges.select("high", "low"))


def _find_candidate_buckets(
    sketches: DataFrame, duplicate_edges: DataFrame
) -> DataFrame:
    """Return the members of multi-document buckets. `crowd` is the total size of a document's candidate buckets."""
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0").drop(
        "fingerprint"
    )
    representatives = valid_sketches.join(
        duplicate_edges, col("doc_id") == col("high"), "anti"
    )
    entries = materialize(representatives).select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("members"))
    members = entries.join(materialize(bucket_sizes.filter("members > 1")), "bucket")
    return materialize(
        members.withColumn("crowd", F.sum("members").over(Window.partitionBy("doc_id")))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("low", "doc_id")).drop("low")


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Group members by their bucket's pivot (`hub`) and mark the pivot as the probe (`seeks`).

    The pivot is the member with the largest `crowd`, which among near duplicates is closest to the original.
    """
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("crowd"), "doc_id")).alias("hub")
    )
    with_pivot = members.join(materialize(pivots), "bucket")
    return with_pivot.selectExpr(
        "hub", "doc_id", "doc_id as component", "n_shingles", "doc_id = hub as seeks"
    ).distinct()


def _build_unresolved_groups(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Merge unresolved buckets by their largest component and mark the members outside it as probes."""
    large_buckets = materialize(
        members.filter("members > 2").select(
            "bucket", "doc_id", "component", "n_shingles"
        )
    )
    largest_component = min_by("component", struct(-col("count"), "component")).alias(
        "hub"
    )
    bucket_stats = (
        large_buckets.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component, count("*").alias("parts"))
    )
    unresolved = large_buckets.join(
        materialize(bucket_stats.filter("parts > 1")), "bucket"
    )
    groups = materialize(
        unresolved.select("hub", "doc_id", "component", "n_shingles").distinct()
    )
    return _prune_unmatchable_members(groups, shingle_sets, threshold).withColumn(
        "seeks", col("component") != col("hub")
    )


def _prune_unmatchable_members(
    groups: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold within their group, in linear time.

    A shingle unique to one document counts towards all of its unions but none of its intersections,
    which gives an upper bound on its Jaccard similarity.
    """
    expected_shingles = groups.agg(F.sum("n_shingles")).first()[0] or 0
    shingles = shingle_sets.drop("registers").join(groups, "doc_id", "semi")
    singletons_by_doc = find_singletons(
        shingles, _shingle_fingerprints, expected_shingles
    ).groupBy(col("owner").alias("doc_id"))
    with_counts = groups.join(
        singletons_by_doc.agg(count("*").alias("private")), "doc_id", "left"
    )
    min_sizes = materialize(
        groups.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    )
    max_intersection = col("n_shingles") - zeroifnull("private")
    min_union = greatest("n_shingles", col("smallest") + zeroifnull("private"))
    can_match = (
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )
    return with_counts.join(min_sizes, "hub").filter(can_match).select(groups.columns)


def _with_block_counts(
    groups: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, int]:
    """Return the groups with their probe and member block counts, and the maximum probe block count."""

    def count_blocks(n_shingles: Column) -> Column:
        by_count = count(n_shingles) / settings.block_documents
        by_size = F.sum(n_shingles) / settings.block_shingles
        return least(ceil(greatest(by_count, by_size)), count(n_shingles))

    groups = materialize(groups)
    block_counts = groups.groupBy("hub").agg(
        count_blocks(when(col("seeks"), col("n_shingles"))).alias("seeker_blocks"),
        count_blocks(col("n_shingles")).alias("member_blocks"),
    )
    block_counts, metrics = materialize_with_metrics(
        block_counts.filter("seeker_blocks > 0"), most="zeroifnull(max(seeker_blocks))"
    )
    return groups.join(block_counts, "hub"), metrics["most"]


def _assign_tiles(groups: DataFrame, all_blocks: bool) -> DataFrame:
    """Split groups into tiles, pairing each probe block with every member block if `all_blocks`, else with one."""

    def assign_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_block = df.withColumn(
            f"{side}_block", pmod(xxhash64("doc_id"), col(f"{side}_blocks"))
        )
        other_block = (
            explode_range(col(f"{other_side}_blocks"))
            if all_blocks
            else col(f"{side}_block")
        )
        return (
            with_block.withColumn(f"{other_side}_block", other_block)
            .filter("seeker_block < seeker_blocks")
            .select(*_TILE_MEMBER_COLUMNS)
        )

    probes = assign_side(groups.filter("seeks"), "seeker", "member")
    return probes.unionByName(
        assign_side(groups.withColumn("seeks", lit(False)), "member", "seeker")
    )


@dataclass(frozen=True)
class _ExecutorTasks:
    """Per-document transformations that run on the executors via `mapInArrow`."""

    settings: NearDuplicateSettings
    banding: LSHBanding

    def band(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in self._shingled(batches):
            spans = pairwise(lengths_to_offsets(sets.sizes).tolist())
            fingerprints = pa.array(
                [
                    xxhash.xxh3_128_digest(sets.hashes[start:end])
                    for start, end in spans
                ],
                pa.binary(),
            )
            keys = pa.FixedSizeListArray.from_arrays(
                self.banding.keys(sets.registers()).ravel(), self.banding.bands
            )
            buckets = keys.cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": sets.sizes,
                    "fingerprint": fingerprints,
                    "buckets": buckets,
                }
            )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in self._shingled(batches):
            registers = to_binary_array(
                sets.registers().ravel(), np.arange(len(ids) + 1) * NUM_REGISTERS
            )
            shingles = to_binary_array(sets.hashes, lengths_to_offsets(sets.sizes))
            yield pa.record_batch(
                {"doc_id": ids, "registers": registers, "shingles": shingles}
            )

    def _shingled(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, ShingleSets]]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield batch["doc_id"][chunk], ShingleSets.of(
                    batch["text"][chunk], self.settings.shingle_words
                )


def _filter_candidates(tile: pa.Table, banding: LSHBanding) -> pa.Table:
    """Keep rows whose estimated similarity to an opposite-side document in another component meets the cutoff."""
    probes, members = _split_tile_sides(tile)
    estimates = estimate_similarities(
        _decode_registers(probes),
        probes["n_shingles"].to_numpy(),
        _decode_registers(members),
        members["n_shingles"].to_numpy(),
    )
    is_cross_component = (
        probes["component"].to_numpy()[:, None] != members["component"].to_numpy()
    )
    is_candidate = is_cross_component & (estimates >= banding.least_estimate)
    return pa.concat_tables(
        [
            probes.filter(is_candidate.any(axis=1)),
            members.filter(is_candidate.any(axis=0)),
        ]
    ).select(_TILE_MEMBER_COLUMNS)


def _verify_candidates(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges connecting the components of pairs whose exact Jaccard similarity meets the threshold."""
    probes, members = _split_tile_sides(tile)
    left = _decode_shingle_sets(probes["shingles"])
    right = _decode_shingle_sets(members["shingles"])
    intersection = left.intersections(right)
    union = left.sizes[:, None] + right.sizes - intersection
    probe_idx, member_idx = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return _build_spanning_forest(
        probes["component"].to_numpy()[probe_idx],
        members["component"].to_numpy()[member_idx],
    )


def _split_tile_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["seeks"]), tile.filter(pc.invert(tile["seeks"]))


def _decode_registers(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_binary_array(rows["registers"], np.uint16).reshape(-1, NUM_REGISTERS)


def _decode_shingle_sets(column: pa.Array | pa.ChunkedArray) -> ShingleSets:
    hashes = flatten_binary_array(column, np.uint64)
    return ShingleSets(
        hashes, pc.binary_length(column).to_numpy().astype(np.int64) // hashes.itemsize
    )


def _shingle_fingerprints(batch: pa.RecordBatch) -> Iterator[Fingerprints]:
    for chunk in iter_chunk_slices(batch["shingles"]):
        sets = _decode_shingle_sets(batch["shingles"][chunk])
        doc_ids = batch["doc_id"][chunk].to_numpy()[sets.owners]
        yield Fingerprints(
            sets.hashes,
            sets.hashes.view(np.int64),
            doc_ids,
            np.zeros(len(doc_ids), np.int32),
        )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = nodes[parent] != nodes
    return pa.table({"high": nodes[is_non_root], "low": nodes[parent][is_non_root]})
