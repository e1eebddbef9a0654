"""Exact Jaccard similarity self-join on word shingles, using prefix, size and bitmap filters.

1. Documents with identical shingle sets are collapsed into one *node*. An edge connects two similar nodes.
2. Similar sets must share some of their rarest shingles (their prefix) and be close in size. Nodes are therefore
   compared only within a *cell*: one size band of the nodes that share rare shingles with the same leader node.
3. Each cell is processed as one or more *tiles* of bounded size. Within a tile, popcounts of hashed bitmaps
   give an upper bound on each overlap, and the few remaining pairs are verified by intersecting sorted arrays.
   Shingle sets are never stored; each tile recomputes them from the texts of its candidate nodes.

To find connected components, each node of a large cell is first assigned to two tiles, which connects a
large cluster of near duplicates in linear time. Shingle counts over the large cells then prune nodes that
only share a passage, and only the remaining nodes outside the cell's largest component are compared
with the whole cell. Candidates are never capped or sampled, so there are no false negatives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from lotwatch.cluster import written
from lotwatch.llm.corpus import (
    SLICE_BYTES,
    Batches,
    broadcast,
    doc_key,
    filter_by_doc_keys,
    most_frequent,
    make_text_udf,
    text_or_empty,
)
from lotwatch.llm.shingles import (
    SPARE_EVERY,
    ShingleFrequencies,
    Similarity,
    shingle_sets,
)
from lotwatch.llm.words import iter_slices
from lotwatch.operators.components import connected_components

# Approximate maximum number of nodes and shingles per block (one side of a tile).
BLOCK_NODES = 256
BLOCK_SHINGLES = 1_000_000

# Maximum number of common shingles to broadcast, and the minimum document frequency within one
# window of text for a shingle to count as common.
COMMON_SHINGLES = 1_000_000
_MIN_SIGHTINGS, _WINDOW_BYTES = 4, 16 << 20

_CELL_KEYS = ["leader", "band"]
_SUMMARY_SCHEMA = "size bigint, fingerprint binary, bitmap binary, rarest array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group near-duplicate documents into connected components of the similarity graph.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component), ``component_size``, ``kept`` (whether the row has that id) and ``doc_key``.

    A null or wordless text has no shingles and no edges. ``component_id`` is null only if all ids in the
    component are null. Duplicate rows are all counted and get the same result; if different texts share the
    smallest id, only one is kept. Empty input returns no rows.
    """
    join = _Join.of(docs, similarity, block_nodes)
    edges = written(join.compare(_build_initial_tiles(join.cells), spanning=True))
    roots = connected_components(edges, "a", "b")
    if not (large_cells := join.cells.filter("blocks > 1")).isEmpty():
        candidates = large_cells.join(join.loners(large_cells), "node", "left_anti")
        labelled = candidates.join(roots, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )
        residual_edges = join.compare(
            _build_residual_tiles(written(labelled)), spanning=True
        )
        roots = connected_components(edges.unionByName(residual_edges), "a", "b")

    members = join.documents.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    min_doc_key = F.min(struct(col("doc_key.doc_id").isNull(), "doc_key"))["doc_key"]
    components = members.groupBy("root").agg(
        min_doc_key.alias("first"), count("*").alias("component_size")
    )
    return members.join(written(components), "root").selectExpr(
        "doc_key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
        "doc_key = first AS kept",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, preserving all columns."""
    return filter_by_doc_keys(
        docs, find_near_duplicates(docs, similarity).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each document to its set.

    A set is identified by its smallest document id. The first DataFrame has those ids as ``doc_a`` and the
    greater ``doc_b``, with their ``jaccard``. The second has each ``doc_id`` and its ``representative``.
    Null, wordless and duplicate rows are handled as in :func:`find_near_duplicates`.
    A group of n near duplicates has up to n^2 / 2 pairs, so prefer components where they suffice.
    """
    join = _Join.of(docs, similarity, block_nodes)
    nodes = join.cells.withColumns(
        {
            "label": col("node"),
            "block": _hash_to_block("blocks"),
            "reach": col("blocks"),
        }
    )
    pairs = join.compare(_expand_block_pairs(nodes), spanning=False).distinct()
    representatives = written(
        join.documents.groupBy("node").agg(
            F.min("doc_key.doc_id").alias("representative")
        )
    )
    for side in "ab":
        pairs = pairs.join(representatives.toDF(side, f"doc_{side}"), side)
    sorted_ids = array_sort(array("doc_a", "doc_b"))
    membership = join.documents.join(representatives, "node").select(
        "doc_key.doc_id", "representative"
    )
    return (
        pairs.select(
            sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
        ),
        membership,
    )


@dataclass(frozen=True)
class _Join:
    """Similarity join state: the document-to-node mapping, the nodes of each multi-node cell, and their texts."""

    similarity: Similarity
    documents: DataFrame
    cells: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity, block_nodes: int) -> "_Join":
        texts = docs.select(doc_key(), text_or_empty().alias("text"))
        summaries = written(
            _summarise_shingles(texts, similarity).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        non_empty = summaries.filter("size > 0")
        node_ids = _hint_shuffle_join(
            written(non_empty.groupBy("fingerprint").agg(F.min("row").alias("node")))
        )
        empty = summaries.filter("size = 0").withColumn("node", col("row"))
        documents = non_empty.join(node_ids, "fingerprint").unionByName(empty)

        node_summaries = non_empty.withColumnRenamed("row", "node")
        candidates = _group_candidates(
            node_summaries.join(node_ids, "node", "left_semi"), similarity
        )
        cells = written(
            _prefilter_by_bitmap(
                _assign_cells(candidates, similarity, block_nodes),
                node_summaries,
                similarity,
            )
        )
        candidate_keys = node_summaries.select("doc_key", "node").join(
            cells, "node", "left_semi"
        )
        candidate_texts = texts.dropDuplicates(["doc_key"]).join(
            candidate_keys, "doc_key"
        )
        return cls(
            similarity,
            documents,
            cells,
            _hint_shuffle_join(written(candidate_texts.select("node", "text"))),
        )

    def loners(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes with too many unique shingles to reach the threshold with any other node in ``nodes``."""
        width, (numerator, denominator) = (
            self.similarity.width,
            self.similarity.ratio.as_integer_ratio(),
        )

        def extract_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [hashes.view(np.int64) for hashes in shingle_sets(texts, width)],
                pa.list_(pa.int64()),
            )

        texts = self.texts.join(nodes.select("node", "size").distinct(), "node")
        postings = texts.select(
            "node",
            "size",
            explode(make_text_udf(extract_shingles, "array<bigint>")("text")).alias(
                "shingle"
            ),
        )
        node_aggregates = F.min("node").alias("node"), F.min("size").alias("size")
        shingle_counts = postings.groupBy("shingle").agg(
            count("*").alias("users"), *node_aggregates
        )
        unique_counts = (
            shingle_counts.filter("users = 1").groupBy("node", "size").count()
        )
        return unique_counts.filter(
            f"(size - count) * {denominator} < size * {numerator}"
        ).select("node")

    def compare(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Compare the nodes within each tile and return the edges as ``a``, ``b`` and ``jaccard``."""
        similarity = self.similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
            sets = shingle_sets(
                tile["text"].combine_chunks().cast(pa.string()), similarity.width
            )
            edges = np.array(
                list(similarity.links(sets, tile["label"].to_numpy(), spanning)),
                np.int64,
            ).reshape(-1, 3)
            a, b = np.sort(tile["node"].to_numpy()[edges[:, :2]]).T
            union_sizes = (
                tile["size"].to_numpy()[edges[:, :2]].sum(axis=1) - edges[:, 2]
            )
            return pa.table({"a": a, "b": b, "jaccard": edges[:, 2] / union_sizes})

        with_text = tiles.select(*_CELL_KEYS, "node", "size", "label", "tiles").join(
            self.texts, "node"
        )
        exploded = with_text.withColumn("tile", explode("tiles")).drop("tiles")
        return exploded.groupBy(*_CELL_KEYS, "tile").applyInArrow(
            compare_tile, "a bigint, b bigint, jaccard double"
        )


def _hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table with one row per node. It grows with the corpus, so avoid broadcasting it."""
    return table.hint("merge")


def _summarise_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def count_frequent_shingles(batches: Batches) -> Batches:
        for batch in batches:
            for _, window in iter_slices(batch["text"], _WINDOW_BYTES):
                sets = [
                    hashes
                    for _, chunk in iter_slices(window, SLICE_BYTES)
                    for hashes in shingle_sets(chunk, similarity.width)
                ]
                shingles = np.concatenate(sets).view(np.int64)
                shingles.sort()
                lag = _MIN_SIGHTINGS - 1
                frequent, excess_counts = np.unique(
                    shingles[lag:][shingles[lag:] == shingles[:-lag]],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"shingle": frequent, "count": excess_counts + lag}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_frequent_shingles, "shingle bigint, count bigint"
    )
    common = most_frequent(
        written(partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))),
        COMMON_SHINGLES,
    )
    frequencies_bc = broadcast(
        texts.sparkSession,
        ShingleFrequencies(common["shingle"].to_numpy(), common["count"].to_numpy()),
    )
    summary_udf = make_text_udf(
        lambda chunk: similarity.summaries(chunk, frequencies_bc.value), _SUMMARY_SCHEMA
    )
    return texts.select("doc_key", summary_udf("text").alias("summary")).select(
        "doc_key", "summary.*"
    )


def _group_candidates(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the nodes that share enough prefix shingles to have an edge, once per ``leader`` of those shingles."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    # The overlap covers a larger fraction of the smaller set in a pair, so that set needs a shorter prefix.
    prefix_length = f"(size * {denominator - numerator}) div {denominator + numerator} + 1 + size div {SPARE_EVERY}"
    prefixes = nodes.selectExpr(
        "node", f"explode(slice(rarest, 1, int({prefix_length}))) AS shingle"
    )
    leaders = prefixes.groupBy("shingle").agg(F.min("node").alias("leader"))
    matches = (
        nodes.selectExpr("node", "explode(rarest) AS shingle")
        .join(leaders, "shingle")
        .filter("node != leader")
    )
    members = matches.selectExpr("leader", "explode(array(node, leader)) AS node")
    match_counts = written(members.groupBy("leader", "node").count())

    totals = nodes.select("node", "size").join(
        match_counts.groupBy("node").agg(F.sum("count").alias("met")), "node"
    )
    min_prefix_extension = f"(size * {numerator}) div {denominator * SPARE_EVERY}"
    return match_counts.join(
        totals.filter(f"met > {min_prefix_extension}"), "node"
    ).select("leader", "node", "size")


def _assign_cells(
    candidates: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Assign nodes to cells, adding each cell's block count (``blocks``) and block size (``per_block``)."""
    # Similar sets fall in the same or adjacent size bands, so replicate each node to the band below.
    band_width = 0.001 - math.log(similarity.ratio)
    primary_band = floor(log("size") / band_width)
    replicated = candidates.withColumn(
        "band", explode(array(primary_band, primary_band - 1))
    )
    banded = written(replicated.withColumn("at_home", col("band") == primary_band))
    cell_stats = banded.groupBy(*_CELL_KEYS).agg(
        count("*").alias("nodes"), bool_or("at_home").alias("inhabited")
    )
    block_size = least(
        lit(block_nodes), ceil(BLOCK_SHINGLES / exp((col("band") + 2) * band_width))
    )
    num_blocks = when(col("nodes") <= 2 * block_size, 1).otherwise(
        ceil(col("nodes") / block_size)
    )
    active_cells = cell_stats.filter("inhabited AND nodes > 1").select(
        *_CELL_KEYS, block_size.alias("per_block"), num_blocks.alias("blocks")
    )
    return banded.drop("at_home").join(written(active_cells), _CELL_KEYS)


def _prefilter_by_bitmap(
    cells: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune nodes from single-tile cells using coarse bitmap signatures, before any text is fetched."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("size")
        is_candidate = similarity.may_link(
            tile["size"].to_numpy(), tile["bitmap"].to_pylist()
        )
        return tile.drop_columns("bitmap").filter(is_candidate)

    with_bitmap = cells.filter("blocks = 1").join(
        _hint_shuffle_join(nodes.select("node", "bitmap")), "node"
    )
    return (
        with_bitmap.groupBy(*_CELL_KEYS)
        .applyInArrow(filter_tile, cells.schema)
        .unionByName(cells.filter("blocks > 1"))
    )


def _build_initial_tiles(cells: DataFrame) -> DataFrame:
    """Assign each node to two pseudorandom blocks of its cell. In a small cell the two coincide."""
    tiles = array_distinct(
        array(_hash_to_block("blocks", 0), _hash_to_block("blocks", 1))
    )
    return cells.withColumns({"label": col("node"), "tiles": tiles})


def _build_residual_tiles(labelled: DataFrame) -> DataFrame:
    """Pair each block of residual nodes (those outside the cell's largest component) with every block in the cell."""
    components = labelled.groupBy(*_CELL_KEYS, "per_block", "label").count()
    largest = F.max(struct("count", "label"))
    cell_stats = components.groupBy(*_CELL_KEYS, "per_block").agg(
        largest.alias("core"), F.sum("count").alias("nodes")
    )
    residual_cells = cell_stats.filter("nodes > core.count").selectExpr(
        *_CELL_KEYS,
        "core.label AS core",
        "ceil((nodes - core.count) / per_block) AS stray_blocks",
        "ceil(core.count / per_block) AS core_blocks",
    )
    is_residual = col("label") != col("core")
    residual_blocks = col("stray_blocks")
    block = when(is_residual, _hash_to_block("stray_blocks")).otherwise(
        residual_blocks + _hash_to_block("core_blocks")
    )
    num_paired_blocks = when(
        is_residual, residual_blocks + col("core_blocks")
    ).otherwise(residual_blocks)
    return _expand_block_pairs(
        labelled.join(written(residual_cells), _CELL_KEYS).withColumns(
            {"block": block, "reach": num_paired_blocks}
        )
    )


def _expand_block_pairs(nodes: DataFrame) -> DataFrame:
    """Assign each node to the tiles that pair its ``block`` with each of the first ``reach`` blocks."""
    tiles = "transform(sequence(0, reach - 1), other -> shiftleft(least(block, other), 32) + greatest(block, other))"
    return nodes.withColumn("tiles", expr(tiles))


def _hash_to_block(num_blocks_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("node", "leader", lit(salt)), col(num_blocks_col))
