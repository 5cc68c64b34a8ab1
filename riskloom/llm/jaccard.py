"""Exact Jaccard self-join on word shingles, using R-trees over count vectors.

Identical shingle sets are deduplicated before the join. The distinct sets are assigned to cells that co-locate all
similar pairs (``cells``). Each cell is split into blocks of bounded size, and one task joins two blocks: it indexes
their count vectors (``rtree``) and verifies the candidate pairs that pass the overlap bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.cells import assign_cells
from riskloom.llm.components import find_connected_components
from riskloom.llm.frames import (
    filter_documents_by_id,
    with_group_totals,
    exclude_documents_by_id,
)
from riskloom.llm.rtree import CountTree
from riskloom.llm.shingles import Similarity, hash_shingle_set
from riskloom.llm.text import text_udf
from riskloom.session import checkpointed

_NODE_TYPE = "struct<doc_id bigint, digest binary>"
_SUMMARY_SCHEMA = (
    "n_shingles bigint, digest binary, classes array<struct<owner bigint, spare int>>"
)
# Fixed cost per set, added to its shingle count to bound the number of sets in a block.
_SET_OVERHEAD = 256


class JaccardJoin:
    """Similarity self-join of ``docs``. Each task holds about twice ``block_shingles``, which does not affect results.

    Texts are never truncated, and the threshold is inclusive. Null and empty texts have no shingles and no matches.
    Rows with a null id are dropped, duplicate rows get the same result, other columns are ignored, and empty input
    gives empty output. Results are exact at any threshold, but cells grow large below about 70%.
    ``docs`` is read three times and should be a stored table, so that a retried task reads its rows in the same order.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = 600_000,
    ) -> None:
        self._docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(
            F.col("doc_id").isNotNull()
        )
        self._similarity = similarity
        self._block_shingles = block_shingles

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        A large cluster of near duplicates takes linear time. The first pass joins each block only with its cell's
        first block; the second skips pairs in which both sets already belong to the cell's largest component.
        """
        roots = find_connected_components(
            self._join(self._cells.withColumn("open_blocks", F.lit(1)), spanning=True)
        )
        pending_cells = self._cells.where(F.col("blocks") > 2)
        if not pending_cells.isEmpty():
            new_edges = self._join(
                self._around_bulk(pending_cells, roots), spanning=True
            )
            roots = find_connected_components(roots.union(new_edges))
        min_id = F.when(
            F.col("n_shingles") > 0, F.coalesce("root.doc_id", "node.doc_id")
        ).otherwise(F.col("doc_id"))
        return self._members.join(roots, "node", "left").select(
            "doc_id", "n_shingles", min_id.alias("component_id")
        )

    def representatives(self) -> DataFrame:
        """Return ``doc_id`` and ``representative_id`` (the smallest id with the same set) for each row with shingles."""
        non_empty = self._members.where(F.col("n_shingles") > 0)
        return non_empty.select(
            "doc_id", F.col("node.doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of ``representatives`` as ``left_id`` < ``right_id``, with their ``jaccard``."""
        edges = self._join(
            self._cells.withColumn("open_blocks", F.col("blocks")), spanning=False
        ).distinct()
        return edges.select(
            F.col("left.doc_id").alias("left_id"),
            F.col("right.doc_id").alias("right_id"),
            "jaccard",
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Each row's shingle set summary and the ``node`` that represents all rows with that set."""
        summarise = text_udf(
            partial(_summarise_shingle_sets, self._similarity), _SUMMARY_SCHEMA
        )
        rows = checkpointed(
            self._docs.select("doc_id", summarise("text").alias("set")).select(
                "doc_id", "set.*"
            )
        )
        rows = with_group_totals(
            rows, ["digest"], "doc_id", first_id=(F.min, F.col("doc_id"))
        )
        node = F.struct(F.col("first_id").alias("doc_id"), "digest")
        return checkpointed(
            rows.select("doc_id", "n_shingles", "classes", node.alias("node"))
        )

    @cached_property
    def _cells(self) -> DataFrame:
        """The nodes of all multi-node cells, each assigned to one ``block`` out of its cell's ``blocks``."""
        representatives = self._members.where(F.col("doc_id") == F.col("node.doc_id"))
        assigned = checkpointed(
            assign_cells(
                self._docs, representatives.drop("doc_id").distinct(), self._similarity
            )
        )
        sized = with_group_totals(
            assigned,
            ["cell"],
            "node",
            nodes=(F.sum, F.lit(1)),
            load=(F.sum, _estimate_set_cost()),
        )
        cells = sized.where(F.col("nodes") > 1).withColumn(
            "blocks", self._blocks_for("load")
        )
        return checkpointed(
            cells.withColumns(
                {"block": _assign_block(F.col("blocks")), "in_bulk": F.lit(False)}
            )
        )

    def _around_bulk(self, cells: DataFrame, roots: DataFrame) -> DataFrame:
        """Reassign blocks: nodes outside a cell's largest component get the first ``open_blocks``, its members the rest."""
        with_roots = cells.join(roots, "node", "left")
        rows = checkpointed(
            with_roots.select(
                "cell", "node", "n_shingles", F.coalesce("root", "node").alias("root")
            )
        )
        sizes = rows.groupBy("cell", "root").agg(
            F.sum(_estimate_set_cost()).alias("load")
        )
        loads = sizes.groupBy("cell").agg(
            F.max(F.struct("load", "root")).alias("bulk"), F.sum("load").alias("all")
        )
        loads = loads.withColumn("rest", F.col("all") - F.col("bulk.load")).where(
            F.col("rest") > 0
        )
        in_bulk = F.col("root") == F.col("bulk.root")
        open_blocks = self._blocks_for("rest")
        bulk_blocks = self._blocks_for("bulk.load")
        block = F.when(in_bulk, open_blocks + _assign_block(bulk_blocks)).otherwise(
            _assign_block(open_blocks)
        )
        layout = {
            "in_bulk": in_bulk,
            "open_blocks": open_blocks,
            "blocks": open_blocks + bulk_blocks,
            "block": block,
        }
        return checkpointed(rows.join(checkpointed(loads), "cell").withColumns(layout))

    def _join(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Join each of a cell's first ``open_blocks`` with every other block, or self-join a cell's only block."""
        block = F.col("block")
        n_blocks = F.col("blocks")
        open_blocks = F.col("open_blocks")
        partner_blocks = F.sequence(
            F.lit(0), F.when(block < open_blocks, n_blocks).otherwise(open_blocks) - 1
        )
        assigned = cells.withColumn("doc_id", F.col("node.doc_id"))
        tiles = (
            assigned.join(filter_documents_by_id(self._docs, assigned), "doc_id")
            .withColumn("partner", F.explode(partner_blocks))
            .where((F.col("partner") != block) | (n_blocks == 1))
            .select(
                "cell",
                F.sort_array(F.array(block, "partner")).alias("tile"),
                "node",
                "in_bulk",
                "text",
            )
        )
        similarity = self._similarity
        edges = tiles.groupBy("cell", "tile").applyInArrow(
            lambda tile: _join_tile(tile, similarity, spanning),
            f"left {_NODE_TYPE}, right {_NODE_TYPE}, jaccard double",
        )
        return edges.drop("jaccard") if spanning else edges

    def _blocks_for(self, load_col: str) -> Column:
        return F.ceil(F.col(load_col) / self._block_shingles)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates, with its columns unchanged.

    Texts without words match nothing and are kept. Rows with a null id are dropped, and duplicate rows are kept once.
    """
    components = checkpointed(JaccardJoin(docs, similarity).components())
    keep_counts = components.groupBy("doc_id").agg(
        F.count_if(F.col("doc_id") == F.col("component_id")).alias("stays")
    )
    retained = exclude_documents_by_id(
        docs.where(F.col("doc_id").isNotNull()), keep_counts.where(F.col("stays") == 0)
    )
    return (
        retained.dropDuplicates(["doc_id", "text"])
        if keep_counts.where(F.col("stays") > 1).count()
        else retained
    )


def _estimate_set_cost() -> Column:
    return F.col("n_shingles") + _SET_OVERHEAD


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _summarise_shingle_sets(similarity: Similarity, texts: pa.Array) -> list[tuple]:
    return [
        (
            len(shingles),
            hash_shingle_set(shingles),
            [(sig.owner, sig.spare) for sig in similarity.signatures(shingles)],
        )
        for shingles in similarity.shingle_sets(texts)
    ]


def _join_tile(tile: pa.Table, similarity: Similarity, spanning: bool) -> pa.Table:
    """Return all similar pairs in a tile or, if ``spanning``, an edge from each set to its component's smallest node."""
    nodes = tile["node"].combine_chunks()
    node_keys = list(
        zip(
            nodes.field("doc_id").to_pylist(),
            nodes.field("digest").to_pylist(),
            strict=True,
        )
    )
    sets = list(similarity.shingle_sets(tile["text"].combine_chunks()))
    # Texts were joined by id, so a non-unique id can add duplicate rows and texts that do not match the digest.
    row_by_key = {
        key: row
        for row, key in enumerate(node_keys)
        if key[1] == hash_shingle_set(sets[row])
    }
    rows = np.array([row_by_key[key] for key in sorted(row_by_key)])
    sets = [sets[row] for row in rows]
    if spanning:
        roots = _find_component_roots(
            sets, tile["in_bulk"].to_numpy()[rows], similarity
        )
        edges = [
            (root, index, None)
            for index, root in enumerate(roots.tolist())
            if root != index
        ]
    else:
        edges = list(_find_similar_pairs(sets, similarity))
    left, right = (nodes.take(rows[[edge[side] for edge in edges]]) for side in (0, 1))
    return pa.table(
        {
            "left": left,
            "right": right,
            "jaccard": pa.array([edge[2] for edge in edges], pa.float64()),
        }
    )


def _find_similar_pairs(
    sets: Sequence[np.ndarray], similarity: Similarity
) -> Iterator[tuple[int, int, float]]:
    tree = CountTree(sets, similarity)
    indices = np.arange(len(sets))
    for i in indices[:-1]:
        for j in tree.candidates(i, indices > i):
            if jaccard := _jaccard_if_similar(sets[i], sets[j], similarity):
                yield i, j, jaccard


def _find_component_roots(
    sets: Sequence[np.ndarray], in_bulk: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return the lowest index in each set's component, treating ``in_bulk`` sets as connected. No pair is verified twice."""
    tree = CountTree(sets, similarity)
    roots = np.where(in_bulk, in_bulk.argmax(), np.arange(len(sets)))
    unvisited = np.ones(len(sets), bool)
    for i in np.flatnonzero(~in_bulk):
        unvisited[i] = False
        eligible = unvisited & (roots != roots[i])
        for j in tree.candidates(i, eligible) if eligible.any() else ():
            if roots[j] != roots[i] and _jaccard_if_similar(
                sets[i], sets[j], similarity
            ):
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
    return roots


def _jaccard_if_similar(
    left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> float | None:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    total_size = len(left) + len(right)
    return (
        overlap / (total_size - overlap)
        if similarity.reached(overlap, total_size)
        else None
    )
