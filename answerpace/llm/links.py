"""Shared similarity join utilities: tiled pairwise comparison and clustering of matches.

Candidate matches are grouped, and each group is hash-partitioned into blocks of bounded size. Each
pair of blocks to compare forms a *tile*, which is processed in one call. A tile emits one row per
linked item rather than per pair, so no table grows with the number of links (matching pairs).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.llm.tasks import Columns, map_groups
from answerpace.operators.graphs import connected_components
from answerpace.operators.joins import skewed_join
from answerpace.sources.scratch import materialize


class Tile:
    """The rows of one tile and the links found among them.

    Every row in ``left`` must be compared with every row in ``right``. When a block is paired with
    itself, both hold the same rows and only pairs with ``left < right`` are considered.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
        self.left = np.flatnonzero(block == low)
        self.right = np.flatnonzero(block == high)
        self._is_one_block = low[0] == high[0]
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(rows), np.int64)
        self._roots = np.arange(len(rows))

    def pairs(
        self, left: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``left`` by ``right`` mask to row pairs, excluding self and mirrored pairs."""
        mask_rows, mask_cols = np.divmod(np.flatnonzero(mask), len(self.right))
        sources = left[mask_rows]
        targets = self.right[mask_cols]
        selector = sources < targets if self._is_one_block else slice(None)
        return sources[selector], targets[selector]

    def link(self, sources: np.ndarray, targets: np.ndarray) -> None:
        """Update link counts for the row pairs and merge their components using union-find."""
        np.add.at(self._links, sources, self._copies[targets])
        np.add.at(self._links, targets, self._copies[sources])
        roots = self._roots
        while (disjoint := roots[sources] != roots[targets]).any():
            sources = roots[sources[disjoint]]
            targets = roots[targets[disjoint]]
            np.minimum.at(
                roots, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def tally(self) -> Columns:
        """Return ``(node, links, root)`` per linked row; root is its component's minimum node."""
        nodes = self.rows["node"].to_numpy()
        is_linked = self._links > 0
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self._roots, nodes)
        return [
            nodes[is_linked],
            self._links[is_linked],
            min_nodes[self._roots[is_linked]],
        ]


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile ``(group, low, high)`` that includes its ``block``."""
    is_primary, load = F.col("at_home"), F.col("load")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_primary, load))).alias("home_blocks"),
        F.ceil(F.sum(F.when(is_primary, 0).otherwise(load))).alias("guest_blocks"),
    )
    n_primary = F.col("home_blocks")
    n_secondary = F.col("guest_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_primary, F.pmod(node_hash, n_primary)).otherwise(
        n_primary + F.pmod(node_hash, n_secondary)
    )
    max_paired_block = (
        F.when(is_primary, n_primary + n_secondary).otherwise(n_primary) - 1
    )
    return (
        skewed_join(members, materialize(block_counts.filter(n_primary > 0)), "group")
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("bigint"), max_paired_block))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("at_home", "load", "home_blocks", "guest_blocks", "partner")
    )


def compare_in_tiles(
    members: DataFrame, items: DataFrame, find_links: Callable[[Tile], None]
) -> DataFrame:
    """Call ``find_links`` on every tile and materialize the link counts and component roots.

    ``members`` is a materialized table of ``(group, node, at_home, load)``. Primary members
    (``at_home``) are compared with all others in their group, and secondary members only with
    primary ones. ``load`` is the fraction of a block that the member occupies. ``items`` has one
    row per ``node``, with its ``copies`` count and the columns to compare.
    """

    def process_tile(rows: pa.RecordBatch) -> Columns:
        tile = Tile(rows)
        if len(tile.left) and len(tile.right):
            find_links(tile)
        return tile.tally()

    tiles = skewed_join(_replicate_to_tiles(members), items, "node")
    schema = "node bigint, links bigint, root bigint"
    return materialize(
        map_groups(tiles, ["group", "low", "high"], process_tile, schema)
    )


def assign_clusters(nodes: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``first_of_class`` to the ``(node, first, copies)`` rows in ``nodes``.

    A node represents a set of identical rows, and ``first`` is their minimum id. Each row links to
    its own duplicates and to all rows of adjacent nodes. A cluster is a connected component.
    """
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        tile_results.select("node", "root").toDF("source", "target")
    )
    linked_nodes = materialize(
        components.join(link_counts, "node").join(nodes.select("node", "first"), "node")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("first_of_class")
    )
    clusters = skewed_join(linked_nodes, representatives, "component").select(
        "node", "links", "first_of_class"
    )
    return nodes.join(clusters, "node", "left").withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            "first_of_class": F.coalesce("first_of_class", "first"),
        }
    )
