"""Exact cosine similarity self-join of embeddings, implemented as a metric-space range join.

For unit vectors, a cosine of at least t is equivalent to a distance of at most r = sqrt(2 - 2t).
Each vector's home cell is the Voronoi cell of its nearest pivot. By the triangle inequality, it can
have a match in another cell only if that cell's pivot is at most 2r further away than its own, so
it is replicated only to such cells. Replication between two cells is one-way, so each pair is
compared once. Cells are joined independently, in tiles if large (see :mod:`answerpace.llm.links`).

Pruning efficiency depends on the data. Clustered vectors stay in their home cells, while uniformly
distributed high-dimensional vectors are near every boundary and are compared with almost all others.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from answerpace.llm.arrays import list_view, offsets_to_row_indices
from answerpace.llm.links import Tile, compare_in_tiles, assign_clusters
from answerpace.llm.tasks import Columns, map_slices, materialize_and_cleanup
from answerpace.operators.joins import skewed_join
from answerpace.sources.scratch import materialize

_MIN_PIVOTS, _MAX_PIVOTS = 16, 2048
# Cell assignment uses at most this many leading dimensions; truncation can only reduce distances.
# Together with the pivot limit, this caps the pivot broadcast at 32 MB.
_MAX_PIVOT_LENGTH = 2048
# Much larger than the floating-point error of a distance, so rounding never causes a missed match.
_MARGIN = 1e-6
_MAX_CELLS_PER_BATCH = 1 << 19


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return values, offsets and norms, rescaled exactly to keep squares in floating-point range."""
    values, offsets = list_view(vectors)
    values = values.to_numpy().astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    values = np.ldexp(values, -np.repeat(exponents, np.diff(offsets)))
    return values, offsets, np.sqrt(np.add.reduceat(values * values, offsets[:-1]))


def _project_unit_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``n_dims`` dimensions."""
    values, offsets, norms = _rescale_vectors(vectors)
    rows = offsets_to_row_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    points = np.zeros((len(vectors), n_dims))
    in_bounds = columns < n_dims
    points[rows[in_bounds], columns[in_bounds]] = (values / norms[rows])[in_bounds]
    return points


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, cell, is_home)`` for each point's home cell and the cells it is replicated to."""
    distances = _pairwise_distances(points, pivots)
    cells = np.arange(len(pivots))
    home_cell = distances.argmin(axis=1)[:, None]
    home_distance = distances.min(axis=1)[:, None]
    max_gap = 2 * (radius + _MARGIN)
    may_match = distances - home_distance <= max_gap
    # In Euclidean space, a match must also lie beyond the hyperplane bisecting the two pivots.
    pivot_distances = _pairwise_distances(pivots[home_cell[:, 0]], pivots)
    may_match &= distances**2 - home_distance**2 <= max_gap * pivot_distances + _MARGIN
    # Alternate the direction so each cell receives replicas from about half of the other cells.
    is_target = (cells > home_cell) == ((cells + home_cell) % 2 == 0)
    rows, assigned_cells = np.nonzero((may_match & is_target) | (cells == home_cell))
    return rows, assigned_cells, assigned_cells == home_cell[rows, 0]


def _build_cell_memberships(
    nodes: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Assign each node to its cells. Vectors of different lengths never share a group."""
    n_pivots = min(max(2 * nodes.count() // block_size, _MIN_PIVOTS), _MAX_PIVOTS)
    pivot_digests = F.broadcast(
        nodes.select("digest").orderBy("digest").limit(n_pivots)
    )
    sample = nodes.join(pivot_digests, "digest").select(
        F.col("digest.high").alias("lot"), "vector"
    )

    def project_batch(batch: pa.RecordBatch) -> Columns:
        n_dims = min(np.diff(list_view(batch["vector"])[1]).max(), _MAX_PIVOT_LENGTH)
        return [batch["lot"], list(_project_unit_vectors(batch["vector"], n_dims))]

    pivot_rows = sorted(
        map_slices(
            sample, project_batch, "lot bigint, at array<double>", "vector"
        ).collect()
    )
    n_dims = max((len(point) for _, point in pivot_rows), default=1)
    padded = [np.pad(point, (0, n_dims - len(point))) for _, point in pivot_rows]
    pivots = nodes.sparkSession.sparkContext.broadcast(np.array(padded))

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        points = _project_unit_vectors(batch["vector"], n_dims)
        radius = math.sqrt(2 - 2 * threshold)
        rows, cells, is_home = assign_cells(points, pivots.value, radius)
        lengths = np.diff(list_view(batch["vector"])[1])
        return [lengths[rows] * _MAX_PIVOTS + cells, batch["node"].take(rows), is_home]

    schema = "group bigint, node bigint, at_home boolean"
    memberships = map_slices(
        nodes.select("node", "vector"), assign_batch, schema, "vector", size=1 << 16
    )
    return materialize(memberships).withColumn("load", F.lit(1 / block_size))


def _link_vectors(tile: Tile, threshold: float) -> None:
    values, _, norms = _rescale_vectors(tile.rows["vector"])
    vectors = values.reshape(len(norms), -1)
    right_vectors = vectors[tile.right].T
    batch_size = max(_MAX_CELLS_PER_BATCH // len(tile.right), 1)
    for left in np.split(tile.left, range(batch_size, len(tile.left), batch_size)):
        cosines = vectors[left] @ right_vectors
        cosines /= np.outer(norms[left], norms[tile.right])
        tile.link(*tile.pairs(left, cosines >= threshold))


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_size: int = 8192
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``;
    identical vectors and duplicate rows always are. ``component_id`` is the minimum id in the
    connected component, null only if all its ids are, and rows with that id are marked ``kept``.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are two vectors of different lengths. Vectors are compared in blocks of about ``block_size``
    per side, which does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    element_type = getattr(
        embeddings.select("embedding").schema[0].dataType, "elementType", None
    )
    vector = F.col("embedding").cast(
        "array<float>" if element_type == FloatType() else "array<double>"
    )
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )
    hashed_vectors = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(is_valid, digest).alias("digest"),
        vector.alias("vector"),
    )

    def build_clusters() -> DataFrame:
        deduplicated = (
            hashed_vectors.filter(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(F.first("vector"), F.min("vec_id"), F.count("*"))
            .toDF("digest", "vector", "first", "copies")
        )
        nodes = materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        tile_results = compare_in_tiles(
            _build_cell_memberships(nodes, threshold, block_size),
            nodes.select("node", "copies", "vector"),
            lambda tile: _link_vectors(tile, threshold),
        )
        return assign_clusters(nodes, tile_results).select(
            "digest", "first_of_class", "n_links"
        )

    clusters = materialize_and_cleanup(embeddings.sparkSession, build_clusters)
    component_id = F.coalesce("first_of_class", "vec_id")
    return skewed_join(
        hashed_vectors.drop("vector"), clusters, "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
