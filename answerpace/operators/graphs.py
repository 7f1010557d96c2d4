"""Graph algorithms on a table of ``(source, target)`` edges without self-loops.

All of them use only joins and aggregations. None collects a node's adjacency list, so the cost of a
hub is linear in its degree, and each iteration starts from a materialized table.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerpace.operators.fixed_point import solve_fixed_point
from answerpace.operators.joins import skewed_join
from answerpace.operators.rows import COPIES, collapse_duplicates, project_fields
from answerpace.sources.scratch import IterationStateTable, materialize

# Beyond this many peeled layers per pass, query planning takes longer than materializing.
_MAX_LAYERS_PER_PASS = 8


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(F.struct("source", "target"), reversed_edge)))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = ("source", "target")
    ordered = project_fields(
        edges, source=F.least(*endpoints), target=F.greatest(*endpoints)
    )
    return ordered.filter(F.col("source") != F.col("target")).distinct()


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hops_per_sweep: int = 4,
) -> DataFrame:
    """Compute PageRank as ``(node, score)``, with every score accurate to within ``tolerance``.

    ``edges`` may be raw or have its duplicates collapsed.

    Dangling nodes distribute their score uniformly, which only scales the result. So this solves
    ``x = 1 + damping * inflow(x)`` and normalises once at the end. If no ``x`` changes by more than
    ``e`` in a sweep, each has a relative error of at most ``e``.
    """
    weighted_edges = materialize(collapse_duplicates(edges))
    out_degrees = weighted_edges.groupBy("source").agg(F.sum(COPIES).alias("outgoing"))
    transition_weight = (damping * F.col(COPIES) / F.col("outgoing")).alias("share")
    links = materialize(
        skewed_join(weighted_edges, out_degrees, "source").select(
            "source", "target", transition_weight
        )
    )

    def evaluate(state: DataFrame) -> DataFrame:
        base_ranks = project_fields(state, source="node", value=F.lit(1.0))
        ranks = project_fields(state, source="node", value="estimate")
        for _ in range(hops_per_sweep):
            ranked_links = skewed_join(links, ranks, "source")
            contributions = project_fields(
                ranked_links, source="target", value=F.col("share") * F.col("value")
            )
            ranks = (
                contributions.union(base_ranks)
                .groupBy("source")
                .agg(F.sum("value").alias("value"))
            )
        step = F.col("value") - F.col("estimate")
        return state.join(
            ranks.withColumnRenamed("source", "node"), "node"
        ).withColumns(
            {
                "step": step,
                "weight": F.lit(1.0),
                # Normalising can double the error.
                "settled": F.abs(step) <= 0.45 * tolerance,
            }
        )

    nodes = project_fields(_symmetrize_edges(links), node="source").distinct()
    solution = solve_fixed_point(nodes.withColumn("estimate", F.lit(1.0)), evaluate)
    total = solution.agg(F.sum("estimate")).scalar()
    return project_fields(solution, node="node", score=F.col("estimate") / total)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)``, identifying each component by its smallest node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration merges the nodes
    that select the same representative under a new random order. The graph shrinks by a constant
    factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    edge_table = IterationStateTable(edges.sparkSession)
    label_mappings = []
    for iteration in count():
        edges, metrics = edge_table.replace_measured(
            _to_undirected_edges(edges), edges=F.count("*")
        )
        if label_mappings and not metrics["edges"]:
            break
        source_hash, target_hash = (
            F.xxhash64(endpoint, F.lit(iteration)) for endpoint in ("source", "target")
        )
        representative = F.min_by("target", target_hash)
        # Even iterations forbid self-selection to collapse stars; odd ones contract the last edges.
        if iteration % 2:
            representative = F.when(
                source_hash < F.min(target_hash), F.col("source")
            ).otherwise(representative)
        mapping = materialize(
            _symmetrize_edges(edges)
            .groupBy("source")
            .agg(representative)
            .toDF("node", "label")
        )
        label_mappings.append(mapping)
        for endpoint in ("source", "target"):
            relabelled = skewed_join(edges, mapping.toDF(endpoint, "label"), endpoint)
            edges = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = skewed_join(mapping, labels.toDF("label", "final"), "label", "left")
        labels = project_fields(
            resolved, node="node", label=F.coalesce("final", "label")
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skewed_join(labels, components, "label").drop("label")


def _peel_layer(nodes: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Remove nodes with core degree below ``k``. Reads ``nodes`` once, so calls can be chained."""
    flagged = nodes.withColumn("leaves", F.col("core_degree") < k)
    joined = skewed_join(flagged, neighbours, ["source", "leaves"], "left")
    return (
        joined.groupBy(F.coalesce("target", "source").alias("source"))
        .agg(
            F.sum(F.when(F.col("leaves"), -1).otherwise(F.col("core_degree"))).alias(
                "core_degree"
            ),
            F.max(F.when(~F.col("leaves"), F.col("degree"))).alias("degree"),
        )
        .filter(F.isnotnull("degree"))
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(node, core_degree, degree)`` for the maximal subgraph with all degrees >= ``k``.

    Nodes with fewer than ``k`` neighbours are removed until none is left. Each pass peels twice as
    many layers as the previous one, up to a limit. Edges of removed nodes are pruned whenever they
    make up at least a quarter of the stored edges.
    """
    node_table = IterationStateTable(edges.sparkSession)
    edge_table = IterationStateTable(edges.sparkSession)
    symmetric_edges = _symmetrize_edges(_to_undirected_edges(edges)).withColumn(
        "leaves", F.lit(True)
    )
    neighbours, edge_metrics = edge_table.replace_measured(
        symmetric_edges, edges=F.count("*")
    )
    nodes = neighbours.groupBy("source").agg(
        F.count("*").alias("core_degree"), F.count("*").alias("degree")
    )
    for iteration in count(1):
        for _ in range(min(1 << iteration, _MAX_LAYERS_PER_PASS)):
            nodes = _peel_layer(nodes, neighbours, k)
        nodes, core_metrics = node_table.replace_measured(
            nodes, weak=F.count_if(F.col("core_degree") < k), edges=F.sum("core_degree")
        )
        if not core_metrics["weak"]:
            return nodes.withColumnRenamed("source", "node")
        if core_metrics["edges"] <= 0.75 * edge_metrics["edges"]:
            for endpoint in ("source", "target"):
                remaining_nodes = nodes.select(F.col("source").alias(endpoint))
                neighbours = skewed_join(
                    neighbours, remaining_nodes, endpoint, "left_semi"
                )
            neighbours = edge_table.replace(neighbours)
            edge_metrics = core_metrics
