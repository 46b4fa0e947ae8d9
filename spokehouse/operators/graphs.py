"""Graph algorithms implemented as iterative joins and aggregations.

Node DataFrames have a ``node`` column; edge DataFrames have ``source`` and ``target``. Both are read
many times, so materialise them first. Every algorithm runs to convergence with no iteration limit,
and periodically checkpoints to the shared directory to truncate its lineage.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from spokehouse.sources.workspace import checkpoint, materialize

# Number of passes over the edges that each algorithm makes between checkpoints.
CONTRACTION_HOPS = 4
WALK_STEPS = 6
RELAXATION_STEPS = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *attribute_cols
    )


def _relabel_nodes(df: DataFrame, column: str, leader_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``leader`` from ``leader_mapping``, if it has one."""
    return (
        df.join(leader_mapping.withColumnRenamed("node", column), column, "left")
        .withColumn(column, coalesce("leader", column))
        .drop("leader")
    )


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    return _relabel_nodes(
        _relabel_nodes(edges, "source", leader_mapping), "target", leader_mapping
    )


def _resolve_groups(
    nodes: DataFrame, leader_mappings: Sequence[DataFrame]
) -> DataFrame:
    """Apply all contractions to each node and label each ``group`` with its minimum node id."""
    members = nodes.selectExpr("node", "node AS root")
    for leader_mapping in leader_mappings:
        members = _relabel_nodes(members, "root", leader_mapping)
    members = checkpoint(members)
    groups = members.groupBy("root").agg(
        F.min("node").alias("group"), count("*").alias("group_size")
    )
    return members.join(groups, "root").drop("root")


def _elect_leaders(edges: DataFrame, level: int) -> DataFrame:
    """Choose each node's ``leader``: the node with the lowest hash within ``CONTRACTION_HOPS`` hops."""
    source_key, target_key = (
        f"struct(xxhash64({level}, {endpoint}), {endpoint} AS node)"
        for endpoint in ("source", "target")
    )
    leaders = edges.groupBy("target").agg(
        expr(f"min(least({source_key}, {target_key})) AS best")
    )
    for _ in range(CONTRACTION_HOPS - 1):
        propagated = edges.join(leaders.withColumnRenamed("target", "source"), "source")
        leaders = propagated.groupBy("target").agg(F.min("best").alias("best"))
    return leaders.selectExpr("target AS node", "best.node AS leader")


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with its connected component (``group``) and ``group_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the nearby
    node with the lowest hash, reseeded at every level. This removes a constant fraction of the nodes
    on average, so even a long chain needs only a logarithmic number of levels.
    """
    edges = symmetrize_edges(
        links.select("source", "target").filter("source <> target")
    )
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(materialize(_elect_leaders(edges, len(leader_mappings))))
        edges = materialize(
            _contract_edges(edges, leader_mappings[-1])
            .filter("source <> target")
            .distinct()
        )
    return _resolve_groups(nodes, leader_mappings)


def _select_best_merges(
    edges: DataFrame, strengths: DataFrame, total_weight: int
) -> DataFrame:
    """Map each node to the higher-strength neighbour with the largest positive modularity gain.

    A node chosen as a merge target is not itself merged at this level.
    """
    merge_candidates = (
        edges.join(strengths.selectExpr("source", "strength AS own"), "source")
        .join(strengths.selectExpr("source AS target", "strength AS other"), "target")
        .withColumn("gain", expr(f"weight - DOUBLE(own) * other / {total_weight}"))
        .filter(
            "gain > 0 AND (other > own OR other = own AND xxhash64(target) > xxhash64(source))"
        )
        .groupBy("source")
        .agg(expr("max(struct(gain, target)).target AS target"))
    )
    return (
        merge_candidates.selectExpr(
            "stack(2, source, target, target, NULL) AS (node, wish)"
        )
        .groupBy("node")
        .agg(F.max("wish").alias("leader"), expr("bool_or(wish IS NULL) AS is_chosen"))
        .filter("NOT is_chosen")
        .drop("is_chosen")
    )


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its community (``group``) and ``group_size``.

    ``edges`` must have a ``weight`` and contain each pair once in each direction. Uses greedy
    agglomeration: at every level, many nodes merge in parallel with the neighbour that gives the
    largest modularity gain, until modularity stops improving. Only neighbours merge, so every
    community is connected.
    """
    leader_mappings, best_modularity = [], -np.inf
    while True:
        strengths = edges.groupBy("source").agg(
            F.sum("weight").alias("strength"),
            expr("sum(IF(source = target, weight, 0)) AS inside"),
        )
        total_weight, internal_weight, sum_of_squares = strengths.selectExpr(
            "sum(strength)", "sum(inside)", "sum(pow(strength, 2))"
        ).first()
        if not total_weight:
            return _resolve_groups(nodes, leader_mappings)
        modularity = round(
            internal_weight / total_weight - sum_of_squares / total_weight**2, 12
        )
        if modularity <= best_modularity:
            return _resolve_groups(nodes, leader_mappings[:-1])
        best_modularity = modularity
        leader_mappings.append(
            materialize(_select_best_merges(edges, strengths, total_weight))
        )
        grouped_edges = _contract_edges(edges, leader_mappings[-1]).groupBy(
            "source", "target"
        )
        edges = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))


def find_shortest_paths(
    origins: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the minimum ``cost`` from ``origins`` to each reachable ``node``.

    Uses Bellman-Ford relaxation over edges with a non-negative ``cost``. Ties are broken by the
    fewest ``hops``.
    """
    # Zero-cost self-loops carry known paths forward without referencing the plan a second time.
    transitions = edges.selectExpr(
        "source AS node", "target", "cost AS step_cost", "1 AS step_hops"
    ).union(nodes.selectExpr("node", "node", "0", "0"))
    min_cost_path = expr(
        "min(struct(cost + step_cost AS cost, hops + step_hops AS hops)) AS best"
    )
    distances = origins.selectExpr("node", "0L AS cost", "0 AS hops")
    max_hops = 0
    # If no shortest path reaches the current hop limit, further iterations cannot improve any path.
    while not distances.filter(f"hops = {max_hops}").isEmpty():
        for _ in range(RELAXATION_STEPS):
            distances = (
                distances.join(transitions, "node").groupBy("target").agg(min_cost_path)
            )
            distances = distances.selectExpr("target AS node", "best.*")
        distances = checkpoint(distances)
        max_hops += RELAXATION_STEPS
    return distances


def _propagate_residual(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Propagate the residual ``r0`` for ``WALK_STEPS`` steps, keeping each iterate as a column."""
    for step in range(WALK_STEPS):
        carried_cols = ["score", *(f"r{i}" for i in range(step + 1))]
        state = (
            state.join(transitions, "node")
            .groupBy("target")
            .agg(
                *(
                    expr(f"sum(IF(share = 0, {name}, 0)) AS {name}")
                    for name in carried_cols
                ),
                expr(f"sum(share * r{step}) AS r{step + 1}"),
            )
            .withColumnRenamed("target", "node")
        )
    return checkpoint(state)


def _build_weighted_sum_sql(weights: Sequence[float]) -> str:
    return " + ".join(f"{float(weight)!r}D * r{i}" for i, weight in enumerate(weights))


def _build_residual_sql(weights: np.ndarray) -> str:
    """Build the SQL for the residual left after adding the weighted iterates to the score."""
    return _build_weighted_sum_sql(np.append(1, weights) - np.append(weights, 0))


def _fit_least_squares_weights(iterates: DataFrame) -> np.ndarray:
    """Return the iterate weights that minimise the L2 norm of the residual."""
    vectors = [*(f"(r{step} - r{step + 1})" for step in range(WALK_STEPS)), "r0"]
    pairs = list(combinations_with_replacement(range(len(vectors)), 2))
    dot_products_sql = ", ".join(f"sum({vectors[i]} * {vectors[j]})" for i, j in pairs)
    gram_matrix = np.zeros((len(vectors), len(vectors)))
    for (i, j), dot_product in zip(
        pairs, iterates.selectExpr(f"array({dot_products_sql})").first()[0]
    ):
        gram_matrix[i, j] = gram_matrix[j, i] = dot_product
    return np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=1e-15)[0]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute each ``node``'s ``pagerank`` to a relative tolerance. Edges need a positive ``weight``.

    The ranks are proportional to the solution of ``score = 1 + damping * inflow(score)``, even with
    dangling nodes. If the residual is at most e at every node, every score has a relative error of
    at most e, which gives the convergence criterion. Combining each batch of iterates by least
    squares (reduced-rank extrapolation) takes about a third of the steps of plain iteration, and is
    only applied when it leaves a smaller residual.
    """
    if nodes.isEmpty():
        return nodes.selectExpr("node", "0D AS pagerank")
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    # Self-loops with a share of 0 carry each node's existing columns through a propagation step.
    transitions = materialize(
        edges.join(outflow, "source")
        .selectExpr(
            "source AS node", "target", f"{damping}D * weight / outflow AS share"
        )
        .union(nodes.selectExpr("node", "node", "0D"))
    )
    state = nodes.selectExpr("node", "0D AS score", "1D AS r0")
    error = 1.0
    while error > tolerance / 2:
        iterates = _propagate_residual(state, transitions)
        candidate_weights = [np.ones(WALK_STEPS), _fit_least_squares_weights(iterates)]
        abs_residuals = (
            f"abs({_build_residual_sql(weights)})" for weights in candidate_weights
        )
        norms = iterates.selectExpr(
            *(f"array(sum({residual}), max({residual}))" for residual in abs_residuals)
        ).first()
        (_, error), weights = min(
            zip(norms, candidate_weights), key=lambda candidate: candidate[0]
        )
        state = iterates.selectExpr(
            "node",
            f"score + {_build_weighted_sum_sql(weights)} AS score",
            f"{_build_residual_sql(weights)} AS r0",
        )
    total_score = state.agg(F.sum("score")).scalar()
    return state.select("node", (col("score") / total_score).alias("pagerank"))
