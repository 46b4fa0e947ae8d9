"""Minimum-cost flow from supply nodes to capacity-limited sinks in a sparse network.

Each phase finds the shortest paths in the residual network and augments along all of them. The number
of phases is therefore roughly the number of distinct path costs, regardless of the number of nodes.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

_INFINITE_DISTANCE = 1 << 62


class Arcs(NamedTuple):
    """Uncapacitated arcs from ``tails`` to ``heads``, with integer unit costs in ``prices``."""

    tails: np.ndarray
    heads: np.ndarray
    prices: np.ndarray


class _ResidualArc(NamedTuple):
    """A residual arc to ``node``: forward along ``arc`` or, if ``sign`` is -1, backward to cancel flow on it."""

    node: int
    arc: int
    sign: int


def solve_min_cost_flow(balances: np.ndarray, arcs: Arcs) -> np.ndarray:
    """Return the integer flow on each arc that routes all supply at minimum total cost.

    A positive balance is a node's supply, and a negative one is its capacity as a sink. Capacity may be
    left unused. Raises ``ValueError`` if the supply cannot all be routed or if any cost is negative.
    """
    if (arcs.prices < 0).any():
        raise ValueError("prices must not be negative")
    excess = balances.astype(np.int64)
    flow = np.zeros(len(arcs.prices), np.int64)
    while (excess > 0).any():
        admissible_arcs, is_target = _shortest_paths(excess, arcs, flow)
        for source in np.flatnonzero(excess > 0).tolist():
            _augment_flow(source, admissible_arcs, is_target, excess, flow)
    return flow


def _shortest_paths(
    excess: np.ndarray, arcs: Arcs, flow: np.ndarray
) -> tuple[dict[int, list[_ResidualArc]], np.ndarray]:
    """Run Bellman-Ford. Return each node's shortest-path arcs and a mask of nodes at the nearest sink's cost."""
    num_nodes = len(excess)
    used_arcs = np.flatnonzero(flow)
    arc_ids = np.append(np.arange(len(flow)), used_arcs)
    signs = np.repeat([1, -1], [len(flow), len(used_arcs)])
    tails = np.append(arcs.tails, arcs.heads[used_arcs])
    heads = np.append(arcs.heads, arcs.tails[used_arcs])
    # Break cost ties by hop count, so the shortest-path graph is acyclic.
    lengths = signs * arcs.prices[arc_ids].astype(np.int64) * num_nodes + 1
    distance = np.where(excess > 0, 0, _INFINITE_DISTANCE)
    while True:
        tentative = np.where(
            distance[tails] < _INFINITE_DISTANCE,
            distance[tails] + lengths,
            _INFINITE_DISTANCE + 1,
        )
        if (tentative >= distance[heads]).all():
            break
        np.minimum.at(distance, heads, tentative)

    min_sink_distance = distance[excess < 0].min(initial=_INFINITE_DISTANCE)
    if min_sink_distance == _INFINITE_DISTANCE:
        raise ValueError(
            f"{excess[excess > 0].sum()} units do not fit into the room that they can reach"
        )
    admissible_arcs = defaultdict(list)
    for tail, *fields in np.column_stack([tails, heads, arc_ids, signs])[
        tentative == distance[heads]
    ].tolist():
        admissible_arcs[tail].append(_ResidualArc(*fields))
    return admissible_arcs, distance // num_nodes == min_sink_distance // num_nodes


def _augment_flow(
    source: int,
    admissible_arcs: dict[int, list[_ResidualArc]],
    is_target: np.ndarray,
    excess: np.ndarray,
    flow: np.ndarray,
) -> None:
    """Push as much of a source's supply as possible along ``admissible_arcs``, pruning dead ends in place."""
    path: list[_ResidualArc] = []
    while excess[source] > 0 and (path or admissible_arcs[source]):
        node = path[-1].node if path else source
        if is_target[node] and excess[node] < 0:
            bottleneck = min(
                excess[source],
                -excess[node],
                *(flow[step.arc] for step in path if step.sign < 0),
            )
            for step in path:
                flow[step.arc] += step.sign * bottleneck
            excess[source] -= bottleneck
            excess[node] += bottleneck
            path = []
        elif not admissible_arcs[node]:
            path.pop()
            admissible_arcs[path[-1].node if path else source].pop()
        elif (
            admissible_arcs[node][-1].sign < 0
            and not flow[admissible_arcs[node][-1].arc]
        ):
            admissible_arcs[node].pop()
        else:
            path.append(admissible_arcs[node][-1])
