"""Plan resharding as a min-cost flow that assigns byte ranges of source shards to target shards.

Bytes either stay in their shard at no cost, or are routed through two hub nodes: the egress node of
the source zone and the ingress node of the target zone. The flow network therefore has three arcs per
shard and one per pair of zones, rather than one per pair of shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import offsets_from_sizes
from spokehouse.llm.min_cost_flow import Arcs, solve_min_cost_flow


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    costs: np.ndarray | None = None,
    zones: Sequence[int] | None = None,
) -> pa.Table:
    """Return a minimum-cost plan in which each row assigns bytes ``[start, end)`` of ``shard`` to ``target``.

    Keeping a byte in place is free and moving it costs 1, unless ``costs[from_zone, to_zone]`` gives other
    integer costs. Source and target shard ``i`` are both in ``zones[i]`` (e.g. a rack); by default each
    shard is its own zone. The range that stays in place comes first in its shard. Raises ``ValueError``
    if the total capacity is insufficient.
    """
    sizes = np.array(sizes, np.int64)
    capacities = np.array(capacities, np.int64)
    if (capacities < 0).any():
        raise ValueError("capacities must not be negative")
    num_shards = max(len(sizes), len(capacities))
    if costs is None:
        costs = np.ones((1, 1), np.int64)
        zones = [0] * num_shards
    zones = np.arange(num_shards) if zones is None else np.array(zones, np.int64)
    source_zones = zones[: len(sizes)]
    target_zones = zones[: len(capacities)]

    retained, outflow, zone_flow, inflow = _solve_transfer_flow(
        sizes, capacities, costs, source_zones, target_zones
    )
    source_order = np.argsort(source_zones, kind="stable")
    target_order = np.argsort(target_zones, kind="stable")
    source_idx, zone_pair_idx, sent_bytes = _align_intervals(
        outflow[source_order], zone_flow
    )
    by_target_zone = np.argsort(zone_pair_idx % costs.shape[1], kind="stable")
    transfer_idx, target_idx, moved_bytes = _align_intervals(
        sent_bytes[by_target_zone], inflow[target_order]
    )

    retaining_shards = np.flatnonzero(retained)
    shard = np.append(
        retaining_shards, source_order[source_idx[by_target_zone[transfer_idx]]]
    )
    target = np.append(retaining_shards, target_order[target_idx])
    num_bytes = np.append(retained[retaining_shards], moved_bytes)
    order = np.argsort(shard, kind="stable")
    shard = shard[order].astype(np.int32)
    target = target[order].astype(np.int32)
    num_bytes = num_bytes[order]
    end = num_bytes.cumsum() - offsets_from_sizes(sizes)[shard]
    return pa.table(
        {"shard": shard, "target": target, "start": end - num_bytes, "end": end}
    )


def _solve_transfer_flow(
    sizes: np.ndarray,
    capacities: np.ndarray,
    costs: np.ndarray,
    source_zones: np.ndarray,
    target_zones: np.ndarray,
) -> list[np.ndarray]:
    """Return the bytes retained per shard, sent per shard, moved per zone pair and received per shard."""
    node_counts = [len(sizes), len(capacities), *costs.shape]
    sources, targets, egress_nodes, ingress_nodes = np.split(
        np.arange(sum(node_counts)), np.cumsum(node_counts)[:-1]
    )
    arc_groups = [
        (sources[: len(targets)], targets[: len(sources)], 0),
        (sources, egress_nodes[source_zones], 0),
        (
            np.repeat(egress_nodes, len(ingress_nodes)),
            np.tile(ingress_nodes, len(egress_nodes)),
            costs.ravel(),
        ),
        (ingress_nodes[target_zones], targets, 0),
    ]
    arcs = Arcs(
        *map(
            np.concatenate, zip(*(np.broadcast_arrays(*group) for group in arc_groups))
        )
    )
    flow = solve_min_cost_flow(
        np.concatenate([sizes, -capacities, np.zeros(sum(costs.shape), np.int64)]), arcs
    )
    return np.split(flow, np.cumsum([len(tails) for tails, _, _ in arc_groups])[:-1])


def _align_intervals(
    left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split two lists of interval sizes with equal totals into common segments.

    Returns each segment's index in the left list, its index in the right list, and its size.
    """
    offset_arrays = offsets_from_sizes(left_sizes), offsets_from_sizes(right_sizes)
    breakpoints = np.union1d(*offset_arrays)
    left_idx, right_idx = (
        np.searchsorted(offsets, breakpoints[:-1], side="right") - 1
        for offsets in offset_arrays
    )
    return left_idx, right_idx, np.diff(breakpoints)
