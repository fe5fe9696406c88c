"""Minimum-cost flow solver for the transportation problem with capacity-constrained sinks."""

import numpy as np

_INFINITE_COST = 1 << 60


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the source-by-sink flow matrix that routes all supply at minimum total cost.

    ``costs[source, sink]`` is a non-negative integer cost per unit. Flow is augmented along successive shortest paths
    in the residual network, which may cancel earlier flow. A direct arc with the same cost as the last path is also a
    shortest path, so all such arcs are saturated at once. Few searches are needed when there are few distinct costs.
    """
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"Capacities of {capacities.sum()} in all can't hold {supplies.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    remaining_supply = supplies.astype(np.int64)
    remaining_capacity = capacities.astype(np.int64)
    path_cost = 0
    while True:
        for source in np.flatnonzero(
            (remaining_supply > 0) & (costs == path_cost).any(axis=1)
        ):
            available = remaining_capacity * (costs[source] == path_cost)
            added_flow = np.diff(
                np.minimum(np.cumsum(available), remaining_supply[source]), prepend=0
            )
            flow[source] += added_flow
            remaining_supply[source] -= added_flow.sum()
            remaining_capacity -= added_flow
        if not remaining_supply.any():
            return flow

        forward, backward = _shortest_path(
            flow, costs, remaining_supply > 0, remaining_capacity > 0
        )
        source, sink = forward[-1][0], forward[0][1]
        bottleneck = min(
            remaining_supply[source],
            remaining_capacity[sink],
            *(flow[arc] for arc in backward),
        )
        path_cost = 0
        for arcs, sign in ((forward, 1), (backward, -1)):
            for arc in arcs:
                flow[arc] += sign * bottleneck
                path_cost += sign * costs[arc]
        remaining_supply[source] -= bottleneck
        remaining_capacity[sink] -= bottleneck


def _shortest_path(
    flow: np.ndarray,
    costs: np.ndarray,
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
) -> tuple:
    """Find a shortest augmenting path with Bellman-Ford and return its forward and backward arcs, sink first."""
    source_dist = np.where(has_supply, 0, _INFINITE_COST)
    prev_sink = np.full(len(has_supply), -1)
    sink_dist = np.full(len(has_capacity), _INFINITE_COST)
    prev_source = np.full(len(has_capacity), -1)
    flow_arcs = list(zip(*np.nonzero(flow)))
    frontier = np.flatnonzero(has_supply)
    while len(frontier):
        new_dist = source_dist[frontier, None] + costs[frontier]
        closer = new_dist.min(axis=0) < sink_dist
        sink_dist[closer], prev_source[closer] = (
            new_dist.min(axis=0)[closer],
            frontier[new_dist.argmin(axis=0)][closer],
        )
        old_source_dist = source_dist.copy()
        for source, sink in flow_arcs:
            if sink_dist[sink] - costs[source, sink] < source_dist[source]:
                source_dist[source], prev_sink[source] = (
                    sink_dist[sink] - costs[source, sink],
                    sink,
                )
        frontier = np.flatnonzero(source_dist < old_source_dist)

    forward, backward = [], []
    sink = np.where(has_capacity, sink_dist, _INFINITE_COST).argmin()
    while sink >= 0:
        source = prev_source[sink]
        forward.append((source, sink))
        if (sink := prev_sink[source]) >= 0:
            backward.append((source, sink))
    return forward, backward
