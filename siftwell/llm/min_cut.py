"""Binary labelling of a small graph using a minimum cut."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximizes total gain minus the weight of the cut edges.

    A node's gain is its capacity from the source minus its capacity to the sink. `edges` are
    undirected (node, node, weight) tuples. Flow is pushed along shortest augmenting paths until none
    remain. The nodes still reachable from the source then form the source side of a minimum cut.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            path, visited = _find_augmenting_path(start, excess, residual, source_side)
            if path:
                _augment(path, excess, residual)
            else:
                # No later path can pass through these nodes, so they are never searched again.
                source_side.update(visited)
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], source_side: set[int]
) -> tuple[list[int], Iterable[int]]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            path = [node]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            return path[::-1], predecessors
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and neighbour not in source_side
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return [], predecessors


def _augment(
    path: list[int], excess: list[int], residual: list[dict[int, int]]
) -> None:
    edges = list(pairwise(path))
    flow = min(
        excess[path[0]],
        -excess[path[-1]],
        *(residual[tail][head] for tail, head in edges)
    )
    excess[path[0]] -= flow
    excess[path[-1]] += flow
    for tail, head in edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
