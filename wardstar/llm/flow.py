"""Plan shard rebalancing with minimal data movement by solving a minimum-cost flow problem."""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from wardstar.errors import ConfigError


class Transfer(NamedTuple):
    """A transfer of `size` bytes from shard `old` to shard `new`. No data moves if `old == new`."""

    old: int
    new: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda _: 0,
) -> list[Transfer]:
    """Return transfers that minimize total bytes moved, breaking ties by least cross-zone traffic.

    Moved bytes are routed through one hub node per zone, so the number of arcs is linear rather
    than quadratic in the number of shards.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ConfigError(
            f"{sum(sizes.values())} bytes don't fit capacities of {sum(capacities)} in all"
        )
    network = _MinCostFlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.connect("source", ("old", shard), capacity=size)
        network.connect(("old", shard), ("new", shard))
        network.connect(("old", shard), ("hub", zone_of(shard)), cost=2)
    for shard, capacity in enumerate(capacities):
        network.connect(("hub", zone_of(shard)), ("new", shard))
        network.connect(("new", shard), "sink", capacity=capacity)
    for zone in dict.fromkeys(map(zone_of, [*sorted(sizes), *range(len(capacities))])):
        network.connect(("hub", zone), "backbone", cost=1)
        network.connect("backbone", ("hub", zone))

    network.fill("source", "sink")
    totals = defaultdict(int)
    for path, size in network.paths("source", "sink"):
        totals[path[0].head[1], path[-2].head[1]] += size
    return [Transfer(*shard_pair, size) for shard_pair, size in sorted(totals.items())]


@dataclass(eq=False)
class _Arc:
    head: Hashable
    capacity: float
    cost: int
    flow: int = 0
    back: "_Arc | None" = None


class _MinCostFlowNetwork:
    """Successive shortest path solver. Each phase augments all paths of equal cost and hop count."""

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: float = math.inf, cost: int = 0
    ) -> None:
        """Add an arc and its reverse residual arc."""
        arc = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, back=arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.back)

    def fill(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow from `source` to `sink` in place."""
        while sink in (distances := self._distances(source)):
            level_graph = {
                node: [
                    a
                    for a in self._arcs[node]
                    if distances.get(a.head) == (cost + a.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            for path, amount in _find_blocking_flow(
                level_graph, source, sink, lambda arc: arc.capacity - arc.flow
            ):
                for arc in path:
                    arc.flow += amount
                    arc.back.flow -= amount

    def paths(
        self, source: Hashable, sink: Hashable
    ) -> Iterator[tuple[list[_Arc], int]]:
        """Decompose the flow into (path, amount) pairs."""
        adjacency = {node: list(arcs) for node, arcs in self._arcs.items()}
        return _find_blocking_flow(adjacency, source, sink, lambda arc: arc.flow)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) to each reachable node in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self._arcs[node]:
                new_distance = cost + arc.cost, hops + 1
                if arc.flow < arc.capacity and new_distance < distances.get(
                    arc.head, (math.inf,)
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances


def _find_blocking_flow(
    adjacency: dict[Hashable, list[_Arc]],
    source: Hashable,
    sink: Hashable,
    capacity_of: Callable[[_Arc], float],
) -> Iterator[tuple[list[_Arc], int]]:
    """Yield augmenting paths in a DAG, each with its bottleneck capacity, until none remain."""
    residual = {
        arc: capacity_of(arc) for out_arcs in adjacency.values() for arc in out_arcs
    }
    path: list[_Arc] = []
    while path or adjacency.get(source):
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(residual[arc] for arc in path)
            for arc in path:
                residual[arc] -= bottleneck
            yield path, bottleneck
            path = []
        elif not adjacency[node]:
            residual[path.pop()] = 0
        elif residual[adjacency[node][-1]] > 0:
            path.append(adjacency[node][-1])
        else:
            adjacency[node].pop()
