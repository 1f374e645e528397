"""Minimum-cost flow from text pools to source quotas, where each additional epoch over a pool costs more."""

from collections import deque
from collections.abc import Hashable, Iterator, Mapping

_START, _END = 0, 1


class _ResidualNetwork:
    """A residual network. Edge ``e ^ 1`` is the reverse of edge ``e``, so its residual capacity is the flow on ``e``."""

    def __init__(self, num_nodes: int) -> None:
        self.arcs_from = [[] for _ in range(num_nodes)]
        self.head, self.room = [], []

    def connect(self, tail: int, head: int, capacity: int) -> int:
        edge = len(self.head)
        self.arcs_from[tail].append(edge)
        self.arcs_from[head].append(edge ^ 1)
        self.head += [head, tail]
        self.room += [capacity, 0]
        return edge

    def _layers(self) -> dict[int, deque[int]]:
        """Build the BFS level graph, mapping each reachable node to its unsaturated edges into the next level."""
        level = {_START: 0}
        level_graph = {}
        queue = deque([_START])
        while queue:
            node = queue.popleft()
            level_graph[node] = deque()
            for edge in filter(self.room.__getitem__, self.arcs_from[node]):
                if self.head[edge] not in level:
                    level[self.head[edge]] = level[node] + 1
                    queue.append(self.head[edge])
                if level[self.head[edge]] > level[node]:
                    level_graph[node].append(edge)
        return level_graph

    def saturate(self) -> None:
        """Augment the current flow to a maximum flow using Dinic's algorithm."""
        while _END in (level_graph := self._layers()):
            path = []
            while path or level_graph[_START]:
                node = self.head[path[-1]] if path else _START
                if node == _END:
                    bottleneck = min(self.room[edge] for edge in path)
                    for edge in path:
                        self.room[edge] -= bottleneck
                        self.room[edge ^ 1] += bottleneck
                    path = []
                elif not level_graph[node]:
                    level_graph[self.head[path.pop() ^ 1]].popleft()
                elif self.room[level_graph[node][0]]:
                    path.append(level_graph[node][0])
                else:
                    level_graph[node].popleft()


def iter_cost_breakpoints(max_epochs: int) -> Iterator[int]:
    """Yield the epoch counts at which the cost per token rises: 1 to 8, then in increments of about 25%."""
    epochs = 0
    while epochs < max_epochs:
        epochs += max(1, epochs // 4)
        yield epochs


def route_tokens(
    pool_sizes: Mapping[Hashable, int],
    capacities: Mapping[tuple[Hashable, Hashable], int],
    quotas: Mapping[Hashable, int],
) -> dict[tuple[Hashable, Hashable], int]:
    """Return the token count per (pool, source) edge in the min-cost flow that fills the quotas as far as possible.

    ``pool_sizes`` gives each pool's distinct token count. Using a pool for k epochs costs its size times k squared,
    interpolated between the values of ``iter_cost_breakpoints``. This convex cost is modeled as supply edges of
    increasing cost. All other edges have zero cost, so an augmenting path costs the same as its supply edge, and
    successive shortest paths reduces to raising the supply capacity and running max flow at each breakpoint.
    """
    pool_nodes = {pool: 2 + i for i, pool in enumerate(pool_sizes)}
    source_nodes = {source: 2 + len(pool_sizes) + i for i, source in enumerate(quotas)}
    network = _ResidualNetwork(2 + len(pool_sizes) + len(quotas))
    supply_edges = {
        pool: network.connect(_START, node, 0) for pool, node in pool_nodes.items()
    }
    demand_edges = [
        network.connect(node, _END, quotas[source])
        for source, node in source_nodes.items()
    ]
    route_edges = {
        (pool, source): network.connect(
            pool_nodes[pool], source_nodes[source], capacity
        )
        for (pool, source), capacity in capacities.items()
    }
    max_outflow = dict.fromkeys(pool_sizes, 0)
    for (pool, _), capacity in capacities.items():
        max_outflow[pool] += capacity

    prev_epochs = 0
    for epochs in iter_cost_breakpoints(
        max(
            (
                -(-max_outflow[pool] // size)
                for pool, size in pool_sizes.items()
                if size
            ),
            default=0,
        )
    ):
        for pool, edge in supply_edges.items():
            network.room[edge] += (epochs - prev_epochs) * pool_sizes[pool]
        prev_epochs = epochs
        network.saturate()
        if not any(network.room[edge] for edge in demand_edges):
            break
    return {route: network.room[edge ^ 1] for route, edge in route_edges.items()}
