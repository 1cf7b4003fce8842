"""Partition a small adjacency graph into connected regions of balanced weight, each around a seed node.

Regions grow from their seeds by multi-source Dijkstra, and each node joins the first region to reach it. Starting
distance offsets are adjusted iteratively to shrink overweight regions and expand underweight ones. Boundary nodes
are then reassigned one at a time, as long as this improves the balance without disconnecting a region.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

Point = tuple[float, float]

_TOLL_ROUNDS = 60
_STEP_GROWTH, _STEP_AFTER_OVERSHOOT = 1.2, 0.5


class AdjacencyGraph:
    """Undirected graph of adjacent areas. A missing position is imputed as the mean of the nearest positioned neighbours."""

    def __init__(
        self, edges: Iterable[tuple[str, str]], positions: Mapping[str, Point]
    ):
        self.neighbours = defaultdict(list)
        for u, v in sorted(edges):
            self.neighbours[u].append(v)
            self.neighbours[v].append(u)
        self.positions, frontier = dict(positions), positions
        while frontier:
            next_nodes = {
                node for parent in frontier for node in self.neighbours[parent]
            } - self.positions.keys()
            neighbour_positions = {
                node: [
                    self.positions[n] for n in self.neighbours[node] if n in frontier
                ]
                for node in next_nodes
            }
            frontier = {
                node: tuple(np.mean(points, axis=0).tolist())
                for node, points in neighbour_positions.items()
            }
            self.positions |= frontier

    def seats(self, centres: Sequence[Point]) -> list[str]:
        """Select the nearest unused node as the seed for each centre in turn, stopping if no nodes remain."""
        available, seeds = set(self.positions), []
        for centre in centres[: len(available)]:
            seeds.append(
                min(
                    available,
                    key=lambda node: (math.dist(centre, self.positions[node]), node),
                )
            )
            available.remove(seeds[-1])
        return seeds

    def grow(self, seeds: Sequence[str], offsets: Sequence[float]) -> dict[str, int]:
        """Return the region index of every node reachable from a seed."""
        regions = {}
        seed_regions = {seed: region for region, seed in enumerate(seeds)}
        heap = sorted(
            (offset, seed, seed_regions[seed]) for offset, seed in zip(offsets, seeds)
        )
        while heap:
            distance, node, region = heapq.heappop(heap)
            if node not in regions and seed_regions.get(node, region) == region:
                regions[node] = region
                for neighbour in self.neighbours[node]:
                    if neighbour not in regions:
                        edge_length = math.dist(
                            self.positions[node], self.positions[neighbour]
                        )
                        heapq.heappush(
                            heap, (distance + edge_length, neighbour, region)
                        )
        return regions

    def stays_connected(self, regions: Mapping[str, int], removed_node: str) -> bool:
        """Return whether the region containing `removed_node` remains connected without it."""
        region_neighbours = [
            node
            for node in self.neighbours[removed_node]
            if regions[node] == regions[removed_node]
        ]
        visited, stack = {removed_node, *region_neighbours[:1]}, region_neighbours[:1]
        while stack:
            unvisited = {
                n
                for n in self.neighbours[stack.pop()]
                if regions[n] == regions[removed_node]
            } - visited
            visited |= unvisited
            stack += unvisited
        return visited.issuperset(region_neighbours)


def build_balanced_regions(
    graph: AdjacencyGraph,
    seeds: Sequence[str],
    weights: Mapping[str, float],
    tolerance: float,
) -> dict[str, int]:
    """Return regions whose `weights` each sum to 1 within an RMS error of `tolerance`, or the best partition found."""

    def compute_excess(regions: Mapping[str, int]) -> np.ndarray:
        return (
            np.bincount(
                list(regions.values()),
                [weights.get(node, 0) for node in regions],
                len(seeds),
            )
            - 1
        )

    def compute_rmse(regions: Mapping[str, int]) -> float:
        return float(np.sqrt(np.mean(compute_excess(regions) ** 2)))

    offsets = np.zeros(len(seeds))
    step_sizes = np.ones(len(seeds))
    previous_excess = np.zeros(len(seeds))
    best = regions = graph.grow(seeds, offsets)
    for _ in range(_TOLL_ROUNDS):
        if compute_rmse(best) <= tolerance:
            return best
        excess = compute_excess(regions)
        step_sizes *= np.where(
            excess * previous_excess < 0, _STEP_AFTER_OVERSHOOT, _STEP_GROWTH
        )
        offsets = offsets + step_sizes * excess.clip(-1, 1)
        previous_excess = excess
        regions = graph.grow(seeds, offsets.tolist())
        best = min(best, regions, key=compute_rmse)

    while compute_rmse(best) > tolerance:
        excess = compute_excess(best)
        movable = [node for node in best if weights.get(node) and node not in seeds]
        moves = {
            (node, best[neighbour])
            for node in movable
            for neighbour in graph.neighbours[node]
        }
        gains = sorted(
            ((excess[best[n]] - excess[target] - weights[n]) * weights[n], n, target)
            for n, target in moves
        )[::-1]
        move = next(
            (
                (n, target)
                for gain, n, target in gains
                if gain > 1e-9 and graph.stays_connected(best, n)
            ),
            None,
        )
        if move is None:
            break
        best[move[0]] = move[1]
    return best
