"""Compute per-source quotas for a data mix and allocate document capacity to fill them.

All functions operate on totals per source and per pattern, where a pattern is the set of sources that a
document belongs to.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

type Source = str | None
type Pattern = tuple[Source, ...]

# Number of times a pattern's marginal cost increases per epoch.
COST_STEPS_PER_EPOCH = 8


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at `max_epochs` times its size and redistributing the excess.

    Sources without a positive weight get a target of zero. Any budget above the sum of the caps is unallocated.
    """
    weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget = Fraction(budget)
    total_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        target = min(
            budget * weights[source] / total_weight, max_epochs * sizes[source]
        )
        targets[source], budget, total_weight = (
            float(target),
            budget - target,
            total_weight - weights[source],
        )
    return targets


def min_cost_max_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Compute each source's allocation from each of its patterns as a minimum-cost maximum flow.

    Supply enters a pattern through parallel arcs, one per cost step of each epoch. Arc k costs k per unit,
    so a pattern's marginal cost grows as it is repeated. Arcs from patterns to their sources have zero cost,
    and each source absorbs flow up to its quota.

    Uses the successive shortest path algorithm. Only the first arc of a path has a cost, so adding arcs in
    order of cost guarantees that every augmenting path is a shortest path.
    """
    graph = _ResidualGraph(quotas)
    for step in range(max_epochs * COST_STEPS_PER_EPOCH):
        for pattern, capacity in capacities.items():
            supply = (
                capacity * (step + 1) // COST_STEPS_PER_EPOCH
                - capacity * step // COST_STEPS_PER_EPOCH
            )
            while supply and (pushed_flow := graph.augment(pattern, supply)):
                supply -= pushed_flow
    return dict(graph.flows)


class _ResidualGraph:
    """Tracks the current flow from patterns to sources and the residual capacity."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.flows: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        self._unfilled = dict(quotas)
        # A source with no path to an unfilled quota can never regain one, so later searches skip it.
        self._dead_ends: set[Source] = set()

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path from `start` to an unfilled source, following reverse arcs at saturated sources."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source in visited or source in self._dead_ends:
                    continue
                extended_path = [*path, (pattern, source)]
                if self._unfilled.get(source):
                    return extended_path
                visited.add(source)
                queue.extend(
                    (supplier, extended_path) for supplier in self.flows[source]
                )
        self._dead_ends |= visited
        return []

    def augment(self, pattern: Pattern, supply: int) -> int:
        """Push up to `supply` units of flow along one augmenting path and return the amount pushed."""
        if not (path := self._path(pattern)):
            return 0
        reverse_arcs = [
            (supplier, source) for (_, source), (supplier, _) in pairwise(path)
        ]
        end_source = path[-1][1]
        amount = min(
            supply,
            self._unfilled[end_source],
            *(self.flows[source][supplier] for supplier, source in reverse_arcs),
        )
        self._unfilled[end_source] -= amount
        for supplier, source in path:
            self.flows[source][supplier] = self.flows[source].get(supplier, 0) + amount
        for supplier, source in reverse_arcs:
            self.flows[source][supplier] -= amount
            if not self.flows[source][supplier]:
                del self.flows[source][supplier]
        return amount
