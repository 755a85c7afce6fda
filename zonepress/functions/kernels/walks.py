"""Exact branch-and-bound search for the longest walks within a strongly connected component of documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Generator, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from math import inf

import pyarrow as pa

WALKS_PER_BATCH = 2_000
# The bounds cache is cleared once its keys hold more than this many document IDs. This affects only run time.
REMEMBERED_DOCUMENTS = 2**19

Successors = Mapping[int, list[int]]
# A walk's current node and the visited nodes that block it. Together they fully determine how it can be extended.
SearchState = tuple[int, frozenset[int]]


def walks_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``ids`` of the longest walks for each row of component ``steps``, shard ``share`` and ``n_shares``.

    A step is ``(via, hinweis, gain)``. The gain is the depth that a path adds by exiting the component at ``via``. If it
    is still unknown, the longest walks to that document are also emitted, since any of them may turn out to be optimal.
    """
    shards = (
        shard
        for batch in batches
        for row in range(len(batch))
        for shard in batch.slice(row, 1).to_pylist()
    )
    for walks in batched(
        (walk for shard in shards for walk in _iter_shard_walks(**shard)),
        WALKS_PER_BATCH,
    ):
        yield pa.record_batch({"ids": pa.array(walks, pa.list_(pa.int64()))})


def _iter_shard_walks(
    steps: list[dict], share: int, n_shares: int
) -> Iterator[list[int]]:
    successors = defaultdict(list)
    for step in steps:
        successors[step["via"]].append(step["hinweis"])
    known_gains = {
        step["via"]: step["gain"] for step in steps if step["gain"] is not None
    }
    gain_maps = [
        known_gains,
        *({exit_node: 0} for exit_node in successors.keys() - known_gains.keys()),
    ]
    for source in sorted(successors)[share::n_shares]:
        for gains in gain_maps:
            yield from find_longest_walks(source, successors, gains)


def find_longest_walks(
    source: int, successors: Successors, gains: Mapping[int, int]
) -> Iterator[list[int]]:
    """Yield all simple paths from ``source`` that end at a node in ``gains`` and maximise length plus that node's gain.

    Each pass explores only branches whose upper bound reaches ``target``. If no walk does, the best depth found or
    pruned becomes the next target. Branches bounded below the optimum are never explored, and ties are never buffered.
    """
    target = inf
    bounds = _UpperBounds(successors, gains)
    while target >= 0:
        best = yield from _search_to_depth(target, source, bounds)
        target = -inf if best == target else best


class _UpperBounds:
    """Upper bounds on the depth that a walk can still gain, memoized by search state.

    Counting reachable nodes overestimates when branches are mutually exclusive. However, walks that diverge and rejoin
    share a search state, so the bound found by exploring one of them applies to all the others.
    """

    def __init__(self, successors: Successors, gains: Mapping[int, int]):
        self.successors = successors
        self.gains = gains
        self._learned = {}
        self._n_documents = 0

    def look_from(
        self, start: int, visited: Container[int]
    ) -> tuple[SearchState, float]:
        """Return the search state at ``start`` and its upper bound.

        On a cache miss, assume that the walk visits every reachable node and ends at the one with the highest gain.
        """
        reachable = {start}
        stack = [start]
        blocking = set()
        while stack:
            for node in self.successors[stack.pop()]:
                if node in visited:
                    blocking.add(node)
                elif node not in reachable:
                    reachable.add(node)
                    stack.append(node)
        if (state := (start, frozenset(blocking))) in self._learned:
            return state, self._learned[state]
        return state, len(reachable) - 1 + max(
            self.gains.get(node, -inf) for node in reachable
        )

    def learn(self, state: SearchState, upper_bound: float) -> None:
        if self._n_documents > REMEMBERED_DOCUMENTS:
            self._learned, self._n_documents = {}, 0
        if state not in self._learned:
            self._n_documents += 1 + len(state[1])
        self._learned[state] = upper_bound


@dataclass(slots=True)
class _SearchFrame:
    """A DFS stack frame: a node's unexplored successors (``options``) and the ``best`` depth found or pruned below it."""

    options: list[int]
    is_fork: bool = False
    best: float = -inf
    outlook: SearchState | None = None


def _search_to_depth(
    target: float, source: int, bounds: _UpperBounds
) -> Generator[list[int], None, float]:
    """Yield the walks of depth ``target``, which no walk may exceed, and return the best depth found or pruned."""
    walk, stack = {}, [_SearchFrame([source])]
    while (frame := stack[-1]).options or walk:
        if not frame.options:
            stack.pop()
            walk.popitem()
            stack[-1].best = max(stack[-1].best, frame.best)
            if frame.outlook:
                bounds.learn(frame.outlook, frame.best - len(walk))
            continue
        node = frame.options.pop()
        state, upper_bound = (
            bounds.look_from(node, walk) if frame.is_fork else (None, inf)
        )
        if len(walk) + upper_bound < target:
            frame.best = max(frame.best, len(walk) + upper_bound)
            continue
        walk[node] = None
        if (depth := len(walk) - 1 + bounds.gains.get(node, -inf)) == target:
            yield list(walk)
        unvisited = [
            successor for successor in bounds.successors[node] if successor not in walk
        ]
        stack.append(_SearchFrame(unvisited, len(unvisited) > 1, depth, state))
    return frame.best
