"""Build a trie from a bounded run of sorted paths using union-find, within a single task.

Adjacent paths are connected by an edge whose depth is the length of their longest common prefix.
When edges are processed deepest first, the connected components at each depth are the trie nodes at
that depth, and every union adds a branch.

Nodes on a run's first and last paths may have members in other runs, so they stay open. Their
subtrees are contracted into partial aggregates on those two paths, which then represent the run.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise
from operator import xor
from typing import NamedTuple

KEY_BYTES = 16


class Tally(NamedTuple):
    """A partial aggregate for a node: its minimum conversation id and sums over its subtree."""

    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int

    def merged(self, other: "Tally") -> "Tally":
        """Combine two tallies, taking the minimum id and summing the counts."""
        return Tally(
            min(self[0], other[0]), *(a + b for a, b in zip(self[1:], other[1:]))
        )


class Path(NamedTuple):
    """Consecutive turns below a node at depth `top`, which is level 0 of the path.

    `keys` holds that node's id followed by one key per turn; a node's id is the XOR of all entries
    down to its level. `tallies` pairs levels with the path's contribution to the node at each.
    """

    top: int
    keys: bytes
    lengths: list[int]
    tallies: list[tuple[int, Tally]]

    @classmethod
    def from_row(cls, row: dict) -> "Path":
        """Build a path from an Arrow row converted to a dict."""
        tallies = [
            (entry["level"], Tally(**entry["tally"])) for entry in row["tallies"]
        ]
        return cls(row["top"], row["keys"], row["lengths"], tallies)

    def node_ids(self) -> list[bytes]:
        """Return the node id at each level."""
        starts = range(0, len(self.keys), KEY_BYTES)
        keys = (
            int.from_bytes(self.keys[start : start + KEY_BYTES], "big")
            for start in starts
        )
        return [node_id.to_bytes(KEY_BYTES, "big") for node_id in accumulate(keys, xor)]


class Node(NamedTuple):
    """A fully aggregated trie node. `parent_conv_id` is None while its parent is open."""

    node_id: bytes
    depth: int
    n_tokens: int
    tally: Tally
    parent_id: bytes | None = None
    parent_conv_id: int | None = None


class Forest:
    """The tries for a sorted run of paths, one per level-0 node.

    A path of `band_turns` turns continues in another path, which determines whether it ends in a
    leaf. If `whole` is true, there are no other runs and no node stays open.
    """

    def __init__(self, paths: list[Path], band_turns: int, whole: bool) -> None:
        self._paths, self._band_turns = paths, band_turns
        self._ids = [path.node_ids() for path in paths]
        self._leaders = list(range(len(paths)))
        self._open = {} if whole else {0: [], len(paths) - 1: []}

    def closed_nodes(self) -> Iterator[list[Node]]:
        """Yield the nodes fully contained in this run, one level at a time, deepest first."""
        edges = defaultdict(list)
        tallies_by_level = defaultdict(list)
        for left, (left_ids, right_ids) in enumerate(pairwise(self._ids)):
            edges[_common_prefix_length(left_ids, right_ids) - 1].append(left)
        for path_idx, path in enumerate(self._paths):
            for level, tally in path.tallies:
                tallies_by_level[level].append((path_idx, tally))

        children = {}
        for level in range(max(tallies_by_level), -1, -1):
            for left in edges[level]:
                self._leaders[self._find(left + 1)] = self._find(left)
            child_tallies = [
                (path, node.tally._replace(n_children=1))
                for path, node in children.items()
            ]
            components = self._by_component(tallies_by_level[level] + child_tallies)
            for path, open_tallies in self._open.items():
                if tally := components.pop(self._find(path), None):
                    open_tallies.append((level, tally))
            yield [
                self._adopted(node, path, level, components)
                for path, node in children.items()
            ]
            children = {
                path: self._close(path, level, tally)
                for path, tally in components.items()
            }
        yield list(children.values())

    def contracted(self) -> list[Path]:
        """Return the paths with open nodes, which summarise the run. Call after `closed_nodes`."""
        return [
            self._paths[path_idx]._replace(tallies=tallies)
            for path_idx, tallies in self._open.items()
        ]

    def _find(self, path_idx: int) -> int:
        parents = self._leaders
        while parents[path_idx] != path_idx:
            parents[path_idx] = parents[parents[path_idx]]
            path_idx = parents[path_idx]
        return path_idx

    def _by_component(self, tallies: list[tuple[int, Tally]]) -> dict[int, Tally]:
        totals = {}
        for path_idx, tally in tallies:
            root = self._find(path_idx)
            totals[root] = totals[root].merged(tally) if root in totals else tally
        return totals

    def _close(self, path_idx: int, level: int, tally: Tally) -> Node:
        n_tokens = self._paths[path_idx].lengths[level - 1] if level else 0
        is_leaf = not tally.n_children and level < self._band_turns
        node_tally = tally.merged(
            Tally(tally.conv_id, 0, 0, is_leaf, (tally.n_convs - 1) * n_tokens)
        )
        return Node(
            self._ids[path_idx][level],
            self._paths[path_idx].top + level,
            n_tokens,
            node_tally,
        )

    def _adopted(
        self, child: Node, path_idx: int, level: int, closed_tallies: dict[int, Tally]
    ) -> Node:
        parent = closed_tallies.get(self._find(path_idx))
        return Node(*child[:4], self._ids[path_idx][level], parent and parent.conv_id)


def _common_prefix_length(left: list, right: list) -> int:
    mismatches = (idx for idx, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
