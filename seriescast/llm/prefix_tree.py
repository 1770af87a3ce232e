"""A trie of sorted sets that supports batched search for sets meeting a Jaccard similarity threshold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from seriescast.llm.texts import lengths_to_offsets

# Maximum edge length, so that pruning bounds are checked frequently along the tail of a long set.
_EDGE_TOKENS = 512
# Maximum number of cells in the token-by-probe membership matrix.
_TABLE_CELLS = 2**24


@dataclass
class _Node:
    """A trie node whose incoming ``edge`` ends at ``depth`` tokens from the root.

    Sets in its subtree have between ``shortest`` and ``longest`` tokens.
    """

    edge: np.ndarray
    depth: int
    shortest: int
    longest: int
    ending: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A trie that stores non-empty sorted sets as paths from the root. Sets with a common prefix share edges."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._tokens, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(
            ranks, lengths_to_offsets([len(tokens) for tokens in sets])[1:-1]
        )
        order = sorted(
            range(len(sets)), key=lambda set_idx: paths[set_idx].astype(">u4").tobytes()
        )
        paths = [paths[set_idx] for set_idx in order]
        sizes = [len(path) for path in paths]
        prefix_lengths = [
            _common_prefix_length(path, next_path)
            for path, next_path in pairwise(paths)
        ]

        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(paths), 0)]
        while stack:
            siblings, start, end, depth = stack.pop()
            split_points = [
                i + 1 for i in range(start, end - 1) if prefix_lengths[i] == depth
            ]
            for low, high in pairwise([start, *split_points, end]):
                node_depth = min(
                    sizes[low], depth + _EDGE_TOKENS, *prefix_lengths[low : high - 1]
                )
                node = _Node(
                    paths[low][depth:node_depth],
                    node_depth,
                    min(sizes[low:high]),
                    max(sizes[low:high]),
                )
                node.ending = [
                    order[i] for i in range(low, high) if sizes[i] == node_depth
                ]
                siblings.append(node)
                if low + len(node.ending) < high:
                    stack.append(
                        (node.children, low + len(node.ending), high, node_depth)
                    )

    def similar(
        self, probes: Sequence[np.ndarray], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for matches with a Jaccard similarity of at least ``percent``%."""
        batch_size = max(1, _TABLE_CELLS // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            for set_idx, matches in self._traverse(
                probes[start : start + batch_size], percent
            ):
                yield set_idx, start + matches

    def _traverse(
        self, probes: Sequence[np.ndarray], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Search depth-first, computing each probe's overlap with a prefix once and reusing it for the whole subtree.

        Additional overlap is bounded by the shorter of two suffixes: the probe's tokens after the prefix's last token,
        and the rest of the subtree's longest set. Probes that cannot reach the threshold are pruned from the subtree.
        """
        sizes = np.array([len(probe) for probe in probes])
        tokens = np.concatenate(probes)
        probe_idx = np.arange(len(probes)).repeat(sizes)
        vocab_size = len(self._tokens)
        ranks = np.minimum(self._tokens.searchsorted(tokens), vocab_size - 1)
        in_vocab = self._tokens[ranks] == tokens
        ranks = ranks[in_vocab]
        probe_idx = probe_idx[in_vocab]
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[ranks, probe_idx] = True
        keys = probe_idx * vocab_size + ranks
        ends = np.bincount(probe_idx, minlength=len(probes)).cumsum()

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int16)[active]
            )
            probe_remaining = ends[active] - keys.searchsorted(
                active * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                probe_remaining, node.longest - node.depth
            )
            min_union = sizes[active] + np.maximum(
                node.shortest - max_overlap, node.depth - overlap
            )
            can_match = 100 * max_overlap >= percent * min_union
            active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                continue
            if node.ending and len(
                matches := active[
                    100 * overlap >= percent * (sizes[active] + node.depth - overlap)
                ]
            ):
                yield from ((set_idx, matches) for set_idx in node.ending)
            stack += [(child, active, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
