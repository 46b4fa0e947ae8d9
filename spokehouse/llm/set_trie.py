"""A prefix tree of ordered, weighted token sets for set similarity search."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import repeat
from operator import sub
from typing import NamedTuple


class TokenSet(NamedTuple):
    """A set of ``size`` elements, where ``tokens`` lists those that may also occur in other sets.

    Tokens are sorted ascending, and one token can represent several elements: ``rests[i]`` is the total
    weight (element count) of ``tokens[i:]``. Sets with the same ``label`` are already in the same cluster.
    """

    label: int
    size: int
    tokens: Sequence[int]
    rests: Sequence[int]


@dataclass(slots=True)
class _Node:
    """A run of tokens shared by all sets in a subtree, with pruning bounds for those sets."""

    tokens: Sequence[int]
    longest_rest: int
    smallest_size: int
    common_label: int | None
    ending_here: list[TokenSet] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


class SetTrie:
    """An index of token sets, with a union-find structure tracking the clusters merged so far.

    Two sets are similar if their Jaccard similarity is at least ``threshold``.
    """

    def __init__(self, threshold: Fraction):
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._top: dict[int, _Node] = {}
        self._joined_to: dict[int, int] = {}

    def links(self) -> list[tuple[int, int]]:
        """Return ``(label, root)`` for each non-root label, where the root is its cluster's smallest label."""
        return [(label, self._class_of(label)) for label in self._joined_to]

    def add(self, token_set: TokenSet) -> None:
        children, offset = self._top, 0
        while offset < len(token_set.tokens):
            node = children.get(token_set.tokens[offset])
            if node is None:
                node = children[token_set.tokens[offset]] = _Node(
                    token_set.tokens[offset:], 0, token_set.size, token_set.label
                )
            self._split_where_different(node, token_set, offset)
            node.longest_rest = max(node.longest_rest, token_set.rests[offset])
            node.smallest_size = min(node.smallest_size, token_set.size)
            if self._class_of(node.common_label) != self._class_of(token_set.label):
                node.common_label = None
            children = node.children
            offset = offset + len(node.tokens)
        node.ending_here.append(token_set)

    def join_similar(self, probe: TokenSet) -> None:
        """Merge the probe's cluster with the cluster of every similar indexed set."""
        for match in self.similar(probe):
            smaller_root, larger_root = sorted(
                (self._class_of(probe.label), self._class_of(match.label))
            )
            self._joined_to[larger_root] = smaller_root

    def similar(self, probe: TokenSet) -> Iterator[TokenSet]:
        """Yield the indexed sets that are similar to the probe and not already in its cluster when visited.

        The overlap with a node's tokens is computed once for its whole subtree. A subtree is pruned
        if the remaining suffix of its sets or of the probe is too short to reach the required overlap,
        or if all its sets are already in the probe's cluster.
        """
        suffix_weights = [*probe.rests, 0]
        weights = dict(zip(probe.tokens, map(sub, suffix_weights, suffix_weights[1:])))
        probe_root = self._class_of(probe.label)
        stack = [(node, 0) for node in self._top.values()]
        while stack:
            node, overlap = stack.pop()
            if self._class_of(node.common_label) == probe_root:
                continue
            max_remaining = min(
                node.longest_rest,
                suffix_weights[bisect_left(probe.tokens, node.tokens[0])],
            )
            if not self._suffices(
                overlap + max_remaining, probe.size + node.smallest_size
            ):
                continue
            overlap += sum(map(weights.get, node.tokens, repeat(0)))
            for candidate in node.ending_here:
                if self._class_of(candidate.label) != probe_root and self._suffices(
                    overlap, probe.size + candidate.size
                ):
                    yield candidate
                    probe_root = self._class_of(probe_root)
            stack.extend(zip(node.children.values(), repeat(overlap)))

    def _suffices(self, overlap: int, total_size: int) -> bool:
        return self._per_overlap * overlap >= self._per_size * total_size

    def _class_of(self, label: int | None) -> int | None:
        root = label
        while root in self._joined_to:
            root = self._joined_to[root]
        if root != label:
            self._joined_to[label] = root
        return root

    @staticmethod
    def _split_where_different(node: _Node, token_set: TokenSet, offset: int) -> None:
        """Split ``node`` after its common prefix with ``token_set.tokens[offset:]``."""
        next_tokens = token_set.tokens[offset : offset + len(node.tokens)]
        if next_tokens == node.tokens:
            return
        prefix_len = next(
            (i for i, token in enumerate(next_tokens) if token != node.tokens[i]),
            len(next_tokens),
        )
        prefix_weight = token_set.rests[offset] - sum(
            token_set.rests[offset + prefix_len : offset + prefix_len + 1]
        )
        child = replace(
            node,
            tokens=node.tokens[prefix_len:],
            longest_rest=node.longest_rest - prefix_weight,
        )
        node.tokens, node.ending_here, node.children = (
            node.tokens[:prefix_len],
            [],
            {child.tokens[0]: child},
        )
