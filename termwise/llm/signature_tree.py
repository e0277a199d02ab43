"""Find similar pairs among a bounded number of sets by dual traversal of a signature tree.

Each leaf represents one set as a bitmap of its tokens. Each internal node holds the bitwise OR of its
descendants' bitmaps and their size range. Together these give an upper bound on the overlap of any
two sets under a pair of nodes, so whole pairs of subtrees can be pruned at once. Every token has a
dedicated bit, which makes the bound exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from termwise.llm.words import offsets


@dataclass
class _Node:
    bitmap: int
    # Range of set sizes in this subtree. The upper bound counts only tokens shared with another set.
    least_size: int
    most_size: int
    # A representative set, and whether all sets in this subtree are known to be in its connected component.
    member: int
    is_connected: bool = True
    height: int = 0
    children: tuple[_Node, ...] = ()


class SignatureTree:
    """A set similarity self-join with a Jaccard threshold of `percent`, inclusive.

    `tokens` holds each set's sorted tokens (at least one) and may omit tokens unique to that set;
    `sizes` gives the full set sizes. Sets with the same value in `components` are already connected
    and are not compared. With `spanning`, each match also merges the components of its two sets, so
    the number of comparisons for a cluster of near-duplicates is roughly linear in its size.
    """

    def __init__(
        self,
        tokens: Sequence[np.ndarray],
        sizes: Sequence[int],
        components: Sequence[int],
        percent: int,
        spanning: bool,
    ) -> None:
        self._percent, self._spanning = percent, spanning
        component_roots: dict[int, int] = {}
        self._parents = [
            component_roots.setdefault(component, index)
            for index, component in enumerate(components)
        ]
        leaves = [
            _Node(bitmap, size, bitmap.bit_count(), index)
            for index, (bitmap, size) in enumerate(
                zip(_build_bitmaps(tokens), sizes, strict=True)
            )
        ]
        # Similar sets usually share their minimum token, and placing them next to each other keeps ancestor bitmaps sparse.
        self._leaves = sorted(
            leaves,
            key=lambda leaf: (
                int(tokens[self._parents[leaf.member]][0]),
                leaf.least_size,
            ),
        )

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and similarity of each matching pair while building the tree bottom-up."""
        level = self._leaves
        while len(level) > 1:
            parent_level = []
            for left, right in zip(level[::2], level[1::2], strict=False):
                yield from self._between(left, right)
                parent_level.append(self._parent_of(left, right))
            level = parent_level + level[2 * len(parent_level) :]

    def _between(self, left: _Node, right: _Node) -> Iterator[tuple[int, int, float]]:
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            if self._are_connected(a, b):
                continue
            overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_size, b.most_size)
            union = max(a.least_size, overlap) + max(b.least_size, overlap) - overlap
            if 100 * overlap < self._percent * union:
                continue
            if a.height < b.height:
                a, b = b, a
            if a.children:
                stack += [(child, b) for child in a.children]
                continue
            yield a.member, b.member, overlap / union
            if self._spanning:
                self._parents[self._root(a.member)] = self._root(b.member)

    def _parent_of(self, a: _Node, b: _Node) -> _Node:
        return _Node(
            bitmap=a.bitmap | b.bitmap,
            least_size=min(a.least_size, b.least_size),
            most_size=max(a.most_size, b.most_size),
            member=a.member,
            is_connected=self._are_connected(a, b),
            height=max(a.height, b.height) + 1,
            children=(a, b),
        )

    def _are_connected(self, a: _Node, b: _Node) -> bool:
        return (
            a.is_connected
            and b.is_connected
            and self._root(a.member) == self._root(b.member)
        )

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member


def _build_bitmaps(tokens: Sequence[np.ndarray]) -> Iterator[int]:
    """Yield each set as an integer bitmap, with one bit per token that occurs in more than one set."""
    _, inverse, counts = np.unique(
        np.concatenate(tokens), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_positions = np.cumsum(is_shared)
    for token_ids in np.split(
        inverse, offsets([len(set_tokens) for set_tokens in tokens])[1:-1]
    ):
        bits = np.zeros(bit_positions[-1] + 1, bool)
        bits[bit_positions[token_ids[is_shared[token_ids]]]] = True
        yield int.from_bytes(np.packbits(bits).tobytes())
