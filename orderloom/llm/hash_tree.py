"""Immutable Merkle trees, made persistent by path copying (Driscoll et al., JCSS 1989).

Updating a leaf returns a new version of the tree. Only that leaf's ancestors are copied; all other
nodes are shared with the previous version, which is left unchanged.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple, Self

DIGEST_CHARS = 64

# Inclusion proof: the concatenated (left, right) sibling digests at each level, from node to root.
Proof = list[tuple[str, str]]


class Node(NamedTuple):
    """A node with a hex SHA-256 digest. Leaves and stubs for external subtrees have no children."""

    digest: str
    children: tuple[Self, ...] = ()

    @classmethod
    def above(cls, children: tuple[Self, ...]) -> Self:
        """Create a parent node by hashing the concatenated hex digests of `children`."""
        joined = "".join([child.digest for child in children])
        return cls(sha256(joined.encode()).hexdigest(), children)

    def with_leaf(self, path: Sequence[int], digest: str) -> Self:
        """Return a new tree with the leaf at `path`, a sequence of child indices, set to `digest`."""
        if not path:
            return Node(digest)
        index, children = path[0], self.children
        updated_child = children[index].with_leaf(path[1:], digest)
        return Node.above((*children[:index], updated_child, *children[index + 1 :]))

    def lineage(self, path: Iterable[int]) -> list[str]:
        """Return the digests from the end of `path` up to this node."""
        nodes = [self]
        for index in path:
            nodes.append(nodes[-1].children[index])
        return [node.digest for node in reversed(nodes)]

    def proofs(self, node_proof: Proof) -> Iterator[Proof]:
        """Yield each leaf's inclusion proof from left to right, given this node's proof."""
        if not self.children:
            yield node_proof
        joined = "".join([child.digest for child in self.children])
        for index, child in enumerate(self.children):
            siblings = (
                joined[: index * DIGEST_CHARS],
                joined[(index + 1) * DIGEST_CHARS :],
            )
            yield from child.proofs([siblings, *node_proof])

    def grafted(self, proof: Proof) -> Self:
        """Rebuild the root from this node and its proof, using stub nodes for the siblings."""
        node = self
        for left, right in proof:
            node = Node.above((*_make_stub_nodes(left), node, *_make_stub_nodes(right)))
        return node


def grow(digests: Iterable[str], arity: int, levels: int) -> Node:
    """Build a tree of height `levels` from leaf digests. A level's last node may have as few as one child."""
    nodes = [Node(digest) for digest in digests]
    for _ in range(levels):
        nodes = [Node.above(children) for children in batched(nodes, arity)]
    (root,) = nodes
    return root


def tree_height(n_leaves: int, arity: int) -> int:
    """Return the number of levels needed to reduce the leaves to a single root."""
    levels = 0
    while arity**levels < n_leaves:
        levels += 1
    return levels


def path_from_proof(proof: Proof) -> list[int]:
    """Return the child indices that lead from the root to the node with this proof."""
    return [len(left) // DIGEST_CHARS for left, _ in reversed(proof)]


def _make_stub_nodes(digests: str) -> list[Node]:
    starts = range(0, len(digests), DIGEST_CHARS)
    return [Node(digests[start : start + DIGEST_CHARS]) for start in starts]
