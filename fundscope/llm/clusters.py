"""Deal texts to groups of a wanted size so that lexically similar ones meet.

A bounded sample gives the main directions in which term weights vary, and a
tree that halves the sample along them.  Every text then walks down the tree.
Many equal texts are spread evenly over the groups that their share fills.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = tuple[np.ndarray, np.ndarray]  # the distinct terms of a text and their weights

LEAST = 32  # a smaller sample has no direction of its own worth splitting by


@dataclass(frozen=True)
class Node:
    centre: np.ndarray
    direction: np.ndarray
    cut: float = 0.0
    below: Node | None = None
    above: Node | None = None
    first: int = 0  # a leaf: number of its first group,
    groups: int = 1  # how many it has,
    ranks: np.ndarray | None = None  # and where the sample lies along its direction

    def along(self, points: np.ndarray) -> np.ndarray:
        # Equal texts must get equal values, whatever stands beside them in the matrix.
        return np.round((points - self.centre) @ self.direction, 4)


def main_directions(texts: list[Weights], terms: int, count: int = 16, rounds: int = 6) -> np.ndarray:
    """A ``terms`` x ``count`` basis of the directions in which the texts differ most."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t, _ in texts])
    term = np.concatenate([t for t, _ in texts])
    weight = np.concatenate([w / (np.linalg.norm(w) or 1) for _, w in texts])
    basis = np.random.default_rng(0).standard_normal((terms, count)).astype(np.float32)
    for _ in range(rounds):
        seen = [np.bincount(owner, weight * basis[term, d], len(texts)) for d in range(count)]
        basis = np.stack([np.bincount(term, weight * s[owner], terms) for s in seen], axis=1)
        basis = np.linalg.qr(basis)[0].astype(np.float32)
    return basis


def points(texts: list[Weights], basis: np.ndarray) -> np.ndarray:
    """The texts as unit vectors in ``basis``; one without weights is 0."""
    found = np.array([w @ basis[t] for t, w in texts], np.float32).reshape(len(texts), basis.shape[1])
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def grow(sample: np.ndarray, groups: int, first: int = 0) -> Node:
    """A tree that deals what ``sample`` stands for to ``groups`` groups of about equal size."""
    centre = sample.mean(axis=0)
    spread = sample - centre
    node = Node(centre, np.linalg.eigh(spread.T @ spread)[1][:, -1])
    along = node.along(sample)
    ranks = np.sort(along)
    cut = ranks[len(ranks) * (groups // 2) // groups]
    below = along < cut
    left = min(groups - 1, round(groups * below.mean()))
    if groups == 1 or len(sample) < LEAST or not left:
        return Node(centre, node.direction, first=first, groups=groups, ranks=ranks)
    return Node(
        centre, node.direction, cut, grow(sample[below], left, first), grow(sample[~below], groups - left, first + left)
    )


def deal(node: Node, found: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The group of each point.  ``chance``, from 0 to below 1, decides between groups that suit it equally."""
    along = node.along(found)
    if node.ranks is not None:
        low, high = (np.searchsorted(node.ranks, along, side) for side in ("left", "right"))
        place = (low + (high - low + 1) * chance) / (len(node.ranks) + 1)
        return node.first + np.minimum((place * node.groups).astype(np.int64), node.groups - 1)
    below = along < node.cut
    out = np.empty(len(found), np.int64)
    for side, child in ((below, node.below), (~below, node.above)):
        if side.any():
            out[side] = deal(child, found[side], chance[side])
    return out
