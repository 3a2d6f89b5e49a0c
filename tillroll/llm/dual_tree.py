"""Nearest entries for many points at once: a tree over the points meets a tree over the entries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Points of a leaf are at least as many and fewer than twice as many.
LEAF_SIZE = 64
#: Leaves compared with the entries near any of them at a time.
_LEAVES = 16


def node_bounds(size: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin and the last one ends; a node's halves are nodes of the next level."""
    return (np.arange((1 << level) + 1) * size) >> level


def leaf_level(size: int, leaf_size: int) -> int:
    return max(0, (size // leaf_size).bit_length() - 1)


def tree_order(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """An order in which every node is a run of points: each is halved along its widest dimension."""
    order = np.arange(len(points))
    for level in range(leaf_level(len(points), leaf_size)):
        bounds, now = node_bounds(len(points), level), points[order]
        width = np.maximum.reduceat(now, bounds[:-1]) - np.minimum.reduceat(now, bounds[:-1])
        node = np.repeat(np.arange(1 << level), np.diff(bounds))
        order = order[np.lexsort((now[np.arange(len(now)), width.argmax(1)[node]], node))]
    return order


class Tree:
    """Boxes, sums and sizes of the nodes of each level, over points that lie in `tree_order`."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points, self.depth = points, leaf_level(len(points), leaf_size)
        self.bounds = [node_bounds(len(points), level) for level in range(self.depth + 1)]
        starts = self.bounds[-1][:-1]
        self.low, self.high, self.sums = ([f.reduceat(points, starts)] for f in (np.minimum, np.maximum, np.add))
        for _ in range(self.depth):
            self.low.insert(0, np.minimum(self.low[0][::2], self.low[0][1::2]))
            self.high.insert(0, np.maximum(self.high[0][::2], self.high[0][1::2]))
            self.sums.insert(0, self.sums[0][::2] + self.sums[0][1::2])


def _spread(nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's two children with each of the other sides they are paired with, by child."""
    children = np.concatenate([2 * nodes, 2 * nodes + 1])
    order = np.argsort(children, kind="stable")
    return children[order], np.concatenate([others, others])[order]


def meet(points: Tree, entries: Tree) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Which entries can be nearest to which nodes of points.

    Both trees are walked down together. A pair of nodes is dropped if its least distance exceeds the greatest
    distance that the node of points has to another node of entries. A node of points left with one entry is
    settled: (level, nodes, places of their entries). The rest come as pairs of a leaf and an entry's node.
    """
    settled, level, depth = [], 0, 0
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        low, high, near_low, near_high = points.low[level][node], points.high[level][node], entries.low[depth][other], entries.high[depth][other]
        gap = np.maximum(0, np.maximum(near_low - high, low - near_high))
        reach = np.maximum(high - near_low, near_high - low)
        firsts = np.flatnonzero(np.diff(node, prepend=-1))
        nearest = np.minimum.reduceat((reach * reach).sum(1), firsts)
        near = (gap * gap).sum(1) <= np.repeat(nearest, np.diff(firsts, append=len(node)))
        node, other = node[near], other[near]
        choices = np.bincount(node, minlength=1 << level)[node]
        alone = (choices == 1) & (np.diff(entries.bounds[depth])[other] == 1)
        settled.append((level, node[alone], entries.bounds[depth][other[alone]]))
        node, other = node[~alone], other[~alone]
        if not len(node) or (level == points.depth and depth == entries.depth):
            return settled, node, other
        if depth < entries.depth:
            node, other = np.repeat(node, 2), (2 * other[:, None] + [0, 1]).ravel()
            depth += 1
        if level < points.depth:
            node, other = _spread(node, other)
            level += 1


def _compare_leaves(points: Tree, entries: np.ndarray, order: np.ndarray, starts: np.ndarray, leaf: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of undecided leaves and their nearest entries, by distances in whole numbers."""
    leaves, firsts = np.unique(leaf, return_index=True)
    firsts = np.append(firsts, len(leaf))
    for k in range(0, len(leaves), _LEAVES):
        part = leaves[k : k + _LEAVES]
        nodes = np.unique(other[firsts[k] : firsts[min(k + _LEAVES, len(leaves))]])
        near = np.sort(np.concatenate([order[starts[x] : starts[x + 1]] for x in nodes]))
        rows = np.concatenate([np.arange(points.bounds[-1][x], points.bounds[-1][x + 1]) for x in part])
        # Doubles hold these whole numbers exactly; a point's own length is the same for all entries.
        chosen = entries[near].astype(np.float64)
        apart = (chosen * chosen).sum(1) - 2 * (points.points[rows].astype(np.float64) @ chosen.T)
        yield rows, near[apart.argmin(1)]


def nearest_entries(points: Tree, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], list[tuple[np.ndarray, np.ndarray]]]:
    """Each point's nearest entry by squared distance, ties to the smaller number.

    Returns whole nodes as (level, nodes, entries) and single points as (rows, entries).
    """
    order = tree_order(entries, 1)
    tree = Tree(entries[order], 1)
    settled, leaf, other = meet(points, tree)
    return [(level, nodes, order[places]) for level, nodes, places in settled], list(_compare_leaves(points, entries, order, tree.bounds[-1], leaf, other))


def entry_sums(points: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry; settled nodes add their stored sums."""
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    settled, single = nearest_entries(points, entries)
    for level, nodes, found in settled:
        np.add.at(sums, found, points.sums[level][nodes])
        np.add.at(counts, found, np.diff(points.bounds[level])[nodes])
    for rows, found in single:
        by_entry = np.argsort(found, kind="stable")
        firsts = np.flatnonzero(np.diff(found[by_entry], prepend=-1))
        sums[found[by_entry][firsts]] += np.add.reduceat(points.points[rows[by_entry]], firsts)
        counts += np.bincount(found, minlength=len(entries))
    return sums, counts


def assign_points(points: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every point's nearest entry and its squared distance."""
    chosen = np.zeros(len(points.points), np.int64)
    settled, single = nearest_entries(points, entries)
    for level, nodes, found in settled:
        for node, entry in zip(nodes, found):
            chosen[points.bounds[level][node] : points.bounds[level][node + 1]] = entry
    for rows, found in single:
        chosen[rows] = found
    apart = points.points - entries[chosen]
    return chosen, (apart * apart).sum(1)
