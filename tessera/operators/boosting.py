"""Gradient-boosted trees for several settings and folds, all trained in the same passes over the rows.

Each fit grows its trees level by level. For a level it needs sums over the rows in every open
leaf: gradient, curvature and count for each bin of each column. A pass over the rows gives
these sums for the current level of all fits at once; only sums leave the executors. Of two leaves
from one split only the smaller is summed up; the other has what is left of their parent. Between
passes the executors keep the rows as arrays, with the scores reached so far. Training
rows that fit in one task are sent there instead, one task for each fit; it runs the same steps
on the same sums, so the trees are the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tessera.operators.layers import work_root

#: Bins of a column: 0 for a missing value, then the value's range.
BINS = 32
#: Rows that are sent whole to a task, a few MB.
TASK_ROWS = 1 << 17
#: Rows that are kept together between passes, at most.
BLOCK_ROWS = 1 << 18
#: Rounds after which the rows are stored with the scores reached so far.
STORE_EVERY = 25
_ROWS_AT_ONCE = 1 << 14


@dataclass
class Tree:
    """Nodes in breadth-first order, the children of n at 2n + 1 and 2n + 2. A column of -1 marks a leaf.

    ``left`` tells for each node which bins of its column go to the left.
    """

    column: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        n = (2 << depth) - 1
        return cls(np.full(n, -1), np.zeros((n, BINS), bool), np.zeros(n))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``bins``."""
        nodes, inner = np.arange(len(self.column))[:, None], self.column[:, None] >= 0
        following = np.where(inner, 2 * nodes + 2 - self.left, nodes).ravel()
        column = np.maximum(self.column, 0)
        node, rows, values = np.zeros(len(bins), np.int64), np.arange(len(bins)) * bins.shape[1], bins.ravel()
        last = int(np.flatnonzero(inner).max(initial=-1))
        for _ in range((last + 1).bit_length()):  # the levels that have inner nodes
            node = following.take(node * BINS + values.take(rows + column.take(node)))
        return node


@dataclass
class Fit:
    """One model in training: its settings, the fold it leaves out (None: it uses all rows) and its trees.

    The last ``unordered`` columns hold values without an order; a split takes one of them apart from the rest.
    """

    step: float
    depth: int
    without: int | None = None
    rounds: int = 200
    least_rows: int = 20
    unordered: int = 0
    trees: list[Tree] = field(default_factory=list)
    tree: Tree | None = None
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    parents: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.tree = self.tree or Tree.of_depth(self.depth)

    @property
    def done(self) -> bool:
        return len(self.trees) >= self.rounds

    def asked(self) -> Fit:
        """What a task needs for ``sums``: the tree, and of the open leaves those that must be summed up."""
        return replace(self, trees=[], parents={}, open=np.array([n for n in self.open if n not in self.parents], np.int64))

    def sums(self, bins: np.ndarray, label: np.ndarray, fold: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Gradient, curvature and count by open leaf, column and bin."""
        width, unused = bins.shape[1], len(self.open)
        place = np.full(len(self.tree.column), unused)
        place[self.open] = np.arange(unused)
        found = np.zeros((3, width, unused * BINS))
        for at in range(0, len(bins), _ROWS_AT_ONCE):
            part = slice(at, at + _ROWS_AT_ONCE)
            own = place.take(self.tree.leaves(bins[part]))
            if self.without is not None:
                own[fold[part] == self.without] = unused
            rows = np.flatnonzero(own < unused)
            own, values = own.take(rows) * BINS, bins[part].take(rows, axis=0)
            chance = 1 / (1 + np.exp(-score[part].take(rows)))
            gradient, curvature = chance - label[part].take(rows), chance * (1 - chance)
            for column in range(width):
                cells = own + values[:, column]
                for i, amount in enumerate((gradient, curvature, None)):
                    found[i, column] += np.bincount(cells, amount, found.shape[2])
        return np.moveaxis(found.reshape(3, width, unused, BINS), 1, 2)

    def _with_siblings(self, sums: np.ndarray) -> np.ndarray:
        """The sums of all open leaves, from those of the ``asked`` ones."""
        summed = dict(zip((n for n in self.open if n not in self.parents), np.moveaxis(sums, 1, 0)))
        for node, parent in self.parents.items():
            rest = parent - summed[node + 1 if node % 2 else node - 1]
            summed[node] = np.where(rest[2] > 0, rest, 0)  # bins without rows: exactly nothing, so that equal splits stay equal
        return np.stack([summed[n] for n in self.open], axis=1)

    def learn(self, sums: np.ndarray) -> bool:
        """Split the open leaves where it helps most, by the sums of the ``asked`` ones. True when this ends the tree."""
        sums = self._with_siblings(sums)
        total = sums[:, :, 0].sum(axis=2)[:, :, None, None]
        below = np.cumsum(sums[..., 1:], axis=3)
        left = np.stack([below + sums[..., :1], below])  # missing values to the left, or to the right
        ordered = sums.shape[2] - self.unordered
        left[..., ordered:, :] = total - sums[..., ordered:, 1:]
        right = total - left

        def worth(s: np.ndarray) -> np.ndarray:
            return s[0] ** 2 / (s[1] + 1e-9)

        left, right = np.moveaxis(left, 1, 0), np.moveaxis(right, 1, 0)
        allowed = (left[2] >= self.least_rows) & (right[2] >= self.least_rows)
        gain = np.where(allowed, worth(left) + worth(right) - worth(total), 0)
        by_leaf = np.moveaxis(gain, 1, 0).reshape(len(self.open), -1)
        best = by_leaf.argmax(axis=1)
        following, parents = [], {}
        for i, (node, at) in enumerate(zip(self.open, best)):
            if node == 0:
                self.tree.value[0] = -self.step * total[0, i, 0, 0] / (total[1, i, 0, 0] + 1e-9)
            if by_leaf[i, at] <= 1e-7:
                continue
            side, column, cut = np.unravel_index(at, (2, *gain.shape[2:]))
            bin_ = np.arange(BINS)
            self.tree.column[node] = column
            self.tree.left[node] = np.where(bin_ == 0, side == 0, bin_ <= cut + 1) if column < ordered else bin_ != cut + 1
            for child, s in ((2 * node + 1, left), (2 * node + 2, right)):
                own = s[:, side, i, column, cut]
                self.tree.value[child] = -self.step * own[0] / (own[1] + 1e-9)
                if child < len(self.tree.column) // 2 and own[2] >= 2 * self.least_rows:
                    following.append(child)
            if following[-2:] == [2 * node + 1, 2 * node + 2]:
                larger = left[2, side, i, column, cut] < right[2, side, i, column, cut]
                parents[2 * node + 1 + int(larger)] = sums[:, i]
        self.open, self.parents = np.array(following, np.int64), parents
        if len(following):
            return False
        self.trees.append(self.tree)
        self.tree, self.open = Tree.of_depth(self.depth), np.zeros(1, np.int64)
        return True


def scores(trees: Iterable[Tree], bins: np.ndarray, start: np.ndarray | float = 0.0) -> np.ndarray:
    """The log odds that ``trees`` give each row, added to ``start``."""
    total = np.zeros(len(bins)) + start
    for tree in trees:
        total += tree.value[tree.leaves(bins)]
    return total


def table_of(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Binary values of one length as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def train(rows: DataFrame, fits: list[Fit]) -> list[Fit]:
    """Train ``fits`` on ``rows``: bins (binary, a byte for each column), label (0 or 1) and fold."""
    n = rows.limit(TASK_ROWS + 1).count()
    return train_in_tasks(rows, fits) if n <= TASK_ROWS else train_in_passes(rows, fits)


def train_in_tasks(rows: DataFrame, fits: list[Fit]) -> list[Fit]:
    """Train each fit in a task of its own. ``rows`` must be few enough for each task to hold them."""
    spark = rows.sparkSession
    table = rows.select("bins", "label", "fold").toArrow()
    shared = spark.sparkContext.broadcast((table_of(table["bins"], np.uint8), table["label"].to_numpy(), table["fold"].to_numpy()))

    def grow(fit: Fit) -> Fit:
        bins, label, fold = shared.value
        score = np.zeros(len(bins))
        while not fit.done:
            if fit.learn(fit.asked().sums(bins, label, fold, score)):
                score = scores(fit.trees[-1:], bins, score)
        return fit

    return spark.sparkContext.parallelize(fits, len(fits)).map(grow).collect()


def train_in_passes(rows: DataFrame, fits: list[Fit]) -> list[Fit]:
    """Train all fits together, one pass over ``rows`` for each level of a tree."""
    context = rows.sparkSession.sparkContext
    work_root(rows.sparkSession)

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if b.num_rows]
        if full:
            columns = [b"".join(b.column(i).to_numpy(zero_copy_only=False).astype(np.int8).tobytes() for b in full) for i in (1, 2)]
            bins = b"".join(table_of(b.column(0), np.uint8).tobytes() for b in full)
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in (bins, *columns)], ["bins", "label", "fold"])

    def unscored(row) -> tuple[np.ndarray, ...]:
        label, fold = (np.frombuffer(row[c], np.int8) for c in ("label", "fold"))
        return np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1), label, fold, np.zeros((len(fits), len(label)))

    def pass_over(state, growing: list[int]) -> list[np.ndarray]:
        """The sums of the fits ``growing``."""
        asked = [(i, fits[i].asked()) for i in growing]
        parts = state.map(lambda b: [fit.sums(*b[:3], b[3][i]) for i, fit in asked])
        return parts.treeReduce(lambda one, other: [a + b for a, b in zip(one, other)], 1 if n_blocks <= 32 else 2)

    def scored(state, new: dict[int, Tree]):
        return state.map(lambda b: (*b[:3], np.stack([scores([new[i]], b[0], s) if i in new else s for i, s in enumerate(b[3])])))

    n_blocks = max(context.defaultParallelism, -(-rows.count() // BLOCK_ROWS))
    state = rows.select("bins", "label", "fold").repartition(n_blocks).mapInArrow(block, "bins binary, label binary, fold binary").rdd.map(unscored)
    state.persist(StorageLevel.MEMORY_AND_DISK)
    before, rounds = None, 0
    while growing := [i for i, fit in enumerate(fits) if not fit.done]:
        grown = growing
        while growing:
            sums = pass_over(state, growing)
            growing = [i for i, s in zip(growing, sums) if not fits[i].learn(s)]
            if before is not None:
                before.unpersist()
                before = None
        before, rounds = state, rounds + 1
        state = scored(state, {i: fits[i].trees[-1] for i in grown}).persist(StorageLevel.MEMORY_AND_DISK)
        if rounds % STORE_EVERY == 0:
            state.checkpoint()
    before and before.unpersist()
    state.unpersist()
    return fits
