"""Effects of features on the probability that boosted trees give to a row.

The effect of a feature is its mean credit when a reference row is turned into the
explained row feature by feature, over orders of the features and reference rows. The
mean is estimated from a fixed set of pairs of an order and a reference row, each order
also taken backwards. The pairs are weighted so that their mean probability is that of all
reference rows; effects and base therefore add up to the row's probability.

A tree only changes when one of its own features is switched, so the work per pair
follows the number of tree nodes, not the number of features.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = "_base"

# Effects are computed in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Trees:
    """Boosted trees padded to full depth: inner nodes in heap order, then the leaves' weighted values."""

    feature: np.ndarray      # tree, node -> input column; -1 where the node only pads
    threshold: np.ndarray    # tree, node -> greatest value that goes left
    left_levels: dict        # (tree, node) -> levels that go left, for categorical columns
    leaves: np.ndarray       # tree, leaf -> value times the tree's weight

    def turns(self, rows: np.ndarray) -> np.ndarray:
        """row, tree, node -> 1 where the row goes right."""
        right = (rows[:, np.maximum(self.feature, 0)] > self.threshold) & (self.feature >= 0)
        for (tree, node), levels in self.left_levels.items():
            right[:, tree, node] = ~np.isin(rows[:, self.feature[tree, node]], levels)
        return right.astype(np.int8)

    def values(self, tree: int, turns: np.ndarray) -> np.ndarray:
        """Weighted value of one tree for each row of turns."""
        inner, at = self.feature.shape[1], np.zeros(len(turns), np.int64)
        while at[0] < inner:
            at = 2 * at + 1 + turns[np.arange(len(turns)), at]
        return self.leaves[tree, at - inner]


def read_trees(model) -> Trees:
    """The trees of a fitted ``GBTClassificationModel``."""
    roots = [tree._call_java("rootNode") for tree in model.trees]
    depth = max(1, max(root.subtreeDepth() for root in roots))
    inner = 2 ** depth - 1
    feature, threshold = np.full((len(roots), inner), -1), np.full((len(roots), inner), np.inf)
    leaves, levels = np.zeros((len(roots), inner + 1)), {}

    def walk(tree, place, node):
        leaf = node.subtreeDepth() == 0
        if place >= inner:
            leaves[tree, place - inner] = node.prediction() * model.treeWeights[tree]
            return
        if not leaf:
            split = node.split()
            feature[tree, place] = split.featureIndex()
            if split.getClass().getSimpleName() == "CategoricalSplit":
                levels[tree, place] = [float(v) for v in split.leftCategories()]
            else:
                threshold[tree, place] = split.threshold()
        walk(tree, 2 * place + 1, node if leaf else node.leftChild())
        walk(tree, 2 * place + 2, node if leaf else node.rightChild())

    for tree, root in enumerate(roots):
        walk(tree, 0, root)
    return Trees(feature, threshold, levels, leaves)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * margin))


class Effects:
    """Effects of groups of input columns; ``owner`` gives the group of each column."""

    def __init__(self, trees: Trees, owner: np.ndarray, references: np.ndarray, base: float, seed: int = 7):
        self.trees, self.all_groups = trees, int(owner.max()) + 1
        rnd = np.random.default_rng(seed)
        forth = np.argsort(rnd.random((len(references), self.all_groups)), axis=1)
        back = self.all_groups - 1 - forth
        # Switching a group that no tree uses changes nothing, so only the others take a step.
        self.used = np.union1d([0], owner[trees.feature[trees.feature >= 0]])
        self.groups = len(self.used)
        self.rank = np.argsort(np.argsort(np.concatenate((forth, back))[:, self.used], axis=1), axis=1)  # pair, group -> its step
        self.turns = np.tile(trees.turns(references), (2, 1, 1))
        # Steps at which each tree changes, in order; padding never does.
        node = np.where(trees.feature >= 0, np.searchsorted(self.used, owner[np.maximum(trees.feature, 0)]), -1)
        self.step = np.where(node >= 0, self.rank[:, np.maximum(node, 0)], self.groups)
        self.changes = np.sort(self.step, axis=2)
        pairs = np.arange(len(self.rank))
        self.cells = (pairs[:, None, None] * (self.groups + 1) + self.changes).transpose(1, 0, 2).ravel()
        self.credits = pairs[:, None] * self.groups + self.rank  # pair, group -> place of its step
        self.start = sum(trees.values(tree, self.turns[:, tree]) for tree in range(len(trees.leaves)))
        p = _probability(self.start)
        spread = p.var()
        self.weights = (1 + ((base - p.mean()) / spread if spread > 1e-15 else 0.0) * (p - p.mean())) / len(p)

    def _changes_of(self, tree: int, turns: np.ndarray) -> np.ndarray:
        """By how much one tree's value changes in each pair at each of its steps."""
        step, changes, own = self.step[:, tree], self.changes[:, tree], self.turns[:, tree]
        values = [self.trees.values(tree, own)]
        values += [self.trees.values(tree, np.where(step <= changes[:, i, None], turns, own)) for i in range(changes.shape[1])]
        return np.diff(np.column_stack(values), axis=1).ravel()

    def of(self, turns: np.ndarray, known: dict) -> np.ndarray:
        """Effect of each group for one row, given its turns.

        Many rows turn alike in a tree, so ``known`` keeps what was computed: at most one
        entry for each tree and combination of turns.
        """
        parts = []
        for tree, own in enumerate(turns):
            key = (tree, own.tobytes())
            if key not in known:
                known[key] = self._changes_of(tree, own)
            parts.append(known[key])
        size = (len(self.rank), self.groups + 1)
        steps = np.bincount(self.cells, np.concatenate(parts), size[0] * size[1]).reshape(size)[:, :-1]
        margin = np.column_stack((self.start, steps)).cumsum(axis=1)
        credit = np.diff(_probability(margin), axis=1)
        effects = np.zeros(self.all_groups)
        effects[self.used] = self.weights @ credit.ravel()[self.credits]
        return effects


def explain_rows(model: PipelineModel, rows: DataFrame, references: DataFrame, id_col: str = "app_id", sample: int = 256) -> DataFrame:
    """Split each row's probability under a boosted-tree pipeline into effects of its features.

    Input columns that share the name before ``__`` are one feature. ``sample`` reference
    rows, chosen by a hash of their id, stand for all in the credits; the base is the mean
    over all of them. Returns ``id_col, feature, effect, rank``, with a row ``_base`` per id.
    """
    scored = model.transform(references).select(id_col, vector_to_array("features").alias("x"), vector_to_array("probability")[1].alias("p"))
    base = scored.agg(F.avg("p")).first()[0]
    chosen = scored.orderBy(F.xxhash64(id_col), id_col).limit(sample).select("x").collect()
    inputs = [c.split("__")[0] for c in model.stages[-2].getInputCols()]
    names = sorted(set(inputs))
    effects = Effects(read_trees(model.stages[-1]), np.array([names.index(c) for c in inputs]), np.array([r["x"] for r in chosen]), base)
    features = [*names, BASE]

    def explain(batches):
        known = {}
        for batch in batches:
            if not len(batch):
                continue
            found = np.array([effects.of(turns, known) for turns in effects.trees.turns(np.stack(batch["x"].to_list()))])
            rank = np.argsort(np.argsort(-found, axis=1, kind="stable"), axis=1) + 1
            none = np.zeros((len(batch), 1), np.int64)
            no_rank = np.tile(np.array(features) == BASE, len(batch))
            yield pd.DataFrame({
                id_col: batch[id_col].repeat(len(features)).array, "feature": features * len(batch),
                "effect": np.hstack((found, none + base)).ravel(),
                "rank": pd.arrays.IntegerArray(np.hstack((rank, none)).ravel().astype("int32"), no_rank)})

    kind = rows.schema[id_col].dataType.simpleString()
    # Rows take long to explain, so even a small table is spread over all tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = model.transform(rows).select(id_col, vector_to_array("features").alias("x")).repartition(tasks, id_col)
    return vectors.mapInPandas(explain, f"{id_col} {kind}, feature string, effect double, rank int")
