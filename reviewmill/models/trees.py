"""Decision tree and random forest classifiers for high-dimensional sparse features.

MLlib densifies every row during tree training, which is infeasible for vocabulary-sized vectors.
This implementation grows all trees by one level per pass. Each shard builds label histograms of
the rows above each threshold for its (node, feature) pairs. Counts below a threshold are derived
by subtraction, so zero entries are never visited. Spark aggregates the histograms and returns the
best split per node. The maximum depth bounds the model size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from reviewmill.models.base import (
    Classifier,
    TrainingSet,
    read_array,
    with_class_probabilities,
    write_array,
)
from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import Shard
from reviewmill.operators.arrow import (
    SparseRows,
    matrix_to_list_column,
    as_matrix,
    as_numbers,
    to_sparse_rows,
    spans,
    get_start_offsets,
)

# Feature vectors have unit length, so all features can share a few fixed split thresholds.
THRESHOLDS = (0.0, 0.15, 0.3, 0.5)

_ROUTED_ROWS = 2_048
_ROUTED_VISITS = 1 << 13
_SAMPLED_ROWS = 128
_TALLIED_VISITS = 1 << 17
_POISSON_STEPS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class TreeNodes(NamedTuple):
    """The nodes of all trees in breadth-first order, starting with the roots.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` exceeds ``THRESHOLDS[cut]``.
    ``left`` is 0 for leaves. ``counts`` holds the number of training rows per label.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray

    @classmethod
    def leaves(cls, label_counts: np.ndarray) -> TreeNodes:
        return cls(*np.zeros((3, len(label_counts)), np.int64), label_counts)

    def split(self, splits: pa.Table) -> TreeNodes:
        """Split each ``node`` into two leaves by its ``feature``, ``cut`` and ``above`` counts."""
        parents = as_numbers(splits["node"])
        above = as_matrix(splits["above"])
        counts = np.hstack([self.counts[parents] - above, above]).reshape(
            2 * len(parents), -1
        )
        expanded = TreeNodes(*map(np.concatenate, zip(self, TreeNodes.leaves(counts))))
        expanded.feature[parents], expanded.cut[parents] = (
            splits["feature"],
            splits["cut"],
        )
        expanded.left[parents] = len(self.left) + 2 * np.arange(len(parents))
        return expanded

    def route(
        self, vectors: SparseRows, rows: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each (row, root) pair. ``rows`` must be in ascending order."""
        split_features = np.intersect1d(self.feature, vectors.indices)
        feature_cols = np.searchsorted(split_features, self.feature)
        feature_cols[~np.isin(self.feature, split_features)] = len(split_features)
        split_entries = np.flatnonzero(np.isin(vectors.indices, split_features))
        entry_rows = vectors.rows[split_entries]
        # Leaves point to themselves, so traversal is vectorized without masking finished rows.
        left = np.where(self.left > 0, self.left, np.arange(len(self.left)))
        cuts = np.where(self.left > 0, self.cut, len(THRESHOLDS)).astype(np.uint8)
        leaf_ids = np.empty_like(roots)
        for start in range(0, vectors.count, _ROUTED_ROWS):
            bounds = start, start + _ROUTED_ROWS
            entries = split_entries[slice(*np.searchsorted(entry_rows, bounds))]
            bins = np.zeros((_ROUTED_ROWS, len(split_features) + 1), np.uint8)
            coords = vectors.rows[entries] - start, np.searchsorted(
                split_features, vectors.indices[entries]
            )
            bins[coords] = np.searchsorted(THRESHOLDS, vectors.values[entries])
            first, last = np.searchsorted(rows, bounds)
            for chunk_start in range(first, last, _ROUTED_VISITS):
                chunk = slice(chunk_start, min(chunk_start + _ROUTED_VISITS, last))
                node_ids = roots[chunk]
                prev_ids = None
                row_offsets = (rows[chunk] - start) * bins.shape[1]
                while not np.array_equal(node_ids, prev_ids):
                    goes_right = bins.take(
                        row_offsets + feature_cols.take(node_ids)
                    ) > cuts.take(node_ids)
                    prev_ids = node_ids
                    node_ids = left.take(node_ids) + goes_right
                leaf_ids[chunk] = node_ids
        return leaf_ids


@dataclass(frozen=True)
class _ForestConfig:
    """Forest training settings. Each node considers one of ``subsets`` random feature subsets."""

    trees: int
    classes: int
    subsets: int = 1
    seed: int = 0

    def _uniform(self, ids: np.ndarray, count: int, *salt: int) -> np.ndarray:
        """Return ``count`` uniform draws from [0, 1) per id, deterministic across tasks."""
        rng = np.random.default_rng([self.seed, *salt])
        multiplier_a, multiplier_b = rng.integers(2**63, size=(2, count))
        hashed = (ids.astype(np.int64)[:, None] + 1) * (multiplier_a | 1)
        return ((hashed ^ hashed >> 32) * (multiplier_b | 1) >> 11) / 2.0**53 + 0.5

    def _subset(self, ids: np.ndarray, *salt: int) -> np.ndarray:
        return (self._uniform(ids, 1, *salt)[:, 0] * self.subsets).astype(np.int64)

    def _sample(self, shard: Shard) -> np.ndarray:
        """Return row weights per tree: 1 for a single tree, or a Poisson bootstrap for a forest."""
        if self.trees == 1:
            return np.ones((shard.rows.num_rows, 1), np.uint8)
        row_seeds = as_numbers(shard.rows["draw"])
        weights = np.zeros((len(row_seeds), self.trees), np.uint8)
        for start in range(0, len(row_seeds), _SAMPLED_ROWS):
            chunk = slice(start, start + _SAMPLED_ROWS)
            draws = self._uniform(row_seeds[chunk], self.trees)
            for cdf_value in _POISSON_STEPS[_POISSON_STEPS < draws.max()]:
                weights[chunk] += (draws > cdf_value).view(np.uint8)
        return weights

    def root_counts(self, shard: Shard) -> pa.RecordBatch:
        one_hot_labels = as_numbers(shard.rows["label"])[:, None] == np.arange(
            self.classes
        )
        counts = (self._sample(shard).T @ one_hot_labels.astype(np.int64)).ravel()
        return pa.record_batch({"cell": np.arange(len(counts)), "rows": counts})

    @property
    def totals(self) -> list[str]:
        return [f"total_{label}" for label in range(self.classes)]

    @property
    def tallies(self) -> list[str]:
        cut_label_pairs = product(range(len(THRESHOLDS)), range(self.classes))
        return [f"above_{cut}_{label}" for cut, label in cut_label_pairs]

    def tally(
        self, nodes: TreeNodes, frontier_start: int, shard: Shard
    ) -> pa.RecordBatch:
        """Return node ``totals`` and this shard's ``tallies`` per splittable node and feature."""
        vectors = to_sparse_rows(shard.rows["features"])
        sample_weights = self._sample(shard)
        in_bag = np.flatnonzero(sample_weights > 0)
        rows = np.arange(vectors.count).repeat(np.count_nonzero(sample_weights, axis=1))
        tree_ids = in_bag - rows * self.trees
        node_ids = nodes.route(
            vectors._replace(indices=shard.ids[vectors.indices]), rows, tree_ids
        )
        is_splittable = np.count_nonzero(nodes.counts, axis=1) > 1
        is_splittable[:frontier_start] = False

        entry_keys = (
            vectors.rows * self.subsets
            + self._subset(shard.ids, 1, frontier_start)[vectors.indices]
        )
        lengths = np.bincount(entry_keys, minlength=vectors.count * self.subsets)
        visit_keys = (
            rows * self.subsets + self._subset(np.arange(len(nodes.left)), 2)[node_ids]
        )
        active = np.flatnonzero(
            is_splittable.take(node_ids) & (lengths > 0).take(visit_keys)
        )
        node_ids = node_ids[active]
        visit_keys = visit_keys[active]
        weights = sample_weights.take(in_bag[active])
        order = np.argsort(entry_keys, kind="stable")
        starts = get_start_offsets(lengths)
        num_chunks = len(node_ids) // _TALLIED_VISITS + 1
        histograms = []
        chunk_ids = node_ids % num_chunks
        for chunk_id in range(num_chunks):
            visits = np.flatnonzero(chunk_ids == chunk_id)
            keys = visit_keys[visits]
            entries = order[spans(starts[keys], lengths[keys])]
            visits = visits.repeat(lengths[keys])
            histograms.append(
                self._counted(
                    nodes, shard, vectors, entries, node_ids[visits], weights[visits]
                )
            )
        return pa.concat_batches(histograms)

    def _counted(
        self,
        nodes: TreeNodes,
        shard: Shard,
        vectors: SparseRows,
        entries: np.ndarray,
        at: np.ndarray,
        weights: np.ndarray,
    ) -> pa.RecordBatch:
        """Build weighted label histograms for a shard's ``entries`` at the node ids in ``at``."""
        pairs, flat_indices = np.unique(
            at << 32 | vectors.indices[entries], return_inverse=True
        )
        shape = len(THRESHOLDS) + 1, self.classes, len(pairs)
        bins = np.searchsorted(THRESHOLDS, vectors.values[entries])
        labels = as_numbers(shard.rows["label"])[vectors.rows[entries]]
        flat_indices += (bins * self.classes + labels) * len(pairs)
        counts = np.bincount(flat_indices, weights, math.prod(shape)).reshape(shape)
        above = np.cumsum(counts[:0:-1], axis=0, dtype=np.int64)[::-1]
        keys = pairs >> 32, shard.ids[pairs & 0xFFFFFFFF].astype(np.int64)
        columns = [*keys, *nodes.counts[keys[0]].T, *np.concatenate(above)]
        return pa.record_batch(
            columns, ["node", "feature", *self.totals, *self.tallies]
        )

    def best_splits(
        self, shards: TrainingShards, nodes: TreeNodes, frontier_start: int
    ) -> pa.Table:
        """Return the best split for each frontier node, provided it reduces Gini impurity."""

        def build_purity_sql(counts: list[str]) -> str:
            squares = " + ".join(f"double({count}) * ({count})" for count in counts)
            return f"try_divide({squares}, {' + '.join(counts)})"

        def build_split_sql(cut: int) -> str:
            above = self.tallies[cut * self.classes : (cut + 1) * self.classes]
            below = [f"{total} - {count}" for total, count in zip(self.totals, above)]
            gain = f"({build_purity_sql(above)} + {build_purity_sql(below)}) / {build_purity_sql(self.totals)}"
            fields = f"-feature AS feature, {-cut} AS cut, array({', '.join(above)}) AS above"
            return f"struct({gain} AS gain, {fields})"

        keys = ["node", "feature", *self.totals]
        schema = ", ".join(f"{name} long" for name in keys + self.tallies)
        histograms = shards.map(partial(self.tally, nodes, frontier_start), schema)
        aggregated = (
            histograms.groupBy(*keys).sum(*self.tallies).toDF(*histograms.columns)
        )
        best_sql = f"max(greatest({', '.join(map(build_split_sql, range(len(THRESHOLDS))))})) AS best"
        splits = (
            aggregated.groupBy("node")
            .agg(expr(best_sql))
            .filter("best.gain > 1 + 1e-12")
        )
        columns = "node", "-best.feature AS feature", "-best.cut AS cut", "best.above"
        return splits.selectExpr(*columns).toArrow().sort_by("node")


@dataclass(frozen=True, eq=False)
class TreeClassifier(Classifier):
    """Predicts class probabilities from leaf label distributions, averaged across trees."""

    nodes: TreeNodes
    trees: int

    @classmethod
    def _grow(
        cls,
        training: TrainingSet,
        config: _ForestConfig,
        depth: int,
        min_shard_rows: int,
    ) -> Self:
        examples = training.rows.select(training.key, "label", "features")
        with TrainingShards(
            examples, training.key, min_shard_rows=min_shard_rows
        ) as shards:
            roots = shards.map(config.root_counts, "cell long, rows long").groupBy(
                "cell"
            )
            counts = as_numbers(roots.sum("rows").toArrow().sort_by("cell")[1])
            nodes, frontier_start = (
                TreeNodes.leaves(counts.reshape(-1, config.classes)),
                0,
            )
            for _ in range(depth if training.size else 0):
                if not (
                    splits := config.best_splits(shards, nodes, frontier_start)
                ).num_rows:
                    break
                nodes, frontier_start = nodes.split(splits), len(nodes.left)
        if not training.size:
            nodes = TreeNodes.leaves(np.zeros((config.trees, config.classes), np.int64))
        return cls(nodes, config.trees)

    def score(self, rows: DataFrame) -> DataFrame:
        nodes, num_trees = self.nodes, self.trees
        # A tree with an empty training sample predicts a uniform distribution.
        counts = nodes.counts + ~nodes.counts.any(axis=1, keepdims=True)
        probabilities = counts / counts.sum(axis=1, keepdims=True)

        @arrow_udf("array<double>")
        def predict_probabilities(features: pa.Array) -> pa.Array:
            row_indices, roots = np.divmod(
                np.arange(len(features) * num_trees), num_trees
            )
            leaves = nodes.route(to_sparse_rows(features), row_indices, roots).reshape(
                -1, num_trees
            )
            return matrix_to_list_column(probabilities[leaves].mean(axis=1))

        return with_class_probabilities(
            rows, predict_probabilities("features"), probabilities.shape[1]
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        write_array(spark, np.column_stack(self.nodes), path)
        return {"trees": self.trees}

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        node_matrix = read_array(spark, path)
        return cls(
            TreeNodes(*node_matrix.T[:3].copy(), node_matrix[:, 3:]), settings["trees"]
        )


class DecisionTree(TreeClassifier):
    """A single decision tree that uses Gini impurity as its split criterion."""

    @classmethod
    def fit(cls, training: TrainingSet, depth: int = 20) -> Self:
        return cls._grow(
            training, _ForestConfig(1, training.classes), depth, min_shard_rows=15_000
        )


class RandomForest(TreeClassifier):
    """An averaging ensemble of trees, each trained on a bootstrap sample.

    Each node considers a random 5% of the features, or sqrt(feature count) if that is larger.
    Most words are so rare that a square-root-sized subset would seldom contain a useful one.
    """

    @classmethod
    def fit(
        cls, training: TrainingSet, trees: int = 100, depth: int = 12, seed: int = 0
    ) -> Self:
        config = _ForestConfig(
            trees, training.classes, min(20, math.isqrt(training.width)), seed
        )
        return cls._grow(training, config, depth, min_shard_rows=2_500)
