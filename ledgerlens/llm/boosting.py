"""Array-backed gradient-boosted trees for binary classification with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.training import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf's children point back to the leaf."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-by-level tree traversal."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Fits a :class:`Forest` to binned features using Newton steps on the logistic loss."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    ridge: float = 1.0
    min_gain: float = 0.1

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        constraints: Sequence[int],
    ) -> Forest:
        """Fit with per-feature monotonic constraints: 1 is non-decreasing, -1 is non-increasing."""
        edges = [self._edges(column) for column in features.T]
        binned = np.column_stack(list(map(np.searchsorted, edges, features.T)))
        bias = np.log((weights[labels].sum() + 1) / (weights[~labels].sum() + 1))
        builder = _TreeBuilder(
            self, binned, edges, np.array(constraints)[:, None], bias
        )
        roots = [builder.add_tree(labels, weights) for _ in range(self.trees)]
        return Forest(
            np.array(roots),
            *map(np.array, zip(*builder.nodes)),
            self.depth,
            float(bias)
        )

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Compute bin edges at quantiles and in the widest gaps, midway between adjacent values."""
        values = np.unique(column)
        midpoints = (values[1:] + values[:-1]) / 2
        if len(midpoints) < self.bins:
            return midpoints
        widest_gaps = np.argsort(np.diff(values))[-self.bins // 4 :]
        quantiles = np.linspace(
            0, len(midpoints) - 1, self.bins - 1 - len(widest_gaps)
        ).astype(int)
        return midpoints[np.union1d(widest_gaps, quantiles)]


class _TreeBuilder:
    """Appends trees to a shared list of (feature, threshold, left, right, value) nodes."""

    def __init__(
        self,
        booster: Booster,
        binned: np.ndarray,
        edges: list[np.ndarray],
        constraints: np.ndarray,
        bias: float,
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._booster = booster
        self._binned = binned
        self._edges = edges
        self._directions = constraints
        self._log_odds = np.full(len(binned), bias)
        self._derivatives = np.zeros((2, len(binned)))

    def add_tree(self, labels: np.ndarray, weights: np.ndarray) -> int:
        probs = sigmoid(self._log_odds)
        self._derivatives = weights * np.stack([probs - labels, probs * (1 - probs)])
        return self._grow(np.arange(len(labels)), self._booster.depth, -np.inf, np.inf)

    def _grow(self, rows: np.ndarray, depth: int, low: float, high: float) -> int:
        """Grow a subtree with leaf values bounded by ``[low, high]`` and return its root index.

        A split on a constrained feature divides that range between its children, so later splits
        cannot violate monotonicity.
        """
        node = len(self.nodes)
        value, loss = self._leaf(self._derivatives[:, rows].sum(axis=1), low, high)
        self.nodes.append((0, 0.0, node, node, self._booster.learning_rate * value))
        split = self._best_split(rows, loss, low, high) if depth else None
        if split is None:
            self._log_odds[rows] += self._booster.learning_rate * value
            return node

        feature, split_bin, midpoint = split
        lower = (low, midpoint)
        upper = (midpoint, high)
        full_range = (low, high)
        bounds = {1: (lower, upper), -1: (upper, lower), 0: (full_range, full_range)}
        left_bounds, right_bounds = bounds[self._directions[feature, 0]]
        left_mask = self._binned[rows, feature] <= split_bin
        left = self._grow(rows[left_mask], depth - 1, *left_bounds)
        right = self._grow(rows[~left_mask], depth - 1, *right_bounds)
        self.nodes[node] = (feature, self._edges[feature][split_bin], left, right, 0.0)
        return node

    def _best_split(
        self, rows: np.ndarray, loss: float, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        shape = (len(self._edges), self._booster.bins)
        flat_bins = (self._binned[rows] + np.arange(shape[0]) * shape[1]).ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(derivative, shape[0]), np.prod(shape)
            ).reshape(shape)
            for derivative in self._derivatives[:, rows]
        ]
        left_sums = np.cumsum(histograms, axis=2)
        left, left_loss = self._leaf(left_sums, low, high)
        right, right_loss = self._leaf(left_sums[:, :, -1:] - left_sums, low, high)
        gains = np.where(
            self._directions * (right - left) >= 0, loss - left_loss - right_loss, 0
        )
        best = np.unravel_index(gains.argmax(), shape)
        if gains[best] <= self._booster.min_gain:
            return None
        return int(best[0]), int(best[1]), (left[best] + right[best]) / 2

    def _leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its loss, given gradient and Hessian sums."""
        gradient = sums[0]
        hessian = sums[1] + self._booster.ridge
        value = np.clip(-gradient / hessian, low, high)
        return value, gradient * value + hessian * value**2 / 2
