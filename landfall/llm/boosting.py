"""Gradient-boosted decision trees that are fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np

# Either a leaf value or (feature index, threshold, left subtree, right subtree). Values <= threshold go left.
Tree = float | tuple[int, float, "Tree", "Tree"]

LEAF_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.1


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 60,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit one tree per round, each a Newton step on the logistic loss (Chen and Guestrin, KDD 2016)."""
        feature_bins = [np.unique(values, return_inverse=True) for values in features.T]
        trees, margins = [], np.zeros(len(labels))
        for _ in range(rounds):
            probs = logistic(margins)
            trees.append(
                _grow_tree(
                    feature_bins,
                    labels - probs,
                    probs * (1 - probs),
                    np.arange(len(labels)),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _values(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        return sum(
            (_values(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def sql(self, features_expr: str) -> str:
        """Return a SQL expression that computes the log-odds from the array expression ``features_expr``."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features_expr) for tree in self.trees)
        return f"aggregate(array({tree_exprs}), 0D, (margin, leaf) -> margin + leaf)"


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = logistic(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``min_precision`` on held-out rows, or 2.0 if none does."""
    for threshold in np.linspace(0.5, 0.99, 50):
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return 2.0


def _grow_tree(
    feature_bins: list,
    residuals: np.ndarray,
    hessians: np.ndarray,
    rows: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree greedily on ``rows``. ``feature_bins`` holds each feature's sorted values and each row's bin index."""
    node_residuals = residuals[rows]
    node_hessians = hessians[rows]
    residual_sum = node_residuals.sum()
    hessian_sum = node_hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + LEAF_PENALTY) + MIN_SPLIT_GAIN
    best_split = None
    for feature, (values, bin_ids) in enumerate(
        feature_bins if max_depth and len(rows) else ()
    ):
        left_residual = np.cumsum(
            np.bincount(bin_ids[rows], node_residuals, len(values))
        )
        left_hessian = np.cumsum(np.bincount(bin_ids[rows], node_hessians, len(values)))
        gains = left_residual**2 / (left_hessian + LEAF_PENALTY)
        gains += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + LEAF_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + LEAF_PENALTY))
    (values, bin_ids), split_bin = feature_bins[best_split[0]], best_split[1]
    children = rows[bin_ids[rows] <= split_bin], rows[bin_ids[rows] > split_bin]
    left, right = (
        _grow_tree(
            feature_bins, residuals, hessians, child_rows, max_depth - 1, learning_rate
        )
        for child_rows in children
    )
    return best_split[0], float(values[split_bin]), left, right


def _values(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    feature, threshold, left, right = tree
    return np.where(
        features[:, feature] <= threshold,
        _values(left, features),
        _values(right, features),
    )


def _tree_to_sql(tree: Tree, features_expr: str) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    feature, threshold, left, right = tree
    return f"if({features_expr}[{feature}] <= {threshold!r}D, {_tree_to_sql(left, features_expr)}, {_tree_to_sql(right, features_expr)})"
