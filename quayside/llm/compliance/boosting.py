"""Gradient-boosted trees (Friedman, 2001), trained on a small dataset and evaluated as a Spark SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class TreeNode:
    """A decision tree split. Each child is another node or a leaf value that is added to the log-odds."""

    feature: int
    at_most: float
    then: TreeNode | float
    otherwise: TreeNode | float


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[TreeNode | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 24,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit trees sequentially, each taking a Newton step on the logistic loss of the ensemble so far."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _evaluate_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_evaluate_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features: str) -> str:
        """Return the SQL equivalent of ``margins`` for the array named by ``features``."""
        return " + ".join(_tree_to_sql(tree, features) for tree in self.trees)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out margins to calibrated log-odds."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.eye(2)
        coefs += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return tuple(coefs.tolist())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> TreeNode | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION) + _MIN_GAIN
    best_split = None
    for feature_idx in range(features.shape[1] if max_depth else 0):
        values, bin_indices = np.unique(features[:, feature_idx], return_inverse=True)
        left_residual, left_hessian = (
            np.bincount(bin_indices, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _L2_REGULARIZATION)
        if gains.max(initial=0) > best_gain:
            split_idx = gains.argmax()
            best_gain = gains[split_idx]
            best_split = (feature_idx, float(values[split_idx : split_idx + 2].mean()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return TreeNode(*best_split, *children)


def _evaluate_tree(tree: TreeNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, TreeNode):
        return tree
    is_left = features[:, tree.feature] <= tree.at_most
    return np.where(
        is_left,
        _evaluate_tree(tree.then, features),
        _evaluate_tree(tree.otherwise, features),
    )


def _tree_to_sql(tree: TreeNode | float, features: str) -> str:
    if not isinstance(tree, TreeNode):
        return f"{tree!r}D"
    branches_sql = (
        f"{_tree_to_sql(tree.then, features)}, {_tree_to_sql(tree.otherwise, features)}"
    )
    return f"if({features}[{tree.feature}] <= {tree.at_most!r}D, {branches_sql})"
