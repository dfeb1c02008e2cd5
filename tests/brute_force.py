"""In-memory NumPy reference implementations of the models and metrics."""

import numpy as np


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    precisions = [
        labels[scores >= fraud_score].mean() for fraud_score in scores[labels == 1]
    ]
    return float(np.mean(precisions)) if precisions else 0.0


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def _safe_std(features: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)


def standardize_splits(
    train: np.ndarray,
    train_labels: np.ndarray,
    test: np.ndarray,
    test_labels: np.ndarray,
) -> tuple:
    mean, std = train.mean(axis=0), _safe_std(train)
    return (train - mean) / std, train_labels, (test - mean) / std, test_labels


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray, intercept: float
) -> float:
    log_odds = features @ coefficients + intercept
    losses = np.logaddexp(0, log_odds) - labels * log_odds
    return 0.1 * balanced_weights(labels) @ losses + coefficients @ coefficients / 2


def logistic_optimum(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with the damped Newton method and return the coefficients and intercept."""
    design = np.c_[features, np.ones(len(labels))]
    weights = 0.1 * balanced_weights(labels)
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(60):
        probs = sigmoid(design @ params)
        gradient = design.T @ (weights * (probs - labels)) + penalty @ params
        hessian = (
            design.T @ (design * (weights * probs * (1 - probs))[:, None]) + penalty
        )
        params -= 0.5 * np.linalg.solve(hessian, gradient)
    return params[:-1], params[-1]


def _shrunk_covariance(features: np.ndarray) -> np.ndarray:
    std = _safe_std(features)
    standardized = (features - features.mean(axis=0)) / std
    sample_cov = standardized.T @ standardized / len(features)
    target = np.eye(len(sample_cov)) * sample_cov.diagonal().mean()
    estimation_error = (
        sum(np.sum((np.outer(row, row) - sample_cov) ** 2) for row in standardized)
        / len(features) ** 2
    )
    shrinkage = min(1, estimation_error / np.sum((sample_cov - target) ** 2))
    return std[:, None] * (sample_cov + shrinkage * (target - sample_cov)) * std


def discriminant_scores(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    legit = train[labels == 0]
    fraud = train[labels == 1]
    covariance = (_shrunk_covariance(legit) + _shrunk_covariance(fraud)) / 2
    direction = np.linalg.pinv(covariance) @ (fraud.mean(axis=0) - legit.mean(axis=0))
    return sigmoid((test - (fraud.mean(axis=0) + legit.mean(axis=0)) / 2) @ direction)


def boosted_scores(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_rounds: int,
    max_depth: int,
) -> np.ndarray:
    """Return scores from Newton boosting with a learning rate of 0.05 and an exhaustive split search.

    Zero-weight rows are scored but do not contribute to training.
    """
    log_odds = np.zeros(len(labels))
    for _ in range(num_rounds):
        probs = sigmoid(log_odds)
        neg_gradient, hessian = weights * (labels - probs), weights * probs * (
            1 - probs
        )
        leaves = [np.ones(len(labels), bool)]
        for _ in range(max_depth):
            next_leaves = []
            for leaf in leaves:
                splits = [
                    (leaf & (column <= threshold), leaf & (column > threshold))
                    for column in features.T
                    for threshold in set(column)
                ]
                valid_splits = (
                    split
                    for split in splits
                    if min(np.count_nonzero(weights[mask]) for mask in split) >= 50
                )
                candidates = [(leaf,), *valid_splits]
                next_leaves += max(
                    candidates,
                    key=lambda split: sum(
                        neg_gradient[mask].sum() ** 2 / hessian[mask].sum()
                        for mask in split
                    ),
                )
            leaves = next_leaves
        for leaf in leaves:
            log_odds[leaf] += 0.05 * neg_gradient[leaf].sum() / hessian[leaf].sum()
    return sigmoid(log_odds)
