"""A linear classifier trained with positive-unlabelled (PU) learning.

A known fraction of the unlabelled examples, the class prior, is positive. The negative risk is
therefore the risk on unlabelled examples minus the prior-weighted risk on positives. Overfitting
the positives drives this estimate below zero, which is impossible for a true risk. In that case
the update performs gradient ascent on that term instead. See Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator" (NeurIPS 2017).
"""

from dataclasses import dataclass

import numpy as np

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class TrainingExamples:
    """Sparse binary features in COO format. A row may be positive, unlabelled or both."""

    rows: np.ndarray
    columns: np.ndarray
    n_features: int
    is_positive: np.ndarray
    is_unlabelled: np.ndarray


def risk_gradient(
    margins: np.ndarray, examples: TrainingExamples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under sigmoid loss, and the per-margin gradient to descend."""
    pos_weights = prior * examples.is_positive / examples.is_positive.sum()
    neg_weights = examples.is_unlabelled / examples.is_unlabelled.sum() - pos_weights
    scores = sigmoid(margins)
    positive_risk = (pos_weights * (1 - scores)).sum()
    negative_risk = (neg_weights * scores).sum()
    sigmoid_grad = scores * (1 - scores)
    if negative_risk < 0:
        return positive_risk, -neg_weights * sigmoid_grad
    return positive_risk + negative_risk, (neg_weights - pos_weights) * sigmoid_grad


def fit(
    examples: TrainingExamples,
    prior: float,
    *,
    steps: int = 300,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-5,
    dropout: float = 0.3,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using full-batch Adam with L2 regularisation.

    Weights are non-negative, so adding features to an example can't lower its score. Each step
    masks a ``dropout`` fraction of active features, so rare ones contribute without common ones.
    """
    params = np.append(np.zeros(examples.n_features), np.log(prior / (1 - prior)))
    if not (
        examples.n_features
        and examples.is_positive.any()
        and examples.is_unlabelled.any()
    ):
        return params[:-1], params[-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    for step in range(1, steps + 1):
        keep_mask = rng.random(len(examples.rows)) >= dropout
        rows = examples.rows[keep_mask]
        columns = examples.columns[keep_mask]
        weighted_sums = np.bincount(rows, params[columns], len(examples.is_positive))
        _, margin_grad = risk_gradient(weighted_sums + params[-1], examples, prior)
        weight_grad = np.bincount(columns, margin_grad[rows], examples.n_features)
        gradient = np.append(weight_grad + l2_penalty * params[:-1], margin_grad.sum())
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-12
        params -= (
            learning_rate
            * (1 - step / steps)
            * first_moment
            / (1 - _MOMENTUM**step)
            / scale
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], params[-1]
