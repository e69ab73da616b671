"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is.

An instance is positive with probability ``sigmoid(z)``, where ``z`` is a bias plus the weights of
its features. Its *hazard* is ``-log(1 - sigmoid(z))``. A bag's hazard is the sum over its
instances, and its noisy-OR probability is ``1 - exp(-hazard)``.
"""

from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 120


class Bags(NamedTuple):
    """Sparse training data: a label and size per bag, and a (feature, instance) pair per occurrence.

    Instance indices are global across all bags. Feature indices start at 0.
    """

    labels: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    instances: np.ndarray


def logits_to_hazards(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return np.abs(np.expm1(-hazard))


def fit_noisy_or(bags: Bags, penalties: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the bias and weights by maximum likelihood with per-feature L1 penalties, using Adam.

    Weights are constrained to be non-negative, so benign words cannot offset an offending one.
    """
    n_bags = len(bags.labels)
    active_instances, row_idx = np.unique(bags.instances, return_inverse=True)
    active_bag_ids = np.searchsorted(
        np.cumsum(bags.sizes), active_instances, side="right"
    )
    # Featureless instances all have the bias as their logit, so use one weighted row per bag.
    n_featureless = bags.sizes - np.bincount(active_bag_ids, minlength=n_bags)
    bag_ids = np.concatenate([active_bag_ids, np.arange(n_bags)])
    instance_counts = np.concatenate([np.ones(len(active_instances)), n_featureless])

    bias = np.log((bags.labels.sum() + 0.01) / (bags.sizes.sum() + 1000))
    params = np.append(np.zeros(len(penalties)), bias)
    momentum = np.zeros_like(params)
    variance = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        logits = params[-1] + np.bincount(row_idx, params[bags.features], len(bag_ids))
        logit_grads = _logit_gradients(logits, bag_ids, instance_counts, bags.labels)
        weight_grads = np.bincount(bags.features, logit_grads[row_idx], len(penalties))
        gradient = np.append(weight_grads + penalties, logit_grads.sum())
        momentum += 0.2 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        learning_rate = 0.4 * (1 - step / (_TRAINING_STEPS + 1))
        params -= learning_rate * momentum / (np.sqrt(variance) + 1)
        params[:-1] = np.maximum(params[:-1], 0)
    return float(params[-1]), params[:-1]


def _logit_gradients(
    logits: np.ndarray,
    bag_ids: np.ndarray,
    instance_counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient per logit, weighted by ``instance_counts``."""
    hazards = logits_to_hazards(logits)
    bag_hazards = np.clip(
        np.bincount(bag_ids, hazards * instance_counts, len(labels)), 1e-12, 50
    )
    return (
        np.where(labels, -1 / np.expm1(bag_hazards), 1)[bag_ids]
        * hazard_to_probability(hazards)
        * instance_counts
    )
