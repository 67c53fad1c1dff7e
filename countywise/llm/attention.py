"""Multiple-instance learning classifier with gated attention pooling (Ilse et al., 2018)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from countywise.llm.arrays import segment_ids, concat_ranges, to_offsets

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.01


class ForwardPass(NamedTuple):
    """Per-instance activations and per-bag outputs of a forward pass."""

    encodings: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Score bags of instances, given as consecutive matrix rows. Bag sizes must be positive."""

    weights: dict[str, np.ndarray]

    def forward(self, instances: np.ndarray, sizes: np.ndarray) -> ForwardPass:
        w = self.weights
        bag_starts = to_offsets(sizes)[:-1]
        bag_ids = segment_ids(sizes)
        encodings = np.tanh(instances @ w["encode"] + w["encode_bias"])
        values = np.tanh(encodings @ w["value"])
        gates = _sigmoid(encodings @ w["gate"])
        logits = (values * gates) @ w["attend"]
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        scores = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return ForwardPass(encodings, values, gates, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss over bags with respect to each weight."""
        w, bag_ids = self.weights, segment_ids(sizes)
        encodings, values, gates, attention, pooled, scores = self.forward(
            instances, sizes
        )
        errors = (scores - labels) / len(labels)
        grad_pooled = np.outer(errors, w["score"])[bag_ids]
        grad_logit = attention * ((encodings - pooled[bag_ids]) * grad_pooled).sum(
            axis=1
        )
        grad_product = np.outer(grad_logit, w["attend"])
        grad_value = grad_product * gates * (1 - values**2)
        grad_gate = grad_product * values * gates * (1 - gates)
        grad_encoding = (
            attention[:, None] * grad_pooled
            + grad_value @ w["value"].T
            + grad_gate @ w["gate"].T
        )
        grad_preactivation = grad_encoding * (1 - encodings**2)
        return {
            "encode": instances.T @ grad_preactivation,
            "encode_bias": grad_preactivation.sum(axis=0),
            "value": encodings.T @ grad_value,
            "gate": encodings.T @ grad_gate,
            "attend": grad_logit @ (values * gates),
            "score": errors @ pooled,
            "score_bias": errors.sum(keepdims=True),
        }


def fit_attention(
    instances: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> AttentionModel:
    """Train on bag-level labels using Adam. With no training bags, the model always scores 0.5."""
    rng = np.random.default_rng(seed)
    model = AttentionModel(_initial_weights(instances.shape[1], rng))
    bag_starts = to_offsets(sizes)[:-1]
    first_moments = {
        name: np.zeros_like(weight) for name, weight in model.weights.items()
    }
    second_moments = {
        name: np.zeros_like(weight) for name, weight in model.weights.items()
    }
    for step in range(1, steps + 1 if len(sizes) else 0):
        batch = rng.integers(len(sizes), size=_BAGS_PER_STEP)
        rows = concat_ranges(bag_starts[batch], sizes[batch])
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(
            instances[rows], sizes[batch], labels[batch]
        ).items():
            if name == "encode":
                gradient += _WEIGHT_DECAY * model.weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            model.weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def _initial_weights(
    num_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    return {
        "encode": sample_weights(num_features, _ENCODING_SIZE),
        "encode_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "value": sample_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": sample_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attend": sample_weights(_ATTENTION_SIZE),
        "score": np.zeros(_ENCODING_SIZE, np.float32),
        "score_bias": np.zeros(1, np.float32),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
