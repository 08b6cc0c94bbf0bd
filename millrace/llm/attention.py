"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

A document is a bag of passages with one label. Each passage's features are encoded as ``h``; its attention is the
softmax, within the bag, of ``w · (tanh(V h) * sigmoid(U h))``; and a logistic layer scores the weighted mean of the
``h``. The model is trained end to end on bag-level labels. Bags are stored contiguously and must be non-empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import sizes_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999
# Floor the standard deviation and clip z-scores so a feature with low training variance cannot dominate at inference.
_LEAST_SPREAD, _MOST_DEVIATIONS = 0.1, 6.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Outputs of the forward pass. The first four fields are per passage and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, inputs: np.ndarray, offsets: np.ndarray) -> Activations:
    """Run the forward pass on standardized features."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level log loss with respect to the weights."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, inputs, offsets
    )
    bag_ids = np.repeat(np.arange(len(labels)), np.diff(offsets))
    d_output = (scores - labels) / len(labels)
    d_pooled = np.outer(d_output, weights["output"])[bag_ids]
    d_logit = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(axis=1)
    d_gated = np.outer(d_logit, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_hidden = d_encoded * (1 - encoded**2)
    return {
        "encoder": inputs.T @ d_hidden,
        "encoder_bias": d_hidden.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_logit,
        "output": pooled.T @ d_output,
        "output_bias": d_output.sum(keepdims=True),
    }


def init_weights(features: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zeroed output layer, so every bag initially scores 0.5."""
    square_shape = (hidden_dim, hidden_dim)
    shapes = {
        "encoder": (features, hidden_dim),
        "content": square_shape,
        "gate": square_shape,
        "attention": (hidden_dim,),
    }
    weights = {
        name: rng.normal(scale=shape[0] ** -0.5, size=shape)
        for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(hidden_dim),
        "output": np.zeros(hidden_dim),
        "output_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. Training cost is independent of the number of bags."""

    hidden: int = 24
    steps: int = 800
    bags_per_step: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class GatedAttention:
    """A trained network, with the mean and standard deviation used to standardize its features."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        """Score bags of passages."""
        return forward(self.weights, self._standardized(features), offsets)

    def _standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.mean) / self.spread, -_MOST_DEVIATIONS, _MOST_DEVIATIONS
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> "GatedAttention":
        """Train on bags labelled 0 or 1 using Adam with linear learning rate decay. With no bags, every score is 0.5."""
        rng = np.random.default_rng(config.seed)
        n_features = features.shape[1]
        weights = init_weights(n_features, config.hidden, rng)
        if not len(labels):
            return cls(weights, np.zeros(n_features), np.ones(n_features))
        first_passages = features[offsets[:-1]].astype(np.float64)
        model = cls(
            weights,
            first_passages.mean(axis=0),
            np.maximum(first_passages.std(axis=0), _LEAST_SPREAD),
        )
        sizes = np.diff(offsets)
        moments = {name: np.zeros((2, *param.shape)) for name, param in weights.items()}
        for step in range(1, config.steps + 1):
            bag_ids = rng.choice(
                len(labels), min(config.bags_per_step, len(labels)), replace=False
            )
            inputs = model._standardized(
                features[concat_ranges(offsets[bag_ids], sizes[bag_ids])]
            )
            step_size = config.learning_rate * (1 - (step - 1) / config.steps)
            step_size *= (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (
                1 - _ADAM_BETAS[0] ** step
            )
            for name, gradient in compute_gradients(
                weights, inputs, sizes_to_offsets(sizes[bag_ids]), labels[bag_ids]
            ).items():
                gradient = gradient + config.weight_decay * weights[name]
                first_moment, second_moment = moments[name]
                first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
                weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model
