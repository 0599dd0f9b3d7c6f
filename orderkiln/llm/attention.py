"""A multiple-instance classifier with gated attention pooling.

Follows Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018. Instances are stored
as consecutive matrix rows, and `bounds` holds the bag offsets. Bags must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from orderkiln.llm import segments
from orderkiln.llm.training import Parameters, sigmoid


class Activations(NamedTuple):
    """Forward-pass outputs. Fields up to and including `attention` are per instance; the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def init_network(n_features: int, dim: int, rng: np.random.Generator) -> Parameters:
    """Initialise the network with a zeroed output layer, so that every bag scores 0.5."""
    shapes = {
        "encoder": (n_features, dim),
        "content": (dim, dim),
        "gate": (dim, dim),
        "focus": (dim,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(dim),
        "output": np.zeros(dim),
        "output_bias": np.zeros(1),
    }


def forward(
    network: Parameters, instances: np.ndarray, bounds: np.ndarray
) -> Activations:
    """Encode the instances, apply attention pooling within each bag and score the pooled vectors."""
    bag_ids = segments.get_parent_indices(bounds)
    starts = bounds[:-1]
    encoded = np.tanh(instances @ network["encoder"] + network["encoder_bias"])
    content = np.tanh(encoded @ network["content"])
    gate = sigmoid(encoded @ network["gate"])
    logits = (content * gate) @ network["focus"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = sigmoid(pooled @ network["output"] + network["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    network: Parameters, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss between bag scores and labels."""
    bag_ids = segments.get_parent_indices(bounds)
    encoded, content, gate, attention, pooled, scores = forward(
        network, instances, bounds
    )
    d_output = (scores - labels) / len(labels)
    d_pooled = np.outer(d_output, network["output"])[bag_ids]
    d_logits = attention * (d_pooled * (encoded - pooled[bag_ids])).sum(axis=1)
    d_gated = np.outer(d_logits, network["focus"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ network["content"].T
        + d_gate @ network["gate"].T
    )
    d_encoded *= 1 - encoded**2
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "focus": (content * gate).T @ d_logits,
        "output": pooled.T @ d_output,
        "output_bias": d_output.sum(keepdims=True),
    }
