"""A bidirectional GRU (Cho et al., 2014) with attention pooling and backpropagation, implemented in NumPy.

Inputs have the shape (step, window, feature). Internally, arrays are laid out as (step, direction, unit, window),
so that a single matrix multiplication processes both directions and all windows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cohortwise.llm.training import sigmoid


@dataclass
class ForwardCache:
    """Intermediate values cached by the forward pass for backpropagation."""

    inputs: np.ndarray
    masks: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    both_ways: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


@dataclass
class RecurrentNetwork:
    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, n_features: int, n_units: int, rng: np.random.Generator) -> Self:
        weights = {
            "input": rng.normal(0, n_features**-0.5, (2, 3 * n_units, n_features)),
            "recurrent": rng.normal(0, 0.5 * n_units**-0.5, (2, 3 * n_units, n_units)),
            "bias": np.zeros((2, 3 * n_units, 1)),
            "attention": rng.normal(0, 0.1, 2 * n_units),
            "output": rng.normal(0, 0.1, 2 * n_units),
            "offset": np.zeros(1),
        }
        # Initialize the update gate biases so that memory timescales range from one step to dozens of steps.
        weights["bias"][:, :n_units, 0] = np.linspace(-4, 1, n_units)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def forward(
        self, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, ForwardCache]:
        """Return the logit of each window and the cache for the backward pass.

        ``mask (step, window)`` marks the non-padding steps. Each window must have at least one.
        """
        weights = self.weights
        n = self.weights["recurrent"].shape[2]
        inputs = np.stack([inputs, inputs[::-1]], 1)
        masks = np.stack([mask, mask[::-1]], 1)[:, :, None].astype(inputs.dtype)
        states = np.zeros((len(inputs) + 1, 2, n, mask.shape[1]), inputs.dtype)
        gates = []
        for step, state in enumerate(states[:-1]):
            input_proj = (
                weights["input"] @ inputs[step].swapaxes(1, 2) + weights["bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gate_values = sigmoid(input_proj[:, : 2 * n] + hidden_proj[:, : 2 * n])
            update = gate_values[:, :n]
            reset = gate_values[:, n:]
            hidden_term = hidden_proj[:, 2 * n :]
            candidate = np.tanh(input_proj[:, 2 * n :] + reset * hidden_term)
            states[step + 1] = state + masks[step] * update * (candidate - state)
            gates.append((update, reset, hidden_term, candidate))

        bidir_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], 1)
        scores = np.where(mask, weights["attention"] @ bidir_states, -np.inf)
        attention = np.exp(scores - scores.max(0))
        attention /= attention.sum(0)
        step_logits = weights["output"] @ bidir_states
        logits = (attention * step_logits).sum(0) + weights["offset"]
        return logits, ForwardCache(
            inputs, masks, gates, states, bidir_states, attention, step_logits
        )

    def backward(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self.weights
        n = self.weights["recurrent"].shape[2]
        d_step_logits = cache.attention * d_logits
        d_scores = d_step_logits * (
            cache.votes - (cache.attention * cache.votes).sum(0)
        )
        d_bidir = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack([d_bidir[:, :n], d_bidir[::-1, n:]], 1)

        d_input_proj = np.empty(
            (*d_states.shape[:2], 3 * n, d_states.shape[3]), d_states.dtype
        )
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step in reversed(range(len(d_states))):
            update, reset, hidden_term, candidate = cache.gates[step]
            d_state = d_state + d_states[step]
            d_delta = d_state * cache.masks[step] * update
            d_candidate = d_delta * (1 - candidate * candidate)
            d_input_proj[step, :, :n] = (
                d_delta * (candidate - cache.states[step]) * (1 - update)
            )
            d_input_proj[step, :, n : 2 * n] = (
                d_candidate * hidden_term * reset * (1 - reset)
            )
            d_input_proj[step, :, 2 * n :] = d_candidate
            d_hidden_proj[step] = d_input_proj[step]
            d_hidden_proj[step, :, 2 * n :] *= reset
            d_state = (
                d_state
                - d_delta
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
            )

        gradients = {
            "input": (d_input_proj @ cache.inputs).sum(0),
            "recurrent": (d_hidden_proj @ cache.states[:-1].swapaxes(2, 3)).sum(0),
            "bias": d_input_proj.sum((0, 3))[:, :, None],
            "attention": np.einsum("suw,sw->u", cache.both_ways, d_scores),
            "output": np.einsum("suw,sw->u", cache.both_ways, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }
        d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.n_steps = weights, 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self.n_steps += 1
        learning_rate *= (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
