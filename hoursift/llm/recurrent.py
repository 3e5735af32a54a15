"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (step, window, feature). Internally, both directions are stacked on the first axis
and windows are batched on the last, so that each gate is one contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# Maps the gradient of the logits to the gradients of the weights and inputs.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise the weights. Gates are stacked in the order update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": sample_normal(2 * hidden_size) / 10,
        "bias": np.zeros(1, np.float32),
    }


def logits(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> np.ndarray:
    """Return the logit for each window. Attention ignores padding steps, where the mask is false."""
    return _pool_states(
        weights, _compute_hidden_states(weights, inputs, None), attention_mask
    )[0]


def logits_with_backward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return the logits and a function that runs backpropagation through time."""
    cache = []
    states = _compute_hidden_states(weights, inputs, cache)
    window_logits, attention, step_logits = _pool_states(
        weights, states, attention_mask
    )
    hidden_size = states.shape[1] // 2

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - (window_logits - weights["bias"]))
        grads = {name: np.zeros_like(weight) for name, weight in weights.items()}
        grads["output"] += np.einsum("thb,tb->h", states, d_step_logits)
        grads["attention"] += np.einsum("thb,tb->h", states, d_scores)
        grads["bias"] += d_logits.sum()
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_scores[:, None]

        d_inputs, d_state = np.zeros_like(inputs), 0
        for step in reversed(range(len(inputs))):
            step_input, prev_state, update, reset, candidate, candidate_hidden_proj = (
                cache[step]
            )
            d_state = d_state + np.stack(
                (d_states[step, :hidden_size], d_states[~step, hidden_size:])
            )
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate((d_update, d_reset, d_candidate), axis=1)
            d_hidden_proj = np.concatenate(
                (d_update, d_reset, d_candidate * reset), axis=1
            )

            grads["input"] += d_input_proj @ step_input
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_step_input = d_input_proj.mT @ weights["input"]
            d_inputs[step] += d_step_input[0]
            d_inputs[~step] += d_step_input[1]
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_inputs

    return window_logits, backward


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None
) -> np.ndarray:
    """Return the forward and backward hidden states, with shape (step, state, window)."""
    n_steps, n_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    states = np.empty((n_steps, 2 * hidden_size, n_windows), inputs.dtype)
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    for step in range(n_steps):
        step_input = inputs[[step, ~step]]
        input_proj = weights["input"] @ step_input.mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_hidden_proj = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * candidate_hidden_proj
        )
        if cache is not None:
            cache.append(
                (step_input, state, update, reset, candidate, candidate_hidden_proj)
            )
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[~step, hidden_size:] = state
    return states


def _pool_states(
    weights: Weights, states: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Attention-pool the per-step logits; equivalent to pooling states, as the output is linear."""
    scores = np.where(attention_mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        attention,
        step_logits,
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(weight) for name, weight in weights.items()}
        self._squares = {
            name: np.zeros_like(weight) for name, weight in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Perform one optimisation step using the given gradients."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, grad in grads.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
