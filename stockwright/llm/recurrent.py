"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, unit, window), so that each gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "query": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden_size, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a logit per window of ``inputs`` (step, window, feature); ``mask`` is false at padding."""
    states = np.stack([state for state, *_ in _steps(weights, inputs)])
    return _attention_pool(weights, _concat_bidirectional_states(states), mask)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    steps = list(_steps(weights, inputs))
    states = _concat_bidirectional_states(np.stack([state for state, *_ in steps]))
    logit, attention, token_logits = _attention_pool(weights, states, mask)

    d_logit = ((_sigmoid(logit) - labels) / len(labels)).astype(logit.dtype)
    d_token_logits = attention * d_logit
    d_scores = d_token_logits * (token_logits - (logit - weights["bias"]))
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["bias"] += d_logit.sum()
    gradients["output"] += np.einsum("tub,tb->u", states, d_token_logits)
    gradients["query"] += np.einsum("tub,tb->u", states, d_scores)
    d_states = weights["output"][:, None] * d_token_logits[:, None]
    d_states += weights["query"][:, None] * d_scores[:, None]
    d_forward, d_backward = np.split(d_states, 2, axis=1)

    d_inputs, d_state = np.zeros_like(inputs), 0
    for step in reversed(range(len(inputs))):
        _, prev_state, update, reset, candidate_proj, candidate = steps[step]
        d_state = d_state + np.stack([d_forward[step], d_backward[-1 - step]])
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ inputs[[step, -1 - step]]
        gradients["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_step_inputs = d_input_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_step_inputs[0]
        d_inputs[-1 - step] += d_step_inputs[1]
        d_state = (
            d_state * (1 - update) + weights["state"].swapaxes(1, 2) @ d_state_proj
        )
    return gradients, d_inputs


def _steps(weights: Weights, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's hidden state for both directions and the activations for backpropagation."""
    hidden_size = weights["state"].shape[2]
    state = np.zeros((2, hidden_size, inputs.shape[1]), inputs.dtype)
    for step in range(len(inputs)):
        input_proj = (
            weights["input"] @ inputs[[step, -1 - step]].swapaxes(1, 2)
            + weights["gate_bias"]
        )
        state_proj = weights["state"] @ state
        gates = _sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        prev_state = state
        state = state + update * (candidate - state)
        yield state, prev_state, update, reset, candidate_proj, candidate


def _concat_bidirectional_states(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward hidden states, aligned by token."""
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the attention-pooled logit, the attention weights and the per-token logits."""
    scores = np.where(mask, weights["query"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    token_logits = weights["output"] @ states
    return (
        (attention * token_logits).sum(axis=0) + weights["bias"],
        attention,
        token_logits,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
