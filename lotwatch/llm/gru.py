"""A bidirectional GRU with attention pooling, implemented in NumPy.

Inputs have shape (step, feature, window). Internally, both directions are stacked on an extra axis
and computed together, with the second one processing the steps in reverse.
"""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Parameters, np.ndarray]]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialise the weights randomly. Cell weights are stacked as reset gate, update gate and candidate state."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit and the backward function, attending only to steps where ``mask`` is true.

    The backward function takes the loss gradient w.r.t. the logits and returns the weight and input gradients.
    """
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    reset, update, candidate = (
        np.s_[:, i * hidden_size : (i + 1) * hidden_size] for i in range(3)
    )
    both_gates = np.s_[:, : 2 * hidden_size]

    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    input_proj = weights["input"] @ bidir_inputs + weights["gate_bias"]
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    tape = []
    for step in range(num_steps):
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[step][both_gates] + hidden_proj[both_gates])
        candidate_state = np.tanh(
            input_proj[step][candidate] + gates[reset] * hidden_proj[candidate]
        )
        states[step + 1] = candidate_state + gates[update] * (
            states[step] - candidate_state
        )
        tape.append((hidden_proj[candidate], gates, candidate_state))

    context = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ context, -np.inf)
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    step_logits = weights["output"] @ context
    pooled = (attn_weights * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        grad_step_logits = grad_logits * attn_weights
        grad_attn_scores = grad_step_logits * (step_logits - pooled)
        grad_context = weights["output"][:, None] * grad_step_logits[:, None]
        grad_context += weights["attention"][:, None] * grad_attn_scores[:, None]
        grad_states = np.stack(
            [grad_context[:, :hidden_size], grad_context[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = np.empty_like(input_proj)
        grad_hidden_proj = np.empty_like(input_proj)
        grad_state = 0
        for step, (hidden_proj, gates, candidate_state) in reversed(
            list(enumerate(tape))
        ):
            grad_state = grad_state + grad_states[step]
            grad_step = grad_input_proj[step]
            grad_step[candidate] = (
                grad_state * (1 - gates[update]) * (1 - candidate_state**2)
            )
            grad_step[reset] = grad_step[candidate] * hidden_proj
            grad_step[update] = grad_state * (states[step] - candidate_state)
            grad_step[both_gates] *= gates * (1 - gates)
            grad_hidden_proj[step] = grad_step
            grad_hidden_proj[step][candidate] *= gates[reset]
            grad_state = (
                grad_state * gates[update]
                + weights["recurrent"].mT @ grad_hidden_proj[step]
            )

        grad_bidir_inputs = weights["input"].mT @ grad_input_proj
        gradients = {
            "input": (grad_input_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("shw,sw->h", context, grad_attn_scores),
            "output": np.einsum("shw,sw->h", context, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_bidir_inputs[:, 0] + grad_bidir_inputs[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Parameters) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most roughly ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / rms
            )
