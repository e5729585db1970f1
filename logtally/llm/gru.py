"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Windows are batched as the columns of a symbol matrix, so each time step is vectorized across
the batch. A symbol is a byte value, or ``PADDING`` after the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


class GruWeights(NamedTuple):
    """GRU parameters. The first axis is the direction; gates are ordered update, reset, candidate."""

    by_symbol: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, label, unit
    bias: np.ndarray  # direction, label, 1


class _StepActivations(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(n_labels: int, n_units: int, rng: np.random.Generator) -> GruWeights:
    """Return randomly initialized weights."""
    shapes = (
        (2, 3, PADDING + 1, n_units),
        (2, 3, n_units, n_units),
        (2, n_labels, n_units),
        (2, n_labels, 1),
    )
    return GruWeights(
        *(
            rng.normal(0, 0.5 / np.sqrt(n_units), shape).astype(np.float32)
            for shape in shapes
        )
    )


def _scan(
    network: GruWeights, direction: int, symbols: np.ndarray
) -> Iterator[_StepActivations]:
    """Run the recurrence in one direction. Uses in-place arithmetic because it runs for every byte of a corpus."""
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, and it is cheapest to fold the inner halving into the weights.
    gate_scale = np.array([0.5, 0.5, 1], network.recurrent.dtype)[:, None, None]
    input_weights = network.by_symbol[direction] * gate_scale
    recurrent_weights = network.recurrent[direction] * gate_scale
    state = np.zeros(
        (symbols.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
    )
    for step_symbols in symbols[_DIRECTIONS[direction]]:
        input_proj = input_weights.take(step_symbols, axis=1)
        hidden_proj = state @ recurrent_weights
        prev_state = state
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = prev_state - candidate
        state *= gates[0]
        state += candidate
        yield _StepActivations(
            prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
        )


def _apply_output_layer(
    network: GruWeights, activations: Iterable[Iterable[_StepActivations]]
) -> np.ndarray:
    logits = network.bias.sum(axis=0)
    for order, output_weights, steps in zip(_DIRECTIONS, network.output, activations):
        logits = (
            logits + np.stack([output_weights @ step.state.T for step in steps])[order]
        )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_positions(network: GruWeights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, label, window) for symbols of shape (position, window)."""
    return _apply_output_layer(
        network, (_scan(network, direction, symbols) for direction in (0, 1))
    )


def loss_and_gradient(
    network: GruWeights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, GruWeights]:
    """Return the mean per-byte cross-entropy against the window labels, and its gradient by backpropagation through time."""
    activations = [list(_scan(network, direction, symbols)) for direction in (0, 1)]
    probabilities = _apply_output_layer(network, activations)
    targets = (np.arange(probabilities.shape[1])[:, None] == labels).astype(
        probabilities.dtype
    )
    is_byte = (symbols != PADDING)[:, None, :]
    loss_weights = (is_byte / is_byte.sum()).astype(probabilities.dtype)
    d_logits = (probabilities - targets) * loss_weights

    gradient = GruWeights(*map(np.zeros_like, network))
    gradient.bias[:] = d_logits.sum(axis=(0, 2))[:, None]
    for direction, (order, steps) in enumerate(zip(_DIRECTIONS, activations)):
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1)
        d_state, d_input_projs = 0, []
        for step, d_step_logits in zip(reversed(steps), d_logits[order][::-1]):
            d_state = d_state + d_step_logits.T @ network.output[direction]
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.previous - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_input_projs.append(np.stack([d_update, d_reset, d_candidate]))
            gradient.output[direction] += d_step_logits @ step.state
            gradient.recurrent[direction] += step.previous.T @ d_hidden_proj
            d_state = d_state * step.update + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        flat_symbols = symbols[order][::-1].ravel()
        unique_symbols = np.unique(flat_symbols)
        gradient.by_symbol[direction][:, unique_symbols] = (
            unique_symbols[:, None] == flat_symbols
        ) @ np.concatenate(d_input_projs, axis=1)
    return (
        -float((loss_weights * targets * np.log(probabilities + 1e-30)).sum()),
        gradient,
    )


def train(
    network: GruWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with one Adam step per (symbols, labels) batch, at the given learning rates."""
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    beta1, beta2 = _ADAM_DECAYS
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        _, gradient = loss_and_gradient(network, *batch)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradient))
        step_size = learning_rate * np.sqrt(1 - beta2**step) / (1 - beta1**step)
        for param, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            grad /= max(1.0, grad_norm / _MAX_GRADIENT_NORM)
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
