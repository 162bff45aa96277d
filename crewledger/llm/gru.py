"""A gated recurrent unit (GRU) language model with a class-factored softmax, run on executors.

P(token | history) = P(class | state) * P(token | class, state), where a class is a range of
``class_size`` consecutive token ids (Cho et al., 2014; Mikolov et al., 2011). Documents are batched
and processed one window of time steps at a time. The hidden state carries over between windows and
is reset only by the EOS token; backpropagation is truncated at the start of each window.

Arrays are laid out as (feature, step, batch), so that every NumPy call runs over long rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from crewledger.llm.batches import lengths_to_offsets

EOS_ID = 0

_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 150


class Weights(NamedTuple):
    """Model parameters or their gradients. Input and output matrices end in a bias column."""

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    class_output: np.ndarray
    member_output: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all arrays into a single vector."""
        return np.concatenate([array.ravel() for array in self])

    def with_values(self, flat: np.ndarray) -> Weights:
        """Return weights with the same shapes, backed by views of ``flat``."""
        bounds = pairwise(lengths_to_offsets([array.size for array in self]))
        return Weights(
            *(flat[a:b].reshape(array.shape) for (a, b), array in zip(bounds, self))
        )


def init_weights(
    frequencies: np.ndarray, hidden: int, class_size: int, seed: int
) -> Weights:
    """Initialize random weights that predict each token in proportion to its frequency."""
    rng = np.random.default_rng(seed)
    by_class = frequencies.reshape(-1, class_size)
    class_output = np.zeros((len(by_class), hidden + 1))
    class_output[:, -1] = np.log(by_class.sum(1) / frequencies.sum())
    member_output = np.zeros((*by_class.shape, hidden + 1))
    member_output[..., -1] = np.log(by_class / by_class.sum(1, keepdims=True))
    input_gates = rng.normal(0, hidden**-0.5, (3 * hidden, hidden + 1))
    # Spread the update gate biases so that the hidden units cover short to long timescales.
    input_gates[:, -1] = np.concatenate(
        [np.linspace(-1, 4, hidden), np.zeros(2 * hidden)]
    )
    arrays = (
        rng.normal(0, 0.3, (hidden, len(frequencies))),
        input_gates,
        rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
        class_output,
        member_output,
    )
    return Weights(*(array.astype(np.float32) for array in arrays))


def _log_softmax_with_grad(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's target log probability and the loss gradient, overwriting ``logits``."""
    target_indices = targets * logits.shape[1] + np.arange(logits.shape[1])
    logits -= logits.max(0)
    target_logits = logits.ravel()[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(0)
    logits *= 1 / sum_exp
    logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Window:
    """One forward pass from ``state`` over ``inputs`` and ``targets`` of shape (step, batch)."""

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs
        self._goes_on = (inputs != EOS_ID).astype(np.float32)
        embedding_with_bias = np.vstack(
            [weights.embedding, np.ones_like(weights.embedding[:1])]
        )
        self._embedded = np.ascontiguousarray(embedding_with_bias.T).take(
            inputs.ravel(), axis=0
        )
        self.state, self._steps, self._states = self._recur(state)
        self.log_probabilities = self._predict(targets.ravel()).reshape(targets.shape)

    def _recur(self, state: np.ndarray) -> tuple[np.ndarray, list[tuple], np.ndarray]:
        weights = self._weights
        hidden = len(state)
        step_cache = []
        step_inputs = self._embedded.reshape(*self._inputs.shape, -1).swapaxes(1, 2)
        states = np.ones((hidden + 1, *self._inputs.shape), state.dtype)
        for step, input_proj in enumerate(weights.input_gates @ step_inputs):
            state = state * self._goes_on[step]
            state_proj = weights.state_gates @ state
            gates = _sigmoid(input_proj[: 2 * hidden] + state_proj[: 2 * hidden])
            reset_term = gates[hidden:] * state_proj[2 * hidden :]
            candidate = np.tanh(input_proj[2 * hidden :] + reset_term)
            update_term = gates[:hidden] * (state - candidate)
            step_cache.append((state, gates, reset_term, candidate, update_term))
            state = states[:hidden, step] = candidate + update_term
        return state, step_cache, states.reshape(hidden + 1, -1)

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        member_weights = self._weights.member_output
        classes, members = np.divmod(targets, member_weights.shape[1])
        class_logits = self._weights.class_output @ self._states
        log_probs, self._class_errors = _log_softmax_with_grad(
            class_logits, classes.astype(np.int64)
        )

        self._order = np.argsort(classes, kind="stable")
        self._by_class = self._states.take(self._order, axis=1)
        class_counts = np.bincount(classes, minlength=len(member_weights))
        self._runs = [
            slice(*bounds) for bounds in pairwise(lengths_to_offsets(class_counts))
        ]
        logits = np.hstack(
            [w @ self._by_class[:, span] for w, span in zip(member_weights, self._runs)]
        )
        member_log_probs, self._member_errors = _log_softmax_with_grad(
            logits, members[self._order].astype(np.int64)
        )
        log_probs[self._order] += member_log_probs
        return log_probs

    def gradients(self) -> Weights:
        """Backpropagate the summed negative log-likelihood to the start of the window."""
        weights, hidden = self._weights, len(self.state)
        d_member_logits = [self._member_errors[:, span] for span in self._runs]
        d_sorted_states = np.hstack(
            [w.T @ grad for w, grad in zip(weights.member_output, d_member_logits)]
        )
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        d_outputs = weights.class_output.T @ self._class_errors + d_sorted_states.take(
            inverse_order, 1
        )
        d_outputs = d_outputs.reshape(hidden + 1, *self._inputs.shape)

        d_input_proj = np.empty((3 * hidden, *self._inputs.shape), self.state.dtype)
        d_state_gates = np.zeros_like(weights.state_gates)
        d_recurrent = np.zeros_like(self.state)
        for step in reversed(range(len(self._steps))):
            state, gates, reset_term, candidate, update_term = self._steps[step]
            d_state = d_recurrent + d_outputs[:hidden, step]
            one_minus_gates = 1 - gates
            d_candidate = d_state * one_minus_gates[:hidden]
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_reset_preact = d_candidate_preact * reset_term * one_minus_gates[hidden:]
            d_state_proj = np.vstack(
                [
                    d_candidate * update_term,
                    d_reset_preact,
                    d_candidate_preact * gates[hidden:],
                ]
            )
            d_input_proj[: 2 * hidden, step] = d_state_proj[: 2 * hidden]
            d_input_proj[2 * hidden :, step] = d_candidate_preact
            d_state_gates += d_state_proj @ state.T
            d_recurrent = (
                d_state - d_candidate + weights.state_gates.T @ d_state_proj
            ) * self._goes_on[step]

        d_input_proj = d_input_proj.reshape(3 * hidden, -1)
        inputs = self._inputs.ravel().astype(np.intp)
        vocab_size = weights.embedding.shape[1]
        d_embedded = weights.input_gates[:, :-1].T @ d_input_proj
        return Weights(
            np.array(
                [np.bincount(inputs, row, vocab_size) for row in d_embedded],
                d_input_proj.dtype,
            ),
            d_input_proj @ self._embedded,
            d_state_gates,
            self._class_errors @ self._states.T,
            np.array(
                [
                    grad @ self._by_class[:, span].T
                    for grad, span in zip(d_member_logits, self._runs)
                ]
            ),
        )


def _forward_windows(
    weights: Weights, batch: np.ndarray, window_size: int
) -> Iterator[Window]:
    """Yield a forward pass per window of ``batch``, shaped (batch, step), carrying the state over."""
    targets = np.ascontiguousarray(batch.T)
    inputs = np.vstack([np.full_like(targets[:1], EOS_ID), targets[:-1]])
    state = np.zeros(
        (weights.state_gates.shape[1], len(batch)), weights.state_gates.dtype
    )
    for start in range(0, len(targets), window_size):
        span = slice(start, start + window_size)
        window = Window(weights, state, inputs[span], targets[span])
        state = window.state
        yield window


def train(
    initial_weights: Weights,
    streams: Iterable[np.ndarray],
    window_size: int,
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Train on token streams for one epoch with Adam. Return the flat weights and token count."""
    params = initial_weights.flat()
    n_tokens = 0
    n_updates = 0
    weights = initial_weights.with_values(params)
    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for tokens in streams:
        # Shrink the batch for short streams to get enough updates. The last row wraps around.
        batch_size = int(
            np.clip(len(tokens) // (window_size * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        batch = np.resize(tokens, (batch_size, -(-len(tokens) // batch_size)))
        for window in _forward_windows(weights, batch, window_size):
            gradient = window.gradients().flat() / (window_size * batch_size)
            n_updates = n_updates + 1
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            step_size = (
                learning_rate * (1 - 0.99**n_updates) ** 0.5 / (1 - 0.9**n_updates)
            )
            params -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
        n_tokens += len(tokens)
    return params, n_tokens


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the natural log-likelihood of each document. Every document must end with EOS."""
    lengths = np.diff(offsets)
    batch_size = int(min(_MAX_BATCH_SIZE, -(-len(tokens) // lengths.max())))
    # Pack documents longest first into the shortest batch row to balance the row lengths.
    row_heap = [(0, row) for row in range(batch_size)]
    placements = np.empty((len(lengths), 2), np.int64)
    for doc_index in np.argsort(-lengths).tolist():
        placements[doc_index] = row_length, row = row_heap[0]
        heapq.heapreplace(row_heap, (row_length + int(lengths[doc_index]), row))
    width = max(row_heap)[0]
    starts = placements[:, 1] * width + placements[:, 0]
    flat_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(len(tokens))

    batch = np.full(batch_size * width, EOS_ID, tokens.dtype)
    batch[flat_indices] = tokens
    windows = _forward_windows(weights, batch.reshape(batch_size, width), window_size)
    log_probs = np.vstack([window.log_probabilities for window in windows]).T.ravel()
    return np.add.reduceat(log_probs[flat_indices], offsets[:-1], dtype=np.float64)
