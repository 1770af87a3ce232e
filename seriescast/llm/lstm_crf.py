"""A small bidirectional LSTM with a conditional random field on top (Huang, Xu and Yu, 2015), in NumPy.

Arrays are time-major, with the window (batch) axis last, so each step operates on contiguous rows of many windows at
once. Tag 0 means "outside any span" and also serves as the start and end tag of every sequence.

The activations are hard (clipped) sigmoid and tanh: on some processors the smooth versions double the total cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Viterbi decoding quantizes scores to integers, so that sums are exact and states can be compared for equality.
_UNITS_PER_SCORE = 1024
# Auxiliary loss weight. Emissions that are informative without transitions train faster and rule out bad paths early.
_LOCAL_SHARE = 0.3


class BiLstmCrf(NamedTuple):
    """Model parameters. ``gates`` and ``output`` hold the forward direction first, then the backward direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_tags: int,
        embed_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> BiLstmCrf:
        """Initialize random weights that predict no spans, with the forget gates mostly open."""
        gates = rng.normal(
            0,
            0.5 / np.sqrt(hidden_dim + embed_dim),
            (2, 4 * hidden_dim, hidden_dim + embed_dim + 1),
        )
        gates[:, : 3 * hidden_dim] /= 2
        gates[:, : 3 * hidden_dim, -1] = np.repeat([0.5, 0.8, 0.5], hidden_dim)
        output = rng.normal(0, 0.1, (2, n_tags, hidden_dim))
        bias = 2 * np.eye(n_tags)[0]
        weights = (
            rng.normal(0, 0.5, (n_symbols, embed_dim)),
            gates,
            output,
            bias,
            3 * np.eye(n_tags) - 3,
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def scores(
        self, symbols: np.ndarray, tape: list | None = None, margin: int = 0
    ) -> np.ndarray:
        """Return emission scores by position, tag and window. ``tape``, if given, records activations for :meth:`gradient`.

        The ``margin`` positions at either end only provide context. They are not scored, so each direction stops early.
        """
        (seq_len, n_windows), hidden_dim = symbols.shape, self.output.shape[2]
        scores = np.tile(self.bias[:, None], (seq_len, 1, n_windows))
        inputs = np.zeros((self.gates.shape[2], 2, n_windows), self.gates.dtype)
        inputs[-1] = 1
        # Direction is the second axis in memory, so the hidden state, cell state and each gate are contiguous blocks.
        state = inputs[:hidden_dim]
        embedded = inputs[hidden_dim:-1].transpose(1, 2, 0)
        gates, (cell, cell_tanh) = (
            np.zeros((n_blocks, *state.shape), state.dtype) for n_blocks in (4, 2)
        )
        input_gate, forget_gate, output_gate, candidate = gates
        inputs_by_direction = inputs.swapaxes(0, 1)
        all_gates = gates.reshape(-1, 2, n_windows).swapaxes(0, 1)
        for step, step_symbols in enumerate(
            np.stack([symbols, symbols[::-1]], axis=1)[: seq_len - margin]
        ):
            embedded[:] = self.embedding.take(step_symbols, axis=0)
            np.matmul(self.gates, inputs_by_direction, out=all_gates)
            gates[:3].clip(0, 1, out=gates[:3])
            candidate.clip(-1, 1, out=candidate)
            snapshot = (
                []
                if tape is None
                else [array.swapaxes(-3, -2).copy() for array in (inputs, cell)]
            )
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=cell_tanh)
            cell.clip(-1, 1, out=cell_tanh)
            if tape is not None:
                tape.append(
                    (
                        *snapshot,
                        np.moveaxis(gates, 2, 0).copy(),
                        cell_tanh.swapaxes(0, 1).copy(),
                    )
                )
            np.multiply(output_gate, cell_tanh, out=state)
            forward, backward = self.output @ inputs_by_direction[:, :hidden_dim]
            scores[step] += forward
            scores[~step] += backward
        return scores[margin : seq_len - margin]

    def gradient(
        self, symbols: np.ndarray, tags: np.ndarray, aux_weight: float = 0
    ) -> tuple[float, BiLstmCrf]:
        """Compute the negative log-likelihood of ``tags`` and its gradient by backpropagation through time.

        ``aux_weight`` weights an auxiliary per-position cross-entropy loss on the emission scores alone.
        """
        tape: list = []
        scores = self.scores(symbols, tape)
        loss, d_scores, d_transitions = _crf_gradient(scores, self.transitions, tags)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        observed = _one_hot(tags, scores.shape[1])
        probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
        loss -= aux_weight * np.log(probs[observed]).sum()
        d_scores += aux_weight * (probs - observed)
        inputs, prev_cells, gates, cell_tanh = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        seq_len, _, hidden_dim, n_windows = cell_tanh.shape

        d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.output.mT @ d_emissions
        d_state_d_cell = output_gate * (np.abs(cell_tanh) < 1)
        d_gates = np.stack(
            [candidate, prev_cells, cell_tanh, input_gate * (np.abs(candidate) < 1)],
            axis=2,
        )
        d_gates[:, :, :3] *= (gates[:, :, :3] > 0) & (gates[:, :, :3] < 1)
        d_inputs = np.zeros((seq_len + 1, *inputs.shape[1:]), inputs.dtype)
        d_cell = np.zeros_like(cell_tanh[0])
        for step in reversed(range(seq_len)):
            d_state = d_states[step] + d_inputs[step + 1, :, :hidden_dim]
            d_cell += d_state * d_state_d_cell[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[step] = self.gates.mT @ d_gates[step].reshape(2, -1, n_windows)
            d_cell *= forget_gate[step]

        d_embedded = (
            d_inputs[:-1, 0, hidden_dim:-1] + d_inputs[-2::-1, 1, hidden_dim:-1]
        ).swapaxes(0, 1)
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), len(self.embedding))
            for row in d_embedded
        ]
        return loss, BiLstmCrf(
            np.column_stack(d_embedding),
            (d_gates.reshape(seq_len, 2, -1, n_windows) @ inputs.mT).sum(axis=0),
            (d_emissions @ (output_gate * cell_tanh).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2)),
            d_transitions,
        )


def fit(
    model: BiLstmCrf,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> BiLstmCrf:
    """Train in place with Adam and gradient clipping. The learning rate decays to zero over the last half of the steps."""
    means = [np.zeros_like(array) for array in model]
    variances = [np.zeros_like(array) for array in model]
    for step, (symbols, tags) in zip(range(1, steps + 1), batches):
        _, gradients = model.gradient(symbols, tags, _LOCAL_SHARE)
        scale = max(
            symbols.shape[1],
            np.sqrt(sum(np.square(array).sum() for array in gradients)),
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, mean, variance in zip(
            model, gradients, means, variances
        ):
            mean += 0.1 * (gradient / scale - mean)
            variance += 0.01 * (np.square(gradient / scale) - variance)
            weights -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return model


def viterbi(score_chunks: Iterable[np.ndarray], transitions: np.ndarray) -> np.ndarray:
    """Decode the single tag sequence that maximizes emission plus transition scores across consecutive windows.

    Each element of ``score_chunks`` holds the emission scores of the next few windows.
    """
    quantized_transitions = np.rint(transitions * _UNITS_PER_SCORE)

    def forward(path_scores: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the best path score for each tag, relative to that of the "outside" tag."""
        best = (path_scores[:, None] + quantized_transitions[:, :, None]).max(
            axis=0
        ) + np.rint(scores * _UNITS_PER_SCORE)
        return best - best[0]

    def backtrack(next_tags: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        return (path_scores + quantized_transitions.take(next_tags[0], axis=1)).argmax(
            axis=0, keepdims=True
        )

    path_scores = [
        np.where(np.arange(len(quantized_transitions)), -np.inf, 0)
        .astype(quantized_transitions.dtype)
        .reshape(1, -1, 1)
    ]
    for scores in score_chunks:
        path_scores.append(
            _run_recurrence(forward, scores, path_scores[-1][-1, :, -1:])
        )
    tags = [np.zeros((1, 1, 1), np.uint8)]
    for chunk in path_scores[:0:-1]:
        tags.append(
            _run_recurrence(backtrack, chunk[::-1, :, ::-1], tags[-1][-1, :, -1:])
        )
    return np.concatenate([chunk.T.ravel() for chunk in tags])[:0:-1]


def _run_recurrence(
    step_fn: Callable[..., np.ndarray], inputs: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Return all states of ``state = step_fn(state, input)`` over consecutive windows, starting from ``initial_state``.

    Windows run in parallel, each from a speculative start state. A window whose predecessor ends in a different state
    is recomputed from that state, and quickly converges to its earlier result (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    starts = initial_state.repeat(inputs.shape[2], axis=1)
    states = np.array(
        list(accumulate(inputs, step_fn, initial=starts))[1:], initial_state.dtype
    )
    while True:
        prev_starts = starts
        starts = np.hstack([initial_state, states[-1, :, :-1]])
        if not len(
            stale_windows := np.flatnonzero((starts != prev_starts).any(axis=0))
        ):
            return states
        state = starts.take(stale_windows, axis=1)
        for step_states, step_inputs in zip(states, inputs):
            state = step_fn(state, step_inputs.take(stale_windows, axis=1))
            if np.array_equal(state, step_states[:, stale_windows]):
                break
            step_states[:, stale_windows] = state


def _one_hot(tags: np.ndarray, n_tags: int) -> np.ndarray:
    return tags[:, None] == np.arange(n_tags)[:, None]


def _crf_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and its gradients (expected minus observed tag and transition counts) by scaled forward-backward."""
    shifted = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    boundary = np.zeros_like(exp_scores[:1])
    boundary[:, 0] = 1
    exp_scores = np.concatenate([boundary, exp_scores, boundary])
    observed = np.concatenate(
        [boundary, _one_hot(tags, len(exp_transitions)), boundary]
    )

    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.ones_like(exp_scores[:, :1])
    for step in range(1, len(exp_scores)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in reversed(range(1, len(exp_scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (shifted * observed[1:-1]).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - observed)[1:-1].astype(scores.dtype),
        expected_transitions - observed_transitions,
    )
