"""A bidirectional GRU for byte-level sequence labelling."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import flat_bytes, sizes_to_offsets, offsets_to_group_ids
from milepost.llm.neural import Adam, Weights, random_weights, softmax, sum_by_row

PADDING = 256
WINDOW_BYTES = 128

_N_SYMBOLS = 257
_WINDOWS_PER_BATCH = 768
_PROBABILITIES_PER_BATCH = 2**21
_CROP_BYTES = 40
_CROPS_PER_STEP = 64
_LEARNING_RATE = 0.03


def iter_window_batches(
    texts: pa.Array, n_labels: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into batches of padded windows that cover every byte.

    Yields the symbols, with shape (position, window), and the text index of each window. The batch
    size decreases as the number of labels grows.
    """
    data, offsets = flat_bytes(texts)
    window_offsets = sizes_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    text_ids = offsets_to_group_ids(window_offsets)
    starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - window_offsets[text_ids]) * WINDOW_BYTES
    )
    batch_size = min(
        _WINDOWS_PER_BATCH, _PROBABILITIES_PER_BATCH // (n_labels * WINDOW_BYTES)
    )
    for batch_start in range(0, len(text_ids), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        yield _extract_padded_windows(
            data, starts[batch], offsets[text_ids[batch] + 1], WINDOW_BYTES
        ), text_ids[batch]


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


@dataclass
class ByteGru:
    """A single-layer bidirectional GRU with a softmax over both hidden states at each position.

    Weights are indexed by gate: update, reset, candidate. The forward and backward hidden states
    are concatenated and the recurrent matrices are block-diagonal, so a single step advances both
    directions for a whole batch of windows.
    """

    weights: Weights

    @classmethod
    def untrained(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Create a model with randomly initialised weights."""
        input_weights = random_weights(rng, 0.3, 3, 2 * _N_SYMBOLS, hidden_size)
        # Padding forces the update gate to zero, so it preserves the state and gets no gradient.
        input_weights[0, PADDING::_N_SYMBOLS] = -1e4
        recurrent_weights = random_weights(
            rng, hidden_size**-0.5, 3, 2 * hidden_size, 2 * hidden_size
        )
        return cls(
            {
                "inputs": input_weights,
                "recurrent": block_diagonal(recurrent_weights),
                "readout": block_diagonal(
                    random_weights(rng, 0.1, 2 * n_labels, 2 * hidden_size)
                ),
                "bias": np.zeros((n_labels, 1, 1), np.float32),
            }
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, hidden_size: int, n_steps: int
    ) -> "ByteGru":
        """Train on random crops of non-empty texts, applying each text's label to all its bytes."""
        rng = np.random.default_rng(0)
        model = cls.untrained(labels.max() + 1, hidden_size, rng)
        optimiser = Adam(model.weights)
        data, offsets = flat_bytes(texts)
        for step in range(n_steps):
            text_ids = rng.integers(len(labels), size=_CROPS_PER_STEP)
            starts = offsets[text_ids]
            ends = offsets[text_ids + 1]
            starts = rng.integers(starts, np.maximum(starts, ends - _CROP_BYTES) + 1)
            gradients = model.gradients(
                _extract_padded_windows(data, starts, ends, _CROP_BYTES),
                labels[text_ids],
            )
            optimiser.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / n_steps)))
        return model

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Predict probabilities for a batch of windows, with shape (label, position, window)."""
        return self._read_out(self._states(_input_rows(symbols)))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids, tape = _input_rows(symbols), []
        states = self._states(input_ids, tape)

        d_logits = self._read_out(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= symbols != PADDING
        d_logits /= np.count_nonzero(symbols != PADDING)
        d_stacked_logits = np.vstack([d_logits, d_logits[:, ::-1]]).reshape(
            -1, symbols.size
        )
        d_outputs = (d_stacked_logits.T @ self.weights["readout"]).reshape(states.shape)

        recurrent_transposed = self.weights["recurrent"].swapaxes(1, 2).copy()
        d_recurrent = np.zeros_like(recurrent_transposed)
        d_inputs = np.empty((3, *states.shape), states.dtype)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(states))):
            prev_state, update, reset, candidate_projection, candidate = tape[step]
            d_state += d_outputs[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * candidate_projection * reset * (1 - reset)
            d_inputs[:, step] = d_update, d_reset, d_candidate
            d_projections = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.T @ d_projections
            d_state = d_state * (1 - update) + (
                d_projections @ recurrent_transposed
            ).sum(0)
        d_inputs = d_inputs.reshape(3, input_ids.size, -1)
        return {
            "inputs": np.stack(
                [sum_by_row(input_ids, d_gate, 2 * _N_SYMBOLS) for d_gate in d_inputs]
            ),
            "recurrent": block_diagonal(d_recurrent),
            "readout": block_diagonal(
                d_stacked_logits @ states.reshape(symbols.size, -1)
            ),
            "bias": d_logits.sum((1, 2), keepdims=True),
        }

    def _states(self, input_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute hidden states by step and window. ``tape`` records activations for backprop."""
        input_weights = self.weights["inputs"]
        recurrent_weights = self.weights["recurrent"]
        states = np.empty(
            (*input_ids.shape[:2], recurrent_weights.shape[2]), input_weights.dtype
        )
        state = np.zeros_like(states[0])
        # sigmoid(x) = (1 + tanh(x / 2)) / 2. Halving the weights up front saves a pass per step.
        gate_scales = np.array([0.5, 0.5, 1], input_weights.dtype)[:, None, None]
        input_weights = input_weights * gate_scales
        recurrent_weights = recurrent_weights * gate_scales
        for step, step_input_ids in enumerate(input_ids):
            projections = state @ recurrent_weights
            activations = input_weights.take(
                step_input_ids, axis=1, mode="clip"
            ).reshape(projections.shape)
            update, reset, candidate = activations
            gates = activations[:2]
            gates += projections[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += reset * projections[2]
            np.tanh(candidate, out=candidate)
            if tape is not None:
                tape.append((state, update, reset, projections[2], candidate))
            delta = candidate - state
            delta *= update
            state = np.add(state, delta, out=states[step])
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        logits = self.weights["readout"] @ states.reshape(-1, states.shape[2]).T
        forward, backward = logits.reshape(2, -1, *states.shape[:2])
        forward += backward[:, ::-1]
        forward += self.weights["bias"]
        return softmax(forward, axis=0)


def block_diagonal(weights: np.ndarray) -> np.ndarray:
    """Zero the off-diagonal blocks so the forward and backward directions stay independent."""
    n_rows, n_columns = weights.shape[-2:]
    block_ids = 2 * np.arange(n_rows) // n_rows, 2 * np.arange(n_columns) // n_columns
    return weights * np.equal.outer(*block_ids)


def _input_rows(symbols: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (step, window, direction)."""
    return np.stack([symbols, symbols[::-1] + _N_SYMBOLS], axis=2).astype(np.intp)
