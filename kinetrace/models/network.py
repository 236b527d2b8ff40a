"""Forward pass of the recurrent turn detector for a batch of windows with shape (window, timestep, feature)."""

import numpy as np

Weights = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, int]]

# Layer sizes of the recurrent turn detector.
LSTM_UNITS = 32
DENSE_UNITS = 16

# Small enough for the LSTM activations to fit in the CPU cache.
_WINDOWS_PER_CHUNK = 256


def get_weight_shapes(n_features: int) -> Shapes:
    """Return the shape of each weight matrix. LSTM columns are ordered by gate: input, forget, candidate, output."""
    return {
        "lstm_kernel": (n_features, 4 * LSTM_UNITS),
        "lstm_recurrent": (LSTM_UNITS, 4 * LSTM_UNITS),
        "lstm_bias": (1, 4 * LSTM_UNITS),
        "dense_kernel": (LSTM_UNITS, DENSE_UNITS),
        "dense_bias": (1, DENSE_UNITS),
        "out_kernel": (DENSE_UNITS, 1),
        "out_bias": (1, 1),
    }


def lstm_forward(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Run the LSTM from a zero initial state and return the final hidden state of each window."""
    # sigmoid(z) = (tanh(z / 2) + 1) / 2, so a single tanh call covers all four gates.
    gate_scales = np.repeat([0.5, 0.5, 1.0, 0.5], LSTM_UNITS)
    kernel = (
        np.vstack(
            [weights["lstm_recurrent"], weights["lstm_kernel"], weights["lstm_bias"]]
        )
        * gate_scales
    ).T
    outputs = np.empty((len(windows), LSTM_UNITS))
    for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
        chunk = windows[start : start + _WINDOWS_PER_CHUNK]
        hidden, cell, ones = *np.zeros((2, LSTM_UNITS, len(chunk))), np.ones(len(chunk))
        for x_t in chunk.transpose(1, 2, 0):
            in_gate, forget_gate, candidate, out_gate = np.tanh(
                kernel @ np.vstack([hidden, x_t, ones])
            ).reshape(4, *cell.shape)
            cell = ((forget_gate + 1) * cell + (in_gate + 1) * candidate) * 0.5
            hidden = (out_gate + 1) * np.tanh(cell) * 0.5
        outputs[start : start + len(chunk)] = hidden.T
    return outputs


def probability(weights: Weights, lstm_outputs: np.ndarray) -> np.ndarray:
    """Return the probability of class 1 for each row of the LSTM output."""
    hidden = np.maximum(
        lstm_outputs @ weights["dense_kernel"] + weights["dense_bias"], 0
    )
    logit = (hidden * weights["out_kernel"].T).sum(axis=1) + weights["out_bias"][0]
    return np.exp(-np.logaddexp(0, -logit))
