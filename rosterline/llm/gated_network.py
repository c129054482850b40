"""A small gated recurrent language model in numpy.

The network reads one symbol after another; its output is factored into the
symbol's class and the symbol within its class, which costs the square root of a
full softmax. Training is truncated backpropagation through time: windows of a
few steps, with the state carried from window to window. A document starts with
an empty state, and its end is the symbol 0.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
END = 0

Parameters = dict[str, np.ndarray]


def initial(symbol_counts: np.ndarray, classes: int, hidden: int = HIDDEN) -> Parameters:
    """Parameters that begin at the symbols' own frequencies."""
    rng = np.random.default_rng(0)
    size = len(symbol_counts)
    per_class = size // classes
    logs = np.log(symbol_counts + 1.0).reshape(classes, per_class)
    return {
        "input": rng.normal(0, 0.3, (size, 3 * hidden)).astype(np.float32),
        "state": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32),
        "class": np.zeros((hidden, classes), np.float32),
        "class_bias": np.log(np.exp(logs).sum(1)).astype(np.float32),
        "member": np.zeros((classes, hidden, per_class), np.float32),
        "member_bias": logs.astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(p: Parameters, symbols: np.ndarray, before: np.ndarray):
    k = before.shape[1]
    given, carried = p["input"][symbols], before @ p["state"]
    gates = _sigmoid(given[:, :2 * k] + carried[:, :2 * k])
    keep, reset = gates[:, :k], gates[:, k:]
    new = np.tanh(given[:, 2 * k:] + reset * carried[:, 2 * k:])
    return new + keep * (before - new), (before, carried[:, 2 * k:], keep, reset, new)


def _log_softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    # Stored column by column, so that numpy adds up many short rows at once.
    x = (weights.T @ states.T).T + bias
    x -= x.max(1, keepdims=True)
    x -= np.log(np.exp(x).sum(1, keepdims=True))
    return x


def output(p: Parameters, states: np.ndarray, targets: np.ndarray, gradient: Parameters | None = None):
    """Natural log probability of each target after its state; with
    ``gradient``, also the loss gradient by state, while the parameters' are added to it."""
    classes, _, per_class = p["member"].shape
    of, member = np.divmod(targets, per_class)
    rows = np.arange(len(targets))
    logs = _log_softmax(states, p["class"], p["class_bias"])
    result = logs[rows, of].astype(np.float64)
    back = None
    if gradient is not None:
        error = np.exp(logs)
        error[rows, of] -= 1
        gradient["class"] += states.T @ error
        gradient["class_bias"] += error.sum(0)
        back = error @ p["class"].T
    order = np.argsort(of, kind="stable")
    edges = np.searchsorted(of[order], np.arange(classes + 1))
    for c in range(classes):
        mine = order[edges[c]:edges[c + 1]]
        if len(mine):
            within = _log_softmax(states[mine], p["member"][c], p["member_bias"][c])
            at = np.arange(len(mine)), member[mine]
            result[mine] += within[at]
            if gradient is not None:
                error = np.exp(within)
                error[at] -= 1
                gradient["member"][c] += states[mine].T @ error
                gradient["member_bias"][c] += error.sum(0)
                back[mine] += error @ p["member"][c].T
    return result, back


def train(p: Parameters, symbols: np.ndarray, lanes: int = 512, window: int = 16, rate: float = 0.01) -> None:
    """One pass over documents' symbols, each document closed by END. The
    sequence is cut into lanes that are read side by side."""
    lanes = max(1, min(lanes, len(symbols) // (4 * window)))
    steps = len(symbols) // lanes
    targets = symbols[:lanes * steps].reshape(lanes, steps).T
    inputs = np.vstack([np.full((1, lanes), END, targets.dtype), targets[:-1]])
    k = p["state"].shape[0]
    state = np.zeros((lanes, k), np.float32)
    mean = {n: np.zeros_like(v) for n, v in p.items()}
    square = {n: np.zeros_like(v) for n, v in p.items()}
    for number, first in enumerate(range(0, steps, window), 1):
        x, y = inputs[first:first + window], targets[first:first + window]
        states, memory = [], []
        for symbols_now in x:
            state = state * (symbols_now != END)[:, None]
            state, kept = _step(p, symbols_now, state)
            states.append(state)
            memory.append(kept)
        g = {n: np.zeros_like(v) for n, v in p.items()}
        _, back = output(p, np.concatenate(states), y.reshape(-1), g)
        back = back.reshape(len(x), lanes, k)
        later, by_input = np.zeros((lanes, k), np.float32), np.empty((len(x), lanes, 3 * k), np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, carried_new, keep, reset, new = memory[t]
            d = back[t] + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (before - new) * keep * (1 - keep)
            d_reset = d_new * carried_new * reset * (1 - reset)
            by_input[t] = np.hstack([d_keep, d_reset, d_new])
            by_state = np.hstack([d_keep, d_reset, d_new * reset])
            g["state"] += before.T @ by_state
            later = (d * keep + by_state @ p["state"].T) * (x[t] != END)[:, None]
        flat, order = by_input.reshape(-1, 3 * k), np.argsort(x.reshape(-1), kind="stable")
        read, starts = np.unique(x.reshape(-1)[order], return_index=True)
        g["input"][read] = np.add.reduceat(flat[order], starts)
        # Adam steps on the mean gradient.
        for n in p:
            slope = g[n] / y.size * 16
            mean[n] += 0.1 * (slope - mean[n])
            square[n] += 0.01 * (slope * slope - square[n])
            p[n] -= rate * (mean[n] / (1 - 0.9 ** number)) / (np.sqrt(square[n] / (1 - 0.99 ** number)) + 1e-4)


def log_likelihoods(p: Parameters, documents: list[np.ndarray], lanes: int = 512, window: int = 32) -> np.ndarray:
    """Natural log probability of each whole document (symbols, closed by END).

    Documents queue in lanes, which are read side by side from start to end."""
    lengths = np.array([len(d) for d in documents])
    lanes = min(lanes, len(documents))
    # The longest first, back and forth over the lanes, keeps lanes alike in length.
    order = np.argsort(-lengths, kind="stable")
    turn = np.arange(len(order)) % (2 * lanes)
    lane = np.minimum(turn, 2 * lanes - 1 - turn)
    filled = np.bincount(lane, lengths[order], lanes).astype(np.int64)
    rank = np.empty(lanes, np.int64)
    rank[np.argsort(-filled, kind="stable")] = np.arange(lanes)  # longest lane first, so finished lanes are at the end
    line = order[np.argsort(rank[lane], kind="stable")]
    sequence = np.concatenate([documents[i] for i in line])
    filled = np.sort(filled)[::-1]
    begins = np.cumsum(filled) - filled
    logs = np.empty(len(sequence))
    state, last = np.zeros((lanes, p["state"].shape[0]), np.float32), np.full(lanes, END)
    for first in range(0, int(filled[0]), window):
        states, places = [], []
        for t in range(first, min(first + window, int(filled[0]))):
            n = int(np.searchsorted(-filled, -t))  # lanes longer than t
            now = last[:n]
            state, _ = _step(p, now, state[:n] * (now != END)[:, None])
            at = begins[:n] + t
            states.append(state)
            places.append(at)
            last = sequence[at]
        at = np.concatenate(places)
        logs[at], _ = output(p, np.concatenate(states), sequence[at])
    sums = np.empty(len(documents))
    sums[line] = np.add.reduceat(logs, np.cumsum(lengths[line]) - lengths[line])
    return sums
