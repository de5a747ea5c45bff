"""A small causal self-attention model over classes of tokens, in numpy.

Tokens are known by buckets.  The most frequent buckets are classes of their own
and the others share classes by rank.  A class is predicted in two steps, its
row and its column in a square, so two short softmaxes do for all classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIDE = 16
CLASSES = SIDE * SIDE
OWN_CLASSES = 208
WIDTH = 16

#: Positions of a window, and how far the next one is shifted: every token but
#: a text's first few has at least the difference as context.
WINDOW, SHIFT = 16, 12

_LATER = np.triu(np.ones((WINDOW, WINDOW), dtype=bool), 1)
_HIDE = np.where(_LATER, -np.inf, 0).astype(np.float32)
_DISTANCE = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :], 0)


@dataclass(frozen=True)
class Classes:
    """Class of every bucket; of every class, its tokens and share of buckets."""

    group: np.ndarray
    tokens: np.ndarray
    buckets: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Classes:
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        group = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + rank % (CLASSES - OWN_CLASSES))
        return cls(group.astype(np.int16), np.bincount(group, weights=counts, minlength=CLASSES), np.bincount(group, minlength=CLASSES) / len(counts))


def initial_weights(tokens: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that predict each class about as often as its ``tokens`` say,
    whatever the context: training starts from plain frequencies."""
    rng = np.random.default_rng(seed)
    shapes = {"embed": (CLASSES, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "row": (WIDTH, SIDE)}
    weights = {name: rng.standard_normal(shape) * 0.2 for name, shape in shapes.items()}
    share = (tokens + 0.5).reshape(SIDE, SIDE)
    row = share.sum(axis=1, keepdims=True)
    weights |= {"near": np.zeros(WINDOW), "row_bias": np.log(row[:, 0] / row.sum())}
    weights |= {"chosen": np.log(share / row), "column": np.eye(WIDTH, SIDE), "column_bias": np.zeros(SIDE)}
    return {name: x.astype(np.float32) for name, x in weights.items()}


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: the positions each
    covers, and which of them it scores.  Every position is scored once."""
    lengths = np.diff(bounds)
    count = np.where(lengths > 0, np.maximum(-(-(lengths - WINDOW) // SHIFT), 0) + 1, 0)
    text = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    inside = number[:, None] * SHIFT + np.arange(WINDOW)
    scored = (inside < lengths[text][:, None]) & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - SHIFT))
    return bounds[text][:, None] + np.minimum(inside, lengths[text][:, None] - 1), scored


def _attend(w: dict[str, np.ndarray], given: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["embed"][given]
    flat = x.reshape(-1, WIDTH)
    q, k, v = ((flat @ w[n]).reshape(x.shape) for n in ("query", "key", "value"))
    scores = (q * np.float32(WIDTH**-0.5)) @ k.transpose(0, 2, 1)
    scores += w["near"][_DISTANCE] + _HIDE
    np.minimum(scores, 60, out=scores)  # keeps the exponentials finite
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=2, keepdims=True)
    return x, q, k, v, scores, x + scores @ v


def _log_chosen(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    target = logits[np.arange(len(logits)), chosen]
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    return target - np.log(logits.sum(axis=1))


def log_probabilities(w: dict[str, np.ndarray], given: np.ndarray, wanted: np.ndarray, bounds: np.ndarray, together: int = 128) -> np.ndarray:
    """Natural log probability of every ``wanted`` class after the ``given``
    ones up to its place, for texts laid end to end."""
    found = np.empty(len(given), dtype=np.float32)
    place, scored = windows(bounds)
    for i in range(0, len(place), together):
        at, use = place[i : i + together], scored[i : i + together]
        hidden = _attend(w, given[at])[-1][use]
        row, column = np.divmod(wanted[at[use]], SIDE)
        found[at[use]] = _log_chosen(hidden @ w["row"] + w["row_bias"], row) + _log_chosen((hidden + w["chosen"][row]) @ w["column"] + w["column_bias"], column)
    return found


def _error(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross entropy by the logits."""
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(error)), chosen] -= 1
    return error / len(error)


def _gradients(w: dict[str, np.ndarray], given: np.ndarray, wanted: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
    x, q, k, v, a, h = _attend(w, given)
    hidden = h[scored]
    row, column = np.divmod(wanted[scored], SIDE)
    row_error = _error(hidden @ w["row"] + w["row_bias"], row)
    told = hidden + w["chosen"][row]
    column_error = _error(told @ w["column"] + w["column_bias"], column)
    dtold = column_error @ w["column"].T
    dh = np.zeros_like(h)
    dh[scored] = row_error @ w["row"].T + dtold
    dv = a.transpose(0, 2, 1) @ dh
    da = dh @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(axis=2, keepdims=True))
    scale = np.float32(WIDTH**-0.5)
    dq, dk = ds @ k * scale, ds.transpose(0, 2, 1) @ q * scale
    dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    embed = np.zeros_like(w["embed"])
    np.add.at(embed, given, dx)
    flat = x.reshape(-1, WIDTH).T
    return {
        "embed": embed,
        "query": flat @ dq.reshape(-1, WIDTH),
        "key": flat @ dk.reshape(-1, WIDTH),
        "value": flat @ dv.reshape(-1, WIDTH),
        "near": np.bincount(_DISTANCE.reshape(-1), weights=np.where(_LATER, 0, ds.sum(axis=0)).reshape(-1), minlength=WINDOW).astype(np.float32),
        "row": hidden.T @ row_error,
        "row_bias": row_error.sum(axis=0),
        "chosen": np.eye(SIDE, dtype=h.dtype)[row].T @ dtold,
        "column": told.T @ column_error,
        "column_bias": column_error.sum(axis=0),
    }


def trained(w: dict[str, np.ndarray], given: np.ndarray, wanted: np.ndarray, bounds: np.ndarray, rate: float, seed: int, together: int = 128) -> dict[str, np.ndarray]:
    """Weights after one pass of Adam over the texts' windows in random order."""
    w = {n: x.copy() for n, x in w.items()}
    mean, square = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))
    place, scored = windows(bounds)
    order = np.random.default_rng(seed).permutation(len(place))
    for step, i in enumerate(range(0, len(order), together), 1):
        rows = order[i : i + together]
        gradient = _gradients(w, given[place[rows]], wanted[place[rows]], scored[rows])
        for n, g in gradient.items():
            mean[n] += 0.1 * (g - mean[n])
            square[n] += 0.01 * (g * g - square[n])
            w[n] -= (rate * (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w
