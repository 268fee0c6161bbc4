"""A small causal self-attention model of token ids, trained and applied in NumPy.

The most frequent ids are symbols of their own; all others share one symbol
and are told apart by their frequency.  Symbols form CLASSES classes of equal
size, so a prediction is one choice of a class and one within it.

Windows of WIDTH positions overlap by CONTEXT: the first positions of a later
window only serve as context, so every token is scored once.
"""

from __future__ import annotations

import numpy as np

CLASSES = 64
SYMBOLS = CLASSES * CLASSES
OTHER = SYMBOLS - 1
SIZE = 32
WIDTH = 64
CONTEXT = 8
BATCH = 32
#: Exponents are held below this, far above any that training reaches.
HIGHEST = 60.0

_PAST = np.tri(WIDTH, dtype=np.float32)

Weights = dict[str, np.ndarray]


def initial(counts: np.ndarray, seed: int = 5) -> Weights:
    """Weights that predict every symbol by its frequency."""
    draw = np.random.default_rng(seed)
    random = lambda *shape: draw.normal(0, 0.3 / np.sqrt(SIZE), shape).astype(np.float32)
    share = np.log((counts + 1) / (counts + 1).sum()).reshape(CLASSES, CLASSES).astype(np.float32)
    top = np.log(np.exp(share).sum(axis=1))
    near = -0.1 * np.maximum(np.subtract.outer(np.arange(WIDTH), np.arange(WIDTH)), 0)
    return {
        "embed": random(SYMBOLS, SIZE) * 3, "ask": random(SIZE, SIZE), "near": near.astype(np.float32), "self": random(SIZE, SIZE) * 3, "past": random(SIZE, SIZE) * 3,
        "shift": np.full(SIZE, 0.1, np.float32), "class": random(SIZE, CLASSES), "class_shift": top, "member": random(CLASSES, SIZE, CLASSES), "member_shift": share - top[:, None],
    }


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that lie end to end into windows: the places of each window, whether it scores them, and its text."""
    starts = np.append(0, np.cumsum(lengths))[:-1]
    number = np.maximum(1, -(-(lengths - CONTEXT) // (WIDTH - CONTEXT)))
    text = np.repeat(np.arange(len(lengths)), number)
    order = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    offset = (order * (WIDTH - CONTEXT))[:, None] + np.arange(WIDTH)
    scored = (offset < lengths[text][:, None]) & ((np.arange(WIDTH) >= CONTEXT) | (order == 0)[:, None])
    return starts[text][:, None] + np.minimum(offset, lengths[text][:, None] - 1), scored, text


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x - x.max(axis=-1, keepdims=True), out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _sums(exponentials: np.ndarray) -> np.ndarray:
    return exponentials @ np.ones(exponentials.shape[-1], exponentials.dtype)


def _exponentials(x: np.ndarray) -> np.ndarray:
    np.minimum(x, HIGHEST, out=x)
    return np.exp(x, out=x)


def _attend(w: Weights, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Embedded inputs, attention before its division by ``total``, attended past and hidden state of whole windows."""
    x = w["embed"][inputs]
    attention = _exponentials((x @ w["ask"]) @ x.transpose(0, 2, 1))
    attention *= np.exp(w["near"]) * _PAST
    total = _sums(attention)[..., None]
    past = attention @ x
    past /= total
    state = x @ w["self"]
    state += past @ w["past"]
    state += w["shift"]
    return x, attention, total, past, np.maximum(state, 0, out=state)


def _by_class(targets: np.ndarray):
    """The rows of each class that occurs among the targets."""
    of = (targets // CLASSES).astype(np.uint8)
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(CLASSES + 1, dtype=np.uint8))
    for c in range(CLASSES):
        if bounds[c] < bounds[c + 1]:
            yield c, order[bounds[c] : bounds[c + 1]]


def log_probabilities(w: Weights, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Natural log probabilities of the scored targets, in their order."""
    hidden, wanted = _attend(w, inputs)[-1][scored], targets[scored]
    logits = hidden @ w["class"] + w["class_shift"]
    found = logits[np.arange(len(wanted)), wanted // CLASSES] - _log_sum(logits)
    for c, rows in _by_class(wanted):
        logits = hidden[rows] @ w["member"][c] + w["member_shift"][c]
        found[rows] += logits[np.arange(len(rows)), wanted[rows] % CLASSES] - _log_sum(logits)
    return found


def _log_sum(logits: np.ndarray) -> np.ndarray:
    return np.log(_sums(_exponentials(logits)))


def gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> Weights:
    """Gradients of the mean negative log probability of the scored targets."""
    x, attention, total, past, state = _attend(w, inputs)
    attention /= total
    hidden, wanted = state[scored], targets[scored]
    count = np.float32(max(1, len(wanted)))
    g = {"member": np.zeros_like(w["member"]), "member_shift": np.zeros_like(w["member_shift"])}
    error = _softmax(hidden @ w["class"] + w["class_shift"])
    error[np.arange(len(wanted)), wanted // CLASSES] -= 1
    error /= count
    g["class"], g["class_shift"] = hidden.T @ error, error.sum(axis=0)
    back = error @ w["class"].T
    for c, rows in _by_class(wanted):
        error = _softmax(hidden[rows] @ w["member"][c] + w["member_shift"][c])
        error[np.arange(len(rows)), wanted[rows] % CLASSES] -= 1
        error /= count
        g["member"][c], g["member_shift"][c] = hidden[rows].T @ error, error.sum(axis=0)
        back[rows] += error @ w["member"][c].T
    d_state = np.zeros_like(state)
    d_state[scored] = back * (hidden > 0)
    flat = d_state.reshape(-1, SIZE)
    g["shift"], g["self"], g["past"] = flat.sum(axis=0), x.reshape(-1, SIZE).T @ flat, past.reshape(-1, SIZE).T @ flat
    d_past = d_state @ w["past"].T
    d_attention = d_past @ x.transpose(0, 2, 1)
    d_scores = attention * (d_attention - (d_attention * attention).sum(axis=-1, keepdims=True))
    asked = x @ w["ask"]
    d_asked = d_scores @ x
    g["near"] = d_scores.sum(axis=0)
    g["ask"] = x.reshape(-1, SIZE).T @ d_asked.reshape(-1, SIZE)
    d_x = d_state @ w["self"].T + attention.transpose(0, 2, 1) @ d_past + d_asked @ w["ask"].T + d_scores.transpose(0, 2, 1) @ asked
    g["embed"] = np.zeros_like(w["embed"])
    np.add.at(g["embed"], inputs.ravel(), d_x.reshape(-1, SIZE))
    return g


class Trainer:
    """Adam steps on batches of windows."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def step(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> None:
        self.steps += 1
        near, far = 1 - 0.9**self.steps, 1 - 0.99**self.steps
        for k, g in gradients(self.weights, inputs, targets, scored).items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= self.rate * (self.mean[k] / near) / (np.sqrt(self.square[k] / far) + 1e-7)
