"""A small causal self-attention model over subword ids, trained and run with numpy.

The model predicts the class of the next subword; which subword of the class it
is follows from counts.  So does the table of classes that follow each subword;
only the other weights are fitted, by many tasks at a time, whose results are
averaged.  A text is read in overlapping windows: each window
scores its last ``STRIDE`` subwords, with the ones before them as context, so
every subword is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW, STRIDE = 24, 16
CLASSES, WIDTH = 128, 16
#: Subwords with an input vector of their own; the others share one for each class.
OWN_VECTORS = 2_000
#: Windows computed together; their class figures fit into a processor's cache.
WINDOWS_AT_ONCE = 64
#: Frequent subwords that tell others apart by standing next to them.
MARKERS = 64
#: Windows of one step of learning, and windows that are shuffled together.
STEP_WINDOWS, SHUFFLED_WINDOWS = 256, 16_384
#: Table rows lean on the overall class frequencies as if these had been seen so often.
PRIOR = 20


def window_inputs(inputs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over many sequences stored one after another.

    Returns the input at each place of each window, and where in ``inputs`` each
    scored place lies (-1 beyond the end of a sequence).  Places before the
    beginning hold ``padding``.
    """
    count = -(-lengths // STRIDE)
    sequence = np.repeat(np.arange(len(lengths)), count)
    first = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    place = first[:, None] + np.arange(STRIDE - WINDOW, STRIDE)
    inside = (place >= 0) & (place < lengths[sequence][:, None])
    at = np.where(inside, place + starts[sequence][:, None], 0)
    return np.where(inside, inputs[at], padding), np.where(inside, at, -1)[:, WINDOW - STRIDE :]


@dataclass
class AttentionModel:
    """Weights of the model, for each subword its class, input vector and share of its class, and how often each class occurs."""

    weights: dict[str, np.ndarray]
    class_of: np.ndarray
    input_of: np.ndarray
    share: np.ndarray  # natural logarithm
    class_counts: np.ndarray

    @property
    def padding(self) -> int:
        return len(self.weights["embed"]) - 1

    def windows(self, subwords: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows over sequences stored one after another, and the scored places."""
        starts = np.cumsum(lengths) - lengths
        inputs = np.empty(len(subwords), np.int64)
        inputs[1:] = self.input_of[subwords[:-1]]
        inputs[starts] = self.padding - 1
        return window_inputs(inputs, starts, lengths, self.padding)

    def attend(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the model makes of the text up to each scored place, and what led to it."""
        w = self.weights
        x = w["embed"].take(windows, axis=0)
        x += w["place"]
        last = x[:, WINDOW - STRIDE :]
        q, k, v = last @ w["q"], _times(x, w["k"]), _times(x, w["v"])
        scores = q @ k.transpose(0, 2, 1)
        scores += _MASK
        padded = windows == self.padding
        if padded.any():
            scores += np.where(padded, np.float32(-30), np.float32(0))[:, None, :]
        np.exp(np.clip(scores, -60, 30, out=scores), out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        hidden = scores @ v
        hidden += last
        return hidden, x, last, q, k, v, scores

    def class_odds(self, logits: np.ndarray, before: np.ndarray, next_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How likely each class is after each scored place, in proportion, and the sum over all classes.

        ``next_odds`` are the exponentials of the table of next classes, ``before`` its rows.  ``logits`` are overwritten.
        """
        if max(logits.max(), -logits.min()) > 60:
            np.clip(logits, -60, 60, out=logits)
        np.exp(logits, out=logits)
        logits *= next_odds.take(before, axis=0)
        return logits, logits @ _ONES

    def score(self, subwords: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each subword's class, for sequences stored one after another."""
        windows, places = self.windows(subwords, lengths)
        classes, result = self.class_of[subwords], np.zeros(len(subwords))
        following, next_odds = self.weights["next"], np.exp(self.weights["next"])
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            tile = windows[at : at + WINDOWS_AT_ONCE]
            place, before = places[at : at + WINDOWS_AT_ONCE].ravel(), tile[:, WINDOW - STRIDE :].ravel()
            logits = self.attend(tile)[0].reshape(-1, WIDTH) @ self.weights["out"]
            chosen = classes[place]
            found = logits[np.arange(len(place)), chosen] + following[before, chosen]
            found -= np.log(self.class_odds(logits, before, next_odds)[1])
            real = place >= 0
            result[place[real]] = found[real]
        return result


_ONES = np.ones(CLASSES, np.float32)


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The product of every row with a matrix, computed as one."""
    return (rows.reshape(-1, rows.shape[-1]) @ matrix).reshape(*rows.shape[:-1], -1)


#: A place sees itself and what stands before it.
_MASK = np.where(np.arange(WINDOW) <= np.arange(WINDOW - STRIDE, WINDOW)[:, None], 0, -1e9).astype(np.float32)


def markers(counts: np.ndarray) -> np.ndarray:
    """The most frequent subwords."""
    return np.argsort(-counts, kind="stable")[:MARKERS]


def group_subwords(around: np.ndarray, counts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A class for each subword: frequent ones alone, the others by the markers around them.

    ``around`` has a row for each subword: how often each marker, or any other
    subword, stands before it, and the same for those after it.
    """
    alone = CLASSES // 2
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), CLASSES - 1)
    classes[order[:alone]] = np.arange(len(order[:alone]))
    seen = np.flatnonzero((around.sum(axis=1) >= 5) & (classes == CLASSES - 1))
    if len(seen) < CLASSES:
        return classes
    points = np.sqrt(around[seen] / around[seen].sum(axis=1, keepdims=True))
    centres = points[random.choice(len(seen), CLASSES - alone - 1, replace=False)]
    for _ in range(15):
        nearest = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        centres = np.stack([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    classes[seen] = alone + nearest
    return classes


def new_model(counts: np.ndarray, around: np.ndarray, seed: int = 1) -> AttentionModel:
    """A model that knows subwords and classes, given their counts in the corpus, but not yet what follows what."""
    random = np.random.default_rng(seed)
    counts = counts + 0.1
    class_of = group_subwords(around, counts, random)
    class_counts = np.bincount(class_of, counts, CLASSES)
    input_of = OWN_VECTORS + class_of
    order = np.argsort(-counts, kind="stable")[:OWN_VECTORS]
    input_of[order] = np.arange(len(order))
    rows = OWN_VECTORS + CLASSES + 2  # the last two: beginning of a text, padding
    normal = lambda *shape, scale=0.1: random.normal(0, scale, shape).astype(np.float32)
    weights = {
        "embed": normal(rows, WIDTH), "place": normal(WINDOW, WIDTH, scale=0.02), "q": normal(WIDTH, WIDTH), "k": normal(WIDTH, WIDTH),
        "v": normal(WIDTH, WIDTH), "out": normal(WIDTH, CLASSES), "next": np.zeros((rows, CLASSES), np.float32),
    }
    return AttentionModel(weights, class_of, input_of, np.log(counts / class_counts[class_of]), class_counts)


def set_next(model: AttentionModel, followed: np.ndarray) -> None:
    """Fill the table of next classes, given how often each class follows each input."""
    frequency = np.maximum(model.class_counts, 1e-3) / model.class_counts.sum()
    smoothed = (followed + PRIOR * frequency) / (followed.sum(axis=1, keepdims=True) + PRIOR)
    model.weights["next"] = np.log(smoothed).astype(np.float32)


def fitted(model: AttentionModel) -> list[str]:
    """Names of the weights that are fitted, in the order in which they are handed on."""
    return [name for name in model.weights if name != "next"]


def learn(model: AttentionModel, sequences: Iterator[tuple[np.ndarray, np.ndarray]], passes: int, rate: float) -> int:
    """Fit the weights in place to all sequences; returns the number of their windows.

    ``sequences`` gives subwords and lengths of some sequences at a time.  Uses
    cross entropy of the next class and the Adam method.
    """
    random = np.random.default_rng(1)
    model.weights = {name: value if name == "next" else value.copy() for name, value in model.weights.items()}
    mean, square = ({name: np.zeros_like(model.weights[name]) for name in fitted(model)} for _ in range(2))
    next_odds = np.exp(model.weights["next"])
    seen = step = waiting = 0
    gathered: list[tuple[np.ndarray, np.ndarray]] = []

    def fit() -> None:
        nonlocal step
        windows, classes = map(np.concatenate, zip(*gathered))
        order = np.concatenate([random.permutation(len(windows)) for _ in range(passes)])
        for at in range(0, len(order), STEP_WINDOWS):
            step += 1
            chosen = order[at : at + STEP_WINDOWS]
            for name, gradient in _gradients(model, windows[chosen], classes[chosen], next_odds).items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.01 * (gradient**2 - square[name])
                model.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)

    for subwords, lengths in sequences:
        windows, places = model.windows(subwords, lengths)
        gathered.append((windows, np.where(places >= 0, model.class_of[subwords[places]], -1)))
        seen, waiting = seen + len(windows), waiting + len(windows)
        if waiting >= SHUFFLED_WINDOWS:
            fit()
            gathered.clear()
            waiting = 0
    if waiting:
        fit()
    return seen


def _gradients(model: AttentionModel, windows: np.ndarray, classes: np.ndarray, next_odds: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross entropy over the scored places; those beyond the end of a text have class -1."""
    sums: dict[str, np.ndarray] = {}
    inputs = np.empty((*windows.shape, WIDTH), np.float32)
    scored = np.float32(max(1, np.count_nonzero(classes >= 0)))
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        tile = slice(at, at + WINDOWS_AT_ONCE)
        gradients, inputs[tile] = _tile_gradients(model, windows[tile], classes[tile].ravel(), next_odds, scored)
        for name, gradient in gradients.items():
            sums[name] = sums[name] + gradient if name in sums else gradient
    sums["place"] = inputs.sum(axis=0)
    cells = windows.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    embed = np.bincount(cells.ravel(), inputs.ravel(), model.weights["embed"].size)
    return sums | {"embed": embed.reshape(-1, WIDTH).astype(np.float32)}


def _tile_gradients(
    model: AttentionModel, windows: np.ndarray, classes: np.ndarray, next_odds: np.ndarray, scored: np.float32
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The part of some windows in the gradients of the matrices, and the gradient of each of their inputs."""
    w = model.weights
    hidden, x, last, q, k, v, attention = model.attend(windows)
    flat = lambda a: a.reshape(-1, WIDTH)
    error, total = model.class_odds(flat(hidden) @ w["out"], windows[:, WINDOW - STRIDE :].ravel(), next_odds)
    real = classes >= 0
    error *= (real / (total * scored)).astype(np.float32)[:, None]
    error[np.flatnonzero(real), classes[real]] -= 1 / scored
    grad = {"out": flat(hidden).T @ error}
    d_hidden = (error @ w["out"].T).reshape(hidden.shape)
    d_attention = d_hidden @ v.transpose(0, 2, 1)
    d_v = attention.transpose(0, 2, 1) @ d_hidden
    d_attention -= (d_attention * attention).sum(axis=2, keepdims=True)
    d_scores = np.multiply(attention, d_attention, out=d_attention)
    d_q, d_k = d_scores @ k, d_scores.transpose(0, 2, 1) @ q
    grad["q"], grad["k"], grad["v"] = flat(last).T @ flat(d_q), flat(x).T @ flat(d_k), flat(x).T @ flat(d_v)
    d_x = _times(d_k, w["k"].T) + _times(d_v, w["v"].T)
    d_x[:, WINDOW - STRIDE :] += d_hidden + _times(d_q, w["q"].T)
    return grad, d_x
