"""A gated recurrent network over words with a class-factored output, in numpy.

The probability of a word is that of its class given everything read so far, times that of
the word within its class.  Frequent words have their own outputs within their class; the
other classes hold rarer words, whose shares come from corpus counts outside this module.
Documents are read side by side in lanes, window by window; the state is carried from one
window to the next, so a document of any length is scored whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]
BLOCK = 256  # tokens whose outputs are computed at once, so that they stay in the processor's cache


@dataclass(frozen=True)
class Shape:
    """Inputs are frequent words, then rare classes; outputs are frequent classes, then rare ones."""

    hidden: int = 24
    frequent_classes: int = 32
    class_size: int = 64
    rare_classes: int = 64

    @property
    def frequent(self) -> int:
        return self.frequent_classes * self.class_size


def initial_weights(shape: Shape, frequent_counts: np.ndarray, rare_counts: np.ndarray) -> Weights:
    """Small random weights; the output biases start as the corpus's own frequencies."""
    rng = np.random.default_rng(11)
    h = shape.hidden
    random = lambda *size, scale: (rng.normal(size=size) * scale).astype(np.float32)
    words = frequent_counts.reshape(shape.frequent_classes, shape.class_size) + 0.5
    classes = np.concatenate([words.sum(axis=1), rare_counts + 0.5])
    return {
        "input": random(shape.frequent + shape.rare_classes, 3 * h, scale=0.1),
        "state": random(h, 3 * h, scale=h ** -0.5),
        "class": random(h, len(classes), scale=0.01), "class_bias": np.log(classes / classes.sum()).astype(np.float32),
        "word": random(shape.frequent_classes, h, shape.class_size, scale=0.01),
        "word_bias": np.log(words / words.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def lanes(lengths: list[int], count: int) -> list[list[int]]:
    """Documents dealt to lanes of similar total length, longest first."""
    heap = [(0, i) for i in range(min(count, len(lengths)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        size, lane = heapq.heappop(heap)
        dealt[lane].append(doc)
        heapq.heappush(heap, (size + lengths[doc], lane))
    return dealt


def _streams(docs: list[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, document numbers and first-token marks as (steps, lanes), longest lane first; document -1 is padding."""
    dealt = sorted(lanes([len(d) for d in docs], count), key=lambda lane: -sum(len(docs[d]) for d in lane))
    steps = sum(len(docs[d]) for d in dealt[0])
    tokens, owner = np.zeros((steps, len(dealt)), np.int32), np.full((steps, len(dealt)), -1, np.int32)
    first = np.zeros((steps, len(dealt)), bool)
    for j, lane in enumerate(dealt):
        at = 0
        for d in lane:
            tokens[at:at + len(docs[d]), j], owner[at:at + len(docs[d]), j], first[at, j] = docs[d], d, True
            at += len(docs[d])
    return tokens, owner, first


def _windows(owner: np.ndarray, size: int) -> Iterator[tuple[slice, slice]]:
    """Steps and the lanes that have not ended, about ``size`` tokens at a time: fewer lanes are read for more steps."""
    at = 0
    while at < len(owner):
        active = int((owner[at] >= 0).sum())
        steps = -(-size // active)
        yield slice(at, at + steps), slice(0, active)
        at += steps


def _read(w: Weights, inputs: np.ndarray, first: np.ndarray, state: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States before each step of a window, as (hidden + 1, steps, lanes), and the state after it, as (lanes, hidden).

    ``inputs`` holds the token read at each step; the state at a document's first step is zero.
    Lanes are the last axis, so that each gate is one contiguous block.  The last row of a state
    is one, which biases are multiplied with.
    """
    h = state.shape[1]
    halves = np.repeat(np.array([0.5, 1], np.float32), [2 * h, h])[:, None]  # a sigmoid is a tanh of half its argument
    fed = np.take(np.multiply(w["input"].T, halves, order="C"), inputs, axis=1)
    own_weights = w["state"].T * halves
    going = (~first).astype(np.float32)
    states = np.ones((h + 1, *inputs.shape), np.float32)
    state = np.ascontiguousarray(state.T)
    for t in range(len(inputs)):
        state = np.multiply(state, going[t], out=states[:h, t])
        own = own_weights @ state
        gates = own[:2 * h] + fed[:2 * h, t]
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        new = gates[h:] * own[2 * h:]
        new += fed[2 * h:, t]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((gates, new, own[2 * h:]))
        state = state - new
        state *= gates[:h]
        state += new
    return states, state.T


def _groups(shape: Shape, tokens: np.ndarray) -> np.ndarray:
    """Each token's class among the outputs."""
    return np.where(tokens < shape.frequent, tokens // shape.class_size, tokens - shape.frequent + shape.frequent_classes)


def _output_weights(w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the classes, and of the words in each, as (.., outputs, hidden + 1): biases are the last column."""
    return (np.vstack([w["class"], w["class_bias"]]).T.copy(),
            np.concatenate([w["word"], w["word_bias"][:, None]], axis=1).transpose(0, 2, 1).copy())


def _sorted_places(group: np.ndarray, real: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the real tokens of the first ``classes`` classes, sorted by class, and where each class starts."""
    group = np.where(real, group, classes).astype(np.int16)
    order = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[order], np.arange(classes + 1))
    return order[:edges[-1]], edges


def _exp(logits: np.ndarray) -> np.ndarray | float:
    """Exponentials in place, and what was taken off first: each token's largest, but only where some could overflow or vanish."""
    largest = 0.0
    if logits.size and max(logits.max(), -logits.min()) > 60:
        largest = logits.max(axis=0)
        logits -= largest
    np.exp(logits, out=logits)
    return largest


def _errors(logits: np.ndarray, chosen: np.ndarray, share: np.ndarray | np.float32) -> np.ndarray:
    """Each output's probability, less one where it was right, times the token's share of the loss (in place).

    Outputs are the first axis, tokens the second.
    """
    _exp(logits)
    logits *= share / logits.sum(axis=0)
    logits[chosen, np.arange(len(chosen))] -= share
    return logits


def _log_chosen(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of one output (first axis) per token (second axis)."""
    own = logits[chosen, np.arange(len(chosen))]
    return own - _exp(logits) - np.log(logits.sum(axis=0))


def log_likelihoods(w: Weights, shape: Shape, docs: list[np.ndarray], count: int = 256, window: int = 32) -> np.ndarray:
    """Natural log-probability of each document's tokens: class and word for frequent ones, class alone for rare ones."""
    total = np.zeros(len(docs))
    if not docs:
        return total
    tokens, owner, first = _streams(docs, count)
    classes, words = _output_weights(w)
    state = np.zeros((tokens.shape[1], shape.hidden), np.float32)
    for part in _windows(owner, count * window):
        state = state[part[1]]
        states, state = _read(w, tokens[part], first[part], state)
        real, group = owner[part] >= 0, _groups(shape, tokens[part])
        flat, group = states.reshape(len(states), -1), group.ravel()
        found = np.concatenate([_log_chosen(classes @ flat[:, i:i + BLOCK], group[i:i + BLOCK]) for i in range(0, len(group), BLOCK)])
        order, edges = _sorted_places(group, real.ravel(), shape.frequent_classes)
        seen, inner = flat[:, order], tokens[part].ravel()[order] % shape.class_size
        for c in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[c], edges[c + 1])
            found[order[rows]] += _log_chosen(words[c] @ seen[:, rows], inner[rows])
        real = real.ravel()
        total += np.bincount(owner[part].ravel()[real], found[real], len(docs))
    return total


def _gradients(w: Weights, shape: Shape, tokens: np.ndarray, real: np.ndarray, first: np.ndarray, state: np.ndarray):
    """Gradients of the mean loss over one window, cut off at its start, and the state after it."""
    h, kept = shape.hidden, []
    states, after = _read(w, tokens, first, state, kept)
    classes, words = _output_weights(w)
    flat, group = states.reshape(h + 1, -1), _groups(shape, tokens).ravel()
    real = real.ravel()
    most = np.float32(1 / max(1, real.sum()))
    share = real * most
    d_classes, d_words = np.zeros_like(classes), np.zeros_like(words)
    outer = np.empty((h, tokens.size), np.float32)
    for i in range(0, len(group), BLOCK):
        block = slice(i, i + BLOCK)
        error = _errors(classes @ flat[:, block], group[block], share[block])
        d_classes += error @ flat[:, block].T
        outer[:, block] = w["class"] @ error
    order, edges = _sorted_places(group, real, shape.frequent_classes)
    seen, inner = flat[:, order], tokens.ravel()[order] % shape.class_size
    back = np.empty((h, len(order)), np.float32)
    for c in np.flatnonzero(np.diff(edges)):
        rows = slice(edges[c], edges[c + 1])
        error = _errors(words[c] @ seen[:, rows], inner[rows], most)
        np.matmul(error, seen[:, rows].T, out=d_words[c])
        back[:, rows] = w["word"][c] @ error
    outer[:, order] += back
    outer = outer.reshape(h, *tokens.shape)
    going = (~first).astype(np.float32)
    carry = np.zeros((h, tokens.shape[1]), np.float32)
    slopes = np.empty((4 * h, *tokens.shape), np.float32)  # what is read, then both gates, then the own state
    for t in range(len(tokens) - 1, -1, -1):
        gates, new, own = kept[t]
        slope = slopes[:, t]
        passed = carry * gates[:h]
        np.multiply(carry - passed, 1 - new * new, out=slope[:h])
        np.multiply(carry, states[:h, t] - new, out=slope[h:2 * h])
        np.multiply(slope[:h], own, out=slope[2 * h:3 * h])
        slope[h:3 * h] *= gates - gates * gates
        np.multiply(slope[:h], gates[h:], out=slope[3 * h:])
        carry = w["state"] @ slope[h:]
        carry += passed
        carry += outer[:, t]
        carry *= going[t]
    slopes, read = slopes.reshape(4 * h, -1), tokens.ravel()
    d_input = np.empty(w["input"].shape[::-1], np.float32)
    for i in range(3 * h):
        d_input[i - h] = np.bincount(read, slopes[i], len(w["input"]))
    return {"input": d_input.T, "state": flat[:h] @ slopes[h:].T, "class": d_classes[:, :h].T, "class_bias": d_classes[:, h],
            "word": d_words[:, :, :h].transpose(0, 2, 1), "word_bias": d_words[:, :, h]}, after


def train(w: Weights, shape: Shape, docs: list[np.ndarray], count: int = 256, window: int = 20, rate: float = 0.02) -> tuple[Weights, int]:
    """Weights after one pass of truncated backpropagation through time, and the number of tokens read.

    Every document is read to its end.  A window with few lanes left makes a step that is smaller by
    its share of tokens, so that each token weighs the same and the ends of long documents do not mislead.
    """
    if not docs:
        return w, 0
    flat = np.concatenate([v.ravel() for v in w.values()])
    w = {k: part.reshape(v.shape) for (k, v), part in zip(w.items(), np.split(flat, np.cumsum([v.size for v in w.values()])[:-1]))}
    tokens, owner, first = _streams(docs, count)
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    state = np.zeros((tokens.shape[1], shape.hidden), np.float32)
    for step, at in enumerate(range(0, len(tokens), window), 1):
        active = int((owner[at] >= 0).sum())  # the lanes that have not ended
        part, state = (slice(at, at + window), slice(0, active)), state[:active]
        real = owner[part] >= 0
        g, state = _gradients(w, shape, tokens[part], real, first[part], state)
        weight = rate * float(real.sum()) / (count * window)
        slope = np.concatenate([g[k].ravel() for k in w])
        slope *= 0.1 * min(1.0, 1.0 / (float(np.sqrt(slope @ slope)) + 1e-9))
        for start in range(0, len(flat), 16_384):  # blocks that stay in the processor's cache
            block = slice(start, start + 16_384)
            x, m, q = slope[block], mean[block], square[block]
            m *= 0.9
            m += x
            x *= x  # the square of a tenth is the hundredth that the mean of squares takes
            q *= 0.99
            q += x
            np.sqrt(q, out=x)
            x *= (1 - 0.99 ** step) ** -0.5
            x += 1e-6
            np.divide(m, x, out=x)
            x *= weight / (1 - 0.9 ** step)
            flat[block] -= x
    return w, int((owner >= 0).sum())
