"""A small character tagger: a bidirectional LSTM with CRF transitions, written and trained in NumPy.

It reads windows of characters and marks spans of given kinds.  Digits count as one character, letters
without regard to case, so that it learns the shape of a span and not its value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Span = tuple[str, int, int]
NEVER = -1e4


def _classes() -> np.ndarray:
    """Character class by code point up to 127; 0 is padding, and one class holds all other characters."""
    shown = [chr(c).lower() if not chr(c).isdigit() else "0" for c in range(128)]
    shown = [" " if c.isspace() else c for c in shown]
    ids = {c: k + 1 for k, c in enumerate(sorted(set(shown)))}
    return np.array([ids[c] for c in shown], np.int16)


CLASS = _classes()
N_CLASSES = int(CLASS.max()) + 2


def encode(windows: Sequence[str], size: int) -> np.ndarray:
    """Character classes of each window, filled up with 0 on the right."""
    out = np.zeros((len(windows), size), np.int16)
    for row, text in zip(out, windows, strict=True):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        row[:len(codes)] = np.where(codes < 128, CLASS[np.minimum(codes, 127)], N_CLASSES - 1)
    return out


@dataclass
class Tagger:
    """Weights; the first axis of the recurrent ones is the reading direction.  Tags: 0 outside, then first and further characters of each kind."""

    kinds: list[str]
    given: np.ndarray
    back: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    moves: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.given, self.back, self.output, self.offset, self.moves]

    def allowed(self) -> np.ndarray:
        """0 for tag pairs that may follow each other: a further character only behind one of its own kind."""
        n = len(self.offset)
        out = np.zeros((n, n), np.float32)
        for further in range(2, n, 2):
            out[:, further] = NEVER
            out[[further - 1, further], further] = 0
        return out

    def start(self) -> np.ndarray:
        """A window doesn't start with a further character, except where it cuts a span: then that counts as a first one."""
        return np.where(np.arange(len(self.offset)) % 2 + (np.arange(len(self.offset)) == 0), 0, NEVER).astype(np.float32)


def new_tagger(kinds: Sequence[str], hidden: int = 24, seed: int = 7) -> Tagger:
    """An untrained tagger."""
    rng, n = np.random.default_rng(seed), 2 * len(kinds) + 1
    draw = lambda *shape, by: (rng.normal(size=shape) / np.sqrt(by)).astype(np.float32)
    given = draw(2, N_CLASSES, 4 * hidden, by=8)
    given[:, :, hidden:2 * hidden] += 1  # remember by default
    return Tagger(list(kinds), given, draw(2, hidden, 4 * hidden, by=hidden), draw(2 * hidden, n, by=2 * hidden), np.zeros(n, np.float32), np.zeros((n, n), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(net: Tagger, ids: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Read windows in both directions: scores of each tag at each place, and what the gradients need."""
    both = np.stack([ids, ids[:, ::-1]])
    size = net.back.shape[1]
    h = c = np.zeros((2, len(ids), size), np.float32)
    steps, states = [], np.empty((ids.shape[1], 2, len(ids), size), np.float32)
    for t in range(ids.shape[1]):
        z = h @ net.back
        z += np.stack([net.given[0][both[0, :, t]], net.given[1][both[1, :, t]]])
        gates, new = _sigmoid(z[..., :3 * size]), np.tanh(z[..., 3 * size:])
        i, f, o = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
        before, earlier = c, h
        c = f * before + i * new
        shown = np.tanh(c)
        h = o * shown
        states[t] = h
        steps.append((gates, new, before, shown, earlier))
    hidden = np.concatenate([states[:, 0], states[::-1, 1]], 2).transpose(1, 0, 2)
    return hidden @ net.output + net.offset, [hidden, both, steps]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def loss_and_gradients(net: Tagger, ids: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log probability of the right tags, and its gradients in the order of ``parameters``."""
    scores, (hidden, both, steps) = _read(net, ids)
    n, length, n_tags = scores.shape
    moves, rows = net.moves + net.allowed(), np.arange(n)
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + net.start()
    for t in range(1, length):
        ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        u = length - 1 - t
        behind[:, u] = _logsum((behind[:, u + 1] + scores[:, u + 1])[:, None] + moves, 2)
    total = _logsum(ahead[:, -1], 1)
    right = np.take_along_axis(scores, tags[:, :, None], 2).sum((1, 2)) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
    for_scores = np.exp(ahead + behind - total[:, None, None])
    for_scores[rows[:, None], np.arange(length), tags] -= 1
    for_scores /= n
    pairs = ahead[:, :-1, :, None] + moves + (behind + scores)[:, 1:, None] - total[:, None, None, None]
    for_moves = np.exp(pairs).sum((0, 1))
    np.add.at(for_moves, (tags[:, :-1], tags[:, 1:]), -1)

    for_hidden = for_scores @ net.output.T
    size = net.back.shape[1]
    from_out = np.stack([for_hidden[..., :size], for_hidden[:, ::-1, size:]])
    for_given, for_back = np.zeros_like(net.given), np.zeros_like(net.back)
    dh = dc = np.zeros((2, n, size), np.float32)
    for t in range(length - 1, -1, -1):
        gates, new, before, shown, earlier = steps[t]
        i, f, o = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
        dh = dh + from_out[:, :, t]
        dc = dc + dh * o * (1 - shown * shown)
        dz = np.concatenate([np.concatenate([dc * new, dc * before, dh * shown], 2) * gates * (1 - gates), dc * i * (1 - new * new)], 2)
        for_back += earlier.transpose(0, 2, 1) @ dz
        for d in (0, 1):
            np.add.at(for_given[d], both[d, :, t], dz[d])
        dh, dc = dz @ net.back.transpose(0, 2, 1), dc * f
    flat = hidden.reshape(-1, 2 * size)
    return float((total - right).mean()), [for_given, for_back, flat.T @ for_scores.reshape(-1, n_tags), for_scores.sum((0, 1)), (for_moves / n).astype(np.float32)]


def tags_of(spans: Sequence[Span], kinds: Sequence[str], size: int) -> np.ndarray:
    """The tags of a window with the given spans."""
    out = np.zeros(size, np.int64)
    for kind, start, end in spans:
        out[start:end] = 2 * list(kinds).index(kind) + 2
        out[start] -= 1
    return out


def train(net: Tagger, ids: np.ndarray, tags: np.ndarray, epochs: int = 10, size: int = 96, rate: float = 0.02, seed: int = 9) -> Tagger:
    """Fit a tagger to labelled windows with the Adam rule; the step width falls to a tenth."""
    rng, step, steps = np.random.default_rng(seed), 0, epochs * -(-len(ids) // size)
    means = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for at in range(0, len(order), size):
            some, step = order[at:at + size], step + 1
            _, found = loss_and_gradients(net, ids[some], tags[some])
            for p, g, (m, v) in zip(net.parameters(), found, means, strict=True):
                m += 0.1 * (np.clip(g, -1, 1) - m)
                v += 0.01 * (np.clip(g, -1, 1) ** 2 - v)
                p -= rate * 0.1 ** (step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def decode(net: Tagger, ids: np.ndarray) -> list[list[Span]]:
    """The most probable spans of each window."""
    scores, _ = _read(net, ids)
    moves, best = net.moves + net.allowed(), scores[:, 0] + net.start()
    came = np.zeros(scores.shape, np.int8)
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + moves
        came[:, t] = options.argmax(1)
        best = options.max(1) + scores[:, t]
    tags = np.zeros(ids.shape, np.int8)
    tags[:, -1] = best.argmax(1)
    for t in range(ids.shape[1] - 1, 0, -1):
        tags[:, t - 1] = np.take_along_axis(came[:, t], tags[:, t, None].astype(np.int64), 1)[:, 0]
    out: list[list[Span]] = [[] for _ in range(len(ids))]
    for row, start in zip(*np.nonzero(tags % 2), strict=True):
        further = tags[row, start + 1:] != tags[row, start] + 1
        end = start + 1 + (int(further.argmax()) if further.any() else len(further))
        out[row].append((net.kinds[(tags[row, start] - 1) // 2], int(start), end))
    return out
