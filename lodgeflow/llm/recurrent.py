"""A gated recurrent network over words with a class-factored output, in numpy.

The first output step chooses a class, the second a word within it. Frequent
words have a softmax over their class; all other words fall into spelling
classes whose inner shares come from corpus counts, outside this module.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

STATE = 32
#: Steps between cuts of the gradient; the state itself is carried on.
TRUNCATION = 32
LEARNING_RATE = 0.01


@dataclass
class Layout:
    """How words map to classes.

    Words are numbered by class: ``first[c] .. first[c + 1]`` are the words of
    softmax class ``c``; the spelling classes follow as one number each.
    """

    first: np.ndarray

    def __post_init__(self):
        self.softmax_classes = len(self.first) - 1
        self.words = int(self.first[-1])

    def classes(self, words: np.ndarray) -> np.ndarray:
        by_word = np.searchsorted(self.first, words, side="right") - 1
        return np.where(words < self.words, by_word, self.softmax_classes + words - self.words)


def initial(layout: Layout, counts: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Parameters that begin as the plain word frequencies, whatever the context."""
    random = np.random.default_rng(seed)
    shares = np.log(counts + 1.0)
    masses = np.bincount(layout.classes(np.arange(len(counts))), counts + 1.0)

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    return {
        "input": small(len(counts), 3 * STATE),
        "recurrent": small(STATE, 3 * STATE) * 2,
        "class_weights": np.zeros((STATE, len(masses)), np.float32),
        "class_bias": np.log(masses / masses.sum()).astype(np.float32),
        "word_weights": np.zeros((layout.words, STATE), np.float32),
        "word_bias": shares[: layout.words].astype(np.float32),
    }


def flatten(parameters: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([x.ravel() for x in parameters.values()])


def restore(vector: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The named parts of a flat vector, as views of it."""
    found, at = {}, 0
    for name, x in like.items():
        found[name] = vector[at : at + x.size].reshape(x.shape)
        at += x.size
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_states(p: dict, words: np.ndarray, state: np.ndarray, starts: np.ndarray | None, keep: list | None = None):
    """States before each of the steps of ``words`` (steps x lanes), and the state after them.

    ``starts`` marks steps at which a new text begins and the state returns to
    zero. ``keep`` collects what the gradient needs.
    """
    steps, lanes = words.shape
    before = np.empty((steps, lanes, STATE), np.float32)
    fed = p["input"][words]
    for t in range(steps):
        if starts is not None and starts[t].any():
            state = state * ~starts[t][:, None]
        before[t] = state
        inner = state @ p["recurrent"]
        gates = sigmoid(fed[t, :, : 2 * STATE] + inner[:, : 2 * STATE])
        hold, reset = gates[:, :STATE], gates[:, STATE:]
        fresh = np.tanh(fed[t, :, 2 * STATE :] + reset * inner[:, 2 * STATE :])
        if keep is not None:
            keep.append((hold, reset, fresh, inner[:, 2 * STATE :]))
        state = fresh + hold * (state - fresh)
    return before, state


def softmax(logits: np.ndarray) -> np.ndarray:
    """The softmax of each row, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def log_share(logits: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The log softmax at one column of each row; ``logits`` serve as scratch space."""
    logits -= logits.max(axis=1, keepdims=True)
    chosen = logits[np.arange(len(column)), column]
    return chosen - np.log(np.exp(logits, out=logits).sum(axis=1))


def by_class(layout: Layout, classes: np.ndarray):
    """``(class, positions)`` of the softmax classes with more than one word."""
    order = np.argsort(classes.astype(np.int16), kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(layout.softmax_classes + 1))
    for c in range(layout.softmax_classes):
        if cuts[c] < cuts[c + 1] and layout.first[c + 1] - layout.first[c] > 1:
            yield c, order[cuts[c] : cuts[c + 1]]


def log_probabilities(p: dict, layout: Layout, states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural log probability of each word; of its class alone for spelling classes."""
    classes = layout.classes(words)
    found = log_share(states @ p["class_weights"] + p["class_bias"], classes)
    for c, at in by_class(layout, classes):
        own = slice(layout.first[c], layout.first[c + 1])
        logits = states[at] @ p["word_weights"][own].T + p["word_bias"][own]
        found[at] += log_share(logits, words[at] - layout.first[c])
    return found


def gradients(p: dict, layout: Layout, words: np.ndarray, used: np.ndarray, state: np.ndarray, g: dict | None = None):
    """Gradient of the mean loss over one truncated stretch, and the state after it.

    ``g`` are zeros to write the gradient to.
    """
    keep: list = []
    before, after = run_states(p, words, state, None, keep)
    steps, lanes = words.shape
    flat, target = before.reshape(-1, STATE), words.ravel()
    weight = (used.ravel() / max(1, used.sum())).astype(np.float32)
    classes = layout.classes(target)
    g = g or {name: np.zeros_like(x) for name, x in p.items()}

    error = softmax(flat @ p["class_weights"] + p["class_bias"])
    error[np.arange(len(target)), classes] -= 1
    error *= weight[:, None]
    g["class_weights"][:], g["class_bias"][:] = flat.T @ error, error.sum(axis=0)
    to_states = error @ p["class_weights"].T
    for c, at in by_class(layout, classes):
        own = slice(layout.first[c], layout.first[c + 1])
        states = flat[at]
        error = softmax(states @ p["word_weights"][own].T + p["word_bias"][own])
        error[np.arange(len(at)), target[at] - layout.first[c]] -= 1
        error *= weight[at, None]
        g["word_weights"][own], g["word_bias"][own] = error.T @ states, error.sum(axis=0)
        to_states[at] += error @ p["word_weights"][own]

    to_states = to_states.reshape(steps, lanes, STATE)
    to_fed, to_inner = (np.empty((steps, lanes, 3 * STATE), before.dtype) for _ in range(2))
    later, back = np.zeros((lanes, STATE), np.float32), np.ascontiguousarray(p["recurrent"].T)
    for t in reversed(range(steps)):
        hold, reset, fresh, inner = keep[t]
        to_hold = later * (1 - hold)
        to_fresh = to_hold * (1 - fresh * fresh)
        to_fed[t, :, :STATE] = to_hold * (before[t] - fresh) * hold
        to_fed[t, :, STATE : 2 * STATE] = to_fresh * inner * reset * (1 - reset)
        to_fed[t, :, 2 * STATE :] = to_fresh
        to_inner[t] = to_fed[t]
        to_inner[t, :, 2 * STATE :] *= reset
        later = later * hold + to_inner[t] @ back + to_states[t]
    g["recurrent"][:] = flat.T @ to_inner.reshape(-1, 3 * STATE)
    order = np.argsort(target, kind="stable")
    first = np.flatnonzero(np.diff(target[order], prepend=-1))
    g["input"][target[order[first]]] = np.add.reduceat(to_fed.reshape(-1, 3 * STATE)[order], first)
    return g, after


class Trainer:
    """Adam over minibatches of windows."""

    def __init__(self, parameters: dict, layout: Layout, rate: float = LEARNING_RATE):
        self.vector = flatten(parameters)
        self.p = restore(self.vector, parameters)
        self.layout, self.rate, self.steps = layout, rate, 0
        self.mean, self.square, self.gradient = (np.zeros_like(self.vector) for _ in range(3))
        self.g = restore(self.gradient, parameters)

    def learn(self, windows: np.ndarray) -> None:
        """One pass over windows (lanes x steps; -1 after a text's end)."""
        words, used = np.maximum(windows, 0).T, (windows >= 0).T
        state = np.zeros((len(windows), STATE), np.float32)
        for at in range(0, len(words), TRUNCATION):
            stretch = slice(at, at + TRUNCATION)
            if not used[stretch].any():
                break
            self.gradient.fill(0)
            _, state = gradients(self.p, self.layout, words[stretch], used[stretch], state, self.g)
            self.steps += 1
            self.step(self.rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps))

    def step(self, rate: float) -> None:
        """Move all parameters, in parts that stay in the processor's cache."""
        for at in range(0, len(self.vector), 16384):
            x, g, mean, square = (v[at : at + 16384] for v in (self.vector, self.gradient, self.mean, self.square))
            mean *= 0.9
            mean += 0.1 * g
            g *= g
            g *= 0.01
            square *= 0.99
            square += g
            np.sqrt(square, out=g)
            g += 1e-6
            np.divide(mean, g, out=g)
            g *= rate
            x -= g


def score_texts(p: dict, layout: Layout, texts: list[np.ndarray], lanes: int = 256, window: int = 64) -> np.ndarray:
    """Natural log probability of each whole text.

    Texts are lined up in lanes, the longest first and always on the shortest
    lane. Lanes advance together in windows; the state is carried from window
    to window and returns to zero where a text begins.
    """
    lanes = max(1, min(lanes, len(texts)))
    line: list[list[int]] = [[] for _ in range(lanes)]
    heap = [(0, lane) for lane in range(lanes)]
    for text in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = heapq.heappop(heap)
        line[lane].append(text)
        heapq.heappush(heap, (length + len(texts[text]), lane))
    steps = max(length for length, _ in heap)
    words = np.zeros((steps, lanes), np.int32)
    owner = np.full((steps, lanes), -1, np.int32)
    starts = np.zeros((steps, lanes), bool)
    for lane, own in enumerate(line):
        at = 0
        for text in own:
            end = at + len(texts[text])
            words[at:end, lane], owner[at:end, lane] = texts[text], text
            starts[at, lane] = True
            at = end
    totals, state, active = np.zeros(len(texts)), np.zeros((lanes, STATE), np.float32), np.arange(lanes)
    for at in range(0, steps, window):
        stretch = slice(at, at + window)
        busy = owner[at, active] >= 0
        active, state = active[busy], state[busy]
        own = owner[stretch][:, active]
        seen = words[stretch][:, active]
        before, state = run_states(p, seen, state, starts[stretch][:, active])
        real = own.ravel() >= 0
        found = log_probabilities(p, layout, before.reshape(-1, STATE)[real], seen.ravel()[real])
        totals += np.bincount(own.ravel()[real], found, len(texts))
    return totals
