"""A small gated recurrent network that predicts the next word, in numpy.

Words are numbered by frequency and the output softmax is factored: first the class of the
next word, then the word within its class. The last classes hold words that the network
does not tell apart; what happens within those is up to the caller.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place; numpy is fastest at the hyperbolic tangent."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every column the log probability of its chosen row, and the factor that turns the
    exponentials, which take the place of x, into probabilities."""
    x -= x.max(0)
    logs = x[chosen, np.arange(x.shape[1])]
    np.exp(x, out=x)
    total = x.sum(0)
    return logs - np.log(total), x, 1 / total


@dataclass
class Network:
    """``edges`` cut the words into classes; ``rest`` further classes follow them."""

    edges: np.ndarray
    rest: int
    hidden: int
    weights: dict[str, np.ndarray]

    @classmethod
    def create(cls, counts: np.ndarray, rest_counts: np.ndarray, classes: int, hidden: int, seed: int) -> Network:
        """Classes of about equal total root frequency; biases start at the words' frequencies."""
        mass = np.cumsum(np.sqrt(counts))
        cut = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes) + 1
        edges = np.unique(np.concatenate([[0, 1], cut, [len(counts)]]))
        random = np.random.default_rng(seed)
        words, rest = len(counts), len(rest_counts)
        of_class = np.concatenate([np.add.reduceat(counts, edges[:-1]), rest_counts])
        small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        weights = {
            "input": small(3, words + rest, hidden),  # for the keep gate, the reset gate and the new state
            "state": small(3, hidden, hidden),
            "gate": np.zeros((3, 1, hidden), np.float32),
            "class": small(hidden, len(of_class)),
            "class_bias": np.log(of_class + 0.5).astype(np.float32),
            "word": small(words, hidden),
            "word_bias": np.log(counts + 0.5).astype(np.float32),
        }
        return cls(edges, rest, hidden, weights)

    @property
    def word_type(self) -> np.dtype:
        """The shortest integers that hold every word's number."""
        return np.min_scalar_type(self.weights["input"].shape[1])

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def copy(self, flat: np.ndarray | None = None) -> Network:
        """A network of the same shape with these weights, or its own."""
        flat = self.flat() if flat is None else flat
        ends = np.cumsum([w.size for w in self.weights.values()])
        weights = {k: flat[e - w.size : e].reshape(w.shape) for (k, w), e in zip(self.weights.items(), ends)}
        return Network(self.edges, self.rest, self.hidden, weights)

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class of every word, in the shortest integers, which sort fastest."""
        classes = len(self.edges) - 1 + self.rest
        of_word = np.repeat(np.arange(classes), np.concatenate([np.diff(self.edges), np.ones(self.rest, int)]))
        return of_word.astype(np.min_scalar_type(classes))

    def step(self, word: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        x, a = w["input"].take(word, 1), h @ w["state"]
        x += w["gate"]
        x[:2] += a[:2]
        keep, reset = _sigmoid(x[:2])
        new = x[2]
        new += reset * a[2]
        np.tanh(new, out=new)
        out = h - new
        out *= keep
        out += new
        return out, (h, keep, reset, new, a[2])

    def output(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target, and the gradient of its negative by h."""
        w, group = self.weights, self.class_of.take(target)
        x = w["class"].T @ h.T
        x += w["class_bias"][:, None]
        out, d, scale = _softmax(x, group)
        back = None
        if grads is not None:
            d *= scale
            d[group, np.arange(len(h))] -= 1
            grads["class"] += (d @ h).T
            grads["class_bias"] += d.sum(1)
            back = d.T @ w["class"].T
        order = np.argsort(group, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(group, minlength=len(self.edges))))[: len(self.edges)]
        for c in np.flatnonzero(np.diff(starts)):
            a, b = self.edges[c], self.edges[c + 1]
            if b - a < 2:
                continue
            at = order[starts[c] : starts[c + 1]]
            word, own = target[at] - a, h.take(at, 0)
            x = w["word"][a:b] @ own.T
            x += w["word_bias"][a:b, None]
            logs, d, scale = _softmax(x, word)
            out[at] += logs
            if grads is not None:
                d *= scale
                d[word, np.arange(len(at))] -= 1
                grads["word"][a:b] += d @ own
                grads["word_bias"][a:b] += d.sum(1)
                back[at] += d.T @ w["word"][a:b]
        return out, back

    def train(self, pieces: Iterable[np.ndarray], rate: float = 0.3, window: int = 8) -> int:
        """Truncated backpropagation through time, once over every word of every piece.

        A piece is texts laid end to end, each after a word 0, and is read in parallel streams;
        the state is cleared where a text starts. Returns the number of words."""
        w, n = self.weights, self.hidden
        rows = {k: v.reshape(-1, v.shape[-1]) for k, v in w.items()}  # views
        square = {k: np.full_like(v, 1e-6) for k, v in rows.items()}
        total = 0
        for line in pieces:
            if not len(line):
                continue
            total += len(line)
            streams = int(np.ceil(np.sqrt(len(line))))  # longer pieces allow for wider steps
            steps = -(-len(line) // streams)
            line = np.resize(line, steps * streams + 1)  # the last stream goes on at the start
            words = line[:-1].reshape(streams, steps).T
            following = line[1:].reshape(streams, steps).T
            h = np.zeros((streams, n), np.float32)
            for first in range(0, steps, window):
                now, then = words[first : first + window], following[first : first + window]
                grads, h = self.gradients(now, then, h)
                touched = grads.pop("touched")
                for k, g in grads.items():
                    g = g.reshape(-1, g.shape[-1])
                    g *= 1 / now.size
                    part = touched if k == "input" else slice(None)  # other words' rows rest
                    q = square[k][part]
                    q += g * g
                    if k == "input":
                        square[k][part] = q
                    g *= rate
                    g /= np.sqrt(q)
                    rows[k][part] -= g
        return total

    def gradients(self, now: np.ndarray, then: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray]:
        """Summed gradients over a window, with a row of words for each step, and the last state.

        Those of the input are for the rows in ``touched`` only."""
        w, n, kept, states = self.weights, self.hidden, [], []
        for word in now:
            h, past = self.step(word, h * (word != 0)[:, None])
            kept.append(past)
            states.append(h)
        grads = {k: np.zeros_like(v) for k, v in w.items() if k != "input"}
        _, back = self.output(np.concatenate(states), then.ravel(), grads)
        back, dh = back.reshape(*now.shape, n), np.zeros_like(h)
        d_x, d_a = (np.empty((3, *now.shape, n), np.float32) for _ in range(2))
        through = w["state"].transpose(0, 2, 1)
        for t in reversed(range(len(now))):
            old, keep, reset, new, a = kept[t]
            dh += back[t]
            d_new = dh * (1 - keep)
            d_new *= 1 - new * new
            d_x[2, t] = d_new
            np.multiply(d_new, reset, out=d_a[2, t])
            d_new *= a
            d_new *= reset
            np.multiply(d_new, 1 - reset, out=d_x[1, t])
            dh *= keep
            np.multiply(dh * (old - new), 1 - keep, out=d_x[0, t])
            d_a[:2, t] = d_x[:2, t]
            dh += (d_a[:, t] @ through).sum(0)
            dh *= (now[t] != 0)[:, None]
        d_x, d_a, word = d_x.reshape(3, -1, n), d_a.reshape(3, -1, n), now.ravel()
        order = np.argsort(word.astype(self.word_type), kind="stable")
        starts = np.flatnonzero(np.diff(word[order], prepend=-1))
        grads["touched"] = np.add.outer(np.arange(3) * w["input"].shape[1], word[order[starts]]).ravel()
        grads["input"] = np.add.reduceat(d_x.take(order, 1), starts, axis=1)
        grads["gate"] += d_x.sum(1, keepdims=True)
        grads["state"] += np.concatenate([k[0] for k in kept]).T @ d_a
        return grads, h

    def score(self, texts: list[np.ndarray], rows: int = 16384) -> np.ndarray:
        """Natural log probability of every text, each without its word 0 at both ends.

        All texts advance together, and each takes its state along until it ends. Probabilities
        are worked out whenever about ``rows`` words have been read."""
        length = np.array([len(t) + 1 for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")
        length = length[order]
        line = np.concatenate([part for i in order for part in (texts[i], [0])]).astype(np.int64) if len(texts) else length
        start = np.cumsum(length) - length
        total, h, last = np.zeros(len(texts)), np.zeros((len(texts), self.hidden), np.float32), np.zeros(len(texts), np.int64)
        longer = len(texts) - np.cumsum(np.bincount(length))  # texts with a word at each step; they come first
        states, targets, waiting = [], [], 0
        for t, live in enumerate(longer[:-1].tolist()):
            h, _ = self.step(last[:live], h[:live])
            last = line[start[:live] + t]
            states.append(h)
            targets.append(last)
            waiting += live
            if waiting >= rows or t == len(longer) - 2:
                logs, _ = self.output(np.concatenate(states), np.concatenate(targets))
                owners = np.concatenate([np.arange(len(s)) for s in states])
                total += np.bincount(owners, logs, len(texts))
                states, targets, waiting = [], [], 0
        out = np.empty(len(texts))
        out[order] = total
        return out
