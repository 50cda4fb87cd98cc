"""Character tagger: a bidirectional LSTM whose tags a conditional random field keeps in order, in plain numpy."""

from __future__ import annotations

import numpy as np

#: Characters that have a class of their own; digits, letters (small, capital, others) and the rest share one each.
OWN_CLASS = "@.-+() \n_%:=\"/,"
PAD, DIGIT, LOWER, UPPER, LETTER, OTHER = range(6)
CLASSES = 6 + len(OWN_CLASS)

_LOW = np.array([DIGIT if chr(c).isdigit() else LOWER if "a" <= chr(c) <= "z" else UPPER if "A" <= chr(c) <= "Z"
                 else 6 + OWN_CLASS.index(chr(c)) if chr(c) in OWN_CLASS else LETTER if chr(c).isalpha() else OTHER
                 for c in range(1024)], np.uint8)


def classes(text: str) -> np.ndarray:
    """Class of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 1024, _LOW[np.minimum(points, 1023)], LETTER).astype(np.uint8)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights and their use. Batches are (window, place) arrays of character classes; places run in both directions."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "x": rng.normal(0, 0.3, (2, CLASSES, 4 * hidden)), "h": rng.normal(0, 0.3, (2, hidden, 4 * hidden)),
            "out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "next": np.zeros((tags, tags))}
        self.weights["x"][:, :, hidden:2 * hidden] += 0.5  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, batch: np.ndarray):
        n, length, size = *batch.shape, self.hidden
        both = np.stack([batch.T, batch.T[::-1]])
        x = np.stack([self.weights["x"][d][both[d]] for d in (0, 1)])
        h = np.zeros((length + 1, 2, n, size), np.float32)
        c, gates = np.zeros_like(h), np.empty((length, 2, n, 4 * size), np.float32)
        for t in range(length):
            z = x[:, t] + h[t] @ self.weights["h"]
            z[..., :3 * size] = 0.5 * np.tanh(0.5 * z[..., :3 * size]) + 0.5
            z[..., 3 * size:] = np.tanh(z[..., 3 * size:])
            gates[t] = z
            i, f, o, g = np.split(z, 4, axis=-1)
            c[t + 1] = f * c[t] + i * g
            h[t + 1] = o * np.tanh(c[t + 1])
        joined = np.concatenate([h[1:, 0], h[:0:-1, 1]], axis=-1)
        return joined @ self.weights["out"] + self.weights["bias"], (both, h, c, gates, joined)

    def decode(self, batch: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window (Viterbi)."""
        scores, _ = self._run(batch)
        back, best = np.empty(scores.shape, np.uint8), scores[0]
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["next"]
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], np.uint8)
        tags[-1] = best.argmax(axis=1)
        rows = np.arange(len(batch))
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t][rows, tags[t]]
        return tags.T

    def gradients(self, batch: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the right tags, and its gradient."""
        scores, (both, h, c, gates, joined) = self._run(batch)
        length, n, _ = scores.shape
        follow, size, right = self.weights["next"], self.hidden, tags.T
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + follow, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(follow + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (scores[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        places, rows = np.indices(right.shape)
        np.add.at(pairs, (right[:-1], right[1:]), -1)
        loss = float((total - scores[places, rows, right].sum(0) - follow[right[:-1], right[1:]].sum(0)).mean())
        d_scores[places, rows, right] -= 1
        d_joined = d_scores @ self.weights["out"].T
        found = {"out": np.tensordot(joined, d_scores, ([0, 1], [0, 1])), "bias": d_scores.sum((0, 1)), "next": pairs,
                 "x": np.zeros_like(self.weights["x"]), "h": np.zeros_like(self.weights["h"])}
        d_out = np.stack([d_joined[:, :, :size], d_joined[::-1, :, size:]], axis=1)
        d_h, d_c = np.zeros_like(h[0]), np.zeros_like(c[0])
        for t in range(length - 1, -1, -1):
            i, f, o, g = np.split(gates[t], 4, axis=-1)
            d_h, squashed = d_h + d_out[t], np.tanh(c[t + 1])
            d_c = d_c + d_h * o * (1 - squashed ** 2)
            d_z = np.concatenate([d_c * g * i * (1 - i), d_c * c[t] * f * (1 - f), d_h * squashed * o * (1 - o),
                                  d_c * i * (1 - g ** 2)], axis=-1)
            found["h"] += h[t].transpose(0, 2, 1) @ d_z
            for d in (0, 1):
                np.add.at(found["x"][d], both[d][t], d_z[d])
            d_h, d_c = d_z @ self.weights["h"].transpose(0, 2, 1), d_c * f
        return loss, {k: v / n for k, v in found.items()}

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.02) -> float:
        """Adam over random batches; returns the last loss."""
        rng, loss = np.random.default_rng(4), 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            loss, found = self.gradients(windows[rows], tags[rows])
            for k, g in found.items():
                g = np.clip(g, -5, 5).astype(np.float32)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (1 - step / steps / 1.2) * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        return loss
