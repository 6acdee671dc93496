"""A small two-way gated recurrent network with attention pooling, in numpy.

Each direction reads a window of word vectors with a gated recurrent unit; attention
weighs the states, and one output unit turns their mean into a score.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    """Both directions lie side by side in the first axis of `input`, `state` and `bias`."""
    r = np.random.default_rng(seed)

    def scaled(*shape: int) -> np.ndarray:
        return (r.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)

    return {
        "input": scaled(2, inputs, 3 * hidden), "state": scaled(2, hidden, 3 * hidden),
        "bias": np.zeros((2, 1, 3 * hidden), np.float32),
        "look": scaled(2 * hidden, 1)[:, 0], "out": scaled(2 * hidden, 1)[:, 0], "rest": np.zeros(1, np.float32),
    }


def project(w: Weights, vectors: np.ndarray) -> np.ndarray:
    """What word vectors (..., inputs) add to the gates of both directions: 2, ..., 3 * hidden."""
    flat = vectors.reshape(-1, vectors.shape[-1]) @ w["input"] + w["bias"]
    return flat.reshape(2, *vectors.shape[:-1], -1)


def forward(w: Weights, gates: np.ndarray, keep: bool = False):
    """Scores (before the sigmoid) of windows from their projected words: 2, windows, words, 3 * hidden."""
    _, n, length, three = gates.shape
    hidden = three // 3
    h = np.zeros((2, n, hidden), np.float32)
    states = np.empty((length, 2, n, hidden), np.float32)
    steps = []
    for t in range(length):
        x = np.stack((gates[0, :, t], gates[1, :, length - 1 - t]))
        s = h @ w["state"]
        zr = _sigmoid(x[..., :2 * hidden] + s[..., :2 * hidden])
        z, r = zr[..., :hidden], zr[..., hidden:]
        c = np.tanh(x[..., 2 * hidden:] + r * s[..., 2 * hidden:])
        if keep:
            steps.append((h, s[..., 2 * hidden:], z, r, c))
        h = z * h + (1 - z) * c
        states[t] = h
    both = np.concatenate((states[:, 0], states[::-1, 1]), axis=2)
    look = both @ w["look"]
    a = np.exp(look - look.max(axis=0))
    a /= a.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", a, both)
    score = pooled @ w["out"] + w["rest"]
    return (score, steps, both, a, pooled) if keep else score


def gradients(w: Weights, vectors: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy of windows (windows, words, inputs) against 0/1 labels, and its gradients."""
    n, length, _ = vectors.shape
    score, steps, both, a, pooled = forward(w, project(w, vectors), keep=True)
    hidden = both.shape[2] // 2
    p = _sigmoid(score)
    loss = -np.mean(labels * np.log(p + 1e-9) + (1 - labels) * np.log(1 - p + 1e-9))
    d = ((p - labels) / n).astype(np.float32)
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"], g["rest"] = pooled.T @ d, d.sum(keepdims=True)
    d_pooled = d[:, None] * w["out"]
    d_look = a * (np.einsum("tnh,nh->tn", both, d_pooled) - np.einsum("nh,nh->n", pooled, d_pooled))
    g["look"] = np.einsum("tn,tnh->h", d_look, both)
    d_both = a[..., None] * d_pooled + d_look[..., None] * w["look"]
    d_states = np.stack((d_both[..., :hidden], d_both[::-1, :, hidden:]), axis=1)
    dh = np.zeros((2, n, hidden), np.float32)
    for t in range(length - 1, -1, -1):
        before, s_c, z, r, c = steps[t]
        dh = dh + d_states[t]
        dc = dh * (1 - z) * (1 - c * c)
        dz = dh * (before - c) * z * (1 - z)
        dr = dc * s_c * r * (1 - r)
        d_gates = np.concatenate((dz, dr, dc), axis=2)
        d_s = np.concatenate((dz, dr, dc * r), axis=2)
        x = np.stack((vectors[:, t], vectors[:, length - 1 - t]))
        g["input"] += x.transpose(0, 2, 1) @ d_gates
        g["bias"] += d_gates.sum(axis=1, keepdims=True)
        g["state"] += before.transpose(0, 2, 1) @ d_s
        dh = dh * z + d_s @ w["state"].transpose(0, 2, 1)
    return float(loss), g


class Adam:
    """Weight updates by running means of the gradients and of their squares."""

    def __init__(self, w: Weights, rate: float):
        self.w, self.rate, self.n = w, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in w.items()}
        self.square = {k: np.zeros_like(v) for k, v in w.items()}

    def step(self, g: Weights) -> None:
        self.n += 1
        for k, v in g.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * v
            self.square[k] = 0.999 * self.square[k] + 0.001 * v * v
            m, s = self.mean[k] / (1 - 0.9 ** self.n), self.square[k] / (1 - 0.999 ** self.n)
            self.w[k] -= self.rate * m / (np.sqrt(s) + 1e-8)
