"""A small bidirectional LSTM in numpy that labels the items of sequences."""

from __future__ import annotations

import numpy as np

HIDDEN = 12


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int = HIDDEN, seed: int = 1) -> dict[str, np.ndarray]:
    """Small random weights of both directions and of the output."""
    random = np.random.default_rng(seed)
    weights = {f"{way}_{part}": random.normal(0, 0.15, (size, 4 * hidden))
               for way in ("left", "right") for part, size in (("in", inputs), ("state", hidden), ("bias", 1))}
    return weights | {"out": random.normal(0, 0.15, (2 * hidden, 1)), "out_bias": np.zeros((1, 1))}


def _pass(x: np.ndarray, mask: np.ndarray, w: dict, way: str) -> tuple[np.ndarray, list]:
    """States of one direction; a masked step keeps the state. x is steps x sequences x inputs."""
    steps, count, _ = x.shape
    size = w[f"{way}_state"].shape[0]
    h = c = np.zeros((count, size))
    gates_in, out, kept = x @ w[f"{way}_in"] + w[f"{way}_bias"], np.zeros((steps, count, size)), []
    for t in range(steps) if way == "left" else reversed(range(steps)):
        z = gates_in[t] + h @ w[f"{way}_state"]
        i, f, o, g = _sigmoid(z[:, :size]), _sigmoid(z[:, size:2 * size] + 1), _sigmoid(z[:, 2 * size:3 * size]), np.tanh(z[:, 3 * size:])
        m, before = mask[t][:, None], (h, c)
        new = f * c + i * g
        squashed = np.tanh(new)
        c, h = m * new + (1 - m) * c, m * o * squashed + (1 - m) * h
        out[t] = h
        kept.append((t, i, f, o, g, squashed, m, before))
    return out, kept


def probabilities(x: np.ndarray, mask: np.ndarray, w: dict) -> np.ndarray:
    """Probability of label 1 for each step of each sequence."""
    states = np.concatenate([_pass(x, mask, w, way)[0] for way in ("left", "right")], axis=2)
    return _sigmoid(states @ w["out"] + w["out_bias"])[:, :, 0]


def gradients(x: np.ndarray, mask: np.ndarray, y: np.ndarray, w: dict) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy, back through time in both directions."""
    (left, kept_left), (right, kept_right) = _pass(x, mask, w, "left"), _pass(x, mask, w, "right")
    states = np.concatenate([left, right], axis=2)
    error = ((_sigmoid(states @ w["out"] + w["out_bias"])[:, :, 0] - y) * mask / mask.sum())[:, :, None]
    found = {"out": np.einsum("tbh,tbo->ho", states, error), "out_bias": error.sum((0, 1))[None]}
    size = left.shape[2]
    for way, kept, back in (("left", kept_left, (error @ w["out"].T)[:, :, :size]), ("right", kept_right, (error @ w["out"].T)[:, :, size:])):
        dz_all, dw = np.zeros((*x.shape[:2], 4 * size)), np.zeros_like(w[f"{way}_state"])
        dh = dc = np.zeros_like(left[0])
        for t, i, f, o, g, squashed, m, (h, c) in reversed(kept):
            dh = dh + back[t]
            inner = m * (dc + dh * o * (1 - squashed ** 2))
            dz = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * squashed * o * (1 - o), inner * i * (1 - g ** 2)], axis=1)
            dz_all[t] = dz
            dw += h.T @ dz
            dh, dc = (1 - m) * dh + dz @ w[f"{way}_state"].T, (1 - m) * dc + inner * f
        found |= {f"{way}_in": np.einsum("tbi,tbz->iz", x, dz_all), f"{way}_state": dw, f"{way}_bias": dz_all.sum((0, 1))[None]}
    return found


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, and which steps are real."""
    steps = max(map(len, sequences))
    x, mask = np.zeros((steps, len(sequences), sequences[0].shape[1])), np.zeros((steps, len(sequences)))
    for n, sequence in enumerate(sequences):
        x[:len(sequence), n], mask[:len(sequence), n] = sequence, 1
    return x, mask


def train(sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 32, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Fit with Adam over shuffled batches."""
    w = new_weights(sequences[0].shape[1])
    first, second, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    random = np.random.default_rng(2)
    for _ in range(rounds):
        order = random.permutation(len(sequences))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            x, mask = padded([sequences[i] for i in some])
            y = padded([labels[i][:, None] for i in some])[0][:, :, 0]
            step += 1
            for key, slope in gradients(x, mask, y, w).items():
                first[key] = 0.9 * first[key] + 0.1 * slope
                second[key] = 0.99 * second[key] + 0.01 * slope ** 2
                w[key] = w[key] - rate * (first[key] / (1 - 0.9 ** step)) / (np.sqrt(second[key] / (1 - 0.99 ** step)) + 1e-8)
    return w
