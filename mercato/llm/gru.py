"""A gated recurrent layer in numpy: forward, backpropagation through time, Adam.

States are arrays of (units, rows), so that each gate is contiguous.  Inputs
are symbol numbers; column ``v`` of ``W`` is what symbol ``v`` adds to the
three gates (update, reset, candidate).
"""

from __future__ import annotations

import numpy as np


def init_gru(rng: np.random.Generator, symbols: int, units: int) -> dict[str, np.ndarray]:
    """Random starting weights of a layer."""
    return {
        "W": rng.normal(0, 0.3, (3 * units, symbols)).astype(np.float32),
        "U": (rng.normal(0, 1, (3 * units, units)) / np.sqrt(units)).astype(np.float32),
    }


def gru_states(p: dict[str, np.ndarray], symbols: np.ndarray, h: np.ndarray, fresh: int = -1) -> np.ndarray:
    """States after each of the (steps, rows) ``symbols``, from ``h``; for use without training.

    Where the symbol is ``fresh``, the state before it counts as zero.
    """
    units = len(h)
    half = np.repeat(np.float32([0.5, 1]), [2 * units, units])[:, None]  # sigmoid(x) = (tanh(x / 2) + 1) / 2
    w, u = p["W"] * half, p["U"] * half
    out = np.empty((len(symbols), *h.shape), np.float32)
    a, m = np.empty((3 * units, h.shape[1]), np.float32), np.empty((3 * units, h.shape[1]), np.float32)
    gates, cand = a[: 2 * units], a[2 * units :]
    for t, row in enumerate(symbols):
        if fresh >= 0:
            h = h * (row != fresh)
        np.take(w, row, axis=1, out=a, mode="clip")
        np.matmul(u, h, out=m)
        gates += m[: 2 * units]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        m[2 * units :] *= a[units : 2 * units]
        cand += m[2 * units :]
        np.tanh(cand, out=cand)
        np.subtract(h, cand, out=out[t])
        out[t] *= a[:units]
        out[t] += cand
        h = out[t]
    return out


def gru_forward(p: dict[str, np.ndarray], symbols: np.ndarray, h: np.ndarray, fresh: int = -1) -> tuple[np.ndarray, list]:
    """States after each step, and what ``gru_backward`` needs."""
    units, states, kept = len(h), [], []
    for row in symbols:
        h = h * (row != fresh)
        a, m = p["W"][:, row], p["U"] @ h
        gates = 0.5 * np.tanh(0.5 * (a[: 2 * units] + m[: 2 * units])) + 0.5
        z, r = gates[:units], gates[units:]
        n = np.tanh(a[2 * units :] + r * m[2 * units :])
        kept.append((row, h, z, r, n, m[2 * units :]))
        h = n + z * (h - n)
        states.append(h)
    return np.stack(states), kept


def gru_backward(p: dict[str, np.ndarray], d_states: np.ndarray, kept: list, fresh: int = -1) -> dict[str, np.ndarray]:
    """Gradients of ``W`` and ``U`` from the loss gradients at every step's state."""
    grad_u = np.zeros_like(p["U"])
    d_h, d_inputs = np.zeros_like(d_states[0]), []
    for d_state, (symbol, before, z, r, n, m) in zip(d_states[::-1], reversed(kept), strict=True):
        d_h = d_h + d_state
        d_n = d_h * (1 - z) * (1 - n * n)
        d_z = d_h * (before - n) * z * (1 - z)
        d_r = d_n * m * r * (1 - r)
        d_inputs.append(np.concatenate([d_z, d_r, d_n]))
        d_m = np.concatenate([d_z, d_r, d_n * r])
        grad_u += d_m @ before.T
        d_h = (d_h * z + p["U"].T @ d_m) * (symbol != fresh)
    symbols = np.concatenate([k[0] for k in reversed(kept)])
    return {"W": sum_by_symbol(np.concatenate(d_inputs, axis=1), symbols, p["W"].shape[1]), "U": grad_u}


def sum_by_symbol(columns: np.ndarray, symbols: np.ndarray, n: int) -> np.ndarray:
    """Sum the columns that share a symbol."""
    order = np.argsort(symbols, kind="stable")
    present, first = np.unique(symbols[order], return_index=True)
    out = np.zeros((len(columns), n), np.float32)
    out[:, present] = np.add.reduceat(columns[:, order], first, axis=1)
    return out


class Adam:
    """Adam steps on a dictionary of weights, with the gradient's norm clipped to 1."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        norm = float(np.sqrt(sum(np.vdot(g, g) for g in grads.values())))
        for k, g in grads.items():
            g = g / max(1.0, norm)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            fixed = self.mean[k] / (1 - 0.9**self.steps)
            self.weights[k] -= rate * fixed / (np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-7)
