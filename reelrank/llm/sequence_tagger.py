"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags windows of symbols, all of one length.

    Symbols and tags are small integers.  Every window of a batch goes through
    the network together, one position at a time.
    """

    def __init__(self, symbols: int, tags: int, hidden: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        scale = 1 / np.sqrt(hidden)
        self.weights: dict[str, np.ndarray] = {
            "out": draw.normal(0, scale / 2, (2 * hidden, tags)),
            "out_base": np.zeros(tags),
            "moves": np.zeros((tags, tags)),
        }
        for side in ("ahead", "back"):
            # A symbol's row holds what it adds to the four gates, so reading is a lookup.
            self.weights[f"{side}_in"] = draw.normal(0, 0.3, (symbols, 4 * hidden))
            self.weights[f"{side}_memory"] = draw.normal(0, scale, (hidden, 4 * hidden))
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _read(self, side: str, windows: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (position, window, hidden); ``keep`` remembers what learning needs."""
        h = self.hidden
        n, length = windows.shape
        state, cell, trace = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), []
        states = np.empty((length, n, h), np.float32)
        for t in range(length) if side == "ahead" else range(length - 1, -1, -1):
            gates = self.weights[f"{side}_in"][windows[:, t]] + state @ self.weights[f"{side}_memory"]
            opened = _sigmoid(gates[:, : 3 * h])
            new, before = np.tanh(gates[:, 3 * h :]), (state, cell)
            cell = opened[:, :h] * new + opened[:, h : 2 * h] * cell
            squashed = np.tanh(cell)
            state = opened[:, 2 * h :] * squashed
            states[t] = state
            if keep:
                trace.append((t, opened, new, squashed, before))
        return states, trace

    def _scores(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, trace_ahead = self._read("ahead", windows, keep)
        back, trace_back = self._read("back", windows, keep)
        states = np.concatenate([ahead, back], axis=2)
        return states @ self.weights["out"] + self.weights["out_base"], states, [trace_ahead, trace_back]

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The most likely tags of each window, as a whole."""
        scores, _, _ = self._scores(windows)
        best, choices = scores[0], []
        for here in scores[1:]:
            paths = best[:, :, None] + self.weights["moves"]
            choices.append(paths.argmax(1))
            best = paths.max(1) + here
        tags = np.empty(windows.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(len(choices) - 1, -1, -1):
            tags[:, t] = choices[t][np.arange(len(tags)), tags[:, t + 1]]
        return tags

    def _slopes(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of each window (minus the log-likelihood of its tags) and its derivatives."""
        scores, states, traces = self._scores(windows, keep=True)
        length, n, n_tags = scores.shape
        moves, at = self.weights["moves"], np.arange(n)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        of_tags = np.exp(ahead + behind - total[:, None])
        of_moves = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        loss = total - scores[np.arange(length)[:, None], at, tags.T].sum(0) - moves[tags[:, :-1], tags[:, 1:]].sum(1)
        of_tags[np.arange(length)[:, None], at, tags.T] -= 1
        np.subtract.at(of_moves, (tags[:, :-1], tags[:, 1:]), 1)

        of_tags /= n
        slopes = {
            "moves": of_moves / n,
            "out": states.reshape(-1, states.shape[2]).T @ of_tags.reshape(-1, n_tags),
            "out_base": of_tags.sum((0, 1)),
        }
        of_states = of_tags @ self.weights["out"].T
        for side, trace, own in zip(("ahead", "back"), traces, np.split(of_states, 2, axis=2), strict=True):
            slopes |= self._unroll(side, windows, trace, own)
        return float(loss.mean()), slopes

    def _unroll(self, side: str, windows: np.ndarray, trace: list, of_states: np.ndarray) -> dict[str, np.ndarray]:
        h, memory = self.hidden, self.weights[f"{side}_memory"]
        into, of_memory = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(memory)
        every_symbol = np.arange(len(into))[:, None]
        of_state = of_cell = np.float32(0)
        for t, opened, new, squashed, (state, cell) in reversed(trace):
            of_state = of_state + of_states[t]
            of_cell = of_cell + of_state * opened[:, 2 * h :] * (1 - squashed**2)
            of_open = np.concatenate([of_cell * new, of_cell * cell, of_state * squashed], axis=1) * opened * (1 - opened)
            of_gates = np.concatenate([of_open, of_cell * opened[:, :h] * (1 - new**2)], axis=1)
            into += (windows[:, t] == every_symbol).astype(np.float32) @ of_gates
            of_memory += state.T @ of_gates
            of_state, of_cell = of_gates @ memory.T, of_cell * opened[:, h : 2 * h]
        return {f"{side}_in": into, f"{side}_memory": of_memory}

    def learn(self, windows: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 64, step: float = 0.02, seed: int = 0) -> list[float]:
        """Fit to tagged windows, ``rounds`` batches drawn at random; the loss of each."""
        draw, losses = np.random.default_rng(seed), []
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for k in range(1, rounds + 1):
            chosen = draw.integers(0, len(windows), batch)
            loss, slopes = self._slopes(windows[chosen], tags[chosen])
            losses.append(loss)
            shrunk = min(1.0, 5 / float(np.sqrt(sum((s**2).sum() for s in slopes.values()))))
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope * shrunk - mean[name])
                square[name] += 0.01 * ((slope * shrunk) ** 2 - square[name])
                change = mean[name] / (1 - 0.9**k) / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-6)
                self.weights[name] -= (step * (1 - k / (rounds + 1)) * change).astype(np.float32)
        return losses
