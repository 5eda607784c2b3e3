"""A small gated recurrent network in numpy that predicts the next entry of a sequence.

Entries stand in classes of equal size. The output is factored: first the
class, then the entry within its class, so a prediction costs two short
softmaxes instead of one over all entries. Sequences run side by side in lanes
of about equal length, one after the other within a lane; a sequence's state is
carried from each window to the next, and gradients are cut at the window's start.
States and all that follows from them have one column per step and lane.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

#: Steps in a window, and sequences that run side by side: in training and in scoring.
TRAINED, SCORED = (32, 256), (64, 512)
#: Steps after which training takes up a long sequence anew, so that all lanes stay busy.
PIECE = 4096
_TINY = 1e-8


def _log_softmax(logits: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of entry ``at`` in each column, all exponentials (in place of ``logits``) and their sums."""
    logits -= logits.max(axis=0)
    chosen = logits[at, np.arange(len(at))]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    return chosen - np.log(total), logits, total


class GatedNetwork:
    """Parameters: an input row per entry, the recurrence, and the two softmaxes. Entry 0 starts every sequence."""

    def __init__(self, classes: int, width: int, hidden: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.width = width

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.p = {
            "inputs": draw(classes * width, 3 * hidden, scale=0.1),
            "state": draw(hidden, 3 * hidden, scale=hidden**-0.5),
            "class": draw(hidden + 1, classes, scale=0.05),
            "entry": draw(classes, hidden + 1, width, scale=0.05),
        }
        self._squares = {k: np.full_like(v, _TINY) for k, v in self.p.items()}

    def start_from(self, counts: np.ndarray) -> None:
        """Let the untrained network predict each entry by its count."""
        by_class = counts.reshape(-1, self.width) + 1.0
        self.p["class"][-1] = np.log(by_class.sum(axis=1) / by_class.sum())
        self.p["entry"][:, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))

    def _windows(self, sequences: Sequence[np.ndarray], window: int, side_by_side: int) -> Iterator[tuple]:
        """``(inputs, targets, owners, on, live, states)`` for each window.

        The first four have one value per step and live lane, step after step:
        the entry before, the entry, the number of its sequence, and 1 where
        the sequence goes on or 0 where it starts. ``live`` is the number of lanes in each step; the longest lanes come first.
        """
        lanes = [(0, i, []) for i in range(side_by_side)]
        for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
            length, number, held = lanes[0]
            held.append(i)
            heapq.heapreplace(lanes, (length + len(sequences[i]), number, held))
        lanes = sorted((lane for lane in lanes if lane[0]), key=lambda lane: -lane[0])
        lengths = np.array([length for length, _, _ in lanes])
        targets = [np.concatenate([sequences[i] for i in held]) for _, _, held in lanes]
        owners = [np.repeat(held, [len(sequences[i]) for i in held]) for _, _, held in lanes]
        h = np.zeros((self.p["state"].shape[0], len(lanes)), np.float32)
        last = np.zeros((2, len(lanes)), np.int64)
        last[1] = -1
        for at in range(0, int(lengths.max(initial=0)), window):
            n = int((lengths > at).sum())
            steps = min(window, int(lengths[0]) - at)
            block = np.full((2, steps + 1, n), -1)
            block[:, 0] = last[:, :n]
            for lane in range(n):
                end = min(steps, int(lengths[lane]) - at)
                block[0, 1 : end + 1, lane] = targets[lane][at : at + end]
                block[1, 1 : end + 1, lane] = owners[lane][at : at + end]
            used = block[0, 1:] >= 0
            on = block[1, 1:] == block[1, :-1]
            inputs = np.where(on, block[0, :-1], 0)
            h = h[:, :n]
            yield inputs[used], block[0, 1:][used], block[1, 1:][used], on[used].astype(np.float32), used.sum(axis=1).tolist(), h
            last = block[:, -1]

    def _run(self, inputs: np.ndarray, on: np.ndarray, live: list[int], h: np.ndarray, learn: bool) -> tuple[np.ndarray, ...]:
        """States after each step; ``h`` is moved on in place.

        With ``learn`` also the states before each step, their share in the
        candidate, and both gates with the candidate.
        """
        k = len(h)
        # A gate is (1 + tanh(x / 2)) / 2, so its weights are halved once for all steps.
        half = np.repeat(np.array([0.5, 1], np.float32), [2 * k, k])
        state = np.ascontiguousarray((self.p["state"] * half).T)
        x = np.ascontiguousarray((self.p["inputs"] * half)[inputs].T)
        after = np.empty((k, len(inputs)), np.float32)
        before, share = (np.empty_like(after), np.empty_like(after)) if learn else (after, after)
        ends = np.cumsum(live)
        starting = (np.add.reduceat(on, ends - live) < live).tolist()
        for n, end, fresh in zip(live, ends.tolist(), starting):
            at, now = slice(end - n, end), h[:, :n]
            if fresh:
                now *= on[at]
            a, given = state @ now, x[:, at]
            gates, new = a[: 2 * k], a[2 * k :]
            gates += given[: 2 * k]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            if learn:
                before[:, at], share[:, at] = now, new
            new *= gates[k:]
            new += given[2 * k :]
            np.tanh(new, out=new)
            if learn:
                x[:, at] = a
            now -= new
            now *= gates[:k]
            now += new
            after[:, at] = now
        return after, before, share, x

    def _predict(self, states: np.ndarray, targets: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, dict]:
        """Log probabilities of the targets; with ``learn`` also the gradients by state and parameter."""
        # By class of the target, so that each class's columns lie together.
        order = np.argsort((targets // self.width).astype(np.int16), kind="stable")
        cls, entry = np.divmod(targets[order], self.width)
        wide = np.ones((len(states) + 1, len(targets)), np.float32)
        np.take(states, order, axis=1, out=wide[:-1])
        logp, probs, total = _log_softmax(self.p["class"].T @ wide, cls)
        grads: dict = {}
        back = None
        if learn:
            probs /= total
            probs[cls, np.arange(len(cls))] -= 1
            grads = {"class": wide @ probs.T, "entry": np.zeros_like(self.p["entry"])}
            back = self.p["class"] @ probs
        edges = np.searchsorted(cls, np.arange(len(self.p["entry"]) + 1)).tolist()
        for c, (start, end) in enumerate(zip(edges, edges[1:])):
            if start == end:
                continue
            x, at = wide[:, start:end], entry[start:end]
            found, probs, total = _log_softmax(self.p["entry"][c].T @ x, at)
            logp[start:end] += found
            if learn:
                probs /= total
                probs[at, np.arange(len(at))] -= 1
                grads["entry"][c] = x @ probs.T
                back[:, start:end] += self.p["entry"][c] @ probs
        placed = np.empty_like(order)
        placed[order] = np.arange(len(order))
        return logp[placed], np.take(back, placed, axis=1) if learn else None, grads

    def log_probabilities(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole sequence."""
        total = np.zeros(len(sequences))
        for inputs, targets, owners, on, live, h in self._windows(sequences, *SCORED):
            states = self._run(inputs, on, live, h, learn=False)[0]
            total += np.bincount(owners, self._predict(states, targets, learn=False)[0], len(total))
        return total

    def learn(self, sequences: Sequence[np.ndarray], rate: float) -> None:
        """One pass of gradient steps over whole sequences, one for each window."""
        pieces = [s[at : at + PIECE] for s in sequences for at in range(0, len(s), PIECE)]
        k, state = self.p["state"].shape[0], self.p["state"]
        for used, targets, _, on, live, h in self._windows(pieces, *TRAINED):
            states, before, share, x = self._run(used, on, live, h, learn=True)
            _, back, grads = self._predict(states, targets, learn=True)
            z, r, new = x[:k], x[k : 2 * k], x[2 * k :]
            # What a change of the state after a step does to the candidate and, by way of it or not, to the gates.
            to_new, to_z, to_r = (1 - z) * (1 - new * new), (before - new) * z * (1 - z), share * r * (1 - r)
            by_state, by_new = np.empty_like(x), np.empty_like(before)
            dh, start = np.zeros((k, live[0]), np.float32), len(used)
            for n in reversed(live):
                at = slice(start := start - n, start + n)
                d = dh[:, :n] + back[:k, at]
                dn = by_new[:, at] = d * to_new[:, at]
                g = by_state[:, at]
                g[:k], g[k : 2 * k], g[2 * k :] = d * to_z[:, at], dn * to_r[:, at], dn * r[:, at]
                dh[:, :n] = (d * z[:, at] + state @ g) * on[at]
            grads["state"] = before @ by_state.T
            by_input = np.ascontiguousarray(np.concatenate([by_state[: 2 * k], by_new]).T)
            order = np.argsort(used.astype(np.int16), kind="stable")
            found, first = np.unique(used[order], return_index=True)
            self._step("inputs", np.add.reduceat(by_input[order], first), rate, found)
            for name, g in grads.items():
                self._step(name, g, rate)

    def _step(self, name: str, gradient: np.ndarray, rate: float, rows: np.ndarray | slice = slice(None)) -> None:
        """An Adagrad step: parameters that seldom get a gradient move further."""
        squares = self._squares[name]
        squares[rows] += gradient * gradient
        self.p[name][rows] -= rate * gradient / np.sqrt(squares[rows])
