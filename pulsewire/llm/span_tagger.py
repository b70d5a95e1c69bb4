"""A character-level bidirectional LSTM with a CRF on top, in NumPy, that marks spans of given kinds.

Each character gets one of the labels "outside", "begins kind k" or "inside kind
k". The LSTMs read a window from both ends and score every label of every
character; the CRF adds a score for each pair of neighbouring labels, so that a
span is labelled as a whole.
"""

from __future__ import annotations

import numpy as np

#: Codes of characters: ASCII, with one code each for digits, small and capital letters, and 1 for all others; 0 fills up windows.
CODES = 128
_CODE_OF = np.arange(CODES, dtype=np.uint8)
_CODE_OF[ord("0"):ord("9") + 1] = ord("0")
_CODE_OF[ord("a"):ord("z") + 1] = ord("a")
_CODE_OF[ord("A"):ord("Z") + 1] = ord("A")


def codes_of(windows: list[str], length: int) -> np.ndarray:
    """Character codes of the windows, one row each, filled up to ``length`` with 0."""
    joined = "".join(w.ljust(length, "\0") for w in windows)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(windows), length)
    return np.where(points < CODES, _CODE_OF[np.minimum(points, CODES - 1)], 1).astype(np.uint8)


class SpanTagger:
    """Marks spans of ``kinds`` kinds. Labels: 0 outside, ``1 + 2k`` begins kind k, ``2 + 2k`` inside it."""

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = 1 + 2 * kinds, hidden
        self.weights = {
            "inputs": rng.normal(0, 0.2, (2, CODES, 4 * hidden)),
            "recurrent": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "outputs": rng.normal(0, hidden**-0.5, (2, hidden, self.labels)),
            "bias": np.zeros(self.labels),
            "moves": np.zeros((self.labels, self.labels)),
        }
        self.weights["inputs"][:, :, hidden:2 * hidden] += 1  # remember by default
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}
        # The inside of a kind only follows its beginning or its inside.
        self.allowed = np.ones((self.labels, self.labels), np.float32)
        self.allowed[:, 2::2] = 0
        for k in range(kinds):
            self.allowed[1 + 2 * k:3 + 2 * k, 2 + 2 * k] = 1
        self.first = np.ones(self.labels, np.float32)
        self.first[2::2] = 0

    def emissions(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Score of every label: (character, window, label). ``trace`` receives what the gradient needs."""
        w, size, (count, length) = self.weights, self.hidden, codes.shape
        # Rows of the input table: those of the second LSTM, which reads from the end, follow the first one's.
        rows = np.stack([codes.T, codes.T[::-1] + np.intp(CODES)], axis=1)
        inputs = w["inputs"].reshape(2 * CODES, 4 * size)
        hidden = cell = np.zeros((2, count, size), w["bias"].dtype)
        states = np.empty((length, 2, count, size), w["bias"].dtype)
        for t in range(length):
            gates = np.matmul(hidden, w["recurrent"])
            gates += inputs.take(rows[t], axis=0)
            gates[..., :3 * size] *= 0.5
            np.tanh(gates, out=gates)
            gates[..., :3 * size] *= 0.5
            gates[..., :3 * size] += 0.5
            enter, keep, leave, new = (gates[..., i * size:(i + 1) * size] for i in range(4))
            before, earlier = hidden, cell
            cell = keep * cell + enter * new
            out = np.tanh(cell)
            hidden = leave * out
            states[t] = hidden
            if trace is not None:
                trace.append((gates, before, earlier, out))
        if trace is not None:
            trace.append(states)
        return states[:, 0] @ w["outputs"][0] + states[::-1, 1] @ w["outputs"][1] + w["bias"]

    def labels_of(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of labels for each window: (window, character)."""
        length, count, labels = scores.shape
        moves = np.where(self.allowed > 0, self.weights["moves"], -1e9).astype(scores.dtype)
        best = scores.transpose(0, 2, 1).copy()
        best[0][self.first == 0] -= 1e9
        for t in range(1, length):
            best[t] += (best[t - 1][:, None, :] + moves[:, :, None]).max(axis=0)
        path = np.empty((count, length), np.uint8)
        path[:, -1] = best[-1].argmax(axis=0)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = (best[t - 1] + moves[:, path[:, t]]).argmax(axis=0)
        return path

    def gradient(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the labels (window, character), and its gradient."""
        w, size, (count, length) = self.weights, self.hidden, codes.shape
        trace: list = []
        scores = self.emissions(codes, trace)
        states = trace.pop()

        # The CRF: how likely each label, and each pair of neighbours, is among all sequences.
        highest = scores.max(axis=2, keepdims=True)
        weight, move = np.exp(scores - highest), np.exp(w["moves"]) * self.allowed
        ahead, back, total = np.empty_like(weight), np.ones_like(weight), np.empty_like(highest)
        for t in range(length):
            reached = weight[t] * (self.first if t == 0 else ahead[t - 1] @ move)
            total[t] = reached.sum(axis=1, keepdims=True)
            ahead[t] = reached / total[t]
        for t in range(length - 1, 0, -1):
            back[t - 1] = (weight[t] * back[t] / total[t]) @ move.T
        given = np.eye(self.labels, dtype=weight.dtype)[labels.T]
        arrived = weight[1:] * back[1:] / total[1:]
        pairs = np.einsum("tni,tnj->ij", given[:-1], given[1:])
        loss = (np.log(total) + highest).sum() - (scores * given).sum() - (pairs * w["moves"]).sum()
        d_scores = (ahead * back - given) / count
        grad = {"moves": (np.einsum("tni,tnj->ij", ahead[:-1], arrived) * move - pairs) / count, "bias": d_scores.sum(axis=(0, 1))}

        # Back through both LSTMs; the second one reads from the end.
        turned = np.stack([d_scores, d_scores[::-1]], axis=1)
        grad["outputs"] = np.einsum("tdnh,tdnl->dhl", states, turned)
        d_states = np.matmul(turned, w["outputs"].transpose(0, 2, 1))
        d_gates = np.empty((length, 2, count, 4 * size), weight.dtype)
        d_hidden = d_cell = np.zeros((2, count, size), weight.dtype)
        grad["recurrent"] = np.zeros_like(w["recurrent"])
        for t in range(length - 1, -1, -1):
            gates, before, earlier, out = trace[t]
            enter, keep, leave, new = (gates[..., i * size:(i + 1) * size] for i in range(4))
            d_hidden = d_hidden + d_states[t]
            d_cell = d_cell + d_hidden * leave * (1 - out**2)
            d = d_gates[t]
            d[..., :size] = d_cell * new * enter * (1 - enter)
            d[..., size:2 * size] = d_cell * earlier * keep * (1 - keep)
            d[..., 2 * size:3 * size] = d_hidden * out * leave * (1 - leave)
            d[..., 3 * size:] = d_cell * enter * (1 - new**2)
            grad["recurrent"] += np.matmul(before.transpose(0, 2, 1), d)
            d_cell = d_cell * keep
            d_hidden = np.matmul(d, w["recurrent"].transpose(0, 2, 1))
        shown = np.eye(CODES, dtype=weight.dtype)
        grad["inputs"] = np.stack([
            shown[read.T.ravel()].T @ d_gates[:, side].reshape(-1, 4 * size) for side, read in enumerate((codes, codes[:, ::-1]))
        ])
        return float(loss) / count, grad

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Adam over random batches with a falling rate; returns the mean loss of the last tenth of the steps."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            loss, grad = self.gradient(codes[rows], labels[rows])
            losses.append(loss)
            norm = sum(float((g**2).sum()) for g in grad.values()) ** 0.5
            for name, g in grad.items():
                g = g * min(1.0, 5.0 / max(norm, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                pace = rate * (1 - 0.9 * step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                self.weights[name] = (self.weights[name] - pace * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10):]))
