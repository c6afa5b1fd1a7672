"""Document quality from attention over passages.

A document is a bag of passages with one label for the whole bag.  Every
passage is encoded by how its characters follow one another (letters, digits,
punctuation, symbols, line breaks), a small gated attention network weighs
the passages, and the weighted average of the encodings is scored.  The
attention learns from document labels alone where the tell-tale passages are,
so a clean opening does not hide a page of debris.

The network is trained in NumPy on a bounded sample and applied to whole
texts in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketlab.llm.text_arrays import pieces

PASSAGE_BYTES = 400

# Character classes; a byte in none of them belongs to class 0.
_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b"\t\r\x0b\x0c",
    b".",
    b",;:",
    b"!?",
    b"'\"`",
    b"()[]{}",
    b"|<>",
    b"#*$%&@^~=+_\\/",
    b"-",
    bytes(range(0x80, 0x100)),
]
_CLASS_OF = np.zeros(256, dtype=np.int64)
for _k, _members in enumerate(_CLASSES, start=1):
    _CLASS_OF[list(_members)] = _k
FEATURES = (len(_CLASSES) + 1) ** 2


def encode_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and each document's first row.

    Features are square roots of the shares of character-class pairs, which
    keeps rare but telling pairs visible.
    """
    kinds = _CLASS_OF[data]
    lengths = np.diff(bounds)
    count = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(len(data)) - np.repeat(bounds[:-1], lengths)
    passage = np.repeat(first[:-1], lengths) + place // PASSAGE_BYTES
    pair = kinds[:-1] * (len(_CLASSES) + 1) + kinds[1:]
    table = np.bincount(passage[:-1] * FEATURES + pair, minlength=first[-1] * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1)).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling and the weights of encoder, gated attention and scorer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, attention and log-odds; passages of document i are rows first[i]:first[i + 1]."""
    sizes = np.diff(first)
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
    energy = (content * gate) @ w["attend"]
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first[:-1]), sizes))
    attention = energy / np.repeat(np.add.reduceat(energy, first[:-1]), sizes)
    pooled = np.add.reduceat(attention[:, None] * code, first[:-1], axis=0)
    logit = pooled @ w["score"] + w["score_bias"]
    return {"code": code, "content": content, "gate": gate, "attention": attention, "pooled": pooled, "logit": logit}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    sizes = np.diff(first)
    f = _forward(w, x, first)
    error = (_sigmoid(f["logit"]) - labels) / len(labels)
    to_pooled = np.repeat(error[:, None] * w["score"], sizes, axis=0)
    use = np.einsum("ij,ij->i", to_pooled, f["code"])
    mean_use = np.repeat(np.add.reduceat(f["attention"] * use, first[:-1]), sizes)
    to_energy = (f["attention"] * (use - mean_use))[:, None] * w["attend"]
    to_content = to_energy * f["gate"] * (1 - f["content"] ** 2)
    to_gate = to_energy * f["content"] * f["gate"] * (1 - f["gate"])
    to_code = f["attention"][:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
    to_code *= 1 - f["code"] ** 2
    return {
        "encode": x.T @ to_code,
        "encode_bias": to_code.sum(axis=0),
        "content": f["code"].T @ to_content,
        "gate": f["code"].T @ to_gate,
        "attend": (f["content"] * f["gate"]).T @ (f["attention"] * (use - mean_use)),
        "score": f["pooled"].T @ error,
        "score_bias": error.sum(keepdims=True),
    }


def _encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows, first = [np.empty((0, FEATURES), np.float32)], [np.zeros(1, np.int64)]
    done = 0
    for _, _, data, bounds in pieces(texts):
        x, at = encode_passages(data, bounds)
        rows.append(x)
        first.append(at[1:] + done)
        done += len(x)
    return np.concatenate(rows), np.concatenate(first)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 1500, width: int = 16, rate: float = 0.01, seed: int = 11) -> QualityModel:
    """Fit the network on labelled texts with balanced batches and Adam steps.

    With one class only every text scores that class's share (one half
    without any text).
    """
    labels = np.asarray(labels, dtype=np.float64)
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    w = {
        "encode": draw(FEATURES, width),
        "encode_bias": np.zeros(width),
        "content": draw(width, width),
        "gate": draw(width, width),
        "attend": draw(width),
        "score": np.zeros(width),
        "score_bias": np.zeros(1),
    }
    x, first = _encoded(texts)
    share = float(labels.mean()) if len(labels) else 0.5
    if len(np.unique(labels)) < 2:
        w["score_bias"] += np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), w)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    x = (x - mean) / scale
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    slow = {k: np.zeros_like(v) for k, v in w.items()}
    fast = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(c, 32) for c in classes])
        sizes = first[batch + 1] - first[batch]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.repeat(first[batch] - cuts[:-1], sizes) + np.arange(cuts[-1])
        for k, g in _gradients(w, x[rows], cuts, labels[batch]).items():
            g = g + 1e-4 * w[k]
            slow[k] = 0.9 * slow[k] + 0.1 * g
            fast[k] = 0.99 * fast[k] + 0.01 * g * g
            w[k] = w[k] - rate * (1 - step / (steps + 1)) * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, w)


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of good quality for every text; NULL counts as empty."""
    out = np.empty(len(texts))
    for begin, end, data, bounds in pieces(texts):
        x, first = encode_passages(data, bounds)
        out[begin:end] = _sigmoid(_forward(model.weights, (x - model.mean) / model.scale, first)["logit"])
    return out
