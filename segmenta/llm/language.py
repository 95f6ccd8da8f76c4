"""Language identification by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows; each filter's
largest response in a window feeds a softmax over the languages. A text's languages are
the mean over all its windows. The network is trained in NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.labelled import labelled_texts
from segmenta.llm.words import pieces, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16


class LanguageModel:
    """``taps[w]`` holds, per position in a filter and per byte value, what each filter adds."""

    def __init__(self, languages: list[str], taps: dict[int, np.ndarray], bias: np.ndarray, out: np.ndarray,
                 base: np.ndarray):
        self.languages, self.taps, self.bias, self.out, self.base = languages, taps, bias, out, base

    def predict(self, text: Column) -> Column:
        """Struct ``lang, score`` for every whole text; ``und`` with score 0 where no letter occurs."""
        model = self

        @F.arrow_udf("struct<lang: string, score: double>")
        def language(texts: pa.Array, lettered: pa.Array) -> pa.Array:
            shares = model.shares(texts)
            known = lettered.fill_null(False).to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
            best = shares.argmax(1) if len(model.languages) else np.zeros(len(texts), int)
            names = np.array([*model.languages, "und"], object)[np.where(known, best, len(model.languages))]
            score = np.where(known, shares.max(1, initial=0.0), 0.0)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

        return language(text.cast("binary"), text.rlike(r"\p{L}"))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Mean softmax over the windows of each text, every window weighing its length."""
        total = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return total
        tables = {w: [self._pairs(taps[j:j + 2]) for j in range(0, w, 2)] for w, taps in self.taps.items()}
        offsets, everything = text_bytes(texts)
        for first, end in pieces(offsets, 1 << 18):
            data = everything[offsets[first]:offsets[end]]
            bounds = offsets[first:end + 1] - offsets[first]
            count = -(-np.diff(bounds) // WINDOW)
            row = np.repeat(np.arange(end - first), count)
            if not len(row):
                continue
            start = bounds[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
            pair = np.append(data, np.zeros(4, np.uint8)).astype(np.int64)
            pair = pair[:-1] << 8 | pair[1:]
            pooled = []
            for w, parts in tables.items():
                response = parts[0][pair[:len(data)]]
                for j, part in enumerate(parts[1:], 1):
                    response += part[pair[2 * j:2 * j + len(data)]]
                for j in range(1, w):
                    late = bounds[1:] - j
                    response[late[late >= bounds[:-1]]] = -1e9
                pooled.append(np.maximum.reduceat(response, start, axis=0))
            logits = np.maximum(np.hstack(pooled) + self.bias, 0) @ self.out + self.base
            p = np.exp(logits - logits.max(1, keepdims=True))
            weight = np.minimum(bounds[row + 1] - start, WINDOW)
            np.add.at(total, first + row, p / p.sum(1, keepdims=True) * weight[:, None])
        return total / np.maximum(np.diff(offsets), 1)[:, None]

    @staticmethod
    def _pairs(taps: np.ndarray) -> np.ndarray:
        """One table over byte pairs instead of two lookups."""
        second = taps[1] if len(taps) > 1 else np.zeros_like(taps[0])
        return (taps[0][:, None] + second[None]).reshape(256 * 256, -1).astype(np.float32)


def train_language(documents: DataFrame, labels: DataFrame, per_label: int = 1500, steps: int = 1200,
                   seed: int = 11, windows_per_text: int = 4) -> LanguageModel:
    """Learn from at most ``per_label`` documents of each language in ``labels: doc_id, label``.

    Each sampled text gives about ``windows_per_text`` windows, evenly spread over it. Without labelled text
    the model knows no language and answers ``und``.
    """
    def windows(batches):
        for batch in batches:
            names, cuts = [], []
            for name, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                for at in range(0, len(text or b""), max(WINDOW, len(text or b"") // windows_per_text)):
                    names.append(name)
                    cuts.append(text[at:at + WINDOW])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(cuts, pa.binary())],
                                             ["label", "text"])

    sample = (labelled_texts(documents, labels, per_label).mapInArrow(windows, "label string, text binary")
              .toArrow().sort_by([("label", "ascending"), ("text", "ascending")]))
    languages = sorted(set(sample["label"].to_pylist()))
    rng = np.random.default_rng(seed)
    taps = {w: rng.normal(0, 0.3, (w, 256, FILTERS)) for w in WIDTHS}
    hidden = FILTERS * len(WIDTHS)
    parameters = [*taps.values(), np.zeros(hidden), rng.normal(0, 0.1, (hidden, len(languages))),
                  np.zeros(len(languages))]
    if languages:
        x = np.zeros((len(sample), WINDOW), np.int64)
        for i, text in enumerate(sample["text"].to_pylist()):
            x[i, :len(text)] = np.frombuffer(text, np.uint8)
        y = np.searchsorted(languages, sample["label"].to_pylist())
        groups = [np.flatnonzero(y == k) for k in range(len(languages))]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, steps + 1):
            pick = np.array([rng.choice(groups[k]) for k in rng.integers(0, len(languages), 48)])
            gradients = _gradients(parameters, x[pick], y[pick])
            for p, g, (m, v) in zip(parameters, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, dict(zip(WIDTHS, parameters)), *parameters[len(WIDTHS):])


def _gradients(parameters: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Cross-entropy gradients; a pooled response passes its error to the place it came from."""
    bias, out, base = parameters[len(WIDTHS):]
    places, pooled = [], []
    for w, taps in zip(WIDTHS, parameters):
        span = x.shape[1] - w + 1
        response = sum(taps[j][x[:, j:j + span]] for j in range(w))
        places.append(response.argmax(1))
        pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
    raw = np.hstack(pooled) + bias
    active = np.maximum(raw, 0)
    logits = active @ out + base
    p = np.exp(logits - logits.max(1, keepdims=True))
    error = p / p.sum(1, keepdims=True)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ out.T) * (raw > 0)
    gradients = []
    item, each = np.arange(len(y))[:, None], np.arange(FILTERS)[None]
    for i, (w, taps) in enumerate(zip(WIDTHS, parameters)):
        g = np.zeros_like(taps)
        for j in range(w):
            np.add.at(g[j], (x[item, places[i] + j], each), back[:, i * FILTERS:(i + 1) * FILTERS])
        gradients.append(g)
    return [*gradients, back.sum(0), active.T @ error, error.sum(0)]
