"""Quality scores from how well two zstandard dictionaries compress a text.

One dictionary is built from good text, the other from bad text. The difference of the
two compressed sizes, divided by the text's length, tells which kind a text resembles:
good text is much shorter with the good dictionary, junk is not. Texts are compressed in
blocks of fixed size, so that the dictionaries weigh as much in a long text as in a short one. Texts too short to tell,
and text that any dictionary compresses to almost nothing (repetition), are placed by the
calibration, which sees the length and the compressed share beside the difference.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.labelled import fit_logistic, labelled_texts

LEVEL = 3
BLOCK = 1024
PIECE = 256


def dictionary_of(texts: list[bytes], most: int) -> bytes:
    """At most ``most`` bytes with an equal share of every text, in pieces of ``PIECE`` or more from all over it."""
    share = max(1, most // max(1, len(texts)) - 1)
    count = max(1, share // PIECE)
    pieces = []
    for text in sorted(texts, key=lambda t: (zlib.crc32(t), t)):
        if len(text) <= share:
            pieces.append(text)
            continue
        size, stretch = share // count, len(text) // count
        shift = zlib.crc32(text) % (stretch - size + 1)
        pieces.append(b"".join(text[i * stretch + shift:i * stretch + shift + size] for i in range(count)))
    return b"\n".join(pieces)[:most] or b"\n" * 8


def measures(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, the compressed share, and both damped for short texts."""
    packers = []
    for words in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(LEVEL)
        packers.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
    sizes = np.array([(len(t), *(sum(len(p.compress(t[i:i + BLOCK])) for i in range(0, len(t), BLOCK)) for p in packers))
                      for t in ((v.as_py() or b"") for v in texts)], float).reshape(-1, 3)
    length = sizes[:, 0] + 20
    difference, share = (sizes[:, 1] - sizes[:, 2]) / length, np.minimum(sizes[:, 1], sizes[:, 2]) / length
    return np.column_stack([10 * difference, 5 * share, 5 * np.minimum(share, 0.15), 20 / np.sqrt(length)])


class QualityModel:
    """Two dictionaries and the calibration; ``constant`` is the score when there was nothing to learn from."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray, intercept: float, constant: float | None = None):
        self.good, self.bad, self.weights, self.intercept, self.constant = good, bad, weights, intercept, constant

    def score(self, text: Column) -> Column:
        """Chance of label 1 (good) for every whole text; a null text counts as empty."""
        good, bad, weights, intercept, constant = self.good, self.bad, self.weights, self.intercept, self.constant

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            if constant is not None:
                return pa.array(np.full(len(texts), constant))
            margin = measures(texts, good, bad) @ weights + intercept
            return pa.array(1 / (1 + np.exp(-np.clip(margin, -40, 40))))

        return quality(text.cast("binary"))


def train_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1500,
                  dictionary_bytes: int = 1 << 17) -> QualityModel:
    """Learn from at most ``per_label`` documents of each label (1 good, 0 bad) in ``labels: doc_id, label``.

    Every third sampled text feeds a dictionary, which holds ``dictionary_bytes`` in all; the others calibrate. With one label only,
    every score is that label.
    """
    sample = labelled_texts(documents, labels, per_label)
    part = F.pmod(F.xxhash64("text"), F.lit(3))
    source = sample.where(part == 0).toArrow()
    texts = {k: [t for t, y in zip(source["text"].to_pylist(), source["label"].to_pylist()) if t and y == k]
             for k in (0, 1)}

    good, bad = (dictionary_of(texts[k], dictionary_bytes) for k in (1, 0))

    def measured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(
                list(measures(batch.column("text"), good, bad)), pa.list_(pa.float64()))], ["label", "measures"])

    rest = sample.where(part != 0).mapInArrow(measured, "label int, measures array<double>").toArrow()
    y = rest["label"].to_numpy()
    if len(set(y)) < 2:
        return QualityModel(good, bad, np.zeros(4), 0.0, float(y[0]) if len(y) else 0.5)
    x = np.array(rest["measures"].to_pylist())
    rows, columns = np.divmod(np.arange(x.size), x.shape[1])
    weights, intercept = fit_logistic(rows, columns, x.ravel(), y, x.shape[1], 1e-6, steps=3000)
    return QualityModel(good, bad, weights, intercept)
