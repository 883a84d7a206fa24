"""Text quality by its nearest labelled neighbours.

A text is described by how it is written, not by what it says: runs of letter
kinds, marks and spaces, repeated words and lines, and its length. A latent
space is found from labelled texts; their places in it are sent to all tasks,
and every document is compared with all of them in blocks. The labels of the
nearest ones are averaged, weighted by similarity.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import text_function

SLOTS = 1 << 12
BYTES_AT_ONCE = 1 << 20
#: Measured shares and sizes take this many places after the n-gram slots, ``LEVELS`` for each.
LEVELS, MEASURES = 12, 7


def _shapes() -> np.ndarray:
    """A small code for each byte: small letter, capital, digit, beyond ASCII, space, or the mark itself."""
    kinds = np.arange(256, dtype=np.uint32)
    for first, last, kind in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 3)):
        kinds[ord(first):ord(last) + 1] = kind
    kinds[128:] = 1
    return kinds


_SHAPES = _shapes()


def features_of(text: bytes | None) -> np.ndarray:
    """Counts of 2 to 4 successive letter kinds (runs count once), and levels of what else is measured."""
    text = text or b""
    counts = np.zeros(SLOTS + MEASURES * LEVELS, np.float32)
    for at in range(0, len(text), BYTES_AT_ONCE):
        kinds = _SHAPES[np.frombuffer(text, np.uint8, offset=at)[:BYTES_AT_ONCE]]
        runs = kinds[np.flatnonzero(np.diff(kinds, prepend=999))]
        gram = runs
        for size in range(2, 5):
            if len(runs) < size:
                break
            gram = (gram[:-1] << np.uint32(7)) ^ runs[size - 1:]
            slots = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(20)
            counts[:SLOTS] += np.bincount(slots, minlength=SLOTS)
    total = max(1.0, float(counts.sum()))
    counts = np.sqrt(counts / total)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    often = Counter(words)
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    measured = (len(often) / n, max(often.values(), default=0) / n, doubled / n, len(set(lines)) / len(lines),
                min(1.0, np.log1p(len(words)) / 10), sum(map(bytes.isupper, words)) / n,
                min(1.0, len(text) / n / 20))
    for k, share in enumerate(measured):  # neighbouring levels overlap, so close values stay close
        place = share * (LEVELS - 1)
        low = min(int(place), LEVELS - 2)
        counts[SLOTS + k * LEVELS + low] += 0.5 * (1 - (place - low))
        counts[SLOTS + k * LEVELS + low + 1] += 0.5 * (place - low)
    return counts


@dataclass
class QualityModel:
    centre: np.ndarray
    axes: np.ndarray  #: features x latent dimensions
    neighbours: np.ndarray  #: labelled texts' unit vectors
    labels: np.ndarray
    nearest: int
    sharpness: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled texts of each row."""
        if not len(self.labels):
            return np.full(len(features), 0.5)
        cosines = _unit((features - self.centre) @ self.axes) @ self.neighbours.T
        k = min(self.nearest, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.exp(self.sharpness * (np.take_along_axis(cosines, near, 1) - 1)) + 1e-9
        return (weights * self.labels[near]).sum(1) / weights.sum(1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_model(features: np.ndarray, labels: np.ndarray, dimensions: int = 48, nearest: int = 25,
                 sharpness: float = 20.0) -> QualityModel:
    """Principal directions of the features, and the labelled rows' places along them."""
    if not len(labels):
        return QualityModel(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), labels, nearest, sharpness)
    centre = features.mean(0)
    about = features - centre
    # A random projection of the rows, sharpened twice, spans the leading directions.
    basis = np.random.default_rng(7).standard_normal((features.shape[1], min(dimensions + 10, *features.shape)))
    basis = basis.astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(about.T @ (about @ basis))[0]
    turn = np.linalg.svd(about @ basis, full_matrices=False)[2][:dimensions]
    axes = (basis @ turn.T).astype(np.float32)
    return QualityModel(centre, axes, _unit(about @ axes).astype(np.float32), labels.astype(np.float32),
                        nearest, sharpness)


def fit_quality(labelled: DataFrame, text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Place labelled texts (label 0 or 1) in a latent space.

    Every row becomes a neighbour that all documents are compared with, so the
    caller bounds their number. Rows without a label are ignored; without any,
    every text scores 0.5.
    """
    rows = (labelled.where(F.col(label_column).isNotNull())
            .select(F.col(label_column).cast("int"), _packed()(F.col(text_column).cast("string"))).collect())
    places = SLOTS + MEASURES * LEVELS
    features = np.zeros((len(rows), places), np.float32)
    for row, (_, packed) in zip(features, rows):
        used = np.frombuffer(packed, [("place", "<i4"), ("value", "<f4")])
        row[used["place"]] = used["value"]
    return latent_model(features, np.array([label for label, _ in rows], np.float32))


def _packed():
    """Features as (place, value) pairs of those that aren't 0."""
    def pack(text):
        features = features_of(text)
        used = np.flatnonzero(features)
        pairs = np.empty(len(used), [("place", "<i4"), ("value", "<f4")])
        pairs["place"], pairs["value"] = used, features[used]
        return pairs.tobytes()
    return text_function("binary", lambda: lambda texts: pa.array(map(pack, texts), pa.binary()))


def quality_score(df: DataFrame, text: Column, model: QualityModel) -> Column:
    """0 to 1, higher the likelier label 1 is. NULL counts as an empty text, which is scored like any other."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        return lambda texts: pa.array(
            model.scores(np.array([features_of(t) for t in texts]).reshape(len(texts), -1)).astype(float))
    return text_function("double", make)(text.cast("string"))
