"""Language identification by nearest centroids.

Texts become normalised TF-IDF vectors of letter n-grams. Each language is
described by several centroids, since its texts may fall into different
kinds, and a text gets the language of the centroid of largest cosine. Texts
further from every centroid than known texts of like length are marked as
rejected: the fewer n-grams a text has, the smaller its cosines are anyway.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import drawn, struct_array, text_function, with_fields

FIELDS = ["lang_pred", "score", "rejected"]
UNDETERMINED = "und"
#: Hash slots of n-grams of 1 to 4 bytes.
SLOTS = 1 << 13
BYTES_AT_ONCE = 1 << 20
#: Characters of the beginnings that show what short texts reach.
BEGINNINGS = [1 << k for k in range(3, 13)]
#: Share of known texts that may lie below the limit, before ``SLACK`` lowers it.
BELOW_LIMIT, SLACK = 0.001, 0.9
#: Texts of like length that a limit needs.
LEAST_TEXTS = 20
_TO_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: bytes | None) -> np.ndarray | None:
    """Hashed counts of n-grams within and around lower-case words; None for a text without letters."""
    if not text or not any(map(str.isalpha, lowered := text.decode().lower())):
        return None
    words = b" " + b" ".join(lowered.encode().translate(_TO_LETTERS).split()) + b" "
    counts = np.zeros(SLOTS, np.int32)
    for at in range(0, len(words), BYTES_AT_ONCE):
        codes = np.frombuffer(words, np.uint8, offset=max(0, at - 3))[:BYTES_AT_ONCE + 3].astype(np.uint32)
        gram = codes
        for size in range(2, 5):
            gram = (gram[:-1] << np.uint32(8)) | codes[size - 1:]
            slots = ((gram + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(19)
            counts += np.bincount(slots, minlength=SLOTS).astype(np.int32)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]  #: one per centroid
    centroids: np.ndarray  #: centroid rows of length 1
    weights: np.ndarray  #: inverse document frequency per slot
    least_cosines: np.ndarray  #: for texts with 1, 2, 4, ... different n-grams, up to ``SLOTS``

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts, dtype=np.float32) * self.weights.astype(np.float32))

    def least_cosine(self, counts: np.ndarray) -> np.ndarray:
        """The limit for each row of counts."""
        grams = np.count_nonzero(counts, axis=-1)
        return np.interp(np.log2(np.maximum(grams, 1)), np.arange(len(self.least_cosines)), self.least_cosines)


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)).astype(np.float32)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot the number of texts that have it; the last slot counts all texts with letters."""
    seen = np.zeros(SLOTS + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            if (counts := ngram_counts(text.as_py())) is not None:
                seen[:-1] += counts > 0
                seen[-1] += 1
    slots = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "texts"])


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centres are spread out one by one."""
    centres = [0]
    nearest = vectors @ vectors[0]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[centres[-1]])
    centres = vectors[centres]
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = np.stack([unit(vectors[own == k].sum(0)) if (own == k).any() else centres[k]
                            for k in range(len(centres))])
    return centres


def _reach(texts: list[bytes], centroids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The cosine that nearly all texts of like length reach, by doublings of their different n-grams.

    Texts count whole and by their beginnings. Infinite where there are too few.
    """
    cosines: list[list[float]] = [[] for _ in range(SLOTS.bit_length())]
    for text in texts:
        whole = text.decode()
        starts = [whole[:n].rpartition(" ")[0] or whole[:n] for n in BEGINNINGS if n < len(whole)]
        for part in (*starts, whole):
            if (counts := ngram_counts(part.encode())) is not None:
                there = np.flatnonzero(counts)
                vector = unit(np.log1p(counts[there], dtype=np.float32) * weights[there])
                cosines[round(np.log2(len(there)))].append(float((centroids[:, there] @ vector).max()))
    return np.array([np.quantile(c, BELOW_LIMIT) if len(c) >= LEAST_TEXTS else np.inf for c in cosines])


def _limits(reaches: list[np.ndarray]) -> np.ndarray:
    """Limits that suit every language; a length without one takes that of shorter texts."""
    least = np.min(reaches, axis=0)
    return SLACK * np.maximum.accumulate(np.where(np.isfinite(least), least, 0.0))


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", clusters: int = 6,
                  texts_per_language: int = 1000) -> LanguageModel:
    """Learn centroids from rows with a language.

    N-gram statistics cover all rows. Centroids are clustered from about
    ``texts_per_language`` different texts of each language (all, if fewer),
    chosen by a hash of the text, so that a text with very many copies counts
    once here; these texts and their beginnings also show which cosine a text of some
    length reaches at least. Rows without language or letters teach nothing.
    """
    texts = labelled.where(F.col(lang_column).isNotNull()).select(
        F.col(text_column).cast("string").alias("text"), F.col(lang_column).alias("lang"))
    seen = np.zeros(SLOTS + 1)
    for slot, n in (texts.select("text").mapInArrow(_document_counts, "slot long, texts long")
                    .groupBy("slot").agg(F.sum("texts")).collect()):
        seen[slot] = n
    weights = np.log((1 + seen[-1]) / (1 + seen[:-1]))
    texts = texts.withColumn("number", F.xxhash64("text"))
    sizes = dict(texts.select("lang", "number").distinct().groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros((0, SLOTS), np.float32), weights, np.zeros(1))
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)))
    sample = texts.where(drawn(F.col("number"), share[F.col("lang")])).dropDuplicates(["lang", "number"])

    scale = weights.astype(np.float32)

    def centroids(table: pa.Table) -> pa.Table:
        known = [t for t in table["text"].cast(pa.binary()).to_pylist() if t]
        counts = [c for t in known if (c := ngram_counts(t)) is not None]
        vectors = unit(np.stack([np.log1p(c, dtype=np.float32) * scale for c in counts])) if counts else None
        found = _cluster(vectors, clusters) if counts else []
        reach = _reach(known, found, scale).tobytes() if counts else b""
        return pa.table({"lang": table["lang"][:1].to_pylist() * len(found), "centroid": [c.tobytes() for c in found],
                         "reach": [reach] * len(found)},
                        pa.schema([("lang", pa.string()), ("centroid", pa.binary()), ("reach", pa.binary())]))
    rows = sorted(sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid binary, reach binary").collect())
    return LanguageModel([r["lang"] for r in rows],
                         np.array([np.frombuffer(r["centroid"], np.float32) for r in rows]).reshape(-1, SLOTS),
                         weights, _limits([np.frombuffer(r["reach"]) for r in rows]) if rows else np.zeros(1))


def identify_language(df: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``df`` plus ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A NULL text and one without letters are ``und`` with score 0, and rejected.
    Other rejected texts still carry the nearest language. Columns of these
    names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def work(texts):
            counts = [ngram_counts(t) if len(model.languages) else None for t in texts]
            there = [i for i, c in enumerate(counts) if c is not None]
            names, scores, least = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
            if there:
                rows = np.stack([counts[i] for i in there])
                cosines = model.vector(rows) @ model.centroids.T
                scores[there] = np.clip(cosines.max(1), 0, 1)
                least[there] = model.least_cosine(rows)
                for i, best in zip(there, cosines.argmax(1)):
                    names[i] = model.languages[best]
            rejected = [n == UNDETERMINED or s < limit for n, s, limit in zip(names, scores, least)]
            return struct_array(lang_pred=pa.array(names, pa.string()), score=pa.array(scores),
                                rejected=pa.array(rejected, pa.bool_()))
        return work
    found = text_function("lang_pred string, score double, rejected boolean", make)
    return with_fields(df, found(F.col(text_column).cast("string")), FIELDS)
