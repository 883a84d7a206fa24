"""Scoring texts with a hashed maximum-entropy word model.

A word is reached by a few choices, one after the other: the first by how it
ends, the others by its hash. Each choice is a softmax whose weights belong to
hashed n-gram and skip features of the preceding words, joined with the choices
made so far. The words that share all choices form a class; within it each has
its smoothed share, the best weight of a feature that is the word itself. A
document's end counts as a word.

Word counts come from all training texts and are never gathered in one place,
except for a bounded number of the most frequent ones. Class weights are
learned by gradient steps inside each task; tasks' weights are then averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import struct_array, text_function
from cardwise.session import materialize

#: Options of a choice, choices for a word, and classes that these lead to.
OPTIONS, CHOICES = 16, 2
CLASSES = OPTIONS ** CHOICES
#: Choices that differ in what was chosen before.
NODES = (CLASSES - 1) // (OPTIONS - 1)
KINDS = 4
#: Rows of weights for each of the four kinds of context feature: one per ``WORDS_PER_ROW`` words within these
#: bounds. Every task sends its rows, so many more would outweigh the texts.
LEAST_ROWS, MOST_ROWS, WORDS_PER_ROW = 1 << 12, 1 << 15, 8
#: Stands for a document's end; this byte does not occur in UTF-8.
END = b"\xff"
#: Words that a training task has at least, about, so that the rows it sends stay in proportion.
WORDS_PER_TASK = 3_000_000
#: Frequent words whose counts are sent to all tasks, at most.
FREQUENT = 200_000
WORDS_COUNTED = 400_000
#: Words in one gradient step, and bytes of text that are read at once.
POSITIONS_AT_ONCE = 1 << 12
BYTES_AT_ONCE = 1 << 16
#: Rows of weights that travel together.
BLOCK = 256

_GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lowered, and the end."""
    return [*(text or b"").lower().split(), END]


def read_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of some texts, ends included: a hash, the class, and the place within its text.

    A word's hash is a polynomial of its bytes, taken from running totals over all bytes.
    """
    joined = np.frombuffer(b"".join((t or b"").lower() + b" \xff " for t in texts), np.uint8)
    edges = np.flatnonzero(np.diff(_GAPS[joined], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(joined) + 1, _FACTOR, np.uint64))
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(joined * powers[:-1], dtype=np.uint64)))
    back = np.cumprod(np.full(len(joined) + 1, _INVERSE, np.uint64))
    hashes = ((totals[ends] - totals[starts]) * back[starts] * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)
    last = joined[ends - 1].astype(np.int64)
    before = np.where(ends - starts > 1, joined[ends - 2], 32)
    closing = np.flatnonzero(last == END[0])
    sizes = np.diff(closing, prepend=-1)
    place = np.arange(len(starts)) - np.repeat(closing - sizes + 1, sizes)
    hashes = hashes.astype(np.int64)
    return hashes, (7 * last + before) % OPTIONS * (CLASSES // OPTIONS) + hashes % (CLASSES // OPTIONS), place


@dataclass
class WordModel:
    weights: np.ndarray  #: ``OPTIONS`` columns; a row per choice, then equally many for each kind of feature
    class_sizes: np.ndarray  #: log10 of each class's words, distinct words and one unseen word
    frequent: dict[bytes, int]
    tokens: int
    distinct: int


def context_features(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What precedes each word: the one before, both before, and the second and third before."""
    one, two, three = (np.where(place >= k, np.concatenate((words[:k], words[:-k]))[:len(words)], 0) for k in (1, 2, 3))
    return np.stack([one, one * 31 + two, two, three])


def choice_rows(features: np.ndarray, classes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For all words' first choices, then all second ones and so on: the rows of weights that apply, and the option taken."""
    found, taken, first = [], [], 0
    kinds = np.arange(KINDS)[:, None]
    for k in range(CHOICES):
        below = OPTIONS ** (CHOICES - k)
        node = first + classes // below
        mixed = (features + kinds + node * 0x2545F491) * 0x9E3779B1 & 0xFFFFFFFF
        found.append(np.vstack((node, NODES + kinds * rows + (mixed * rows >> 32))))
        taken.append(classes % below // (below // OPTIONS))
        first += OPTIONS ** k
    return np.hstack(found), np.concatenate(taken)


def choice_odds(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural logs of the options' probabilities, a line per choice."""
    scores = np.take(weights, rows[0], axis=0)
    for kind in rows[1:]:
        scores += np.take(weights, kind, axis=0)
    np.clip(scores, -60, 60, out=scores)  # exp stays within range
    scores -= np.log(np.exp(scores) @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


def class_odds(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each word's class."""
    rows, taken = choice_rows(features, classes, (len(weights) - NODES) // KINDS)
    return choice_odds(weights, rows)[np.arange(len(taken)), taken].reshape(CHOICES, -1).sum(0)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Context features and classes of whole texts, in steps of up to ``POSITIONS_AT_ONCE`` words."""
    for texts in _some_texts(t.as_py() for b in batches for t in b.column(0).cast(pa.binary())):
        words, classes, place = read_words(texts)
        features = context_features(words, place)
        for at in range(0, len(words), POSITIONS_AT_ONCE):
            yield features[:, at:at + POSITIONS_AT_ONCE], classes[at:at + POSITIONS_AT_ONCE]


def _some_texts(texts: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or b"")
        if size >= BYTES_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def _train(shared, rate: float):
    """Adaptive gradient steps over a task's texts; gives blocks of weights times how often each row was used."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.copy()
        slopes = np.ones(weights.shape, np.float32)
        used = np.zeros(len(weights))
        column = np.arange(OPTIONS)
        for features, classes in _steps(batches):
            rows, taken = choice_rows(features, classes, (len(weights) - NODES) // KINDS)
            slope = np.exp(choice_odds(weights, rows))
            slope[np.arange(len(taken)), taken] -= 1
            slope = slope.ravel()
            for kind in rows:
                first = kind.min()
                times = np.bincount(kind - first)
                own = np.flatnonzero(times)
                order = np.zeros(len(times), np.int64)
                order[own] = np.arange(0, len(own) * OPTIONS, OPTIONS)
                total = np.bincount((order[kind - first][:, None] + column).ravel(), slope, len(own) * OPTIONS)
                total = total.reshape(-1, OPTIONS).astype(np.float32)
                times, own = times[own], own + first
                used[own] += times
                size = np.take(slopes, own, axis=0) + total * total
                slopes[own] = size
                weights[own] = np.take(weights, own, axis=0) - np.float32(rate) * total / np.sqrt(size)
        context = TaskContext.get()
        yield from _blocks(np.column_stack((weights * used[:, None], used)), context.partitionId() if context else 0)
    return run


def _blocks(table: np.ndarray, group: int) -> Iterator[pa.RecordBatch]:
    found = [(at, table[at:at + BLOCK]) for at in range(0, len(table), BLOCK) if table[at:at + BLOCK, -1].any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([at for at, _ in found], pa.int32()), pa.array([group] * len(found), pa.int32()),
         pa.array([t.astype(np.float32).tobytes() for _, t in found], pa.binary())], ["block", "task", "sums"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, packed in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            part = np.frombuffer(packed, np.float32)
            sums[at] = sums[at] + part if at in sums else part.astype(float)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([0] * len(sums), pa.int32()),
         pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())], ["block", "task", "sums"])


def first_weights(sizes: np.ndarray, rows: int) -> np.ndarray:
    """Weights that give each class its share of all words in any context."""
    weights = np.zeros((NODES + KINDS * rows, OPTIONS), np.float32)
    first = 0
    for k in range(CHOICES):
        weights[first:first + OPTIONS ** k] = np.log(sizes.reshape(OPTIONS ** k, OPTIONS, -1).sum(2))
        first += OPTIONS ** k
    return weights - weights.max(1, keepdims=True)


def train_classes(texts: DataFrame, weights: np.ndarray, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """``weights`` after learning from all ``texts`` (one column).

    Each text is used once, in one of the rounds.
    """
    kind = "block int, task int, sums binary"
    text = F.col(texts.columns[0])
    for part in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        sums = (texts.where(F.pmod(F.xxhash64(text, F.length(text)), F.lit(rounds)) == part)
                .mapInArrow(_train(shared, rate), kind))
        # Two steps, so that no task has to add up the blocks of very many tasks.
        sums = sums.repartition("block", F.col("task") % 16).mapInArrow(_add_blocks, kind)
        weights = weights.copy()
        for at, _, packed in sums.repartition("block").mapInArrow(_add_blocks, kind).toLocalIterator():
            table = np.frombuffer(packed, np.float32).reshape(-1, OPTIONS + 1)
            seen = np.flatnonzero(table[:, -1])
            weights[at + seen] = table[seen, :-1] / table[seen, -1:]
    return weights


def count_words(texts: DataFrame) -> DataFrame:
    """(word, class, n) over all ``texts`` (one column), each text's end included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(words_of(text.as_py()))
                if len(counts) >= WORDS_COUNTED:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)
    return texts.mapInArrow(run, "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(read_words([b" ".join(counts)])[1][:-1], pa.int32()),
         pa.array(list(counts.values()), pa.int64())], ["word", "class", "n"])


def fit_words(texts: DataFrame) -> tuple[WordModel, DataFrame]:
    """A model of ``texts`` (one column), and the table of all word counts that scoring needs with it."""
    counts = materialize(count_words(texts), "words")
    by_class = counts.groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    sizes = np.ones(CLASSES)
    for row in by_class:
        sizes[row["class"]] += row["n"] + row["distinct"]
    # The least count at which words are few enough, by steps of an eighth of a doubling.
    step = F.floor(8 * F.log2("n"))
    least, some = None, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        some += row["count"]
        if some > FREQUENT:
            break
        least = row["step"]
    frequent = {} if least is None else {bytes(w): n for w, n in counts.where(step >= least).select("word", "n").toLocalIterator()}
    tokens = sum(r["n"] for r in by_class)
    rows = min(MOST_ROWS, max(LEAST_ROWS, tokens // WORDS_PER_ROW))
    texts = texts.coalesce(max(1, tokens // WORDS_PER_TASK))
    return WordModel(train_classes(texts, first_weights(sizes, rows)), np.log10(sizes), frequent, tokens,
                     sum(r["distinct"] for r in by_class)), counts


_PARTS = ("n_tokens long, known long, logs double, context double, rare array<struct<word: binary, n: int>>")


def _score_parts(shared):
    """What can be said of a text with the frequent words' counts alone, and its other words."""
    def make():
        model = shared.value
        frequent = {word: k for k, word in enumerate(model.frequent)}
        logs = np.log10(np.fromiter(model.frequent.values(), float, len(frequent)) + 1)

        def context(texts):
            """Per text, log10 of the class probabilities less that of the classes' sizes."""
            found = []
            for some in _some_texts(texts):
                words, classes, place = read_words(some)
                features, own = context_features(words, place), np.empty(len(words))
                for at in range(0, len(words), POSITIONS_AT_ONCE):
                    now = slice(at, at + POSITIONS_AT_ONCE)
                    own[now] = class_odds(model.weights, features[:, now], classes[now])
                found.append(np.add.reduceat(own / np.log(10) - model.class_sizes[classes], np.flatnonzero(place == 0)))
            return np.concatenate(found) if found else np.zeros(0)

        def work(texts):
            sizes, known, sums, rare = [], [], [], []
            for text in texts:
                words = words_of(text)
                place = np.fromiter(map(frequent.get, words, repeat(-1)), np.int64, len(words))
                there = place[place >= 0]
                sizes.append(len(words))
                known.append(len(there))
                sums.append(float(logs[there].sum()))
                rare.append(Counter(words[k] for k in np.flatnonzero(place < 0).tolist()))
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            pairs = struct_array(word=pa.array([w for r in rare for w in r], pa.binary()),
                                 n=pa.array([n for r in rare for n in r.values()], pa.int32()))
            return struct_array(n_tokens=pa.array(sizes, pa.int64()), known=pa.array(known, pa.int64()),
                                logs=pa.array(sums, pa.float64()), context=pa.array(context(texts)),
                                rare=pa.ListArray.from_arrays(pa.array(ends), pairs))
        return work
    return text_function(_PARTS, make)


def score_texts(df: DataFrame, model: WordModel, counts: DataFrame, text_column: str = "text") -> DataFrame:
    """``df`` without its text, plus each text's log10 probability.

    Adds ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (each word by its smoothed share of all training words) and
    ``score`` (the model's). A NULL text is empty and consists of its end.
    Rare words are looked up by a join with ``counts``. Columns of these names
    are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    parts = df.withColumn("__p", _score_parts(shared)(F.col(text_column).cast("string"))).drop(text_column)
    parts = materialize(parts.withColumn("__row", F.monotonically_increasing_id()), "scored")
    rare = parts.select("__row", F.explode("__p.rare").alias("r")).select("__row", "r.word", F.col("r.n").alias("times"))
    found = (rare.join(counts.select("word", "n"), "word").groupBy("__row")
             .agg(F.sum("times").alias("__known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("__logs")))
    logs = F.col("__p.logs") + F.coalesce("__logs", F.lit(0.0))
    return parts.join(found, "__row", "left").withColumns({
        "n_tokens": F.col("__p.n_tokens"), "n_known": F.col("__p.known") + F.coalesce("__known", F.lit(0)),
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": logs - F.col("__p.n_tokens") * float(np.log10(model.tokens + model.distinct + 1)),
        "score": logs + F.col("__p.context")}).drop("__p", "__row", "__known", "__logs")
