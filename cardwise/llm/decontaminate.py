"""Finding and removing passages of benchmark items in documents.

All items go into one generalised suffix automaton over words. A document's
words are streamed through it; at each word the automaton knows the longest
run of words ending there that also occurs in some item. A run of ``window``
words is a hit, and so is a whole item that is shorter than that.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardwise.llm.columns import struct_array, text_function
from cardwise.operators.relational import running_totals, union_all
from cardwise.session import materialize

#: ASCII letters and digits and everything beyond ASCII belong to words.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The same words before they are lower-cased, as Spark's functions take it.
_WORD_IN_SQL = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

FIELDS = ["n_words", "n_hit", "items", "contaminated"]


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words (A to Z only) of UTF-8 bytes."""
    return (text or b"").translate(_TO_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items behind each hit."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(name, [self.words.setdefault(w, len(self.words)) for w in words])
                     for name, words in items if words]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.shortest = min((min(len(s), window) for _, s in sequences), default=0)
        self._name_items(sequences)

    def _extend(self, last: int, word: int) -> int:
        steps, link, length = self.steps, self.link, self.length
        if word in steps[last]:
            there = steps[last][word]
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        new = self._add({}, length[last] + 1, 0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            there = steps[at][word]
            link[new] = there if length[there] == length[at] + 1 else self._split(at, word, there)
        return new

    def _add(self, steps: dict[int, int], length: int, link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1

    def _split(self, at: int, word: int, there: int) -> int:
        """Part of state ``there`` is reached by shorter runs only: give those a state of their own."""
        short = self._add(dict(self.steps[there]), self.length[at] + 1, self.link[there])
        self.link[there] = short
        while at >= 0 and self.steps[at].get(word) == there:
            self.steps[at][word] = short
            at = self.link[at]
        return short

    def _name_items(self, sequences: list[tuple[object, list[int]]]) -> None:
        """For each state: items that hold its window, and short items that end with it."""
        link, length, window = self.link, self.length, self.window
        holders: dict[int, set] = {}
        whole: dict[int, set] = {}
        for name, sequence in sequences:
            at = run = 0
            for word in sequence:
                at, run = self.steps[at][word], run + 1
                if run >= window:
                    holders.setdefault(self._of_length(at, window), set()).add(name)
            if run < window:
                whole.setdefault(at, set()).add((run, name))
        self.window_state = [-1] * len(link)
        self.whole_items: list[tuple] = [()] * len(link)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            above = link[state]
            self.window_state[state] = state if length[above] < window <= length[state] else self.window_state[above]
            self.whole_items[state] = (*self.whole_items[above], *whole.get(state, ()))
        self.holders = {state: frozenset(names) for state, names in holders.items()}

    def _of_length(self, state: int, run: int) -> int:
        while self.length[self.link[state]] >= run:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit stretches [start, end) in order, none touching another, and the items they come from."""
        if not self.shortest or len(words) < self.shortest:
            return [], set()
        codes = np.fromiter(map(self.words.get, words, repeat(-1)), np.int32, len(words))
        # No hit crosses a word that no item has, so only long enough stretches between those are streamed.
        gaps = np.concatenate(([-1], np.flatnonzero(codes < 0), [len(codes)]))
        long = np.flatnonzero(np.diff(gaps) > self.shortest)
        spans: list[tuple[int, int]] = []
        found: set = set()
        for start, end in zip(gaps[long].tolist(), gaps[long + 1].tolist()):
            self._stream(codes[start + 1:end].tolist(), start + 1, spans, found)
        return spans, found

    def _stream(self, codes: list[int], at: int, spans: list[tuple[int, int]], found: set) -> None:
        steps, link, length, window = self.steps, self.link, self.length, self.window
        state = run = 0
        for at, word in enumerate(codes, at + 1):
            while word not in steps[state]:
                state = link[state]
                run = length[state]
            state, run = steps[state][word], run + 1
            if run >= window:
                found |= self.holders[self.window_state[state]]
                _cover(spans, at - run, at)
            elif self.whole_items[state]:
                for size, name in self.whole_items[state]:
                    if size <= run:
                        found.add(name)
                        _cover(spans, at - size, at)
            if run >= window and self.whole_items[state]:
                found.update(name for _, name in self.whole_items[state])


def _cover(spans: list[tuple[int, int]], start: int, end: int) -> None:
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


class _Packed:
    """A pickled object that sits in memory as bytes and is unpacked where it is received."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return pickle.loads, (self.data,)


def item_blocks(items: DataFrame, words_at_once: int) -> list[DataFrame]:
    """The ``items`` (name, text) in blocks of at most ``words_at_once`` words and one more item."""
    items = items.withColumn("words", F.regexp_count("text", F.lit(_WORD_IN_SQL)))
    if (items.agg(F.sum("words")).first()[0] or 0) <= words_at_once:
        return [items]
    some = items.where("words > 0").distinct().withColumn("place", F.xxhash64("name", "text"))
    placed = running_totals(materialize(some, "items"), "place", "words")
    placed = placed.withColumn("block", F.floor(F.col("before") / words_at_once))
    placed = materialize(placed.repartitionByRange("block"), "item-blocks")
    return [placed.where(F.col("block") == row.block) for row in placed.select("block").distinct().collect()]


def _automaton(items: DataFrame, window: int) -> _Packed:
    """The automaton of one block of items, built by a task."""
    def build(batches):
        sequences = [(name or "", words_of(text)) for batch in batches
                     for name, text in zip(batch["name"].to_pylist(), batch["text"].to_pylist())]
        yield pa.RecordBatch.from_pydict({"automaton": [pickle.dumps(ItemAutomaton(sequences, window))]})

    texts = items.select("name", F.col("text").cast("binary").alias("text"))
    return _Packed(bytes(texts.coalesce(1).mapInArrow(build, "automaton binary").first().automaton))


def mark_contamination(df: DataFrame, items: DataFrame, text_column: str = "text", item_text: str = "text",
                       item_id: str = "item_id", window: int = 13, coverage: float = 0.05,
                       remove: str | None = None, words_at_once: int = 1_000_000) -> DataFrame:
    """``df`` with the benchmark words found in each text.

    Adds ``n_words``, ``n_hit`` (words inside a hit), ``items`` (sorted ids,
    as strings, of the items found) and ``contaminated``: whether hits make up
    at least ``coverage`` of the words. ``remove`` names a further column for
    the text without its hit passages. Columns of these names are replaced.

    NULL and empty texts have no words and are not contaminated; items without
    words match nothing; an item without id counts as ''. Item sets beyond
    ``words_at_once`` words are matched block by block: what a block finds is
    written to the shared folder before the next one's automaton is built.
    """
    context = df.sparkSession.sparkContext
    text = F.col(text_column).cast("string")
    items = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).cast("string").alias("text"))
    *earlier, last = item_blocks(items, words_at_once)
    row, found, hits = "__text_row", "__found", "__hit_spans"
    spans, names = F.col(f"{found}.spans"), F.col(f"{found}.items")
    if earlier:
        df = materialize(df.withColumn(row, F.monotonically_increasing_id()), "texts")
        written = []
        for block in earlier:
            shared = context.broadcast(_automaton(block, window))
            result = df.select(row, _scanner(shared)(text).alias(found)).where(F.size(names) > 0)
            written.append(materialize(result.select(row, spans.alias("spans"), names.alias("items")), "hits"))
            shared.destroy()
        before = union_all(*written).groupBy(row).agg(F.flatten(F.collect_list("spans")).alias("__spans_before"),
                                                      F.flatten(F.collect_list("items")).alias("__items_before"))
        df = df.join(before, row, "left")
        spans = _merged(F.concat(spans, F.coalesce("__spans_before", F.array())))
        names = F.array_distinct(F.concat(names, F.coalesce("__items_before", F.array())))
    df = df.withColumn(found, _scanner(context.broadcast(_automaton(last, window)))(text)).withColumn(hits, spans)
    df = df.withColumns({
        "n_words": F.col(f"{found}.n_words"),
        "n_hit": F.aggregate(hits, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]),
        "items": F.array_sort(names)})
    df = df.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= coverage * F.col("n_words")))
    if remove:
        df = df.withColumn(remove, F.when(F.col("n_hit") == 0, F.col(text_column))
                           .otherwise(_without_words(text, F.col(hits))))
    return df.drop(row, found, hits, "__spans_before", "__items_before")


def _scanner(shared):
    def make():
        automaton = shared.value

        def work(texts):
            words, spans, items = [], [], []
            for text in texts:
                own = words_of(text)
                hit, names = automaton.scan(own)
                words.append(len(own))
                spans.append([{"start": a, "end": b} for a, b in hit])
                items.append(sorted(names))
            return struct_array(
                n_words=pa.array(words, pa.int64()),
                spans=pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                items=pa.array(items, pa.list_(pa.string())))
        return work
    return text_function("n_words long, spans array<struct<start: long, end: long>>, items array<string>", make)


def _merged(spans):
    """Overlapping and touching spans of several passes joined."""
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), empty, add)


@F.arrow_udf(StringType())
def _without_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with the given stretches of words, and what stands between those words, cut out."""
    left = []
    for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        if text and cuts:
            places = [m.span() for m in _WORD.finditer(text.lower())]
            kept, at = [], 0
            for cut in cuts:
                kept.append(text[at:places[cut["start"]][0]])
                at = places[cut["end"] - 1][1]
            text = b"".join([*kept, text[at:]])
        left.append(None if text is None else text.decode())
    return pa.array(left, pa.string())
