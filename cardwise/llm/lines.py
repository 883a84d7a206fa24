"""Removing lines that many documents share.

Menus, licence headers and footers recur word for word in many documents. The
documents are dealt to blocks. For each block, the lines of it that are found
in enough documents of the whole corpus go into one shard: a minimal perfect
hash numbers them without gaps, and arrays in that order hold a fingerprint,
the number of documents and the last of them. The block's documents then look
their lines up in these arrays. So no text is joined with a line, and a line
that everybody has costs each block one entry.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import limit_batches, text_function

#: Bytes of text in a block, about, and blocks for each partition of a shuffle, at least.
BLOCK_BYTES, BLOCKS_PER_PARTITION = 32 << 20, 8
#: Stands for a document without id, which thereby comes before all others.
NO_ID = -(1 << 63)

_FACTORS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_HALF = np.uint64(33)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each key, another on every level."""
    mixed = keys + np.uint64((level * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    for factor in _FACTORS:
        mixed = (mixed ^ (mixed >> _HALF)) * factor
    return (mixed ^ (mixed >> _HALF)) % np.uint64(size)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps, in a few bits a key.

    On each level the keys that are left mark one of two places a key. Those
    alone on their place stay there, the others go on to the next level. A
    key's number is that of the taken places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            size = 2 * len(keys)
            at = _places(keys, len(self.levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size + -size % 64) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = taken + np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((size, words, before))
            taken = int(before[-1])
            keys = keys[~alone[at.astype(np.int64)]]

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; any number or -1 for a key that wasn't among those numbered."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            at = _places(keys[left], level, size)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            here = (words[word] >> bit) & np.uint64(1) == 1
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[word] + np.bitwise_count(lower))[here]
            left = left[~here]
        return found


class LineShard:
    """Fingerprint, number of documents and last document of shared lines, by perfect hash."""

    def __init__(self, keys: np.ndarray, marks: np.ndarray, n_docs: np.ndarray, last: np.ndarray):
        keys, first = np.unique(keys, return_index=True)
        self.hash = PerfectHash(keys)
        order = first[np.argsort(self.hash.number(keys))]
        self.marks, self.n_docs, self.last = marks[order], n_docs[order].astype(np.uint32), last[order]

    def shared(self, keys: np.ndarray, marks: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """For each line of documents: how many documents have it, or 0 if it may stay where it is."""
        if not len(self.marks):
            return np.zeros(len(keys), np.uint32)
        at = self.hash.number(keys)
        drop = (at >= 0) & (self.marks[at] == marks) & (self.last[at] != doc)
        return np.where(drop, self.n_docs[at], 0)


def _line_key(line: bytes) -> bytes:
    """What two lines must have in common: ASCII case and white space around them don't count."""
    return line.strip(b" \t\n\v\f\r").lower()


def _long_lines(lines: list[bytes], min_chars: int) -> tuple[list[int], np.ndarray]:
    """Positions of the lines with enough code points, and two 64-bit hashes of each line's key."""
    at, digests = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = _line_key(line)
            if len(key) >= min_chars and (key.isascii() or len(key.decode(errors="replace")) >= min_chars):
                at.append(i)
                digests.append(xxhash.xxh3_128_digest(key))
    return at, np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


_HASHES = "array<struct<key: long, mark: long>>"


def _line_hashes(min_chars: int):
    """Column function: hashes of a text's distinct long lines."""
    def make():
        def work(texts):
            sizes, found = [0], []
            for text in texts:
                found.append(np.unique(_long_lines((text or b"").split(b"\n"), min_chars)[1], axis=0))
                sizes.append(sizes[-1] + len(found[-1]))
            both = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
            pairs = pa.StructArray.from_arrays([pa.array(both[:, k].view(np.int64)) for k in (0, 1)], ["key", "mark"])
            return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pairs)
        return work
    return text_function(_HASHES, make)


def _without_shared(docs: pa.Table, shared: pa.Table, min_chars: int) -> pa.Table:
    """The documents of one block without the lines that the block's shard says to drop."""
    column = lambda name: shared[name].to_numpy()
    shard = LineShard(column("key").view(np.uint64), column("mark").view(np.uint64), column("n_docs"), column("last"))
    texts, n_lines, n_dropped, most = [], [], [], []
    ids = docs["doc_id"]
    for doc, text in zip(ids.fill_null(NO_ID).to_pylist(), docs["text"].cast(pa.binary())):
        lines = (text.as_py() or b"").split(b"\n")
        at, hashes = _long_lines(lines, min_chars)
        held = shard.shared(np.ascontiguousarray(hashes[:, 0]), hashes[:, 1], np.int64(doc))
        drop = {at[i] for i in np.flatnonzero(held).tolist()}
        texts.append(b"\n".join(line for i, line in enumerate(lines) if i not in drop) if drop else text.as_py() or b"")
        n_lines.append(len(lines))
        n_dropped.append(len(drop))
        most.append(int(held.max(initial=0)))
    return pa.table({"doc_id": ids, "text": pa.array(texts, pa.binary()).view(pa.string()),
                     "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()),
                     "most_docs": pa.array(most, pa.int64())})


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Texts without lines that at least ``min_docs`` documents have.

    Lines end at ``\\n``. They count as equal if they differ only in the case
    of A to Z and in ASCII white space around them, and as shared only with
    ``min_chars`` code points or more without that space. The document with
    the largest ``doc_id`` (an integer) keeps a shared line wherever it has it.

    Returns ``doc_id``, the ``text`` that is left, ``n_lines`` (before),
    ``n_dropped`` and ``most_docs`` (documents that have the commonest dropped
    line, or 0). Other columns of ``docs`` are neither read nor returned.

    A NULL text is one empty line. A NULL id comes before all others. Exact
    repeats of a row are one document, and each loses the same lines; rows that
    share only their id count apart, and all rows of the largest id keep the
    line. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = max(math.ceil(size / BLOCK_BYTES),
                 BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    shared = (dealt.select("block", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
                           F.inline(_line_hashes(min_chars)(F.col("text"))))
              .distinct().groupBy("key", "mark")
              .agg(F.count("*").alias("n_docs"), F.max("doc").alias("last"), F.collect_set("block").alias("blocks"))
              .where(F.col("n_docs") >= min_docs)
              .select(F.explode("blocks").alias("block"), "key", "mark", "n_docs", "last"))

    def clean(docs: pa.Table, shared: pa.Table) -> pa.Table:
        return _without_shared(docs, shared, min_chars)

    return dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        clean, "doc_id long, text string, n_lines long, n_dropped long, most_docs long")
