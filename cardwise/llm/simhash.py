"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has a bit set where over half of the hashes of its word
shingles have it set. Texts whose fingerprints differ in few bits are linked,
and linked texts form groups. Only distinct fingerprints are compared, so
thousands of copies cost one comparison. Fingerprints meet in blocks that
agree on two of ``max_bits + 2`` bit ranges: with at most ``max_bits``
differences, at least two ranges are free of them. Inside a block the
comparison is bit-sliced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import text_function
from cardwise.llm.components import merge_labels
from cardwise.operators.links import connected_components
from cardwise.session import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
#: Members compared in one block; larger blocks are cut into pairs of parts.
BLOCK = 1024
#: Fingerprint-and-tile comparisons held in memory at once.
COMPARISONS = 1 << 14

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of UTF-8 bytes; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    left = total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    while left:
        now = min(left, SHINGLES_AT_ONCE)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, now), repeat(HASH_SEED)),
                             np.uint64, now)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        left -= now
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long. A to Z count as a to z; words end at ASCII white space."""
    def make():
        return lambda texts: pa.array([fingerprint_of(t, shingle) for t in texts], pa.int64())
    return text_function("long", make)(text.cast("string"))


def fingerprint_text(fingerprint: Column) -> Column:
    """16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def close_members(values: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of its group's first member within its block.

    ``values`` holds the blocks one after the other, ``starts`` where each
    begins. 64 members make a tile: for each of the 64 bits a word with that
    bit of every member. XORing a tile's words with one fingerprint's bits
    counts 64 distances at once in carry-save counters, preset so that they
    overflow just beyond ``max_bits``; comparisons in which every lane has
    overflowed are dropped on the way.
    """
    n = len(values)
    labels = np.arange(n)
    sizes = np.diff(np.append(starts, n))
    block = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(n) - starts[block]
    lane = (place % 64).astype(np.uint64)
    tiles = -(-sizes // 64)
    first_tile = np.cumsum(tiles) - tiles
    tile = first_tile[block] + place // 64
    tile_starts = np.flatnonzero(np.diff(tile, prepend=-1))
    planes = np.empty((64, len(tile_starts)), np.uint64)
    for bit in range(64):
        planes[bit] = np.bitwise_or.reduceat(((values >> np.uint64(bit)) & np.uint64(1)) << lane, tile_starts)
    members = np.bitwise_or.reduceat(np.uint64(1) << lane, tile_starts)

    width = (max_bits + 1).bit_length()
    preset = (1 << width) - 1 - max_bits
    last_tile = (first_tile + tiles)[block]
    ahead = np.cumsum(last_tile - tile)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(ahead, (ahead[at - 1] if at else 0) + COMPARISONS, "right")))
        count = (last_tile - tile)[at:end]
        row = np.repeat(np.arange(at, end), count)
        other = tile[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        over = ~members[other]
        own = other == tile[row]  # in its own tile a member meets only those after it
        over[own] |= (np.uint64(2) << lane[row[own]]) - np.uint64(1)
        counters = [np.full(len(row), _ALL if preset >> k & 1 else 0, np.uint64) for k in range(width)]
        for bit in range(64):
            if bit % 8 == 0:
                live = over != _ALL
                if not live.all():
                    row, other, over = row[live], other[live], over[live]
                    counters = [c[live] for c in counters]
            carry = planes[bit][other] ^ (np.uint64(0) - ((values[row] >> np.uint64(bit)) & np.uint64(1)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
        live = over != _ALL
        row, other, near = row[live], other[live], ~over[live]
        hit, place_in_tile = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
        merge_labels(labels, row[hit], tile_starts[other[hit]] + place_in_tile)
        at = end
    return labels


def _link_blocks(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            offsets = np.asarray(lists.offsets)
            values = np.asarray(lists.values).view(np.uint64)[offsets[0]:offsets[-1]]
            labels = close_members(values, (offsets[:-1] - offsets[0]).astype(np.int64), max_bits)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[moved].view(np.int64)), pa.array(values[labels[moved]].view(np.int64))],
                ["node", "other"])
    return run


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row per fingerprint. Not every close pair is
    returned, only enough links to connect each group. Blocks beyond
    ``BLOCK`` members are cut into parts, and every pair of parts is compared
    in a row of its own.
    """
    ranges = max_bits + 2
    cuts = [64 * k // ranges for k in range(ranges + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*(F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(
        F.lit(signed(masks[i] | masks[j])).cast("long")).alias("bits"))
        for k, (i, j) in enumerate(combinations(range(ranges), 2))))
    placed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    parts = (placed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
             .select("key", F.ceil(F.col("members") / BLOCK).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))
    blocks = (placed.join(parts, "key").withColumn("part", part)
              .select("key", "fingerprint", F.explode(meetings).alias("parts"))
              .groupBy("key", "parts").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
              .where(F.size("members") > 1).select("members"))
    return blocks.mapInArrow(_link_blocks(max_bits), "node long, other long")


def fingerprint_groups(prints: DataFrame, id_column: str, max_bits: int) -> DataFrame:
    """(fingerprint, component_id): the smallest id among all fingerprints reachable by links.

    ``prints`` has the columns ``fingerprint`` and ``id_column``; NULL ids
    never name a group unless it has no other.
    """
    first = materialize(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "prints")
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    rooted = (first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return materialize(rooted.join(named, "root").select("fingerprint", "component_id"), "groups")


def near_duplicate_groups(df: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per input row: ``id_column``, ``fingerprint`` (long) and ``component_id``.

    NULL and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated. An empty table gives an empty result.
    """
    prints = materialize(df.select(id_column, simhash(F.col(text_column), shingle).alias("fingerprint")), "simhash")
    groups = fingerprint_groups(prints, id_column, max_bits)
    return prints.join(groups, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one_per_group(df: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                       shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``df`` with one document left of each near-duplicate group: the one of smallest id.

    Rows that share an id are told apart by their text's hash; of rows equal
    in both, one stays. All columns are kept as they are.
    """
    keys = ["__id_key", "__text_key"]
    keyed = df.withColumns({keys[0]: F.coalesce(F.col(id_column).cast("string"), F.lit("")),
                            keys[1]: F.xxhash64(F.col(text_column).cast("string"))})
    prints = materialize(keyed.select(
        F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id"),
                 *keys).alias("row_key"),
        simhash(F.col(text_column), shingle).alias("fingerprint")), "simhash")
    kept = fingerprint_groups(prints, "row_key", max_bits).select(*(f"component_id.{k}" for k in keys)).distinct()
    # The join has already brought equal keys together, so this adds no shuffle.
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
