"""Document fingerprints as threshold-scaled sketches.

A text's shingles are hashed, and every hash below a fixed fraction of the
hash range is kept, so a long text keeps proportionally more. Sketches of
parts can be merged, and the overlap of two sketches estimates how much of one
text is contained in the other even if their lengths differ widely. Texts with
fewer than ``LEAST`` hashes below the fraction keep their ``LEAST`` smallest
ones; such a sketch is complete up to its largest hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cardwise.llm.columns import limit_batches, struct_array

#: Bytes of text in a shingle.
SHINGLE = 12
#: Hashes are 32-bit; those below this limit are always kept (one in 32).
LIMIT = (1 << 32) // 32
LEAST = 64
BYTES_AT_ONCE = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15


def _shingle_hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each run of ``SHINGLE`` bytes, or of all of a shorter text."""
    size = min(SHINGLE, len(text))
    hashes, covered = text.astype(np.uint64) + np.uint64(1), 1
    while covered < size:  # a run's value follows from those of two shorter runs
        more = min(covered, size - covered)
        power = np.uint64(pow(_FACTOR, more, 1 << 64))
        hashes = hashes[:len(hashes) - more] * power + hashes[more:]
        covered += more
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (hashes >> np.uint64(32)).astype(np.uint32)


def sketch_of(text: bytes | None) -> np.ndarray:
    """The sorted hashes kept of UTF-8 bytes; none for an empty or missing text."""
    if not text:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(text, np.uint8)
    kept = np.zeros(0, np.uint32)
    for at in range(0, max(1, len(codes) - SHINGLE + 1), BYTES_AT_ONCE):
        hashes = _shingle_hashes(codes[at:at + BYTES_AT_ONCE + SHINGLE - 1])
        low = np.unique(hashes[hashes < LIMIT])
        if len(low) < LEAST:
            low = np.unique(hashes)[:LEAST]
        kept = merge_sketches(kept, low) if at else low
    return kept


def _complete_up_to(sketch: np.ndarray) -> int:
    return (1 << 32) - 1 if len(sketch) < LEAST else max(LIMIT - 1, int(sketch[-1]))


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    both = np.union1d(left, right)
    return both[both <= min(_complete_up_to(left), _complete_up_to(right))]


def compare_sketches(left: np.ndarray, right: np.ndarray) -> tuple[float, float, float]:
    """Estimated resemblance (shared share of all shingles), left's share in right, right's share in left.

    Two empty sketches are alike; an empty and another one have nothing in common.
    """
    if not len(left) or not len(right):
        return (float(len(left) == len(right)),) * 3
    end = min(_complete_up_to(left), _complete_up_to(right))
    left, right = left[left <= end], right[right <= end]
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return (shared / max(1, len(left) + len(right) - shared), shared / max(1, len(left)), shared / max(1, len(right)))


def write_sketch(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def read_sketch(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u4").astype(np.uint32)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([write_sketch(sketch_of(t.as_py())) for t in texts.cast(pa.binary())], pa.string())


def fingerprint(text: Column) -> Column:
    """A text's sketch as hex digits, eight for each hash; NULL counts as empty."""
    limit_batches(SparkSession.active())
    return _fingerprints.asNondeterministic()(text.cast("string"))


@F.arrow_udf(StructType([StructField(n, DoubleType()) for n in ("resemblance", "left_in_right", "right_in_left")]))
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Struct of the estimates of ``compare_sketches`` for two fingerprint columns; NULL counts as empty."""
    found = [compare_sketches(read_sketch(a or ""), read_sketch(b or ""))
             for a, b in zip(left.to_pylist(), right.to_pylist())]
    one, two, three = (pa.array(x, pa.float64()) for x in (zip(*found) if found else ((), (), ())))
    return struct_array(resemblance=one, left_in_right=two, right_in_left=three)


@F.arrow_udf(StringType())
def merged(left: pa.Array, right: pa.Array) -> pa.Array:
    """The fingerprint of two texts' shingles together."""
    return pa.array([write_sketch(merge_sketches(read_sketch(a or ""), read_sketch(b or "")))
                     for a, b in zip(left.to_pylist(), right.to_pylist())], pa.string())


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next larger doc_id; after the last comes the first.

    NULL texts are empty, a NULL id comes first, and rows of one id follow each
    other by text. No task sorts all documents: they are dealt to ranges of
    ids, and the first documents of each range go to the range before it as well.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min(key), F.percentile_approx(key, [k / ranges for k in range(1, ranges)] or [0.5])).first()
    if cuts[0] is None:
        return docs.withColumn("next_text", F.lit(None).cast("string"))
    starts = sorted({cuts[0], *cuts[1]})
    at = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("key"))) - 1
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn("range", at)
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("borrowed"))
    own = F.struct("range", F.lit(False).alias("borrowed"))
    dealt = placed.withColumn("to", F.explode(F.when(F.col("key").isin(starts), F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("to.range").orderBy("to.borrowed", "key", "text")
    return (dealt.withColumn("next_text", F.lead("text").over(order)).where(~F.col("to.borrowed"))
            .select("doc_id", "text", "next_text"))
