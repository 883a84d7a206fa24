"""SimHash groups, components, sketches: against brute force over small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cardwise.llm import simhash, sketches
from cardwise.operators.links import connected_components

# Words made up for the test.
WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _texts():
    rnd = random.Random(5)
    base = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 60))) for _ in range(60)]
    edited = [t.replace("oak", "yew", 1) for t in base[:30]]
    return base + edited + base[:10] + [None, "", "  \n", "Élan ÉLAN élan", "x" * 50_000, "ash " * 20_000]


def _groups(prints, max_bits):
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_equal_brute_force(spark):
    texts = _texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("x"))
    for bits in (0, 2, 9):
        prints = [_plain_fingerprint(t) for t in texts]
        rows = sorted(simhash.near_duplicate_groups(df, max_bits=bits).select(
            "doc_id", simhash.fingerprint_text(F.col("fingerprint")), "component_id").collect())
        assert [(r[1], r[2]) for r in rows] == [(f"{p:016x}", g) for p, g in zip(prints, _groups(prints, bits))]


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", "s"), (2, "a b c d", "t"), (3, "e f g h", None), (3, "e f g h", None), (None, "a b c d", "u"),
            (None, "i j k l", "v"), (4, None, "w"), (5, "", "w")]
    df = spark.createDataFrame(rows, "doc_id long, text string, __row string")
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(kept.collect(), key=str) == sorted(
        [(1, "a b c d", "s"), (3, "e f g h", None), (None, "i j k l", "v"), (4, None, "w")], key=str)
    assert simhash.keep_one_per_group(df.limit(0)).count() == 0


def test_large_blocks_are_cut_and_still_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rnd = random.Random(3)
    values = {0}
    while len(values) < 80:  # a chain: each differs in one or two bits from an earlier one
        values.add(rnd.choice(sorted(values)) ^ (1 << rnd.randrange(62)) ^ (1 << rnd.randrange(62)))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = connected_components(simhash.fingerprint_links(df, 2))
    assert {r.root for r in links.collect()} == {0} and links.count() == 79


def test_members_of_a_block_are_compared_exactly():
    rnd = random.Random(1)
    for bits in (0, 1, 2, 3, 6):
        block = sorted({rnd.getrandbits(8) << rnd.randrange(50) for _ in range(150)})
        labels = simhash.close_members(np.array(block, np.uint64), np.array([0]), bits)
        assert labels.tolist() == _groups(block, bits)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (100, 101)]
    roots = connected_components(spark.createDataFrame(links, "node long, other long"))
    assert {r.node: r.root for r in roots.collect()} == {**{i: 0 for i in range(1, 31)}, **{100 + i: 100 for i in range(1, 20)}}


def test_sketches_estimate_overlap_and_merge():
    rnd = random.Random(2)
    text = "".join(rnd.choices("abcdefgh ", k=40_000)).encode()
    shingles = lambda t: {t[i:i + sketches.SHINGLE] for i in range(max(1, len(t) - sketches.SHINGLE + 1))}
    for part in (text[:300], text[:5_000], text[10_000:]):
        resemblance, inside, _ = sketches.compare_sketches(sketches.sketch_of(part), sketches.sketch_of(text))
        assert abs(resemblance - len(shingles(part)) / len(shingles(text))) < 0.05 and inside > 0.99
    overlap = sketches.SHINGLE - 1
    both = sketches.merge_sketches(sketches.sketch_of(text[:20_000 + overlap]), sketches.sketch_of(text[20_000:]))
    assert (both == sketches.sketch_of(text)).all()


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "a", "a", "é" * 30_000, "short text"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    prints = df.select("i", sketches.fingerprint(F.col("text")).alias("f"))
    found = [r.f for r in prints.orderBy("i").collect()]
    assert found[0] == found[1] == "" and found[2] == found[3] != ""
    same = prints.select(sketches.likeness("f", "f")["resemblance"].alias("x"), sketches.merged("f", "f").alias("m"), "f")
    assert all(r.x == 1 and r.m == r.f for r in same.collect())
