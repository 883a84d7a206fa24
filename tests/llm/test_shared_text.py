"""Shared lines, conversation prefixes and linked tokens against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.llm import alignment, lines, prefixes


def test_perfect_hash_numbers_keys_without_gaps():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
        numbers = lines.PerfectHash(keys)
        assert sorted(numbers.number(keys)) == list(range(len(keys)))
        others = numbers.number(keys + np.uint64(1))
        assert len(others) == len(keys) and (others < max(1, len(keys))).all()


def _key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def _without_shared(docs, min_chars, min_docs):
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(lines.NO_ID if doc is None else doc)
    found = []
    for doc, text in docs:
        all_lines = (text or "").split("\n")
        drop = [len(_key(x)) >= min_chars and len(h := holders[_key(x)]) >= min_docs and
                max(h) != (lines.NO_ID if doc is None else doc) for x in all_lines]
        found.append((doc, "\n".join(x for x, d in zip(all_lines, drop) if not d), len(all_lines), sum(drop)))
    return found


def test_shared_lines_equal_brute_force(spark):
    rnd = random.Random(3)
    some = ["short", "a line of some length", " A Line of some length\t", "żółć żółć", "ŻÓŁĆ żółć", "", " a line of some length",
            "another long line", "another\x0blong line", "123456789", "1234567890"]
    docs = [(i, "\n".join(rnd.choices(some, k=rnd.randint(0, 8)))) for i in range(60)]
    docs += [(60, None), (61, ""), (None, "another long line"), (62, "\n" * 2000 + "a line of some length\n" * 2000), (-5, "another long line")]
    df = spark.createDataFrame([*docs, docs[3]], "doc_id long, text string").withColumns(
        {"n_lines": F.lit("clash"), "block": F.lit(1), "key": F.lit(2)})
    got = lines.drop_shared_lines(df, min_chars=10, min_docs=4)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped", "most_docs"]
    order = lambda rows: sorted(rows, key=repr)
    assert order(tuple(r)[:4] for r in got.collect()) == order(_without_shared([*docs, docs[3]], 10, 4))
    assert lines.drop_shared_lines(df.limit(0)).count() == 0


def test_line_that_most_documents_have(spark):
    line = "the same notice stands in every one of these documents"
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(line + "\n"), F.col("id")).alias("text"))
    got = {r.doc_id: r for r in lines.drop_shared_lines(df).collect()}
    assert all(got[i].text == str(i) and got[i].most_docs == 3000 for i in range(2999))
    assert got[2999].text == f"{line}\n2999" and got[2999].n_dropped == 0


def _trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * words
    ends = lambda n: hashlib.sha256(",".join(str(c) for c in sorted(members[n]) if conversations[c] == n).encode()).hexdigest()
    return sorted((min(c), len(n), min(members[n[:-1]]) if n else None, len(c), children[n], leaves[n], saved[n], ends(n))
                  for n, c in members.items())


def test_prefixes_equal_brute_force(spark):
    # Conversations made up for the test; half of them are one and the same.
    rnd = random.Random(5)
    turn = lambda: (rnd.choice(["user", "assistant", None]), rnd.choice(["a b", "a  b c\n", "", None, "é é"]))
    told = {c: [turn() for _ in range(rnd.randint(1, 6))] for c in range(-3, 90)}
    told |= {c: [("user", "hello there you"), ("assistant", "yes")] for c in range(90, 180)} | {500: [("user", "x")] * 40}
    rows = [(c, None if t == 0 else t, role, text, "x") for c, turns in told.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "x"))
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    got = prefixes.prefix_trie(prefixes.conversation_paths(df)).drop("path").collect()
    want = _trie({c: tuple((r or "", t or "") for r, t in turns) for c, turns in told.items()})
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert prefixes.prefix_trie(prefixes.conversation_paths(df.limit(0))).count() == 0


def test_ties_and_conversations_without_turns(spark):
    # Two turns of one number are ordered by role, then text, whatever their order in the table.
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b")]
    paths = prefixes.conversation_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert paths.select("path").distinct().count() == 1
    empty = paths.select((F.col("conv_id") + 10).alias("conv_id"), F.lit(b"").alias("path"))
    root = prefixes.prefix_trie(paths.union(empty)).where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.ends_sha256) == (1, 4, 1, hashlib.sha256(b"11,12").hexdigest())


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spelled(vocabulary, token):
    return vocabulary.spell(np.array([token])).tobytes()


def _ends(sizes):
    return np.cumsum(sizes).tolist()


def _aligned(text, links):
    """Tokens, links and groups by comparing every token with every other."""
    if not text:
        return [], [], [], ""
    a = links.patient.encode(" " + text, add_special_tokens=False).ids
    b = links.pieces.encode(text)
    a_bytes, b_bytes = [spelled(links.first, i) for i in a], [spelled(links.second, i) for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], ""
    spans = lambda parts: [(end - len(p), end) for p, end in zip(parts, _ends(list(map(len, parts))))]
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    pairs = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
    groups, last = [], 0
    for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
        inside = lambda ids, where: ",".join(str(i) for i, (_, e) in zip(ids, where) if last < e <= cut)
        groups.append(f"{inside(a, a_spans)}|{inside(b, b_spans)}")
        last = cut
    return a, b, pairs, ";".join(groups)


def test_linked_tokens_equal_brute_force(spark, vocabularies):
    rnd = random.Random(7)
    # Texts made up for the test, control strings and characters that one vocabulary can't give back among them.
    parts = ["the", " the", "  ", "\n", "\n\n  x", "it's", "1234", "naïve", "日本語", "<|endoftext|>", "</s>", "\t", "😀", ".", "　", "a\x1c b", "Zażółć"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(150)] + [
        None, "", " ", "  ", "a ", " a", "a▁b", "\n", "x" * 3000, "the " * 5000, "the the", "the the"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("block", F.lit("clash"))
    index = alignment.index_links(df.repartition(3), *vocabularies)
    totals = alignment.pair_totals(index)
    got = {r.doc_id: r for r in alignment.document_alignment(index, totals).collect()}
    links = alignment.Encoders(*vocabularies)
    want = [_aligned(t if t is None or len(t) < 4000 else t[:400], links) for t in texts]
    long = texts.index("the " * 5000)
    want[long] = ([], [], [(links.patient.encode(" the").ids[0], links.pieces.encode("the")[0])] * 5000 +
                  [(links.patient.encode(" ").ids[0], links.pieces.encode("a ")[-1])], "")
    n_docs = Counter(pair for _, _, pairs, _ in want for pair in set(pairs))
    n_links = Counter(pair for _, _, pairs, _ in want for pair in pairs)
    assert {(r.a_id, r.b_id): (r.n_docs, r.n_links) for r in totals.collect()} == {p: (n, n_links[p]) for p, n in n_docs.items()}
    most = {}
    for (a, _), n in n_docs.items():
        most[a] = max(most.get(a, 0), n)
    for i, (a, b, pairs, groups) in enumerate(want):
        row = got[i]
        assert (row.n_links, row.n_best, row.count_sum) == (
            len(pairs), sum(n_docs[p] == most[p[0]] for p in pairs), sum(n_docs[p] for p in pairs)), texts[i]
        if i != long:
            digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
            assert (row.n_a, row.n_b, row.n_groups, row.groups_sha256) == (
                len(a), len(b), groups.count(";") + bool(groups), digest), texts[i]
    assert not got[texts.index("a▁b")].n_a and not got[texts.index(None)].n_a
    # Both encoders of the first vocabulary agree; the one for long texts bears any run of spaces.
    assert all(links.quick.encode_ordinary(t) == links.patient.encode(t, add_special_tokens=False).ids for t in texts if t)
    first, second = links.encode(b"a" + b" " * 1_500_000)
    assert len(first) == 1_500_001 and len(second)


def test_alignment_of_no_documents(spark, vocabularies):
    index = alignment.index_links(spark.createDataFrame([], "doc_id long, text string"), *vocabularies)
    assert alignment.document_alignment(index, alignment.pair_totals(index)).count() == 0


def test_blocks_of_documents_add_up(spark, vocabularies, monkeypatch):
    df = spark.createDataFrame([(i, f"the word {i % 7} the end") for i in range(100)], "doc_id long, text string").coalesce(1)
    rows = []
    for size in (1 << 20, 100):
        monkeypatch.setattr(alignment, "BLOCK_BYTES", size)
        index = alignment.index_links(df, *vocabularies)
        rows.append(sorted(alignment.document_alignment(index, alignment.pair_totals(index)).collect()))
    assert rows[0] == rows[1]
