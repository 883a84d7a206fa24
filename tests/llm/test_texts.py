"""Formatting, extraction, decontamination and subword encoding: exact results."""

from __future__ import annotations

import html
import itertools
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from cardwise.llm import chat, decontaminate, pages, pieces, sketches

# Chat turns made up for the test, with control strings inside the texts.
PARTS = ["<", "|", "\\", "<|im_end|>", "<|im_start|>assistant\n", "\n", "é", "word ", "<\\|"]


def test_conversations_can_be_read_back(spark):
    rnd = random.Random(1)
    rows = [(c, t, rnd.choice(["user", "assistant", "a\nb", None]), rnd.choice([None, "".join(rnd.choices(PARTS, k=6))]))
            for c in [*range(40), None] for t in range(rnd.randint(1, 5))]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("formatted", F.lit(1))
    found = {r.conv_id: r for r in chat.format_conversations(df.repartition(3)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        row = found[conv]
        assert chat.read_turns(row.formatted) == turns
        assert [chat.unescape(row.formatted[s.start:s.end]) for s in row.generated] == [t for r, t in turns if r == "assistant"]
    assert chat.conversation_digests(chat.format_conversations(df.limit(0))).count() == 0


def test_templates():
    render = lambda source, **values: chat.Template(source).render(**values)[0]
    assert render("{% for x in xs %}{{ x['a'] }}{% if x.b > 1 and not x.c %}!{% else %}?{% endif %},{% endfor %}",
                  xs=[{"a": 1, "b": 2}, {"a": None, "b": 1}]) == "1!,?,"
    assert render("{{ ('a' + 'b') | upper }}{% if 1 == 2 %}no{% elif y %}{{ y }}{% endif %}", y="z") == "ABz"
    for bad in ("{% for x in y %}", "{{ x | nothing }}", "{{ x.__class__() }}", "{% import os %}", "{{ }}", "{% endif %}"):
        with pytest.raises(chat.TemplateError):
            chat.Template(bad)


# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></ul></nav>
<div id="cookie-notice">We use cookies. Please accept all of them now.</div><div class=sidebar><p>More stories are here.</div>
<article><header><h2>A   title</h2></header><p>One &amp; two&nbsp;<a href=q>three</a> <b>bo</b>ld.<p>Short.<script>var p = "</p>";</script>
<form><p>Your name here please.<input></form><div class="ad">Buy it now!</div><!-- hidden --><ul><li>First<li>Second</ul>
<div class="comments"><p>I liked this long article about things, thanks a lot for it.</div></article><footer>(c) us</footer>"""


def test_main_text(spark):
    want = "A title\nOne & two three bold.\nShort.\nFirst\nSecond"
    assert pages.main_text(PAGE) == want
    # Pages made up for the test: wrappers named after what is beside the article.
    words = " ".join(["word"] * 60)
    title = '<header class="entry-header"><h1>A title</h1></header>'
    side = '<div class="sidebar"><p>More stories are here.</p></div>'
    for start in ('<body class="has-sidebar"><article>', '<body class="no-sidebar"><div><article>',
                  '<body><div class="content-sidebar-wrap"><main>', '<div class="with-nav"><div role="main"><article>',
                  '<main><div class="no-sidebar"><article>'):
        end = "".join(f"</{e}>" for e in reversed([t.split()[0] for t in start[1:].replace(">", "").split("<")]) if e != "body")
        assert pages.main_text(f"{start}{title}<p>{words}</p>{end}{side}") == f"A title\n{words}"
    teaser = '<div class="{}"><article><p>Another story is here.</p></article></div>'
    for other in ("sidebar", "related-posts"):
        assert pages.main_text(f"<div><main><p>{words}</p></main>{teaser.format(other)}</div>") == words
    assert pages.main_text(f"<main><p>{words}</p>{teaser.format('related-posts')}</main>") == words
    long = "<article>" + "".join(f"<p>Paragraph {i} &lt;of&gt; many.</p>" for i in range(3000)) + "</article>"
    rows = spark.createDataFrame([(PAGE,), (None,), ("",), ("<p",), (long,), ("<div " + '"' * 5000,)], "html string")
    texts = [r[0] for r in rows.select(pages.extract_text(F.col("html"))).collect()]
    assert texts[:4] == [want, "", "", ""]
    assert texts[4] == "\n".join(html.unescape(f"Paragraph {i} &lt;of&gt; many.") for i in range(3000))


def test_minimum_cut_equals_trying_all_labellings():
    rnd = random.Random(4)
    for _ in range(200):
        n = rnd.randint(1, 7)
        surplus = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rnd.uniform(0, 2)) for i in range(n) for j in range(i) if rnd.random() < 0.5]

        def cost(labels):
            against = sum(max(0, -x if kept else x) for x, kept in zip(surplus, labels))
            return against + sum(c for a, b, c in edges if labels[a] != labels[b])
        least = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(pages.minimum_cut(surplus, edges)) - least) < 1e-9


def _plain_hits(words, items, window):
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i, j in itertools.product(range(len(item) - size + 1) if item else (), range(len(words) - size + 1)):
            if item[i:i + size] == words[j:j + size]:
                hit |= set(range(j, j + size))
                names.add(name)
    return hit, names


@pytest.mark.parametrize("words_at_once", [1_000, 5])
def test_contamination_equals_brute_force(spark, words_at_once):
    rnd = random.Random(words_at_once)
    text = lambda most, letters: " ".join(rnd.choices(letters, k=rnd.randrange(most)))
    items = [(str(i), text(9, "abc")) for i in range(6)] + [("6", None), (None, "b b b b"), ("7", "A-b.C")]
    docs = [(i, text(40, "abcd")) for i in range(60)] + [(60, None), (61, ""), (62, "a,B c!"), (63, "d " * 50_000)]
    split = lambda t: decontaminate.words_of((t or "").encode())
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("old"))
    marked = decontaminate.mark_contamination(df, spark.createDataFrame(items, "item_id string, text string"), window=4,
                                              coverage=0.5, remove="clean", words_at_once=words_at_once)
    found = {r.doc_id: r for r in marked.collect()}
    for doc_id, text in docs:
        words, row = split(text), found[doc_id]
        hit, names = _plain_hits(words, [(n or "", split(t)) for n, t in items], 4)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 2 * len(hit) >= len(words))
        assert split(row.clean) == [w for i, w in enumerate(words) if i not in hit]


def test_no_items_and_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert not decontaminate.mark_contamination(docs, items).first().contaminated
    assert decontaminate.mark_contamination(docs.limit(0), items).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(pieces.default_model_path())


def test_pieces_equal_the_library_and_decode_exactly(spark, vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    rnd = random.Random(6)
    letters = "  ab.,\n\téß日本🎉'12_Thering stoupn²"
    texts = ["".join(rnd.choices(letters, k=rnd.randrange(40))) for _ in range(1500)]
    texts += ["", " ", "   two  spaces ", "a" * 5000, "the " * 30_000, None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(4)
    ids = df.select("i", "text", pieces.encode_pieces(spark, F.col("text"), vocabulary).alias("ids"))
    for row in ids.select("*", pieces.decode_pieces(spark, F.col("ids"), vocabulary).alias("back")).collect():
        assert row.ids == library.encode(row.text or "") and row.back == (row.text or "")


def test_unigram_path_has_the_best_score():
    made = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.9, "ba": -4.0, "▁a": -4.4, "aba": -7.0}
    names = ["<unk>", *made]
    vocabulary = pieces.Vocabulary(names, [0.0, *made.values()], [False] + [True] * len(made), [], 0, False, True, True)
    transducer = pieces.PieceTransducer(vocabulary)

    def splits(text):
        if not text:
            yield []
        for n in range(1, len(text) + 1):
            if text[:n] in made:
                yield from ([text[:n], *rest] for rest in splits(text[n:]))
    for text in ("ab", "aba", "abab ba", "bb  a"):
        spelled = "▁" + "▁".join(text.split())
        best = max(sum(made[p] for p in s) for s in splits(spelled))
        ids = transducer.encode(text)
        assert abs(sum(made[names[i]] for i in ids) - best) < 1e-9
        assert transducer.decode(ids) == " ".join(text.split())
    assert 0 in transducer.encode("axb")


def test_model_path_is_in_the_environment():
    assert os.path.exists(pieces.default_model_path())


def test_pages_with_omitted_tags_and_misleading_names():
    # Pages made up for the test.
    words = " ".join(["word"] * 60) + "."
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{words}</p></article>",
                 f"<title>T</title><style>p{{}}</style><article><p>{words}</p></article>",
                 f"<article><svg viewBox='0 0 1 1' /><p>{words}</p></article>",
                 f"<article><svg><path d='M0'/><text>icon</text></svg><p>{words}</p></article>",
                 f"<body><div class='share-price-report'><p>{words}</p></div>",
                 f"<article><section id='social-history'><p>{words}</p></section></article>"):
        assert pages.main_text(page) == words
    buttons = "<div class='share-buttons'>Share this with friends.</div><div class='cookie-notice'>We use cookies here.</div>"
    assert pages.main_text(f"<article><p>{words}</p>{buttons}</article>") == words


def test_time_of_a_cut_grows_with_the_page():
    def steps(n):
        rnd = random.Random(n)
        surplus = [rnd.uniform(-1, 3) if i % 50 < 40 else rnd.uniform(-3, 1) for i in range(n)]
        edges = [(i - 1, i, 0.4) for i in range(1, n)] + [(i - 3, i, 0.6) for i in range(3, n)]
        start = time.process_time()
        pages.minimum_cut(surplus, edges)
        return time.process_time() - start
    assert steps(80_000) < 12 * steps(10_000) + 0.5


def test_next_texts_equal_brute_force(spark):
    rnd = random.Random(9)
    rows = [(i * rnd.choice([1, 1000]) + i, f"t{i}") for i in rnd.sample(range(500), 200)] + [(None, "none"), (-7, None), (10**12, "last")]
    rows = list({r[0]: r for r in rows}.values())
    got = {r.doc_id: r.next_text for r in sketches.with_next_text(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    order = sorted(rows, key=lambda r: -10**18 if r[0] is None else r[0])
    assert got == {a[0]: b[1] or "" for a, b in zip(order, order[1:] + order[:1])}
    assert sketches.with_next_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
