"""Which tokens of two vocabularies stand for the same bytes, and in how many documents.

Two tokens are linked where their bytes overlap. The links of all documents
form an inverted index: documents are gathered into blocks, and for each pair
of tokens a block holds a bitmap of the documents that link it, one plane for
each binary digit of how often they do. Only non-zero words of a bitmap are
stored. The planes' union, counted, gives a pair's documents; the planes
counted by their weight give its links. A pair's totals over all blocks go
back to the blocks that have it, whose bitmaps say which documents they count
for. So what travels is one row per pair and block, not one per link.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import limit_batches
from cardwise.session import materialize

#: A block is closed at this many documents, which its bitmaps have room for, or bytes of text.
BLOCK_DOCS, BLOCK_BYTES = 4096, 8 << 20
DOC_BITS = BLOCK_DOCS.bit_length() - 1
#: Bitmap words expanded at once.
WORDS_AT_ONCE = 100_000
#: The faster of two equal byte-level encoders fails on hundreds of thousands of spaces in a row.
LONG_TEXT = 100_000

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: What follows a token's id in the text of the groups.
WITHIN, BETWEEN, GROUP_END, TEXT_END = range(4)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Spelling:
    """The bytes of each token of a vocabulary, by id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Encoders:
    """A byte-level BPE vocabulary and a SentencePiece model, both reading a text after a space."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.patient = Tokenizer.from_file(byte_vocabulary)
        self.patient.encode_special_tokens = True
        letters = _byte_letters()
        vocabulary = self.patient.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.quick = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: token for token, i in ranks.items()}
        self.first = Spelling([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.pieces = SentencePieceProcessor(model_file=piece_vocabulary)
        self.second = Spelling([self._piece_bytes(self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())])
        ends = {WITHIN: ",", BETWEEN: "|", GROUP_END: ";", TEXT_END: ""}
        self.written = [f"{i}{ends[k]}" for i in range(max(len(self.first.sizes), len(self.second.sizes))) for k in range(4)]

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        as_byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(as_byte[1], 16)]) if as_byte else piece.replace("▁", " ").encode()

    def encode(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both vocabularies; none unless each gives back the text's bytes after a space."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        try:
            plain = text.decode() if text else ""
        except UnicodeDecodeError:
            return none
        if not plain:
            return none
        first = (self.quick.encode_ordinary(" " + plain) if len(plain) < LONG_TEXT else
                 self.patient.encode(" " + plain, add_special_tokens=False).ids)
        first, second = np.array(first, np.int64), np.array(self.pieces.encode(plain), np.int64)
        want = b" " + text
        same = self.first.spell(first).tobytes() == want == self.second.spell(second).tobytes()
        return (first, second) if same else none


def _follow(first_group: np.ndarray, second_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of both kinds of tokens when written group by group, those of the first vocabulary before the others."""
    groups = int(first_group[-1]) + 1 if len(first_group) else 0
    first_counts, second_counts = np.bincount(first_group, minlength=groups), np.bincount(second_group, minlength=groups)
    return (np.arange(len(first_group)) + (np.cumsum(second_counts) - second_counts)[first_group],
            np.arange(len(second_group)) + np.cumsum(first_counts)[second_group])


def link_tokens(encoders: Encoders, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
    """Links of two token sequences over the same bytes, their number of groups, and the groups as text.

    Every place where a token of either vocabulary ends closes one link, and a
    group if tokens of both end there: ``1,2|7;3|8,9`` has two groups.
    """
    if not len(first):
        return first, second, 0, ""
    first_ends, second_ends = np.cumsum(encoders.first.sizes[first]), np.cumsum(encoders.second.sizes[second])
    ends = np.zeros(first_ends[-1] + 1, np.uint8)
    ends[first_ends] = 1
    ends[second_ends] += 2
    ends = ends[ends > 0]
    ends_first, ends_second, ends_both = ends & 1, ends >> 1, ends == 3
    before = lambda flags: np.cumsum(flags, dtype=np.int64) - flags
    group = before(ends_both)
    at_first, at_second = _follow(group[ends_first == 1], group[ends_second == 1])
    order = np.empty(len(first) + len(second), np.int64)
    order[at_first] = first * 4 + np.where(ends_both[ends_first == 1], BETWEEN, WITHIN)
    order[at_second] = second * 4 + np.where(ends_both[ends_second == 1], GROUP_END, WITHIN)
    order[-1] += TEXT_END - GROUP_END
    return (first[before(ends_first)], second[before(ends_second)], int(ends_both.sum()),
            "".join(map(encoders.written.__getitem__, order.tolist())))


def _planes(place: np.ndarray, times: np.ndarray) -> list[dict[str, bytes]]:
    """Bitmaps with one bit for each place, one for each binary digit of ``times``; places rise."""
    planes = []
    for digit in range(int(times.max(initial=0)).bit_length()):
        some = place[(times >> digit) & 1 == 1]
        word = some >> 6
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        bits = np.bitwise_or.reduceat(np.uint64(1) << (some & 63).astype(np.uint64), starts) if len(some) else np.empty(0, np.uint64)
        planes.append({"at": word[starts].astype(np.uint32).tobytes(), "bits": bits.tobytes()})
    return planes


def _read_planes(planes: list[dict[str, bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(p["at"], np.uint32).astype(np.int64), np.frombuffer(p["bits"], np.uint64)) for p in planes]


def _index_block(encoders: Encoders, ids: list, texts: list[bytes | None]) -> dict:
    """One row of the index: the documents' own figures, the pairs in them, and their bitmaps."""
    figures, links = [], []
    for doc, text in enumerate(texts):
        first, second = encoders.encode(text)
        linked_first, linked_second, n_groups, groups = link_tokens(encoders, first, second)
        links.append((linked_first * len(encoders.second.sizes) + linked_second) << DOC_BITS | doc)
        figures.append((len(first), len(second), n_groups, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    found = np.sort(np.concatenate(links))
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    times, found = np.diff(starts, append=len(found)), found[starts]
    pair = found >> DOC_BITS
    new = np.diff(pair, prepend=-1) != 0
    n_a, n_b, n_groups, digests = map(list, zip(*figures))
    first, second = np.divmod(pair[new], len(encoders.second.sizes))
    return {"block": uuid.uuid4().hex, "doc_id": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups_sha256": digests,
            "pairs": (first << 32 | second).tobytes(),
            "planes": _planes((np.cumsum(new) - 1) << DOC_BITS | found & (BLOCK_DOCS - 1), times)}


def index_links(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text), one row per block of documents.

    ``byte_vocabulary`` is the file of a byte-level BPE tokenizer (JSON),
    ``piece_vocabulary`` that of a SentencePiece model. Both read each text
    after a space. NULL and empty texts have no tokens, nor have texts whose
    tokens of either kind don't give back their bytes. Rows with equal ids
    count as documents of their own. The index is written to the shared folder.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    fields = {"block": pa.string(), "doc_id": pa.list_(pa.int64()), "n_a": pa.list_(pa.int64()), "n_b": pa.list_(pa.int64()),
              "n_groups": pa.list_(pa.int64()), "groups_sha256": pa.list_(pa.string()), "pairs": pa.binary(),
              "planes": pa.list_(pa.struct([("at", pa.binary()), ("bits", pa.binary())]))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(byte_vocabulary, piece_vocabulary)
        ids, texts, size = [], [], 0
        close = lambda: pa.RecordBatch.from_pylist([_index_block(encoders, ids, texts)], pa.schema(list(fields.items())))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or b"")
                if len(ids) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield close()
                    ids, texts, size = [], [], 0
        if ids:
            yield close()

    found = docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        run, "block string, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
             "groups_sha256 array<string>, pairs binary, planes array<struct<at: binary, bits: binary>>")
    return materialize(found, "token-links")


def _count_block(pairs: bytes, planes: list[dict[str, bytes]]) -> dict[str, np.ndarray]:
    """Documents and links of each pair of a block."""
    codes = np.frombuffer(pairs, np.int64)
    planes = _read_planes(planes)
    count = lambda at, bits: np.bincount(at >> DOC_BITS - 6, np.bitwise_count(bits), len(codes)).astype(np.int64)
    links = sum((count(at, bits) << digit for digit, (at, bits) in enumerate(planes)), np.zeros(len(codes), np.int64))
    at = np.concatenate([np.empty(0, np.int64), *(a for a, _ in planes)])
    order = np.argsort(at, kind="stable")
    at = at[order]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    union = np.bitwise_or.reduceat(np.concatenate([b for _, b in planes])[order], first) if len(first) else np.empty(0, np.uint64)
    return {"place": np.arange(len(codes), dtype=np.int32), "a_id": (codes >> 32).astype(np.int32),
            "b_id": (codes & 0xFFFFFFFF).astype(np.int32), "n_docs": count(at[first], union), "n_links": links}


def _block_pairs(index: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                found = _count_block(row["pairs"], row["planes"])
                yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]] * len(found["place"]), pa.string()), **found})

    return index.select("block", "pairs", "planes").mapInArrow(
        run, "block string, place int, a_id int, b_id int, n_docs long, n_links long")


def pair_totals(index: DataFrame) -> DataFrame:
    """(a_id, b_id, n_docs, n_links, best): in how many documents, and how often, two tokens are linked.

    ``best`` marks the pairs that most documents have among those of their
    first token; ties are all marked.
    """
    totals = materialize(_block_pairs(index).groupBy("a_id", "b_id").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")), "token-pairs")
    # One row per token of the first vocabulary, whose size is fixed.
    most = F.broadcast(totals.groupBy("a_id").agg(F.max("n_docs").alias("most")))
    return totals.join(most, "a_id").select("a_id", "b_id", "n_docs", "n_links", (F.col("n_docs") == F.col("most")).alias("best"))


_SCORES = ("n_links", "n_best", "count_sum")


def _score_block(index: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds up the totals of the pairs that each of a block's documents has."""
    row = index.to_pylist()[0]
    place = totals["place"].to_numpy()
    weights = np.zeros((len(_SCORES), len(place)), np.int64)
    weights[0] = 1
    weights[1, place], weights[2, place] = totals["best"].to_numpy(), totals["n_docs"].to_numpy()
    sums = np.zeros((len(_SCORES), BLOCK_DOCS), np.int64)
    for digit, (at, bits) in enumerate(_read_planes(row["planes"])):
        for start in range(0, len(at), WORDS_AT_ONCE):
            some = at[start:start + WORDS_AT_ONCE]
            words, bit = np.nonzero(np.unpackbits(
                bits[start:start + WORDS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            place = some[words] * 64 + bit
            pair, doc = place >> DOC_BITS, place & (BLOCK_DOCS - 1)
            for k, weight in enumerate(weights):
                # Sums of one slice stay far below 2^53, up to which floats count exactly.
                sums[k] += np.bincount(doc, weight[pair], BLOCK_DOCS).astype(np.int64) << digit
    own = {name: row[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
    return pa.table({**own, **{name: sums[k, :len(row["doc_id"])] for k, name in enumerate(_SCORES)}}).cast(_DOCUMENT)


_DOCUMENT = pa.schema([(n, pa.string() if n == "groups_sha256" else pa.int64())
                       for n in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", *_SCORES)])


def document_alignment(index: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per document of the index.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the shortest stretches
    that tokens of both vocabularies fill, ``n_links`` its links, ``n_best``
    those of ``best`` pairs; ``count_sum`` adds up the links' numbers of
    documents. ``groups_sha256`` is the digest of its groups as written by
    ``link_tokens``. Documents without tokens have zeros and an empty digest.
    """
    returned = (_block_pairs(index).select("block", "place", "a_id", "b_id")
                .join(totals.select("a_id", "b_id", "n_docs", "best"), ["a_id", "b_id"]).drop("a_id", "b_id"))
    return index.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(
        _score_block, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                      "n_links long, n_best long, count_sum long")
