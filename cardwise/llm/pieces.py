"""SentencePiece encoding and decoding by shortest paths.

The pieces that fit a text form a lattice, and an encoding is a path through
it; a character that no piece covers is written as its bytes. In a unigram
vocabulary a piece weighs its negated log probability, and the path of least
weight is found step by step. In a pair-merging (BPE) vocabulary a piece may
only follow pieces that merging would leave apart from it. One path is left,
the one that merging the best-ranked pairs first would reach; a search that
tries longer pieces first finds it.

No piece crosses certain boundaries, such as that between a word and the next
space. The text is cut there, and the paths of frequent parts are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.columns import text_function

SPACE = "▁"
#: Ways to cut an escaped text, finest first. A vocabulary uses the first that splits none of its pieces.
CUTS = (rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[^\w{SPACE}]|[\d_¹²³])+)|{SPACE}+", rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", r"(?s:.+)")
REMEMBERED, REMEMBERED_PAIRS, LONGEST_REMEMBERED = 250_000, 300_000, 32
#: Weight of writing a character as bytes, beyond that of any path of pieces over a few characters.
BYTES_WEIGHT = 1e3


@dataclass
class Vocabulary:
    """What a SentencePiece model file says about its pieces and its normaliser."""

    pieces: list[str]
    scores: list[float]
    plain: list[bool]  #: False for control, unknown and byte pieces
    byte_ids: list[int]  #: ids of the 256 byte pieces; empty without byte fallback
    unknown: int
    merges: bool  #: a pair-merging vocabulary, not a unigram one
    leading_space: bool
    single_spaces: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file. Only models without a character map are supported."""
    from sentencepiece import sentencepiece_model_pb2 as schema

    model = schema.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.normalizer_spec.precompiled_charsmap or model.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path}: character maps and trailing space marks are not supported")
    kind = schema.ModelProto.SentencePiece
    kinds = [p.type for p in model.pieces]
    return Vocabulary(
        [p.piece for p in model.pieces], [p.score for p in model.pieces],
        [k in (kind.NORMAL, kind.USER_DEFINED) for k in kinds],
        [i for i, k in enumerate(kinds) if k == kind.BYTE], kinds.index(kind.UNKNOWN),
        model.trainer_spec.model_type == schema.TrainerSpec.BPE,
        model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces)


class _Remembered(dict):
    """A function's results, about the last ``most`` to twice as many that were asked for."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


@dataclass
class PieceTransducer:
    vocabulary: Vocabulary
    ids: dict[str, int] = field(init=False)

    def __post_init__(self):
        v = self.vocabulary
        self.ids = {p: i for i, (p, plain) in enumerate(zip(v.pieces, v.plain)) if plain}
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  #: length of the longest piece that begins with up to three given letters
        for piece in self.ids:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 0))
        self.cut = next(c for c in map(re.compile, CUTS) if all(len(c.findall(p)) == 1 for p in self.ids))
        self.apart = _Remembered(self._stay_apart, REMEMBERED_PAIRS)
        self.known = _Remembered(self._path, REMEMBERED)
        self.written = [p.encode() for p in v.pieces]
        for byte, i in enumerate(v.byte_ids):
            self.written[i] = bytes([byte])
        for i, plain in enumerate(v.plain):
            if not plain and i not in set(v.byte_ids):
                self.written[i] = b""

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging best pairs first over two pieces' letters ends in just these two.

        The first id is -1 at the start and after a character written as bytes.
        """
        scores, ids, pieces = self.vocabulary.scores, self.ids, self.vocabulary.pieces
        left = pieces[pair[0]] if pair[0] >= 0 else ""
        symbols = [*left, *pieces[pair[1]]]
        while True:
            best, at = None, 0
            for k in range(len(symbols) - 1):
                merged = ids.get(symbols[k] + symbols[k + 1])
                if merged is not None and (best is None or scores[merged] > best):
                    best, at = scores[merged], k
            if best is None:
                return symbols == [x for x in (left, pieces[pair[1]]) if x]
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def _path(self, text: str) -> bytes:
        """Ids along the lattice's least-weight path, as 32-bit integers."""
        ids = self._finite_path(text) if self.vocabulary.merges else self._least_path(text)
        if -1 not in ids:  # -1 stands for a character written as bytes
            return array("i", ids).tobytes()
        at, out = 0, []
        for i in ids:
            out += [i] if i >= 0 else self._bytes(text[at])
            at += len(self.vocabulary.pieces[i]) if i >= 0 else 1
        return array("i", out).tobytes()

    def _finite_path(self, text: str) -> list[int]:
        """The path without an infinite weight, looked for depth first with the longest pieces first."""
        ids, apart, reach, n = self.ids, self.apart, self.reach, len(text)
        path: list[int] = []
        starts: list[int] = []
        dead: set[tuple[int, int]] = set()
        at, last = 0, -1
        while at < n:
            for end in range(min(n, at + reach.get(text[at:at + 3], 2)), at, -1):
                piece = ids.get(text[at:end])
                if piece is not None and apart[last, piece] and (end, piece) not in dead:
                    break
            else:
                if text[at] in ids:  # a dead end: go back by one piece
                    dead.add((at, last))
                    path.pop()
                    at = starts.pop()
                    last = path[-1] if path else -1
                    continue
                end, piece = at + 1, -1
            path.append(piece)
            starts.append(at)
            at, last = end, piece
        return path

    def _least_path(self, text: str) -> list[int]:
        """Shortest path by dynamic programming over the text's positions."""
        ids, scores, n = self.ids, self.vocabulary.scores, len(text)
        last, back, weight = [-1] * (n + 1), [0] * (n + 1), [0.0] * (n + 1)
        for end in range(1, n + 1):
            weight[end], back[end] = weight[end - 1] + BYTES_WEIGHT, end - 1
            for start in range(max(0, end - self.longest), end):
                piece = ids.get(text[start:end])
                if piece is not None and weight[start] - scores[piece] < weight[end]:
                    weight[end], last[end], back[end] = weight[start] - scores[piece], piece, start
        path: list[int] = []
        while n:
            path.append(last[n])
            n = back[n]
        return path[::-1]

    def _bytes(self, character: str) -> list[int]:
        byte_ids = self.vocabulary.byte_ids
        return [byte_ids[b] for b in character.encode()] if byte_ids else [self.vocabulary.unknown]

    def encode(self, text: str) -> array:
        """Piece ids of a text."""
        return array("i", self.encode_packed(text))

    def encode_packed(self, text: str) -> bytes:
        if self.vocabulary.single_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return b""
        text = (" " * self.vocabulary.leading_space + text).replace(" ", SPACE)
        parts = self.cut.findall(text)
        if len(max(parts, key=len)) <= LONGEST_REMEMBERED:
            return b"".join(map(self.known.__getitem__, parts))
        return b"".join(self.known[p] if len(p) <= LONGEST_REMEMBERED else self._path(p) for p in parts)

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if self.vocabulary.leading_space and text[:1] == " " else text


def default_model_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text as array<int>; NULL and empty texts have none."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def make():
        encode = PieceTransducer(shared.value).encode_packed

        def work(texts):
            packed = [encode(t.decode()) if t else b"" for t in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        return work
    return text_function("array<int>", make)(text.cast("string"))


def decode_pieces(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of piece ids. Gives back every encoded text, except that U+2581 becomes a space."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = PieceTransducer(shared.value).decode
        for batch in batches:
            yield pa.array([None if i is None else decode(i.tolist()) for i in batch.to_numpy(zero_copy_only=False)],
                           pa.string())
    return run(ids)
