"""Chat formatting with compiled templates.

The template language has text, ``{{ value | filter }}``, ``{% for x in y %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, which
marks what a model shall learn to say. Values are names, their fields, text,
whole numbers, comparisons, ``and``, ``or``, ``not`` and ``+``. There are no
calls and no attributes, so a template can read its input and nothing else. It
is parsed into a tree, constant parts are computed once, and the rest becomes
nested Python closures.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardwise.llm.columns import struct_array

#: Turns between marks, the assistant's words marked as generated.
MARKED_TURNS = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | header }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


class TemplateError(ValueError):
    """A template that can't be compiled."""


def escape(text: str) -> str:
    """Keep a text from containing ``<|``: one more backslash goes into each ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_header(text: str) -> str:
    """As ``escape``, on a single line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_header(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "header": escape_header, "trim": str.strip, "upper": str.upper, "lower": str.lower}

_TOKENS = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>[=!<>]=|[<>+|.()\[\]]))""")
_COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge}
_CONSTANTS = {"true": True, "false": False, "none": None}


class _Expression:
    """Parses one expression into a tree: ``("value", x)``, ``("name", n)`` or ``(function, *operands)``."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while at < len(source.rstrip()):
            if not (m := _TOKENS.match(source, at)):
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def parse(self):
        tree = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return tree

    def _take(self, *signs: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in signs:
            return self.tokens.pop(0)[1]
        return None

    def _expect(self, sign: str) -> None:
        if not self._take(sign):
            raise TemplateError(f"{sign!r} is missing in {self.source!r}")

    def _name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[1]

    def _either(self):
        tree = self._both()
        while self._take("or"):
            tree = fold(lambda a, b: a or b, tree, self._both())
        return tree

    def _both(self):
        tree = self._negated()
        while self._take("and"):
            tree = fold(lambda a, b: a and b, tree, self._negated())
        return tree

    def _negated(self):
        return fold(operator.not_, self._negated()) if self._take("not") else self._compared()

    def _compared(self):
        tree = self._sum()
        if sign := self._take(*_COMPARE):
            tree = fold(_COMPARE[sign], tree, self._sum())
        return tree

    def _sum(self):
        tree = self._filtered()
        while self._take("+"):
            tree = fold(operator.add, tree, self._filtered())
        return tree

    def _filtered(self):
        tree = self._field()
        while self._take("|"):
            if (name := self._name()) not in FILTERS:
                raise TemplateError(f"no filter is named {name!r}")
            tree = fold(lambda value, f=FILTERS[name]: f(_shown(value)), tree)
        return tree

    def _field(self):
        tree = self._atom()
        while sign := self._take(".", "["):
            if sign == ".":
                tree = fold(_item, tree, ("value", self._name()))
            else:
                tree = fold(_item, tree, self._either())
                self._expect("]")
        return tree

    def _atom(self):
        if self._take("("):
            tree = self._either()
            self._expect(")")
            return tree
        if not self.tokens:
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, token = self.tokens.pop(0)
        if kind == "sign":
            raise TemplateError(f"unexpected {token!r} in {self.source!r}")
        if kind == "name":
            return ("value", _CONSTANTS[token]) if token in _CONSTANTS else ("name", token)
        return "value", token[1:-1] if kind == "text" else int(token)


def fold(function: Callable, *operands):
    """A tree node, or its value if all operands are constants."""
    if all(x[0] == "value" for x in operands):
        return "value", function(*(x[1] for x in operands))
    return function, *operands


def _item(container, key):
    """A field of a mapping or list; None where there is none."""
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, list) and isinstance(key, int) and key < len(container):
        return container[key]
    return None


def _shown(value) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


def _evaluator(tree) -> Callable[[dict], object]:
    if tree[0] == "value":
        return lambda scope, value=tree[1]: value
    if tree[0] == "name":
        return lambda scope, name=tree[1]: scope.get(name)
    function, operands = tree[0], [_evaluator(x) for x in tree[1:]]
    if len(operands) == 1:
        return lambda scope, one=operands[0]: function(one(scope))
    return lambda scope, one=operands[0], two=operands[1]: function(one(scope), two(scope))


class _Output:
    """Rendered parts, their length, and which stretches were generated."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Template:
    """A compiled template. ``render`` gives the text and the generated stretches in code points."""

    def __init__(self, source: str):
        self._pieces = [x for x in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL) if x]
        self._run = self._compiled(self._block()[0])
        if self._pieces:
            raise TemplateError(f"unexpected {self._pieces[0]}")

    def render(self, **values) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        self._run(values, out)
        return "".join(out.parts), out.generated

    def _block(self, *ends: str) -> tuple[list, str]:
        """Nodes up to one of the closing statements, and that statement."""
        nodes: list = []
        while self._pieces:
            piece = self._pieces.pop(0)
            if piece.startswith("{{"):
                tree = fold(_shown, _Expression(piece[2:-2]).parse())
                nodes.append(("text", tree[1]) if tree[0] == "value" else ("show", tree))
            elif piece.startswith("{%"):
                statement = piece[2:-2].strip()
                word = statement.split(None, 1)[0] if statement else ""
                if word in ends:
                    return nodes, statement
                nodes += self._statement(word, statement[len(word):])
            else:
                nodes.append(("text", piece))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def _statement(self, word: str, rest: str) -> list:
        if word == "generation":
            return [("generation", self._block("endgeneration")[0])]
        if word == "for":
            if not (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s(.*)", rest, re.DOTALL)):
                raise TemplateError(f"for{rest}")
            return [("for", m[1], _Expression(m[2]).parse(), self._block("endfor")[0])]
        if word == "if":
            test = _Expression(rest).parse()
            nodes, end = self._block("elif", "else", "endif")
            if end.startswith("elif"):
                other = self._statement("if", end[4:])
            else:
                other = self._block("endif")[0] if end == "else" else []
            if test[0] == "value":
                return nodes if test[1] else other
            return [("if", test, nodes, other)]
        raise TemplateError(f"unknown statement {word!r}")

    def _compiled(self, nodes: list) -> Callable[[dict, _Output], None]:
        steps, text = [], ""
        for node in [*nodes, None]:
            if node and node[0] == "text":
                text += node[1]
                continue
            if text:
                steps.append(lambda scope, out, text=text: out.write(text))
                text = ""
            if node:
                steps.append(getattr(self, f"_{node[0]}")(*node[1:]))

        def run(scope: dict, out: _Output) -> None:
            for step in steps:
                step(scope, out)
        return run

    def _show(self, tree):
        value = _evaluator(tree)
        return lambda scope, out: out.write(value(scope))

    def _if(self, test, nodes, other):
        test, then, otherwise = _evaluator(test), self._compiled(nodes), self._compiled(other)
        return lambda scope, out: then(scope, out) if test(scope) else otherwise(scope, out)

    def _for(self, name, items, nodes):
        items, body = _evaluator(items), self._compiled(nodes)

        def run(scope, out):
            for item in items(scope) or ():
                body({**scope, name: item}, out)
        return run

    def _generation(self, nodes):
        body = self._compiled(nodes)

        def run(scope, out):
            start = out.length
            body(scope, out)
            out.generated.append((start, out.length))
        return run


def format_conversations(rows: DataFrame, template: str = MARKED_TURNS, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``generated`` (stretches in code points).

    A conversation becomes one training text, so its turns meet in one row.
    They are ordered by turn number, then role and text; rows without a number
    come first. NULL roles and texts are empty, and NULL ids are one
    conversation. Other columns are ignored.
    """
    turns = (rows.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).alias("each"))
        .groupBy(conversation).agg(F.sort_array(F.collect_list("each")).alias("turns")))
    Template(template)  # fails here, not in the tasks, if it can't be compiled

    @F.arrow_udf("struct<formatted: string, generated: array<struct<start: long, end: long>>>")
    def render(turns: pa.Array) -> pa.Array:
        compiled = Template(template)
        found = [compiled.render(turns=t) for t in turns.to_pylist()]
        return struct_array(
            formatted=pa.array([x for x, _ in found], pa.string()),
            generated=pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in found],
                               pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
    return turns.select(conversation, render.asNondeterministic()("turns").alias("r")).select(conversation, "r.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted with ``MARKED_TURNS``."""
    return [(unescape_header(role), unescape(text)) for role, text in _TURN.findall(formatted)]


_DIGESTS = StructType([StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                       StructField("loss_chars", LongType()), StructField("loss_sha256", StringType())])


@F.arrow_udf(_DIGESTS)
def _digests(formatted: pa.Array, generated: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(formatted.to_pylist(), generated.to_pylist()):
        turns = read_turns(text)
        said = [unescape(text[s["start"]:s["end"]]) for s in spans]
        digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
        rows.append((len(turns), digest(f"{role}\n{said}\n" for role, said in turns), sum(map(len, said)), digest(said)))
    names, kinds = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256"), (pa.int64(), pa.string()) * 2
    return struct_array(**{n: pa.array([r[k] for r in rows], kind) for k, (n, kind) in enumerate(zip(names, kinds))})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, to compare with their source.

    Replaces ``formatted`` and ``generated`` by the number and digest of the
    turns, the length and digest of the generated words, and ``formatted_chars``.
    """
    return (formatted.withColumn("r", _digests.asNondeterministic()("formatted", "generated"))
            .select(*(c for c in formatted.columns if c not in ("formatted", "generated")), "r.*",
                    F.length("formatted").cast("long").alias("formatted_chars")))
