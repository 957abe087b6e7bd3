"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% for m in messages %}``,
``{% if ... %}`` with ``elif`` and ``else``, and ``{% generation %}`` around what a
model should learn to write. Expressions know names, fields of messages,
literals, ``+``, comparisons, ``and``, ``or``, ``not``, ``a if b else c`` and the filters
in ``FILTERS``. They reach no Python attribute and call no function, so a
template from anywhere is safe to run. Parsing gives a syntax tree; parts
without names are computed once and neighbouring texts joined; the rest
becomes closures.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "###", "</turn>"

#: One line with the role, the text and an end mark for each turn; the assistant's texts are to be learned.
TURNS = ("{% for m in messages %}" + OPEN + " {{ m.role|line }}\n"
         "{% if m.role == 'assistant' %}{% generation %}{{ m.text|text }}{% endgeneration %}"
         "{% else %}{{ m.text|text }}{% endif %}" + CLOSE + "\n{% endfor %}")


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character; backslashes are doubled."""
    text = text.replace("\\", "\\\\")
    for control in (OPEN, CLOSE):
        text = text.replace(control[:2], control[0] + "\\" + control[1])
    return text


def unescape(text: str) -> str:
    """Undo :func:`escape`: a backslash stands for the character after it."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "text": escape,
    "line": lambda text: escape(text).replace("\n", "\\\n"),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}

_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
            ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Output:
    """Text written so far and the ranges of it that a model is to learn."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    learned: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass
class Known:
    """An expression whose value is known without a conversation."""

    value: Any


Value = Callable[[Mapping[str, Any]], Any]
Step = Callable[[dict[str, Any], Output], None]


def _value(node: Known | Value) -> Value:
    return (lambda env, v=node.value: v) if isinstance(node, Known) else node


def _combined(parts: list[Known | Value], compute: Callable[..., Any]) -> Known | Value:
    """``compute`` over the parts' values, now if all are known."""
    if all(isinstance(p, Known) for p in parts):
        return Known(compute(*(p.value for p in parts)))
    values = [_value(p) for p in parts]
    return lambda env: compute(*(v(env) for v in values))


def _field(owner: Any, name: Any) -> Any:
    if not isinstance(owner, Mapping):
        raise TemplateError(f"{name!r} is a field of messages only")
    return owner[name]


def expression(source: str) -> Known | Value:
    """Compile one expression."""
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source!r}") from error


def _expression(node: ast.expr) -> Known | Value:
    match node:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return Known(value)
        case ast.Name(id=name):
            return lambda env: env[name]
        case ast.Attribute(value=owner, attr=name):
            return _combined([_expression(owner), Known(name)], _field)
        case ast.Subscript(value=owner, slice=name):
            return _combined([_expression(owner), _expression(name)], _field)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _combined([_expression(left), _expression(right)], operator.add)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _combined([_expression(left)], FILTERS[name])
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _combined([_expression(left), _expression(right)], _COMPARE[type(op)])
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return _combined([_expression(operand)], operator.not_)
        case ast.BoolOp(op=op, values=values):
            parts = [_value(_expression(v)) for v in values]
            settled = isinstance(op, ast.Or)

            def decide(env: Mapping[str, Any]) -> Any:
                for part in parts:
                    result = part(env)
                    if bool(result) == settled:
                        break
                return result
            return decide
        case ast.IfExp(test=test, body=body, orelse=orelse):
            chosen, yes, no = _expression(test), _expression(body), _expression(orelse)
            if isinstance(chosen, Known):
                return yes if chosen.value else no
            return lambda env, yes=_value(yes), no=_value(no): (yes if chosen(env) else no)(env)
    raise TemplateError(f"{ast.unparse(node)!r} is not allowed in a template")


def _tags(source: str) -> Iterator[tuple[str, str]]:
    """('text' | 'value' | a tag's word, the rest of it) in order."""
    at = 0
    for found in _TAG.finditer(source):
        if found.start() > at:
            yield "text", source[at:found.start()]
        if found[1] is not None:
            yield "value", found[1]
        else:
            word, _, rest = found[2].strip().partition(" ")
            yield word, rest.strip()
        at = found.end()
    if at < len(source):
        yield "text", source[at:]


def _block(tags: Iterator[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Step, str, str]:
    """The steps up to one of the ``ends``, as one closure, with that end's word and rest."""
    steps: list[Known | Step] = []

    def add(step: Known | Step) -> None:
        if isinstance(step, Known) and steps and isinstance(steps[-1], Known):
            steps[-1] = Known(steps[-1].value + step.value)
        else:
            steps.append(step)

    def done() -> Step:
        ready = [(lambda env, out, text=s.value: out.write(text)) if isinstance(s, Known) else s for s in steps]

        def run(env: dict[str, Any], out: Output) -> None:
            for step in ready:
                step(env, out)
        return run

    for word, rest in tags:
        if word in ends:
            return done(), word, rest
        if word == "text":
            add(Known(rest))
        elif word == "value":
            value = expression(rest)
            add(Known(str(value.value)) if isinstance(value, Known)
                else lambda env, out, value=value: out.write(str(value(env))))
        elif word == "for" and (found := re.fullmatch(r"(\w+) in (.+)", rest, re.S)):
            body, _, _ = _block(tags, ("endfor",))
            add(_loop(found[1], _value(expression(found[2])), body))
        elif word == "if":
            add(_choice(tags, rest))
        elif word == "generation":
            add(_learned(_block(tags, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unexpected tag {word} {rest}".strip())
    if ends != ("",):
        raise TemplateError(f"missing {' or '.join(ends)}")
    return done(), "", ""


def _loop(name: str, items: Value, body: Step) -> Step:
    def run(env: dict[str, Any], out: Output) -> None:
        for item in items(env):
            body(env | {name: item}, out)
    return run


def _choice(tags: Iterator[tuple[str, str]], condition: str) -> Step:
    branches: list[tuple[Value, Step]] = []
    word = "if"
    while word != "endif":
        test = expression(condition) if word != "else" else Known(True)
        body, word, condition = _block(tags, ("elif", "else", "endif") if word != "else" else ("endif",))
        if not isinstance(test, Known) or test.value:
            branches.append((_value(test), body))

    def run(env: dict[str, Any], out: Output) -> None:
        for test, body in branches:
            if test(env):
                return body(env, out)
    return run


def _learned(body: Step) -> Step:
    def run(env: dict[str, Any], out: Output) -> None:
        start = out.length
        body(env, out)
        out.learned.append((start, out.length))
    return run


def compiled(source: str) -> Callable[[Iterable[Mapping[str, str]]], Output]:
    """A function from a conversation's messages to its text and learned ranges."""
    body, _, _ = _block(_tags(source), ("",))

    def render(messages: Iterable[Mapping[str, str]]) -> Output:
        out = Output()
        body({"messages": messages}, out)
        return out
    return render


def _format(template: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template)

        def rows() -> Iterator[tuple[Any, str, str]]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")))

        waiting: list[tuple] = []
        size = 0
        for name, turns in groupby(rows(), key=lambda row: row[0]):
            out = render({"role": role, "text": text} for _, role, text in turns)
            waiting.append((name, "".join(out.parts), [{"start": a, "end": b} for a, b in out.learned]))
            size += out.length
            if size > 1 << 20:
                yield _batch(waiting)
                waiting, size = [], 0
        if waiting:
            yield _batch(waiting)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, texts, learned = zip(*rows)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64() if all(isinstance(n, int | None) for n in names) else None),
                                       pa.array(texts, pa.string()), pa.array(learned, span)], ["id", "formatted", "learned"])


def format_conversations(messages: DataFrame, template: str = TURNS, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``learned``, the (start, end) ranges under the loss.

    ``messages`` has a row per turn with columns turn, role and text. Turns come
    in order of their number, then role and text; repeated rows are turns of their
    own; null roles and texts are empty; rows with a null id form one conversation.
    A conversation is built in one task, as its text is one value. Ranges count
    code points.
    """
    compiled(template)  # report errors before any task runs
    rows = messages.select(F.col(f"`{id_column}`").alias("id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
            .mapInArrow(_format(template), f"id {id_type}, formatted string, learned array<struct<start:int,end:int>>")
            .withColumnRenamed("id", id_column))


_TURN = re.compile(re.escape(OPEN) + r" ((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*)" + re.escape(CLOSE) + "\n", re.S)


def parsed(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a text made by ``TURNS``."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        texts, learned = batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()
        turns = [[{"role": r, "text": t} for r, t in parsed(text)] for text in texts]
        under_loss = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans) for text, spans in zip(texts, learned)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, turn), pa.array(under_loss, pa.string())],
                                         [*batch.schema.names, "turns", "loss_text"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``loss_text``, both read back from the formatted text and unescaped."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema]
    return formatted.mapInArrow(_read, ", ".join([*fields, "turns array<struct<role:string,text:string>>", "loss_text string"]))
