"""Chat formatting with compiled templates.

A template is text with ``{{ value }}`` and these blocks::

    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == "assistant" %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Values are string literals, ``turn.role``, ``turn.text`` and ``+`` between them;
conditions are ``==`` or ``!=``. Nothing else can be named or called, so a
template from elsewhere is safe to run. It is parsed into a syntax tree, constant
parts are folded, and each node becomes a closure that writes text. What lies
inside a generation block is marked for the training loss.

Turns are written one after the other as they come, so a conversation of any
length is formatted in the memory of one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tagstar.llm.common import map_rows

TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(==|!=|\+)|(turn\.role|turn\.text))""")

CHAT_TEMPLATE = (
    "{% for turn in turns %}<s>[{{ turn.role }}]\n"
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text }}{% endgeneration %}{% else %}{{ turn.text }}{% endif %}'
    "</s>\n{% endfor %}"
)
#: Strings that steer a model or this format; texts may contain them, so they are escaped there.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")


class Turn(NamedTuple):
    role: str
    text: str


Node = tuple[str, Any]
#: Called with the conversation's turns and the current turn, gives texts and whether the loss counts them.
Render = Callable[[Iterable[Turn], "Turn | None"], Iterator[tuple[str, bool]]]


def _value(source: str) -> Node:
    """("text", constant) or ("sum", parts) or ("compare", (equal, left, right)), constants folded."""
    parts, place, sides = [], 0, []
    operand = True
    while source[place:].strip():
        token = TOKEN.match(source, place)
        if not token or (token[2] is None) != operand:
            raise ValueError(f"not allowed in a template: {source.strip()}")
        if token[2] in ("==", "!="):
            sides.append((token[2], parts))
            parts = []
        elif token[2] is None:
            node = ("text", token[1][1:-1]) if token[1] else ("field", token[3].partition(".")[2])
            if parts and node[0] == parts[-1][0] == "text":
                parts[-1] = ("text", parts[-1][1] + node[1])
            else:
                parts.append(node)
        operand, place = token[2] is not None, token.end()
    if operand or len(sides) > 1:
        raise ValueError(f"not allowed in a template: {source.strip()}")
    value = parts[0] if len(parts) == 1 else ("sum", parts)
    if not sides:
        return value
    sign, left = sides[0]
    left = left[0] if len(left) == 1 else ("sum", left)
    if left[0] == value[0] == "text":
        return ("constant", (left[1] == value[1]) == (sign == "=="))
    return ("compare", (sign == "==", left, value))


def parse(template: str) -> Node:
    """The syntax tree of a template; ValueError for anything outside the language."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    place = 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal place
        nodes: list[Node] = []
        while place < len(pieces):
            piece = pieces[place]
            place += 1
            if piece.startswith("{{"):
                node = _value(piece[2:-2])
                if node[0] in ("compare", "constant"):
                    raise ValueError("a condition has no text")
            elif piece.startswith("{%"):
                words = piece[2:-2].strip()
                if words in ends:
                    return ("all", nodes), words
                if words == "for turn in turns":
                    node = ("for", block("endfor")[0])
                elif words == "generation":
                    node = ("generation", block("endgeneration")[0])
                elif words.startswith("if "):
                    test = _value(words[3:])
                    if test[0] not in ("compare", "constant"):
                        raise ValueError(f"not a condition: {words}")
                    yes, end = block("else", "endif")
                    no = block("endif")[0] if end == "else" else ("all", [])
                    node = (yes if test[1] else no) if test[0] == "constant" else ("if", (test, yes, no))
                else:
                    raise ValueError(f"not allowed in a template: {words}")
            else:
                node = ("text", piece)
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + node[1])
            elif node != ("text", ""):
                nodes.append(node)
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return ("all", nodes), ""

    return block()[0]


def _read(node: Node) -> Callable[[Turn | None], str]:
    kind, body = node
    if kind == "text":
        return lambda turn: body
    if kind == "field":
        return lambda turn: getattr(turn, body)
    parts = [_read(part) for part in body]
    return lambda turn: "".join([part(turn) for part in parts])


def compile_template(node: Node, marked: bool = False) -> Render:
    """A syntax tree as nested closures; ``marked`` says whether it lies in a generation block."""
    kind, body = node
    if kind in ("text", "field", "sum"):
        read = _read(node)

        def run_value(turns: Iterable[Turn], turn: Turn | None) -> Iterator[tuple[str, bool]]:
            yield read(turn), marked

        return run_value
    if kind == "generation":
        return compile_template(body, True)
    if kind == "all":
        parts = [compile_template(part, marked) for part in body]

        def run_all(turns: Iterable[Turn], turn: Turn | None) -> Iterator[tuple[str, bool]]:
            for part in parts:
                yield from part(turns, turn)

        return run_all
    if kind == "for":
        inner = compile_template(body, marked)

        def run_for(turns: Iterable[Turn], turn: Turn | None) -> Iterator[tuple[str, bool]]:
            for each in turns:
                yield from inner((), each)

        return run_for
    (equal, left, right), yes, no = body[0][1], compile_template(body[1], marked), compile_template(body[2], marked)
    one, other = _read(left), _read(right)
    return lambda turns, turn: (yes if (one(turn) == other(turn)) == equal else no)(turns, turn)


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    """``text`` without any control string: backslashes are doubled, and a single one parts each control string."""
    text = text.replace("\\", "\\\\")
    for control in controls:
        text = text.replace(control, control[0] + "\\" + control[1:])
    return text


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(conv_id, its rows) for rows sorted by conv_id, read as they are asked for."""
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, own
        for _ in own:  # what a template without a loop left unread
            pass


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, controls: tuple[str, ...] = CONTROLS, part_chars: int = 1 << 16) -> DataFrame:
    """(conv_id, part, text, loss): formatted conversations, long ones in several parts.

    A conversation's text is its parts joined in order. ``loss`` lists the spans
    (start, end) of a part, in code points, that the training loss counts.
    Turns come in the order of (turn, role, text); repeated rows are turns of
    their own; a NULL role or text is empty. Roles and texts are escaped.
    """
    tree = parse(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        render = compile_template(tree)
        for conv_id, own in _conversations(_rows(batches)):
            turns_read = (Turn(escape(role or "", (*controls, "]\n")), escape(text or "", controls)) for _, role, text in own)
            part, texts, loss, length = 0, [], [], 0
            for text, marked in render(turns_read, None):
                if length and length + len(text) > part_chars:
                    yield {"conv_id": [conv_id], "part": [part], "text": ["".join(texts)], "loss": [loss]}
                    part, texts, loss, length = part + 1, [], [], 0
                if marked:
                    loss.append({"start": length, "end": length + len(text)})
                texts.append(text)
                length += len(text)
            yield {"conv_id": [conv_id], "part": [part], "text": ["".join(texts)], "loss": [loss]}

    ordered = turns.select("conv_id", "role", "text", "turn").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_rows(ordered.select("conv_id", "role", "text"), run, "conv_id long, part long, text string, loss array<struct<start:long,end:long>>")


def read_turns(parts: Iterable[str]) -> Iterator[Turn]:
    """The turns of one conversation in the default template, from its parts in order."""
    held = ""
    for part in parts:
        *whole, held = (held + part).split("</s>\n")
        for each in whole:
            role, _, text = each.removeprefix("<s>[").partition("]\n")
            yield Turn(unescape(role), unescape(text))


def summarize(formatted: DataFrame) -> DataFrame:
    """Per conversation of the default template, read from its formatted text: turns, loss and length.

    conv_id, n_turns, turns_sha256 (role, line break, text and line break of each
    turn), loss_chars and loss_sha256 (all text under the loss, unescaped), and
    formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, own in _conversations(_rows(batches)):
            turns, marked = hashlib.sha256(), hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

            def texts() -> Iterator[str]:
                for _, text, loss in own:
                    counts["formatted_chars"] += len(text)
                    for span in loss:
                        learned = unescape(text[span["start"] : span["end"]])
                        counts["loss_chars"] += len(learned)
                        marked.update(learned.encode())
                    yield text

            for turn in read_turns(texts()):
                counts["n_turns"] += 1
                turns.update(f"{turn.role}\n{turn.text}\n".encode())
            yield {"conv_id": [conv_id], "turns_sha256": [turns.hexdigest()], "loss_sha256": [marked.hexdigest()]} | {k: [n] for k, n in counts.items()}

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(
        ordered.select("conv_id", "text", "loss"), run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
