r"""Chat turns as training text that can be read back exactly.

A turn is written as ``### role: text`` and ends with ``</turn>`` on a line of
its own.  The grammar allows neither control string inside a text unless a
backslash stands before it.  Each turn is rendered as it is, parsed again, and
compared with its source; where they differ, its content is escaped until they
are the same.  Turns close themselves, so a conversation is its turns' text one
after the other, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows, to_batches

_CONTROL = re.compile(r"(?<!\\)(\\*+)(### |</turn>)")
_ESCAPED = re.compile(r"(?<!\\)\\(\\*+)(### |</turn>)")
_HEADER = re.compile(r"### ((?:[^\\:\n]|\\[\\:n])*): ")
_END = "\n</turn>\n"
_ROLE_ESCAPES = {"\\": "\\\\", ":": "\\:", "\n": "\\n"}
_ROLE_PLAIN = {v: k for k, v in _ROLE_ESCAPES.items()}


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Take one backslash from before every control string."""
    return _ESCAPED.sub(r"\1\2", text)


def _header(role: str) -> str:
    return "### " + re.sub(r"[\\:\n]", lambda m: _ROLE_ESCAPES[m[0]], role) + ": "


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted text as (role, text, start and end of the text as written).

    Raises ``ValueError`` where the text doesn't follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        header = _HEADER.match(formatted, at)
        if not header:
            raise ValueError(f"no turn begins at character {at}")
        start = header.end()
        control = next((m for m in _CONTROL.finditer(formatted, start) if not m[1]), None)
        if not control or control[2] != "</turn>" or not formatted.startswith(_END, control.start() - 1):
            raise ValueError(f"the turn at character {at} doesn't end")
        end = control.start() - 1
        if end < start:
            raise ValueError(f"the turn at character {at} has no text line")
        role = re.sub(r"\\[\\:n]", lambda m: _ROLE_PLAIN[m[0]], header[1])
        turns.append((role, unescape(formatted[start:end]), start, end))
        at = end + len(_END)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as formatted text, and where its own text starts and ends in it."""
    content = text
    while True:
        formatted = _header(role) + content + _END
        try:
            turns = parse(formatted)
        except ValueError:
            turns = []
        if len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted, turns[0][2], turns[0][3]
        content = escape(content) if content is text else _never(role)


def _never(role: str) -> str:
    raise ValueError(f"a turn of role {role!r} can't be written reversibly")


def format_turns(conversations: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Formatted text of every turn: ``conv_id, turn, role, text, formatted, loss_start, loss_end``.

    Characters ``loss_start`` to ``loss_end`` (exclusive) of ``formatted`` are
    what a model is trained to write; both are 0 for other roles.  A missing
    role or text counts as empty.  Repeated turns are formatted like any other;
    other columns are ignored.
    """

    def start():
        def turn_row(conv_id, turn, role, text):
            role, text = role or "", text or ""
            formatted, begin, end = render(role, text)
            return [(conv_id, turn, role, text, formatted, *((begin, end) if role in trained_roles else (0, 0)))]

        return turn_row

    fields = {"conv_id": "long", "turn": "long", "role": "string", "text": "string", "formatted": "string",
              "loss_start": "int", "loss_end": "int"}
    arrow = {"long": pa.int64(), "string": pa.string(), "int": pa.int32()}
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return map_rows(rows, rows.columns, ", ".join(f"{k} {v}" for k, v in fields.items()),
                    pa.schema([(k, arrow[v]) for k, v in fields.items()]), start)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text.

    Takes the output of :func:`format_turns`.  Turns count in order of their
    number; equal numbers go by role and text, missing numbers first.  Returns
    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break per
    turn), ``loss_chars, loss_sha256`` (all trained text) and
    ``formatted_chars``.  Each conversation streams through one task turn by
    turn, so memory doesn't grow with its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_digest_rows(batches), schema)

    long, text = pa.int64(), pa.string()
    schema = pa.schema([("conv_id", long), ("n_turns", long), ("turns_sha256", text), ("loss_chars", long),
                        ("loss_sha256", text), ("formatted_chars", long)])
    ordered = (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "formatted", "loss_start", "loss_end")
    )
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current, state = None, None
    for batch in batches:
        for conv_id, formatted, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv_id != current:
                if state:
                    yield _digest_row(current, state)
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            trained = unescape(formatted[loss_start:loss_end])
            state[2] += len(trained)
            state[3].update(trained.encode())
            state[4] += len(formatted)
    if state:
        yield _digest_row(current, state)


def _digest_row(conv_id, state: list) -> tuple:
    n_turns, turns, loss_chars, loss, formatted_chars = state
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars
