"""Conversations as training text, checked by reading them back.

A small grammar marks the turns:

    [INST] a user's text [/INST]
    <s>an assistant's text</s>
    [ROLE] "any other role"
    its text [/ROLE]

Between its marks a text may hold no control string. Each rendered turn is parsed again; if the parser does
not recover exactly the source, the text's control strings are escaped (``[INST]`` as ``[\\INST]``, ``[\\INST]``
as ``[\\\\INST]``) until it does. Escapes are taken back on reading.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import text_slices

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE] ", " [/ROLE]")
TRAINED = "assistant"
_OPENING = {marks[0]: (role, marks[1]) for role, marks in MARKS.items()} | {OTHER[0]: (None, OTHER[1])}
_TURN = re.compile("|".join(map(re.escape, _OPENING)))
_CONTROL = re.compile(r"\[/?(?:INST|ROLE)\]|</?s>")
_PLAIN = re.compile(r"([\[<])(\\*/?(?:INST\]|ROLE\]|s>))")
_ESCAPED = re.compile(r"([\[<])\\(\\*/?(?:INST\]|ROLE\]|s>))")


def escape(text: str) -> str:
    """One more backslash in every control string, escaped ones included."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """``role, text, start, end`` of every turn of a formatted text; None if it breaks the grammar.

    ``start`` and ``end`` bound what stands between the marks.
    """
    turns, at = [], 0
    while at < len(formatted):
        opening = _TURN.match(formatted, at)
        closing = opening and _CONTROL.search(formatted, opening.end())
        if not closing:
            return None
        role, mark = _OPENING[opening[0]]
        start, end = opening.end(), closing.end() - len(mark)
        if end < start or not formatted.startswith(mark, end):
            return None
        text = unescape(formatted[start:end])
        if role is None:
            name, line, text = text.partition("\n")
            try:
                role = json.loads(name)
            except ValueError:
                return None
        turns.append((role, text, start, end))
        at = closing.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the grammar, and where its text stands in it."""
    before, after = MARKS.get(role, OTHER)
    body = text if role in MARKS else f"{json.dumps(role, ensure_ascii=False)}\n{text}"
    while True:
        formatted = before + body + after
        turns = parse(formatted)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted, turns[0][2], turns[0][3]
        body = escape(body)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            done = [render(role or "", text or "") for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist())]
            trained = [role == TRAINED for role in part["role"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["id"].combine_chunks(), part["turn"].combine_chunks(), pa.array([d[0] for d in done], pa.string()),
                 *(pa.array([d[k] if t else None for d, t in zip(done, trained)], pa.int64()) for k in (1, 2))],
                ["id", "turn", "formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``id_col, turn_col, formatted, loss_start, loss_end`` of every turn.

    A conversation's training text is its ``formatted`` values in order of ``turn_col``, with nothing between. Characters
    ``loss_start`` to ``loss_end`` (exclusive) of an assistant's turn are those to learn; other turns have null there.
    Null texts and roles count as empty. Repeated rows are turns of their own. Other columns are ignored. Turns
    are rendered one by one, so a conversation of any length needs no task of its own.
    """
    return conversations.select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("text")).mapInArrow(
        _render, "id long, turn long, formatted string, loss_start long, loss_end long").toDF(id_col, turn_col, "formatted", "loss_start", "loss_end")


class _Digest:
    """What the turns of one conversation say, read from their formatted text."""

    def __init__(self, conversation: int):
        self.id, self.turns, self.learnt, self.chars = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        self.chars += len(formatted)
        for role, text, *_ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if start is not None:
            text = unescape(formatted[start:end])
            self.learnt += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.id, self.turns, self.all.hexdigest(), self.learnt, self.loss.hexdigest(), self.chars


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)
    current = None
    for batch in batches:
        done = []
        for part in text_slices(batch, "formatted"):
            for i, *turn in zip(*(part[c].to_pylist() for c in ("id", "formatted", "loss_start", "loss_end"))):
                if current is None or current.id != i:
                    done += [current.row()] if current else []
                    current = _Digest(i)
                current.add(*turn)
        yield table(done)
    if current:
        yield table([current.row()])


def read_back(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """``id_col, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` of every conversation, read from its formatted turns.

    ``turns_sha256`` digests role, newline, text and newline of each turn; ``loss_sha256`` and ``loss_chars`` cover the
    texts to learn. Turns go by ``turn_col`` (null first), equal ones by their formatted text. A digest must read a
    conversation in order, so each one streams through a single task, which holds one batch of turns at a time.
    """
    ordered = formatted.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), "formatted", "loss_start", "loss_end").repartition(
        "id").sortWithinPartitions("id", "turn", "formatted")
    return ordered.mapInArrow(_digests, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                        "formatted_chars long").withColumnRenamed("id", id_col)
