"""Chat training texts rebuilt from conversation logs.

A log holds events of four kinds, ordered by ``seq``: a ``message`` opens a turn,
a ``delta`` adds to the latest one, an ``edit`` replaces the text of the turn with
number ``target``, and ``regenerate`` takes back that turn and all after it.  What is
left is rendered turn by turn; the texts of assistants carry the training loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

# Strings that chat templates use for control: <|...|>, <s>, </s>, [INST], [/INST].  A backslash after the first
# character makes them plain text; one that has such backslashes already gets one more, so it can be taken back.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])(\\*)\\(?=\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

CHAT_SCHEMA = "conv_id long, text string, loss array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: Iterable[tuple[str | None, int | None, str | None, str | None]]) -> list[list[str]]:
    """Final ``[role, text]`` turns of events ``(kind, target, role, text)``.

    Null texts and roles are empty and a null kind is a message.  A delta
    before any message opens a turn; edits and regenerations of turns that do
    not exist change nothing.
    """
    turns: list[list[str]] = []
    for kind, target, role, text in events:
        if kind == "edit":
            if target is not None and 0 <= target < len(turns):
                turns[target][1] = text or ""
        elif kind == "regenerate":
            if target is not None and target >= 0:
                del turns[target:]
        elif kind == "delta" and turns:
            turns[-1][1] += text or ""
        else:
            turns.append([role or "", text or ""])
    return turns


def render(turns: list[list[str]], learned: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where in it the texts of role ``learned`` lie."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role)}|>\n", escape(text)
        if role == learned:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len("<|end|>\n")
    return "".join(parts), loss


def parse(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, text, loss`` (spans of characters that are learned).

    ``events`` holds ``conv_id, seq, kind, target, role, text``.  Events with
    equal ``seq`` are taken by kind, role and text; every row counts.  A task
    holds the turns of one conversation at a time.
    """
    columns = ["conv_id", "seq", "kind", "target", "role", "text"]
    ordered = events.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "seq", "kind", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()),
                            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        current, pending, done = None, [], []

        def finished() -> dict:
            text, loss = render(fold(pending))
            return {"conv_id": current, "text": text, "loss": loss}

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "target", "role", "text")))
            for conv_id, *event in rows:
                if pending and conv_id != current:
                    done.append(finished())
                    pending = []
                current = conv_id
                pending.append(event)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
        if pending:
            yield pa.RecordBatch.from_pylist([finished()], schema=schema)

    return ordered.mapInArrow(run, CHAT_SCHEMA)
