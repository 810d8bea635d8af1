"""Formatting conversations with a chat template that is only ever called, never read.

A template turns a list of messages into text. Rendering each conversation turn by turn and
comparing every output with the one before shows what a turn adds and where it stands; an output
that doesn't begin with the one before shows a template that rewrites history. Rendering a turn
with two different letters for its text shows how much of its piece surrounds the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(?:/?s>|/?INST\])"
_PLAIN, _ESCAPED = (re.compile(rf"([<\[]){slashes}(?={_CONTROL})") for slashes in (r"(\\*)", r"\\(\\*)"))
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def escape(text: str) -> str:
    """Break up control strings with a backslash, and add one to those that have some already."""
    return _PLAIN.sub(r"\1\\\2", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def tagged_turns(messages: list[dict]) -> str:
    """The default template: ``<s>[INST]role[/INST]text</s>`` for each turn."""
    return "".join(f"<s>[INST]{escape(m['role'])}[/INST]{escape(m['text'])}</s>" for m in messages)


def read_tagged_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`tagged_turns` has written."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def _shared(a: str, b: str) -> int:
    """Length of the beginning that two texts share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[:mid] == b[:mid] else (low, mid - 1)
    return low


def render_turns(turns: list[dict], template: Callable[[list[dict]], str], reach: int | None = None) -> list[dict]:
    """What each turn adds to the text of all turns before it.

    Every turn is rendered after all others before it. Only to find where its text stands in its piece,
    a template known to look no further back than ``reach`` turns is given no more of them.
    """
    out, before = [], template([])
    for n, turn in enumerate(turns):
        whole = template(turns[: n + 1])
        near = turns[:n] if reach is None else turns[max(0, n - reach) : n]
        a, b = (template([*near, turn | {"text": said}]) for said in "ab")
        same, start = _shared(before, whole), _shared(a, b)
        end = len(whole) - (len(a) - start - 1)
        if len(near) < n:
            start += len(before) - len(template(near))
        out.append({"piece": whole[same:], "text_from": max(0, start - same), "text_to": max(0, end - same), "rewrites": same < len(before)})
        before = whole
    return out


def _render(batches: Iterable[pa.RecordBatch], template: Callable[[list[dict]], str], reach: int | None) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("piece", pa.string()), ("text_from", pa.int64()), ("text_to", pa.int64()), ("rewrites", pa.bool_())])
    rows: list[dict] = []

    def result() -> list[dict]:
        turns = [{"role": r["role"] or "", "text": r["text"] or ""} for r in rows]
        return [{"conv_id": r["conv_id"], "turn": r["turn"], "role": t["role"]} | p for r, t, p in zip(rows, turns, render_turns(turns, template, reach))]

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if rows and row["conv_id"] != rows[0]["conv_id"]:
                out += result()
                rows = []
            rows.append(row)
        yield pa.RecordBatch.from_pylist(out, schema)
    if rows:
        yield pa.RecordBatch.from_pylist(result(), schema)


def format_conversations(rows: DataFrame, template: Callable[[list[dict]], str] = tagged_turns, reach: int | None = None) -> DataFrame:
    """``conv_id, turn, role, piece, text_from, text_to, rewrites`` for every row of ``(conv_id, turn, role, text)``.

    The pieces of a conversation joined in order are its formatted text; they come in that order
    within a partition. ``text_from`` and ``text_to`` bound the turn's own text in its piece. Where
    ``rewrites`` is true, the template changed earlier output and pieces don't add up. Null roles and
    texts are empty. Rows go by turn, null first, ties by role and text; repeated rows are turns of
    their own, and rows without ``conv_id`` form one conversation.

    Every turn is rendered after all turns before it, so a template that rewrites history at any turn
    is found, and a conversation takes time by the square of its length. For a template known to look
    at no more than ``reach`` turns before the newest, that takes a third of the time.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(lambda it: _render(it, template, reach), "conv_id long, turn long, role string, piece string, text_from long, text_to long, rewrites boolean"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    state = None

    def result() -> dict:
        return {"conv_id": state["conv_id"], "n_turns": state["turns"], "turns_sha256": state["all"].hexdigest(), "loss_chars": state["loss_chars"], "loss_sha256": state["loss"].hexdigest(), "formatted_chars": state["chars"]}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != state["conv_id"]:
                if state is not None:
                    out.append(result())
                state = {"conv_id": row["conv_id"], "turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0}
            for role, text in read_tagged_turns(row["piece"]):
                state["turns"] += 1
                state["all"].update(f"{role}\n{text}\n".encode())
                if role == "assistant":
                    learned = unescape(row["piece"][row["text_from"] : row["text_to"]])
                    state["loss_chars"] += len(learned)
                    state["loss"].update(learned.encode())
            state["chars"] += len(row["piece"])
        yield pa.RecordBatch.from_pylist(out, schema)
    if state is not None:
        yield pa.RecordBatch.from_pylist([result()], schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read the default template's output back: turns, digests of all turns and of the text to learn, and sizes, one row for each conversation.

    Takes the rows as :func:`format_conversations` leaves them, in order within their partitions.
    """
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
