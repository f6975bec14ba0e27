"""Conversations rebuilt from their event logs and written in a chat template.

A log has one row per event: conv_id, turn, seq, kind, role and text. The kinds:

* ``message`` opens a message with its text,
* ``delta`` adds streamed text to the turn's message,
* ``edit`` replaces the message's text,
* ``regenerate`` drops it and starts anew from its text.

An edit or regeneration also ends what followed: events of later turns that are
older than it belong to an abandoned branch and are passed over.

Each message becomes ``<|start|>role<|text|>text<|end|>`` and a line feed. Every
control string begins with ``<|``. Where a text holds that, with or without
backslashes between the two signs, one backslash is put in, and taken out again
on reading.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
LOSS_ROLE = "assistant"

SEGMENTS = "position long, segment string, loss_start int, loss_end int"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int | None, int | None]:
    """One message in the template, and the span of it that counts for the loss."""
    head, body = START + escape(role) + TEXT, escape(text)
    span = (len(head), len(head) + len(body)) if role == LOSS_ROLE else (None, None)
    return head + body + END, *span


def read_segment(segment: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, text = segment[len(START):-len(END)].split(TEXT)
    return unescape(role), unescape(text)


def _messages(rows):
    """Fold sorted events into (conv_id, role, text), holding one message at a time."""
    conv = turn = None
    restarts = before = None  # newest restart of this turn and of the turns before it
    role, parts = "", None
    for row in rows:
        if conv != row["conv_id"] or parts is None or turn != row["turn"] or row["kind"] == "message":
            if parts is not None:
                yield conv, role, "".join(parts)
            parts = None
        if conv != row["conv_id"]:
            conv, turn, before, restarts = row["conv_id"], row["turn"], None, None
        elif turn != row["turn"]:
            turn, before = row["turn"], restarts
        if before is not None and row["seq"] is not None and row["seq"] < before:
            continue
        if row["kind"] in ("edit", "regenerate"):
            parts = None
            if row["seq"] is not None:
                restarts = row["seq"] if restarts is None else max(restarts, row["seq"])
        if parts is None:
            role, parts = row["role"] or "", []
        parts.append(row["text"] or "")
    if parts is not None:
        yield conv, role, "".join(parts)


def format_conversations(events: DataFrame) -> DataFrame:
    """A row for each final message, in order within its conversation: conv_id, position from 0, the
    rendered segment and the span of code points in it that counts for the loss.

    A conversation's text is its segments joined by nothing. They stay rows, so
    that no conversation must fit into a cell. Events are sorted by turn and
    seq, nulls first, ties by role and text. A null text or role is an empty
    string, an event of an unknown kind adds its text as a delta does, and
    repeated ``message`` events are messages of their own. Other columns are
    ignored. An empty log gives an empty result.
    """
    columns = ["conv_id", "turn", "seq", "kind", "role", "text"]
    kind = events.schema["conv_id"].dataType.simpleString()

    def fold(batches):
        conv, position, out, size = None, -1, [], 0
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        key = first.schema.field("conv_id").type

        def rows():
            yield from first.to_pylist()
            for batch in batches:
                yield from batch.to_pylist()

        def block():
            ids, positions, segments, starts, ends = zip(*out)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, key), pa.array(positions, pa.int64()), pa.array(segments, pa.string()),
                 pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["conv_id", "position", "segment", "loss_start", "loss_end"])

        for message_conv, role, text in _messages(rows()):
            position = position + 1 if message_conv == conv else 0
            conv = message_conv
            out.append((conv, position, *render(role, text)))
            size += len(out[-1][2])
            if len(out) >= 5_000 or size > 4 << 20:
                yield block()
                out, size = [], 0
        if out:
            yield block()

    return (events.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
            .mapInArrow(fold, f"conv_id {kind}, {SEGMENTS}"))


def conversation_digest(events: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, one row for each.

    n_turns, turns_sha256 over role and text lines, the loss text's length and
    SHA-256, and the number of characters formatted.
    """
    kind = events.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches):
        conv, state, out, key = None, None, [], None

        def row():
            return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        def block():
            types = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            key = batch.schema.field("conv_id").type
            for x in batch.to_pylist():
                if state is None or x["conv_id"] != conv:
                    if state is not None:
                        out.append(row())
                    conv, state = x["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_segment(x["segment"])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if x["loss_start"] is not None:
                    loss = unescape(x["segment"][x["loss_start"]:x["loss_end"]])
                    state[2] += len(loss)
                    state[3].update(loss.encode())
                state[4] += len(x["segment"])
            if len(out) > 5_000:
                yield block()
                out = []
        if state is not None:
            out.append(row())
        if out:
            yield block()

    return format_conversations(events).mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
