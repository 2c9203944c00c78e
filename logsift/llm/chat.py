"""Chat logs rebuilt into final messages and rendered as training text.

A chat log holds events, not messages: text arrives in streamed pieces, is
edited afterwards, and answers are generated anew.  The events of a message are
folded in order into what the participants saw last.  Each message is then
rendered with marks for its turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Events: OPEN starts a message, DELTA adds text, EDIT replaces all text so far,
# REGENERATE drops it so that later pieces form a new answer.
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"

START, END = "<|im_start|>", "<|im_end|>"
# Strings that some chat format treats as control; inside a text they are only text.
CONTROL = re.compile(r"(<|\[)(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])")
ESCAPED = re.compile(r"(<|\[)\\(\\*)(\|im_start\|>|\|im_end\|>|/?s>|/?INST\])")
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)
LEARNED_ROLE = "assistant"

MESSAGES = "conv_id BIGINT, turn BIGINT, message_id BIGINT, formatted STRING, loss_start BIGINT, loss_stop BIGINT"
DIGESTS = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"
)
ROWS_PER_BATCH = 2_000


def escape(text: str) -> str:
    """Put a backslash into every control string, so that no text can pass for a mark."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where in it the text to learn from starts and stops (0, 0 for other roles)."""
    head = f"{START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
    body = escape(text)
    span = (len(head), len(head) + len(body)) if role == LEARNED_ROLE else (0, 0)
    return f"{head}{body}{END}\n", *span


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a marked turn."""
    role, text = TURN.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def fold(events: Iterator[tuple[str, str | None, str | None]]) -> tuple[str, str]:
    """The last state of a message, role and text, after its (kind, role, text) events in order."""
    role, parts = "", []
    for kind, new_role, text in events:
        if kind == OPEN:
            role = new_role or ""
        if kind in (EDIT, REGENERATE):
            parts = []
        parts.append(text or "")
    return role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _streamed(schema: str, make: Callable[[Iterator[tuple]], Iterator[tuple]]):
    """A function for mapInArrow from a generator over rows; neither side holds more than a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        kinds = [pa.string() if field.endswith("STRING") else pa.int64() for field in schema.split(", ")]
        ready = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for row in make(_rows(batches)):
            ready.append(row)
            if len(ready) == ROWS_PER_BATCH:
                yield batch_of(ready)
                ready = []
        if ready:
            yield batch_of(ready)

    return run


def format_conversations(events: DataFrame) -> DataFrame:
    """One marked turn per message of the log, with the part to learn from.

    ``events`` has conv_id, turn, message_id, seq, kind, role and text; other
    columns are ignored.  The events of a message are folded in the order of
    seq (equal ones by kind and text).  A null role or text counts as empty.
    Joined in the order of turn and message_id, nulls last, the ``formatted``
    texts of a conversation are its training text.

    Events are partitioned by conversation and turn, so a conversation of any
    length is folded by many tasks, and each task holds one message at a time.
    """
    keys = ["conv_id", "turn", "message_id"]
    ordered = (
        events.select(*[F.col(k).cast("bigint") for k in [*keys, "seq"]], "kind", "role", "text")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "seq", F.col("kind") != OPEN, "kind", "text")
    )

    def messages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, key=lambda r: r[:3]):
            yield *key, *render(*fold(r[4:] for r in group))

    return ordered.mapInArrow(_streamed(MESSAGES, messages), MESSAGES)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Check sums of each conversation, read back from its marked turns.

    A digest runs over a whole conversation in order, so one task reads all of
    it, but as a stream: it keeps the running digests and never the texts.
    """
    order = ["conv_id", F.asc_nulls_last("turn"), F.asc_nulls_last("message_id")]
    ordered = messages.repartition("conv_id").sortWithinPartitions(*order)

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, _, _, formatted, start, stop in group:
                role, text = parse(formatted)
                turns.update(f"{role}\n{text}\n".encode())
                target = unescape(formatted[start:stop])
                learned.update(target.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(target), chars + len(formatted)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars

    return ordered.mapInArrow(_streamed(DIGESTS, digests), DIGESTS)
