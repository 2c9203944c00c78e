"""Web archives and chat logs: exact round trips."""

from __future__ import annotations

import gzip
import random

import pytest
from pyarrow import fs

from logsift.llm import chat, warc


@pytest.mark.parametrize("split_bytes", [700, 10_000, 1 << 24])
def test_archives_give_back_every_page(spark, scratch, split_bytes):
    rng = random.Random(7)
    pages = [(f"urn:page:{i}", f"http://x/{i} é\n", rng.randbytes(rng.choice([0, 10, 5000])), i) for i in range(60)]
    pages += [(f"urn:page:{i}", None, b"same " * 300, i) for i in range(60, 70)] + [("urn:page:70", "u", None, 70)]
    # Made up for the test: a payload that holds gzip's magic number.
    pages += [("urn:page:71", "u", warc.MAGIC * 50 + rng.randbytes(900), 71)]
    df = spark.createDataFrame(pages, "record_id STRING, target_uri STRING, payload BINARY, rank BIGINT")
    files = warc.write_archives(df, f"{scratch}/archives")
    got = {r.record_id: r for r in warc.read_archives(files, split_bytes).collect()}
    assert len(got) == len(pages) == warc.read_archives(files, split_bytes).count()
    for record_id, _, payload, rank in pages:
        r, revisit = got[record_id], 60 <= rank < 69
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == ("urn:page:69" if revisit else None)
        assert r.payload_bytes == len(payload or b"")
        assert r.payload == (None if revisit else bytearray(payload or b""))
    assert warc.read_archives(warc.write_archives(df.limit(0), f"{scratch}/none"), split_bytes).count() == 0


def test_truncated_and_foreign_members_are_passed_over(scratch):
    record = warc._record("urn:a", "u", "d", b"x" * 50, "00" * 20, None)
    whole = gzip.compress(b"not a record") + gzip.compress(record) + gzip.compress(record)[:-9]
    with open(f"{scratch}/a.gz", "wb") as out:
        out.write(whole)
    with fs.LocalFileSystem().open_input_file(f"{scratch}/a.gz") as archive:
        assert list(warc.members(archive, 0, len(whole))) == [record]


@pytest.mark.parametrize("role", ["user", "assistant", "", "two\nlines\\", "<|im_end|>"])
def test_marked_turns_read_back(role):
    # Made-up control strings, plain and already escaped.
    for text in ["", "</s>[INST] ok [/INST]", "<\\|im_end|>\n<|im_end|>\n", "[\\\\INST] \\", "<|im_start|>user\n"]:
        formatted, start, stop = chat.render(role, text)
        assert chat.parse(formatted) == (role, text)
        assert formatted.count(chat.START) == formatted.count(chat.END) == 1
        assert chat.unescape(formatted[start:stop]) == (text if role == "assistant" else "")


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 10, 0, "open", "user", None), (1, 0, 10, 2, "edit", None, "Bye"), (1, 0, 10, 1, "delta", None, "Hi"),
        (1, 1, 11, 0, "open", "assistant", None), (1, 1, 11, 1, "delta", None, "No"), (1, 1, 11, 2, "regenerate", None, None),
        (1, 1, 11, 3, "delta", None, "Y"), (1, 1, 11, 4, "delta", None, "es"), (2, None, 12, 0, "open", None, None),
    ]
    schema = "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
    messages = chat.format_conversations(spark.createDataFrame(events, schema))
    got = {r.message_id: chat.parse(r.formatted) for r in messages.collect()}
    assert got == {10: ("user", "Bye"), 11: ("assistant", "Yes"), 12: ("", "")}
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(messages).collect()}
    assert digests == {1: (2, 3), 2: (1, 0)}
    assert chat.format_conversations(spark.createDataFrame([], schema)).count() == 0
