r"""Formatting conversations for training, with a mask of the text to learn.

A conversation becomes one text. Each turn reads::

    <|im_start|>role
    text<|im_end|>

A text may itself hold such marks. So that nobody can forge a turn, every ``<|``
in a text gets a backslash between its signs (``<\|``), and one that has
backslashes there already gets one more; taking one away restores the text.
In roles, line breaks and backslashes are escaped as well.

The output is assembled by columns: for a batch of turns the lengths of all
headers, texts and footers are summed to offsets, and the bytes are copied with
index arrays into one preallocated buffer. Conversations are neighbours in that
buffer, so it becomes the Arrow column as it is.

``loss`` lists the parts to learn, the texts of the ``learn`` role, as start and
end characters of the formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
ESCAPED = re.compile(r"<(\\*)\\\|")
SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def _header(role: str) -> str:
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{re.sub(r'<(\\*)\|', r'<\1\\|', role)}\n"


def role_of(header: str) -> str:
    """The role that a formatted turn names."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> None:
    """Copy the values that lie one after another in ``data`` to the offsets ``at``."""
    begins = np.cumsum(sizes) - sizes
    out[np.arange(len(data)) + np.repeat(at - begins, sizes)] = data


def _assemble(turns: pa.Table, ends: np.ndarray, learn: str) -> tuple[pa.Array, pa.Array]:
    """The formatted texts and loss spans of whole conversations, which end before the rows ``ends``."""
    texts = pc.replace_substring_regex(turns["text"], pattern=r"<(\\*)\|", replacement=r"<\1\\|")
    texts = texts.cast(pa.large_string()).combine_chunks()
    roles = turns["role"].combine_chunks().dictionary_encode()
    names = roles.dictionary.to_pylist()
    role = roles.indices.to_numpy()
    headers = [_header(r) for r in names]

    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    body_bytes = np.diff(offsets)
    head_bytes = np.array([len(h.encode()) for h in headers])[role]
    turn_ends = np.cumsum(head_bytes + body_bytes + len(END))
    starts = turn_ends - len(END) - body_bytes - head_bytes

    out = np.empty(int(turn_ends[-1]), np.uint8)
    for k, header in enumerate(headers):
        data = np.frombuffer(header.encode(), np.uint8)
        out[starts[role == k][:, None] + np.arange(len(data))] = data
    _scatter(out, starts + head_bytes, body, body_bytes)
    out[(turn_ends - len(END))[:, None] + np.arange(len(END))] = np.frombuffer(END.encode(), np.uint8)
    text_ends = np.concatenate([[0], turn_ends[ends - 1]]).astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(text_ends), pa.py_buffer(out))

    body_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
    char_ends = np.cumsum(np.array([len(h) for h in headers])[role] + body_chars + len(END))
    first = np.concatenate([[0], ends[:-1]])  # each conversation's first turn
    before = np.repeat(np.concatenate([[0], char_ends[ends[:-1] - 1]]), ends - first)
    high = char_ends - len(END) - before
    learned = np.array([r == learn for r in names])[role]
    spans = pa.StructArray.from_arrays([pa.array((high - body_chars)[learned]), pa.array(high[learned])], ["start", "end"])
    counts = np.concatenate([[0], np.cumsum(learned)[ends - 1]]).astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(counts), spans)


def format_conversations(df: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation of ``df`` (conv_id, turn, role, text): conv_id, ``formatted`` and ``loss``.

    Turns go by number, then role and text, null first; repeated rows are
    repeated turns. Null texts and roles count as empty. Rows whose conv_id is
    null form one conversation. Other columns are left out.
    """
    schema = T.StructType([df.schema["conv_id"], T.StructField("formatted", T.StringType()), T.StructField("loss", SPAN)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of a conversation that may go on

        def flush(turns: pa.Table) -> Iterator[pa.RecordBatch]:
            ids = turns["conv_id"].combine_chunks()
            ends = pc.run_end_encode(ids).run_ends.to_numpy()
            formatted, loss = _assemble(turns, ends, learn)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(ends - 1)), formatted.cast(pa.string()), loss], schema.names)

        for batch in batches:
            if not len(batch):
                continue
            last = _last_start(batch)
            goes_on = not waiting or waiting[-1].column("conv_id")[-1].as_py() == batch.column("conv_id")[0].as_py()
            if last or not goes_on:
                done = pa.Table.from_batches([*waiting, batch.slice(0, last)] if last else waiting)
                yield from flush(done)
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from flush(pa.Table.from_batches(waiting))

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    turns = df.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)


def _last_start(batch: pa.RecordBatch) -> int:
    """The row at which the last conversation of a batch begins."""
    ends = pc.run_end_encode(batch.column("conv_id")).run_ends.to_numpy()
    return int(ends[-2]) if len(ends) > 1 else 0


def digest_conversations(df: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back, one row each.

    The turns are parsed from ``formatted`` and the text to learn is cut out by
    ``loss``; both are unescaped and hashed, so that a check needs no texts.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = T.StructType([df.schema["conv_id"], *T.DataType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column("formatted"), batch.column("loss"), strict=True):
                text = text.as_py()
                turns, said, n, chars = hashlib.sha256(), hashlib.sha256(), 0, 0
                for m in TURN.finditer(text):
                    turns.update(f"{role_of(m[1])}\n{unescape(m[2])}\n".encode())
                    n += 1
                for span in loss.as_py():
                    part = unescape(text[span["start"] : span["end"]])
                    said.update(part.encode())
                    chars += len(part)
                rows.append((n, turns.hexdigest(), chars, said.hexdigest(), len(text)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string()) * 2 + (pa.int64(),)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], schema.names)

    return df.select("conv_id", "formatted", "loss").mapInArrow(run, schema)
