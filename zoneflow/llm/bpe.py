"""Byte-pair encoding and decoding of whole texts.

``encode`` gives each text the ids that the ``tokenizers`` library gives it,
``decode`` turns ids back into text. Ids are stored as little-endian unsigned
32-bit integers in one binary value per row, the layout that training jobs map
into memory.

A tokenizer first splits a text into words and encodes each by itself, so a
text can be cut wherever a single space stands between two other characters.
What has no such place (base64, markup without spaces, scripts without spaces)
may be very long, and is encoded by *tree concatenation*: it is halved down to
leaves, the leaves are encoded in parallel, and neighbours are joined by
encoding a window around the seam anew. The window grows until its first and
last ids are those that the two sides have there. Byte-pair encoding is local
(a sequence is right if every adjacent pair is), so the joined ids are exactly
those of the whole.

Rows are independent: there is no shuffle, and a lost task only repeats its own
rows. A null text counts as empty, an empty text has no ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from zoneflow.llm.columns import keep_except, schema_with

LEAF_CHARS = 4096
SEAM = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers split a text into words: contractions, then letters,
#: digits or other signs with the space before them, then white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it is printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one tokenizer file's content.

    Ordinary stretches go through ``tiktoken``, which gives the same ids from
    the same vocabulary in about a fifth of the time; it takes ids as merge
    ranks, so the file must number its tokens in merge order.
    """

    def __init__(self, tokenizer_json: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer_json = tokenizer_json
        self.leaf_chars = leaf_chars
        content = json.loads(tokenizer_json)
        model = content["model"]
        self.special = special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        byte = {c: b for b, c in enumerate(_byte_alphabet())}
        ranks = {bytes(byte[c] for c in w): k for w, k in model["vocab"].items() if w not in special}
        merged = [ranks[bytes(byte[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids don't follow its merge order")
        self.fast = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def words(self) -> PreTokenizer:
        """Splits a text into words, given in the byte alphabet."""
        return Tokenizer.from_str(self.tokenizer_json).pre_tokenizer

    @cached_property
    def raw(self) -> Tokenizer:
        """Encodes a word given in the byte alphabet."""
        return Tokenizer(Tokenizer.from_str(self.tokenizer_json).model)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        ids = [
            self._encode_unsplit(piece)
            if len(piece) > 2 * self.leaf_chars
            else self.fast.encode_to_numpy(piece, allowed_special="all")
            for piece in self._pieces(text)
        ]
        return (ids[0] if len(ids) == 1 else np.concatenate(ids)).astype("<u4", copy=False)

    def _pieces(self, text: str) -> Iterator[str]:
        """``text`` cut at single spaces, into leaves where there are any."""
        start = 0
        while len(text) - start > 2 * self.leaf_chars:
            cut = SEAM.search(text, start + self.leaf_chars)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _encode_unsplit(self, text: str) -> np.ndarray:
        """Ids of a stretch without single spaces: word by word, long words as trees."""
        ids: list[np.ndarray] = [np.zeros(0, "<u4")]
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                ids.append(np.array([self.special[part]], "<u4"))
            elif part:
                ids.extend(self.encode_word(word) for word, _ in self.words.pre_tokenize_str(part))
        return np.concatenate(ids)

    def encode_word(self, word: str) -> np.ndarray:
        """Ids of one word in the byte alphabet, by tree concatenation where it is long."""
        leaves = [word]
        while len(leaves[0]) > self.leaf_chars:
            leaves = [half for x in leaves for half in (x[: len(x) // 2], x[len(x) // 2 :])]
        nodes = [np.asarray(e.ids, "<u4") for e in self.raw.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(nodes) > 1:
            nodes = [self._join(a, b) for a, b in zip(nodes[::2], nodes[1::2], strict=True)]
        return nodes[0]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = 8
        while True:
            a, b = left[-width:], right[:width]
            window = "".join(map(self.raw.id_to_token, [*a.tolist(), *b.tolist()]))
            ids = np.asarray(self.raw.encode(window, add_special_tokens=False).ids, "<u4")
            left_agrees = len(a) == len(left) or ids[0] == a[0]
            right_agrees = len(b) == len(right) or ids[-1] == b[-1]
            if left_agrees and right_agrees:
                return np.concatenate([left[: len(left) - len(a)], ids, right[len(b) :]])
            width *= 2

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return self.fast.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, leaf_chars: int) -> Encoder:
    return Encoder(tokenizer_json, leaf_chars)


def encode(
    df: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids", leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """``df`` with the ids of column ``text`` in the binary column ``ids``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file; it
    travels with the tasks, so only the caller needs the file. Text columns
    other than ``ids`` stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = schema_with(df, T.StructField(ids, T.BinaryType()))
    kept = keep_except(df, ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, leaf_chars)
        for batch in batches:
            found = [encoder.encode(text.as_py()).tobytes() for text in batch.column("__text")]
            columns = [batch.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], schema.names)

    source = df.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    return source.mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that column ``ids`` encodes in the column ``text``; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = schema_with(df, T.StructField(text, T.StringType()))
    kept = keep_except(df, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, LEAF_CHARS)
        for batch in batches:
            found = [encoder.decode(np.frombuffer(ids.as_py(), "<u4")) for ids in batch.column("__ids")]
            columns = [batch.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string())], schema.names)

    source = df.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(ids), F.lit(b"")).alias("__ids"))
    return source.mapInArrow(run, schema)
