"""Scoring texts with an n-gram model smoothed by deleted interpolation.

The probability of a token is a mixture of three estimates: how often it follows
the token before it, how often it stands anywhere, and one equal for all tokens.
How far the first can be trusted depends on how often the context was seen, so
each bucket of context frequencies (powers of two) has weights of its own. They
are learned by expectation-maximisation on held-out counts: each training token
is predicted from counts from which its own occurrence is deleted.

Tokens are words, with A-Z in lower case, and one end per text, which is also the
context of the first word. Counts cover all training texts (see ``tally``) and
come back to each document as two numbers per token; the weights and all scores
follow from these without reading a text again. Pairs of tokens are told apart by
hashes with a few bits more than the corpus has pairs, so about one in two
thousand shares its count with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm import tally
from zoneflow.llm.storage import materialise
from zoneflow.llm.word_hashes import BASE, mix, words_of

END = np.uint64(1)
STEP, LEVELS = 0.25, 512  # of logarithms, when tokens are gathered to learn the weights
BUCKETS = 40


@dataclass(frozen=True)
class Weights:
    """``mixture``: for each bucket the weights of the pair, single and equal estimates."""

    tokens: int
    distinct: int
    mixture: np.ndarray

    def log10(self, single: np.ndarray, pair: np.ndarray) -> float:
        """The log probability of a text from its tokens' counts."""
        context = np.concatenate([single[-1:], single[:-1]])
        weight = self.mixture[bucket(context)]
        seen = pair / np.maximum(context, 1)
        p = weight[:, 0] * seen + weight[:, 1] * single / max(self.tokens, 1) + weight[:, 2] / (self.distinct + 1)
        return float(np.log10(p).sum())


def _level(values: np.ndarray) -> np.ndarray:
    """Positive values on a logarithmic scale from 1 to LEVELS - 1; 0 for others."""
    with np.errstate(divide="ignore", invalid="ignore"):
        level = np.rint(np.log(values) / STEP) + LEVELS // 2
    return np.where(values > 0, np.clip(level, 1, LEVELS - 1), 0).astype(np.int64)


def _value(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, np.exp((levels - LEVELS // 2) * STEP), 0)


def bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(np.float64))[1], BUCKETS - 1)


def _tokens(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a chunk, the pairs they end, and where each text's tokens begin."""
    words, first = words_of(docs["text"].combine_chunks(), lower=True)
    tokens = np.insert(words, first[1:], END)
    first = first + np.arange(len(first))
    context = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return tokens, mix(context * np.uint64(BASE) + tokens), first


def _distinct(keys: np.ndarray, learn: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, their counts in training texts, and each key's place among them."""
    found, place = np.unique(tally.shorten(keys, size), return_inverse=True)
    return found, np.bincount(place, learn, len(found)), place


def count(df: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each row's tokens as counts: doc_id, learn, n_tokens, new_words, and the packed ``single`` and ``pair``.

    ``learn`` marks the rows that are counted. ``new_words`` sum up to the
    number of distinct training tokens.
    """
    dealt, ranges = tally.deal(df, doc_id, text, F.coalesce(learn, F.lit(False)).alias("learn"))
    sizes = (8, min(8, ((ranges * tally.CHUNK_BYTES).bit_length() + 16) // 8))

    def send(docs: pa.Table) -> pa.Table:
        tokens, pairs, first = _tokens(docs)
        learn = np.repeat(docs["learn"].to_numpy(), np.diff(first))
        chunk = docs["chunk"][0].as_py()
        return pa.concat_tables(
            tally.messages(chunk, kind, *_distinct(keys, learn, size)[:2], ranges, size)
            for kind, (keys, size) in enumerate(zip((tokens, pairs), sizes, strict=True))
        )

    names = ["doc_id", "learn", "n_tokens", "new_words", "single", "pair"]

    def receive(docs: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, first = _tokens(docs)
        columns = []
        for kind, (keys, size) in enumerate(zip((tokens, pairs), sizes, strict=True)):
            totals, new = tally.answer(answers, kind)
            values = totals[np.unique(tally.shorten(keys, size), return_inverse=True)[1]]
            columns.append(pa.array([tally.pack(values[a:b]) for a, b in zip(first.tolist(), first[1:].tolist(), strict=False)], pa.binary()))
            if kind == 0:
                own = np.zeros(len(docs), np.int64)
                own[0] = new.sum()
        return pa.table([docs["doc_id"], docs["learn"], pa.array(np.diff(first)), pa.array(own), *columns], names=names)

    answers = tally.totals(dealt.groupBy("chunk").applyInArrow(send, tally.MESSAGE))
    kind = dict(df.dtypes)[doc_id]
    return tally.with_answers(dealt, answers, receive, f"doc_id {kind}, learn boolean, n_tokens long, new_words long, single binary, pair binary")


def learn_weights(counted: DataFrame, rounds: int = 50) -> Weights:
    """Mixture weights from the training tokens of ``count``'s result."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def flush() -> pa.RecordBatch:
            cells, tokens = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(tokens)], ["cell", "tokens"])

        for batch in batches:
            for packed in zip(batch.column("single"), batch.column("pair"), strict=True):
                single, pair = (tally.unpack(p.as_py()).astype(np.int64) for p in packed)
                context = np.concatenate([single[-1:], single[:-1]])
                parts.append((bucket(context) * LEVELS + _level((pair - 1) / np.maximum(context - 1, 1))) * LEVELS + _level(single - 1.0))
                held += len(single)
                if held > 1 << 20:
                    yield flush()
                    parts, held = [], 0
        if parts:
            yield flush()

    sums = counted.agg(F.sum(F.when(F.col("learn"), F.col("n_tokens"))), F.sum("new_words")).first()
    total, distinct = (int(x or 0) for x in sums)
    cells = counted.where("learn").select("single", "pair").mapInArrow(gather, "cell long, tokens long")
    # a cell is a rounded combination of three estimates, so their number has a bound
    rows = np.array(cells.groupBy("cell").agg(F.sum("tokens")).collect(), np.int64).reshape(-1, 2)
    buckets, seen, alone = rows[:, 0] // LEVELS**2, _value(rows[:, 0] // LEVELS % LEVELS), _value(rows[:, 0] % LEVELS)
    estimates = np.stack([np.minimum(seen, 1), alone / max(total - 1, 1), np.full(len(rows), 1 / (distinct + 1))], axis=1)
    mixture = np.tile([0.3, 0.5, 0.2], (BUCKETS, 1))
    for k in range(BUCKETS):
        own = buckets == k
        for _ in range(rounds if own.any() else 0):
            share = estimates[own] * mixture[k]
            share *= (rows[own, 1] / share.sum(1))[:, None]
            mixture[k] = (share.sum(0) + 0.01) / (share.sum() + 0.03)
    mixture[0] = [0, *(mixture[0, 1:] / mixture[0, 1:].sum())]  # contexts never seen say nothing
    return Weights(total, distinct, mixture)


def score(df: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    ``base_score`` is the log10 probability under add-one smoothed single tokens,
    ``score`` the model's. ``learn`` says which rows to learn from; null texts are
    empty and consist of their end. Without training rows all tokens are equally likely.
    """
    counted = materialise(count(df, learn, text, doc_id), "token-counts")
    weights = learn_weights(counted)
    every = np.log10(weights.tokens + weights.distinct + 1)  # one more for all unknown words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, base, own = [], [], []
            for packed in zip(batch.column("single"), batch.column("pair"), strict=True):
                single, pair = (tally.unpack(p.as_py()).astype(np.int64) for p in packed)
                known.append(int((single > 0).sum()))
                base.append(float(np.log10(single + 1).sum() - len(single) * every))
                own.append(weights.log10(single, pair))
            columns = [batch.column("doc_id"), batch.column("n_tokens"), pa.array(known, pa.int64()), pa.array([weights.tokens] * len(known), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(base, pa.float64()), pa.array(own, pa.float64())], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = dict(counted.dtypes)["doc_id"]
    return counted.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
