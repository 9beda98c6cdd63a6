"""Removing passages that stand in more than one place.

A word goes if it lies in a window of ``window`` words whose sequence also starts
anywhere else in the corpus. Windows are found level by level: first runs of half
the length are counted, and only where such a run repeats can the window of twice
its length repeat and is counted as well.

The first level need not count every run. In each window the run with the least
hash stands for it. Equal windows choose equal runs, so a window whose choice
stands in one place only does so, too. About one run in ten is chosen.

Runs and windows are compared by 64-bit hashes. Documents meet in chunks whose
size is bounded, and every count covers the whole corpus (see ``tally``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zoneflow.llm import tally
from zoneflow.llm.word_hashes import mix, runs_of, words_of


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


class Chunk:
    """The windows of a chunk of documents, and the runs that stand for them."""

    def __init__(self, texts: pa.ChunkedArray, window: int):
        words, self.first = words_of(texts.combine_chunks())
        half = (window + 1) // 2
        self.starts, self.keys, chosen, self.choice = [], [], [], []
        for low, high in zip(self.first.tolist(), self.first[1:].tolist(), strict=False):
            if high - low < window:
                continue
            own = words[low:high]
            runs, width = runs_of(own, half), window - half + 1
            least = _slide(runs, width, np.minimum)
            edge = np.zeros(width - 1, np.uint64)
            # a run is chosen if it is the least of one of the windows around it
            most = _slide(np.concatenate([edge, least, edge]), width, np.maximum)
            chosen.append(runs[runs == most])
            self.choice.append(least)
            self.keys.append(runs_of(own, window))
            self.starts.append(np.arange(low, high - window + 1))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        self.starts, self.keys, self.choice = join(self.starts, np.int64), join(self.keys, np.uint64), join(self.choice, np.uint64)
        # the least hashes are small, so they are mixed again to spread over all ranges
        self.choice, self.runs = mix(self.choice), tally.distinct(mix(join(chosen, np.uint64)))

    def candidates(self, answers: pa.Table) -> np.ndarray:
        """Which windows have a repeated run."""
        known, _ = tally.answer(answers, 0)
        return known[np.searchsorted(self.runs[0], self.choice)] > 1 if len(known) else np.zeros(0, bool)


def remove_repeats(df: DataFrame, window: int = 35, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_words, n_removed and ``kept`` (the words left, joined by spaces) of every row.

    Null texts have no words; texts shorter than a window are kept whole.
    Repeated rows repeat each other, so both lose their windows.
    """
    dealt, ranges = tally.deal(df, doc_id, text)
    few = ranges // 8 + 1  # chunks send few runs, so eight chunks' worth of them are counted in one place

    def send_runs(docs: pa.Table) -> pa.Table:
        return tally.messages(docs["chunk"][0].as_py(), 0, *Chunk(docs["text"], window).runs, few)

    def send_windows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return tally.messages(0, 1, *tally.distinct(np.zeros(0, np.uint64)), ranges)
        chunk = Chunk(docs["text"], window)
        return tally.messages(docs["chunk"][0].as_py(), 1, *tally.distinct(chunk.keys[chunk.candidates(answers)]), ranges)

    kind = dict(df.dtypes)[doc_id]
    names = ["doc_id", "n_words", "n_removed", "kept"]

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(docs["text"], window)
        maybe = chunk.candidates(answers)
        keys, starts = chunk.keys[maybe], chunk.starts[maybe]
        known, _ = tally.answer(answers, 1)
        repeated = starts[known[np.searchsorted(tally.distinct(keys)[0], keys)] > 1] if len(keys) else starts
        depth = np.zeros(int(chunk.first[-1]) + 1, np.int64)
        np.add.at(depth, repeated, 1)
        np.add.at(depth, repeated + window, -1)
        gone = np.cumsum(depth)[:-1] > 0
        removed, kept = [], []
        for body, low, high in zip(docs["text"], chunk.first.tolist(), chunk.first[1:].tolist(), strict=False):
            words, out = body.as_py().encode().split(), gone[low:high]
            removed.append(int(out.sum()))
            kept.append(b" ".join(w for w, o in zip(words, out.tolist(), strict=True) if not o) if removed[-1] else b" ".join(words))
        columns = [docs["doc_id"], pa.array(np.diff(chunk.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.table(columns, names=names)

    runs = tally.totals(dealt.groupBy("chunk").applyInArrow(send_runs, tally.MESSAGE))
    windows = tally.totals(tally.with_answers(dealt, runs, send_windows, tally.MESSAGE))
    return tally.with_answers(dealt, runs.union(windows), remove, f"doc_id {kind}, n_words long, n_removed long, kept string")
