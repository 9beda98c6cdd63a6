import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zoneflow.llm import language_model, tally


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def texts():
    """Made-up sentences in which each word suggests the next."""
    pick = random.Random(19)
    for _ in range(600):
        at, out = pick.randint(0, 40), []
        for _ in range(pick.randint(0, 60)):
            out.append(f"W{at}" if pick.random() < 0.9 else f"rare{pick.randint(0, 900)}")
            at = (at * 3 + pick.choice([1, 1, 1, 2])) % 41
        yield " ".join(out)
    yield from (None, "", " \n", "é É Z", "é É Z")


def test_counts_are_exact_and_pairs_help_on_held_out_texts(documents, monkeypatch):
    monkeypatch.setattr(tally, "CHUNK_BYTES", 20_000)  # several chunks
    rows = [(k, t, None) for k, t in enumerate(texts())]
    learn = F.col("doc_id") % 5 != 0
    found = {r["doc_id"]: r for r in language_model.score(documents(rows), learn).collect()}
    counts = Counter(t for k, text, _ in rows if k % 5 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for k, text, _ in rows:
        own, got = tokens(text), found[k]
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert got["base_score"] == pytest.approx(base)
        assert got["score"] < 0
    held = [found[k] for k in range(0, len(rows), 5)]
    size = sum(r["n_tokens"] for r in held)
    single = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for k in range(0, len(rows), 5) for t in tokens(rows[k][1]))
    assert sum(r["score"] for r in held) / size > single / size + 0.3


def test_base_probabilities_sum_to_one(documents):
    """Those of all known tokens and of one unknown word."""
    rows = [(1, "a b a", None), (2, "a", None), (3, "b", None), (4, "x", None), (5, "", None)]
    found = {r["doc_id"]: r["base_score"] for r in language_model.score(documents(rows), F.col("doc_id") == 1).collect()}
    end = 10 ** found[5]
    assert end + sum(10 ** found[k] / end for k in (2, 3, 4)) == pytest.approx(1)


def test_probabilities_of_a_context_sum_to_one(documents):
    """All continuations of a text's start, unknown words as one, share the probability of one."""
    rows = [(k, t, None) for k, t in enumerate(["a b", "a b", "a c", "b a"])]
    counted = language_model.count(documents(rows), F.lit(True)).cache()
    weights = language_model.learn_weights(counted)
    single = {"a": 4, "b": 3, "c": 1, "end": 4}
    pair = {"a": 3, "b": 1, "c": 0, "end": 0}  # after the start
    mixture = weights.mixture[language_model.bucket(language_model.np.array([4]))[0]]
    p = [mixture[0] * pair[t] / 4 + mixture[1] * single[t] / 12 + mixture[2] / 5 for t in single]
    assert weights.tokens == 12 and weights.distinct == 4
    assert sum(p) + mixture[2] / 5 == pytest.approx(1)


def test_no_training_rows_and_empty_table(documents):
    df = documents([(1, "a b", None), (None, None, None)])
    assert [r["train_tokens"] for r in language_model.score(df, F.lit(False)).collect()] == [0, 0]
    assert language_model.score(df.limit(0), F.lit(True)).collect() == []
