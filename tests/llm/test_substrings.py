import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from zoneflow.llm import substrings, tally, word_hashes


def brute(texts, window):
    docs = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(d[i : i + window]) for d in docs for i in range(len(d) - window + 1))
    for d in docs:
        gone = set()
        for i in range(len(d) - window + 1):
            if seen[tuple(d[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        yield len(d), len(gone), b" ".join(w for k, w in enumerate(d) if k not in gone).decode()


def texts():
    """Made-up texts that share passages, with odd white space, copies and periodic stretches."""
    pick = random.Random(17)
    words = [f"w{k}" for k in range(30)] + ["é", "a\x00", "a", " "]
    passage = [pick.choice(words) for _ in range(25)]
    for _ in range(150):
        body = [pick.choice(words) for _ in range(pick.choice([0, 5, 12, 40]))]
        if pick.random() < 0.4:
            at = pick.randint(0, len(body))
            body[at:at] = passage[pick.randint(0, 8) :]
        yield pick.choice([" ", "\n", " \t "]).join(body)
    yield from (None, "", "  ", "x " * 60, "y " * 12, "p q " * 9, "copy of all these words that is long enough to count here", "copy of all these words that is long enough to count here")


@pytest.mark.parametrize("window", [3, 8, 11])
def test_equals_brute_force(documents, monkeypatch, window):
    monkeypatch.setattr(tally, "CHUNK_BYTES", 2000)  # several chunks
    rows = [(k, t, None) for k, t in enumerate(texts())]
    found = {r["doc_id"]: tuple(r)[1:] for r in substrings.remove_repeats(documents(rows), window).collect()}
    want = dict(enumerate(brute([t for _, t, _ in rows], window)))
    assert found == want
    assert 0 < sum(w[1] for w in want.values()) < sum(w[0] for w in want.values())


def test_empty_table(documents):
    assert substrings.remove_repeats(documents([])).collect() == []


def test_word_hashes_tell_words_apart():
    column = pa.array(["a b\x00 b", "", " B a ", "ab", "b\n"])
    hashes, first = word_hashes.words_of(column.slice(0))
    assert first.tolist() == [0, 3, 3, 5, 6, 7]
    assert len(np.unique(hashes)) == 5 and hashes[0] == hashes[4] and hashes[2] == hashes[6]
    assert word_hashes.words_of(column, lower=True)[0][3] == hashes[2]
    sliced, first = word_hashes.words_of(column.slice(2, 2))
    assert sliced.tolist() == hashes[3:6].tolist() and first.tolist() == [0, 2, 3]


def test_words_built_to_collide_are_told_apart():
    """Made-up words: letters follow the parity of their place's bits, which makes plain polynomials equal."""
    ups = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    downs = ups.translate(str.maketrans("ab", "ba"))
    words, first = word_hashes.words_of(pa.array([f"{ups} x{ups}x {downs}", f"x{downs}x {ups} ab", "b", "a"]))
    one, wrapped, other, wrapped_other, again, pair, b, a = words.tolist()
    assert one == again and first.tolist() == [0, 3, 6, 7, 8]
    assert len({one, wrapped, other, wrapped_other, pair, a, b}) == 7
