import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from zoneflow.llm import bpe, jobs


@pytest.fixture(scope="module")
def tokenizer_json():
    return jobs.tokenizer_json()


def texts():
    """Made-up texts: odd characters, control strings, long stretches without spaces."""
    pick = random.Random(3)
    yield from (None, "", " ", "\n\n  \t x", "a b", "it's <|endoftext|> so", "日本語テキスト" * 40, " " * 300, "=" * 500, "\x00�")
    for alphabet in ("thinger", "ab \n", "é日!' 1s", "<|endoftext|> a"):
        for size in (40, 900, 5000):
            yield "".join(pick.choice(alphabet) for _ in range(size))


@pytest.mark.parametrize("leaf", [8, 64, bpe.LEAF_CHARS])
def test_ids_equal_the_library_and_decode_to_the_text(spark, tokenizer_json, leaf):
    rows = [(k, t, "own") for k, t in enumerate(texts())] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, TOKEN_IDS string")
    encoded = bpe.encode(df, tokenizer_json, leaf_chars=leaf)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    whole = Tokenizer.from_str(tokenizer_json)
    found = bpe.decode(encoded, tokenizer_json).collect()
    assert len(found) == len(rows)
    for row in found:
        text = row["text"] or ""
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == want
        assert row["decoded"] == whole.decode(want, skip_special_tokens=False) == text


def test_empty_table(spark, tokenizer_json):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(df, tokenizer_json), tokenizer_json).collect() == []


def test_word_is_joined_exactly_at_any_depth(tokenizer_json):
    small = bpe.Encoder(tokenizer_json, leaf_chars=4)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(5)
    for _ in range(200):
        word = "".join(pick.choice("ationhers") for _ in range(pick.randint(1, 300)))
        assert small.encode_word(word).tolist() == whole.encode(word, add_special_tokens=False).ids
