"""The byte-level encoder against the tiktoken library, and the round trip."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, prose
from trendlens.llm.byte_bpe import PATTERN, PerfectHash, decode_bytes, encode_bytes, encoder, read_ranks, split_pattern

TEXTS = [
    "", " ", "Hello, World! it's we'll 12345 items", "naïve café ÉCOLE ΑΣ İstanbul ß ﬁ  \n\n x", "<|endoftext|>", "日本語 emoji 👩‍👩‍👧 ​ \u0085x\x1cy\x00z",
    "a" * 30_000, "ab" * 5000, "the " * 400, "!?!?--__==" * 30, "a   b", "   x", "  x", "x \n y", "x \n  y", "x  ", "x\n ", "\n  x", " \u00a0 x", " \t \n" * 500 + "x", "²³½Ⅷ٣ ǅ",
]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def same(library, text):
    codec = encoder(read_ranks(), split_pattern())
    got = codec.encode(text)
    assert np.frombuffer(got, dtype="<u4").tolist() == library.encode_ordinary(text)
    assert codec.decode(got) == text.encode()


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(alphabet="aehinorst'- \n", max_size=60), st.text(alphabet="a \n\u00a0", max_size=12), st.text(alphabet="éèüßñ thing", max_size=40)))
def test_any_text(library, text):
    same(library, text)


def test_every_character(library):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    random.Random(1).shuffle(every)
    for at in range(0, len(every), 20_000):
        same(library, " a".join(every[at : at + 20_000]))


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_perfect_hash_fills_its_table(size):
    items = {str(i).encode(): i for i in range(size)}
    table = PerfectHash(items)
    assert sorted(table.places) == sorted(items.items())
    assert [table.get(key) for key in items] == list(range(size)) and table.get(b"x") is None


def test_tables(spark, library):
    texts = [*TEXTS, None, prose(2000, 4)]
    df = documents(spark, texts, [*range(len(texts) - 2), 3, None]).selectExpr("*", "1 AS ids", "2 AS n_tokens")
    got = decode_bytes(encode_bytes(df, read_ranks()), read_ranks()).collect()
    want = []
    for text in texts:
        ids = library.encode_ordinary(text or "")
        want.append((len(ids), np.array(ids, dtype="<u4").tobytes(), (text or "").encode()))
    assert sorted((r.n_tokens, bytes(r.ids), bytes(r.decoded)) for r in got) == sorted(want)
    assert encode_bytes(documents(spark, []), read_ranks()).collect() == []
