"""The encoder against the tokenizers library, and the round trip."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import documents, prose
from trendlens.llm.bpe import decode_texts, encode_texts, encoder, read_vocabulary

TEXTS = [
    "", " ", "Hello, World! it's we'll 12345 items", "naïve café ÉCOLE ΑΣ Σ İstanbul ß ﬁ", "é <|endoftext|> a<|startoftext|>b <|endoftext",
    "日本語 emoji 👩‍👩‍👧 ​ \u0085x\x1cy\x00z", "a" * 3000, "the " * 400, "!?!?--__==" * 30, "</w> w</w>", "thththterererere ouanedin", "²³½Ⅷ٣ ǅ",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def same(library, text):
    codec = encoder(read_vocabulary())
    want = library.encode(text, add_special_tokens=False).ids
    got = codec.encode(text)
    assert np.frombuffer(got, dtype="<u4").tolist() == want
    assert codec.decode(got) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(alphabet="aehinorst'- ", max_size=60), st.text(alphabet="éèüßñ thing", max_size=40)))
def test_any_text(library, text):
    same(library, text)


def test_tables(spark, library):
    texts = [*TEXTS, None, prose(2000, 4)]
    df = documents(spark, texts, [*range(len(texts) - 2), 3, None]).selectExpr("*", "1 AS ids", "2 AS n_tokens")
    vocabulary = read_vocabulary()
    got = decode_texts(encode_texts(df, vocabulary), vocabulary).collect()
    want = []
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((len(ids), np.array(ids, dtype="<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert sorted((r.n_tokens, bytes(r.ids), r.decoded) for r in got) == sorted(want)
    assert encode_texts(documents(spark, []), vocabulary).collect() == []
