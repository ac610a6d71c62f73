"""Operators applied to a folder of tables, compared with plain versions of what they return."""

import hashlib
import re

import pytest
import xxhash

from tests.llm.texts import documents, prose
from trendlens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up texts: copies, near copies, shared passages and odd ones."""
    path = tmp_path_factory.mktemp("tables")
    shared = prose(40, 99)
    texts = {i: prose(60, i) for i in range(20)}
    texts |= {i: f"{prose(15, i)} {shared} {prose(15, i + 1)}" for i in range(20, 30)}
    texts |= {30: texts[3], 31: texts[3].upper(), 32: prose(900, 7), 34: "", 35: None, 36: " \n", 37: "one", 38: "x " * 3000}
    texts[33] = texts[32] + " end"
    documents(spark, list(texts.values()), list(texts)).write.parquet(f"{path}/documents.parquet")
    return str(path), {i: t or "" for i, t in texts.items()}


def test_repeated_passages(spark, folder):
    path, texts = folder
    first, want = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        windows = [tuple(words[at : at + 13]) for at in range(len(words) - 12)]
        gone = {at + n for at, window in enumerate(windows) if first.setdefault(window, i) < i for n in range(13)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = queries.repeated_passages(spark, path).collect()
    assert len(got) == len(want) and {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
    assert sum(n > 0 for _, n, _ in want.values()) >= 11


def test_near_duplicate_documents(spark, folder):
    path, texts = folder
    prints = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    got = queries.near_duplicate_documents(spark, path).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert group[31] == 3 and group[36] == 34
