"""Removal of repeated passages against a brute-force version on invented texts."""

import re

import pytest

from tests.llm.texts import documents, prose
from trendlens.llm.passages import remove_repeated_passages


def brute_force(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for at in range(len(w) - window + 1):
            key = tuple(w[at : at + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - window + 1):
            if i is not None and first[tuple(w[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def texts():
    shared, tail = prose(60, 1), prose(20, 2)
    return [
        prose(80, 3) + shared, shared + prose(40, 4), prose(10, 5) + shared + prose(10, 6) + tail, tail, tail,
        None, "", " \n\t", "one", "a " * 500, "b a " * 40 + "a " * 30, prose(12, 1), prose(13, 1), prose(3000, 9),
        prose(5, 8) + prose(3000, 9), " no break é " * 20, "é " * 12 + " no break é " * 8,
        *[shared] * 5, *[shared + f"end{i}" for i in range(5)],
    ]


@pytest.mark.parametrize("window", [2, 13])
def test_matches_brute_force(spark, window):
    rows = list(enumerate(texts())) + [(None, prose(60, 1))]
    df = documents(spark, [t for _, t in rows], [i for i, _ in rows]).repartition(3)
    got = [(r.row.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, window).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, window), key=str)


def test_repeated_ids_and_other_columns(spark):
    text = prose(30, 1)
    df = documents(spark, [text, text, text, prose(30, 2)], [4, 7, 7, 7]).selectExpr("*", "1 AS key", "2 AS copy", "3 AS row", "4 AS kept_text")
    got = remove_repeated_passages(df)
    assert got.schema["row"].dataType.names == [c for c in df.columns if c != "text"]
    assert sorted((r.row.doc_id, r.n_removed, r.row.key, r.row.kept_text) for r in got.collect()) == [
        (4, 0, 1, 4), (7, 0, 1, 4), (7, 30, 1, 4), (7, 30, 1, 4)]


def test_texts_that_lose_nothing_can_keep_their_spacing(spark):
    text = prose(30, 1)
    got = remove_repeated_passages(documents(spark, [text, text + " x", " a\n b", None]), spacing=True).collect()
    assert sorted((r.row.doc_id, r.kept_text) for r in got) == [(0, text), (1, "x"), (2, " a\n b"), (3, None)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
