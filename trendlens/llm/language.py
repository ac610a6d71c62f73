"""Language identification by averaged embeddings of hashed subwords under a linear softmax.

Every run of 2, 3 and 4 bytes of a lower-cased text is hashed to a bucket.  A
text is the mean of its buckets' embeddings, and a linear softmax turns that
into language probabilities.  Both layers are trained by stochastic gradient
descent.  For prediction they fold into one table of scores per bucket, so a
text costs a count of its buckets and one product.

Confidence is calibrated on labelled texts that training doesn't see: a
temperature scales the scores, and a threshold is set that nearly all of these
texts pass.  Texts below it are in no learned language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.samples import sample_per_class
from trendlens.llm.words import BYTE_VALUES, LOWER, mix, rolling, slices, text_buffer

RUNS = (2, 3, 4)
BUCKET_BITS = 14
UNKNOWN = "und"


def subword_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row of a text column, how many of its byte runs fall into each bucket."""
    data, offsets = text_buffer(column)
    values = BYTE_VALUES[LOWER[data]]
    runs = [(rolling(values, length) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for length in RUNS]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield sum(np.bincount(run[start : max(start, end - length + 1)], minlength=1 << BUCKET_BITS) for run, length in zip(runs, RUNS))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the score table (buckets x languages, already scaled) and the score that a known language reaches."""

    languages: tuple[str, ...]
    table: np.ndarray
    threshold: float


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        buckets, shares = [], []
        for counts in subword_counts(batch.column("text")):
            buckets.append(np.flatnonzero(counts))
            shares.append(counts[buckets[-1]] / max(1, counts.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))],
            names=["lang", "buckets", "shares"])


def softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def train_language_model(labelled: DataFrame, per_language: int = 600, most: int = 12_000, width: int = 16, epochs: int = 4,
                         rate: float = 20.0, lost_share: float = 0.002, seed: int = 7) -> LanguageModel:
    """Fit on columns ``doc_id``, ``text`` and ``lang``.

    About ``per_language`` texts of each language are used at most, and ``most``
    of all languages together, chosen by a hash of their id.  Each reaches the
    driver as shares of at most 2^14 buckets.  A fifth of them is kept for
    calibration; ``lost_share`` of it may fall below the threshold.  Rows without
    language or letters are left out; without any row the model knows no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    known = labelled.select("lang").distinct().count()
    chosen = sample_per_class(labelled, "lang", ["doc_id"], min(per_language, most // max(1, known)))
    rows = chosen.select("lang", "text").mapInArrow(_bags, "lang string, buckets array<int>, shares array<double>").toArrow()
    names = rows["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, max(1, len(languages))))
    if not languages:
        return LanguageModel((), embeddings, 1.0)
    texts = sorted(((languages.index(name), b.values.to_numpy(), s.values.to_numpy())
                    for name, b, s in zip(names, rows["buckets"], rows["shares"])), key=lambda x: (x[0], len(x[1]), x[1].tobytes()))
    order = rng.permutation(len(texts))
    kept, trained = np.split(order, [len(texts) // 5])
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, width))
    weights = np.zeros((width, len(languages)))
    balance = len(texts) / len(languages) / np.maximum(1, np.bincount([t[0] for t in texts], minlength=len(languages)))
    for epoch in range(epochs):
        for at, i in enumerate(rng.permutation(trained)):
            label, buckets, shares = texts[i]
            step = rate * balance[label] * (1 - (epoch + at / len(trained)) / epochs)
            hidden = shares @ embeddings[buckets]
            wrong = softmax(hidden @ weights)
            wrong[label] -= 1
            back = weights @ wrong
            weights -= 0.05 * step * np.outer(hidden, wrong)
            embeddings[buckets] -= step * shares[:, None] * back
    table = embeddings @ weights
    held = kept if len(kept) else order
    scores = np.array([texts[i][2] @ table[texts[i][1]] for i in held])
    labels = np.array([texts[i][0] for i in held])
    heats = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(scores * h)[np.arange(len(held)), labels] + 1e-12).mean() for h in heats]
    scale = heats[int(np.argmin(loss))]
    threshold = float(np.quantile(softmax(scores * scale).max(axis=1), lost_share, method="lower"))
    return LanguageModel(languages, table * scale, threshold)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (its probability) and ``accepted`` (whether that reaches the threshold).

    Null texts and texts without a letter are ``und`` with score 0 and not
    accepted; so is every text if the model knows no language.
    """
    names = np.array(model.languages or (UNKNOWN,), dtype=object)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pa.Array, letters: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
        scores = [row @ model.table / max(1, row.sum()) for part in parts for row in subword_counts(part.column("text"))]
        chances = softmax(np.array(scores).reshape(len(texts), len(names)))
        known = letters.to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
        best = np.where(known, chances.max(axis=1), 0.0)
        found = pa.array(np.where(known, names[chances.argmax(axis=1)], UNKNOWN), pa.string())
        return pa.StructArray.from_arrays([found, pa.array(best), pa.array(known & (best >= model.threshold))],
                                          names=["lang_pred", "score", "accepted"])

    return identify(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred``, ``score`` and ``accepted``, one row per input row.

    Only ``doc_id`` and ``text`` are read; repeated rows and null ids stay.
    """
    return docs.select("doc_id", language(F.col("text"), model).alias("found")).select("doc_id", "found.*")
