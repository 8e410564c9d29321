"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-case words and of their first letters, which stand
for all forms of a stem; each is hashed to a number. The model has a
weight and a short vector for each term; the score adds the weights and, for each pair
of terms in the text, the product of their vectors. Pairs that are toxic only together,
such as an insult and a group's name, thus count without a weight for every pair.

The model is fitted on a bounded sample of the labelled rows (``SAMPLE_ROWS`` of each
class, chosen by a hash of the id). Terms enter it whose share differs clearly between
the classes. Terms that are equally common in both may still tell them apart together, so
pairs of terms are then looked for in the texts that the model does not explain, and it is
fitted again with those found. Chance words of mislabelled texts stay out. Scoring reads
all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import slices, table

TERM_BUCKETS = 1 << 22
SAMPLE_ROWS = 6000
STEM_CHARS = (5, 7)
FACTORS = 4
WORD = re.compile(r"\w+")


def terms_of(word: str) -> set[int]:
    """The hashed word and, for longer ones, its hashed beginnings."""
    forms = [word, *(word[:n] + "*" for n in STEM_CHARS if len(word) > n)]
    return {zlib.crc32(form.encode()) % TERM_BUCKETS for form in forms}


def terms(text: str | None) -> list[int]:
    return sorted(set().union(*map(terms_of, set(WORD.findall((text or "").lower())))))


@dataclass
class FactorizationMachine:
    terms: dict[int, int] = field(default_factory=dict)  # hashed term -> row of the weights
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, FACTORS)))

    def score(self, rows: list[int]) -> float:
        """Probability that a text with these terms (rows of the weights) is toxic."""
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))


def _telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> list[int]:
    """Terms whose share differs between the classes by over four standard errors, the clearest first."""
    found, at = np.unique(np.concatenate(texts), return_inverse=True)
    of_toxic = np.repeat(toxic, [len(t) for t in texts])
    n1, n0 = toxic.sum(), (~toxic).sum()
    with_toxic = np.bincount(at[of_toxic], minlength=len(found)) / n1
    with_clean = np.bincount(at[~of_toxic], minlength=len(found)) / n0
    share = (with_toxic * n1 + with_clean * n0) / (n1 + n0)
    z = np.abs(with_toxic - with_clean) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
    order = np.argsort(-z, kind="stable")
    return found[order[z[order] > 4]].tolist()


def _terms_telling_together(texts: list[np.ndarray], errors: np.ndarray, least_share: float = 0.01, block: int = 1000) -> list[int]:
    """Terms with a partner such that the errors of the texts with both lie over eight standard errors from zero.

    Such a pair is in 64 texts at least. Terms in less than ``least_share`` of the texts
    are left out. Pairs are summed a block of terms at a time, which bounds memory.
    """
    if not texts:
        return []
    found, at = np.unique(np.concatenate(texts), return_inverse=True)
    counts = np.bincount(at, minlength=len(found))
    common = np.flatnonzero(counts >= max(64, least_share * len(texts)))
    starts = np.cumsum(counts) - counts
    holders = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[np.argsort(at, kind="stable")]
    errors = (errors / np.abs(errors).max()).astype(np.float32)[:, None]

    def columns(first: int) -> np.ndarray:
        held = np.zeros((len(texts), len(common[first:first + block])), np.float32)
        for i, term in enumerate(common[first:first + block]):
            held[holders[starts[term]:starts[term] + counts[term]], i] = 1
        return held

    telling = np.zeros(len(common), bool)
    for first in range(0, len(common), block):
        left = columns(first)
        for second in range(first, len(common), block):
            right = left if second == first else columns(second)
            clear = np.abs((left * errors).T @ right) > 8 * np.sqrt((left * errors ** 2).T @ right) + 1e-6
            if second == first:
                np.fill_diagonal(clear, False)
            telling[first:first + block] |= clear.any(axis=1)
            telling[second:second + block] |= clear.any(axis=0)
    return found[common[telling]].tolist()


def _sums(values: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values[at]`` over each stretch of ``at``, given where the stretches end."""
    starts = np.concatenate(([0], ends[:-1]))
    out = np.zeros((len(ends), *values.shape[1:]))
    some = ends > starts
    if some.any():
        out[some] = np.add.reduceat(values[at], starts[some], axis=0)
    return out


def fit(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float, steps: int = 300) -> FactorizationMachine:
    """Fit on the whole sample; classes weigh as in all labelled rows."""
    if not toxic.any() or toxic.all():
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        return FactorizationMachine(bias=float(np.log(share / (1 - share))))
    weight = np.where(toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean())) / len(texts)
    alone = _telling_terms(texts, toxic)
    model, missed = _fit_terms(texts, toxic, weight, alone, steps)
    open_cases = np.flatnonzero(np.abs(missed) > 0.1)
    together = _terms_telling_together([texts[i] for i in open_cases], (weight * missed)[open_cases])
    if set(together) <= set(alone):
        return model
    return _fit_terms(texts, toxic, weight, list(dict.fromkeys(alone + together)), steps)[0]


def _fit_terms(
    texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray, entering: list[int], steps: int, rate: float = 0.05, decay: float = 1e-3,
) -> tuple[FactorizationMachine, np.ndarray]:
    """The model over the entering terms, by gradient steps, and what its probabilities miss in each text."""
    chosen = {t: i for i, t in enumerate(entering)}
    # Only the terms that a text has are stored, so their number needs no limit.
    held = [[chosen[t] for t in found.tolist() if t in chosen] for found in texts]
    lengths = np.array([len(found) for found in held])
    columns = np.array([i for found in held for i in found], np.int64)
    by_term = np.argsort(columns, kind="stable")
    rows = np.repeat(np.arange(len(texts)), lengths)[by_term]
    text_ends, term_ends = np.cumsum(lengths), np.cumsum(np.bincount(columns, minlength=len(chosen)))

    def of_texts(values: np.ndarray) -> np.ndarray:
        return _sums(values, columns, text_ends)

    def of_terms(values: np.ndarray) -> np.ndarray:
        return _sums(values, rows, term_ends)

    start = np.random.default_rng(0)
    p = [np.zeros(1), np.zeros(len(chosen)), start.normal(0, 0.01, (len(chosen), FACTORS))]
    m, s = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, steps + 1):
        bias, w, v = p
        sums = of_texts(v)
        margin = bias + of_texts(w) + 0.5 * ((sums ** 2).sum(axis=1) - of_texts((v ** 2).sum(axis=1)))
        missed = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        error = weight * missed
        shared = of_terms(error)
        slopes = [error.sum(keepdims=True), shared + 1e-5 * w,
                  of_terms(error[:, None] * sums) - shared[:, None] * v + decay * v]
        for i, slope in enumerate(slopes):
            m[i] = 0.9 * m[i] + 0.1 * slope
            s[i] = 0.99 * s[i] + 0.01 * slope ** 2
            p[i] = p[i] - rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(s[i] / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(chosen, float(p[0][0]), p[1], p[2]), missed


def held_out(key: Column) -> Column:
    """One row in five, by the CRC-32 of the key as text; a NULL key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on labelled documents that are not held out."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    picked = [usable.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              for side in (F.col("toxic"), ~F.col("toxic"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text) for _, texts in slices(batch.column(2)) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))],
                                             names=["doc_id", "toxic", "terms"])

    # At most twice sample_rows narrow rows are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # An id that many rows repeat counts once, so the sample stays within its bound.
    rows = sample.select("doc_id", "toxic", "text").mapInArrow(
        run, f"doc_id {kind}, toxic boolean, terms array<int>").dropDuplicates(["doc_id"]).toArrow()
    toxic = np.array(rows["toxic"].to_pylist(), bool)
    texts = [np.array(found, np.int64) for found in rows["terms"].to_pylist()]
    total = sum(counts.values())
    return fit(texts, toxic, counts.get(True, 0) / total if total else 0.0)


class _Lookup(dict):
    """Word to its rows in the model; bounded, as corpora never run out of new words."""

    def __init__(self, rows: dict[int, int]) -> None:
        super().__init__()
        self._rows = rows

    def __missing__(self, word: str) -> tuple[int, ...]:
        rows = tuple(sorted(self._rows[t] for t in terms_of(word) if t in self._rows))
        if len(self) < 500_000:
            self[word] = rows
        return rows


def score_texts(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; NULL and empty texts score as texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = _Lookup(model.terms)
        known: dict[tuple, float] = {}
        for batch in batches:
            scores = []
            for _, texts in slices(batch.column(1)):
                for text in texts:
                    rows = set(map(rows_of.__getitem__, set(WORD.findall((text or "").lower()))))
                    found = tuple(sorted(set().union(*rows)))
                    if found not in known:
                        known[found] = model.score(list(found))
                    scores.append(known[found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels table."""
    docs = table(spark, tables_dir, "documents")
    return score_texts(docs, train(docs, table(spark, tables_dir, "labels")))
