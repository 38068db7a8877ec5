"""Severity of toxic language by cumulative-link ordinal regression.

Words and word beginnings are hashed sparse features.  One weight vector is
shared by all thresholds between neighbouring severity grades; the result is
the expected grade.  Scoring runs where the texts are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import PUNCTUATION, Words, text_slices

#: Labelled documents that the model is fitted on at most, spread by hash.
TRAINING_ROWS = 8000
#: Beginnings of words, in bytes, that count as features beside whole words:
#: they catch inflected forms.
STEMS = (4, 5, 6)
GRADES = 4  # 0 clean, 1 mild, 2 strong, 3 severe
FEATURES = 4096
#: A feature is used when it is this clearly tied to toxic documents.
LEAST_Z = 4.0


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of each word and word beginning, in no order."""
    words = Words(texts, PUNCTUATION)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    found = [words.hashes]
    docs = [doc]
    for n in STEMS:
        long = words.stops - words.starts >= n
        starts = words.starts[long]
        found.append(words.spans(starts, starts + n) + np.uint64(1))
        docs.append(doc[long])
    return np.concatenate(docs), np.concatenate(found)


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(weights . x - thresholds[k])."""
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (document, position in terms) of the model's features."""
        doc, found = features_of(texts)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        own = self.terms[at] == found
        pairs = np.unique(doc[own] * len(self.terms) + at[own])
        return pairs // len(self.terms), pairs % len(self.terms)

    def above(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) per document and threshold."""
        if not len(self.terms):
            total = np.zeros(len(texts))
        else:
            doc, at = self.hits(texts)
            total = np.bincount(doc, self.weights[at], len(texts))
        return _sigmoid(total[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _uses(texts: pa.Array, toxic: np.ndarray, together: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features, and how many toxic documents and how many in all hold
    each.  Features are added up a few documents at a time to save memory."""
    terms, bad, held = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    for start in range(0, len(texts), together):
        parts = [np.unique(features_of(texts.slice(i, 1))[1]) for i in range(start, min(start + together, len(texts)))]
        is_bad = np.repeat(toxic[start:start + together].astype(float), [len(p) for p in parts])
        terms, at = np.unique(np.concatenate([terms, *parts]), return_inverse=True)
        bad = np.bincount(at, np.concatenate([bad, is_bad]), len(terms))
        held = np.bincount(at, np.concatenate([held, np.ones(len(is_bad))]), len(terms))
    return terms, bad, held


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 400) -> OrdinalModel:
    """Fit on whole labelled texts.  Toxic documents are graded by how many
    different features of toxic language they hold."""
    terms, bad, all_docs = _uses(texts, toxic)
    rate = toxic.mean() if len(toxic) else 0.0
    z = (bad - all_docs * rate) / np.sqrt(np.maximum(all_docs * rate * (1 - rate), 1e-9))
    # Words that clean documents use as well say little, however frequent.
    chosen = np.flatnonzero((z >= LEAST_Z) & (bad >= 3) & (bad >= 0.8 * all_docs))
    chosen = np.sort(chosen[np.argsort(-z[chosen], kind="stable")[:FEATURES]])
    model = OrdinalModel(terms[chosen], np.zeros(len(chosen)), np.arange(GRADES - 1) + 2.0)
    if not len(chosen):
        return model
    hits = [model.hits(texts.slice(i, 1))[1] for i in range(len(texts))]
    doc, at = np.repeat(np.arange(len(texts)), [len(h) for h in hits]), np.concatenate(hits)
    held = np.bincount(doc, minlength=len(toxic))
    grade = np.where(toxic == 1, 1 + (held > 4) + (held > 12), 0)
    over = (grade[:, None] > np.arange(GRADES - 1)[None, :]).astype(float)
    square = [np.full(len(chosen), 1e-6), np.full(GRADES - 1, 1e-6)]
    for _ in range(steps):
        total = np.bincount(doc, model.weights[at], len(toxic))
        miss = _sigmoid(total[:, None] - model.thresholds[None, :]) - over
        slope = np.bincount(at, miss.sum(1)[doc], len(chosen)) / len(toxic) + 1e-5 * model.weights
        lift = -miss.mean(0)
        for s, g in zip(square, (slope, lift)):
            s += g * g
        model.weights -= 0.2 * slope / np.sqrt(square[0])
        model.thresholds = np.sort(model.thresholds - 0.2 * lift / np.sqrt(square[1]))
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` labelled documents (labels: doc_id, toxic)."""
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64))


def toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Expected severity (0 clean to 3 severe) of every document and whether
    it is toxic: more likely than not above grade 0.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or
    empty text is clean; repeated rows are scored each; an empty table gives
    no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            above = shared.value.above(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)],
                ["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, severity double, toxic boolean")


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` without the toxic documents, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(shared.value.above(part.column("text"))[:, 0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)
