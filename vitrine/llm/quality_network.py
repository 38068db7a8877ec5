"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters of five bytes slide over the whole text.  Their responses are
averaged in overlapping chunks, the strongest chunk of each filter counts for
the document, and a logistic unit turns these maxima into one probability.  A
further plane measures per chunk how far its bytes repeat those shortly
before, which no fixed filter can see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import text_slices, utf8_bytes

#: Labelled documents that the network is trained on at most, spread by hash.
TRAINING_ROWS = 4000
FILTERS, WIDTH = 8, 5
#: Chunks are two neighbouring blocks, so each overlaps the next by half.
BLOCK = 32
LAGS = range(2, 33)
EPOCHS, BATCH = 8, 32


class ByteNetwork:
    """Filter tables hold a response per offset, byte and filter; byte 0 stands
    for padding and never responds."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.tables[:, 0] = 0
        self.dense = np.concatenate([rng.normal(0, 0.3, FILTERS), [-4.0, 2.0]])  # filters, echo, constant

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Padded bytes, responses per byte, features per chunk, and the first
        block of each text."""
        raw, ends = utf8_bytes(texts)
        sizes = np.diff(ends)
        blocks = np.maximum(-(-sizes // BLOCK), 1)
        first = np.concatenate([[0], np.cumsum(blocks)])
        data = np.zeros(first[-1] * BLOCK + WIDTH, np.uint8)
        data[np.arange(len(raw)) + np.repeat(first[:-1] * BLOCK - ends[:-1], sizes)] = raw
        n = len(data) - WIDTH
        response = self.tables[0][data[:n]]
        for k in range(1, WIDTH):
            response += self.tables[k][data[k:n + k]]
        np.maximum(response, 0, out=response)
        sums = response.reshape(-1, BLOCK, FILTERS).sum(1)
        echo = np.zeros(len(sums), np.float32)
        solid = data[:n] != 0
        for lag in LAGS:
            same = np.zeros(n, np.uint8)
            same[lag:] = (data[lag:n] == data[:n - lag]) & solid[lag:]
            np.maximum(echo, same.reshape(-1, BLOCK).sum(1, dtype=np.uint8), out=echo)
        features = np.column_stack([sums, echo])
        joined = features.copy()
        joined[:-1] += features[1:]
        last = first[1:] - 1
        joined[last] = features[last] * np.where(blocks == 1, 2, 1)[:, None]
        return data, response, joined / (2 * BLOCK), first

    def _pool(self, chunks: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.column_stack([np.maximum.reduceat(chunks, first[:-1]), np.ones(len(first) - 1)])

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each text."""
        if not len(texts):
            return np.zeros(0)
        _, _, chunks, first = self._chunks(texts)
        return _sigmoid(self._pool(chunks, first) @ self.dense)

    def train(self, texts: pa.Array, good: np.ndarray, epochs: int = EPOCHS, rate: float = 0.03) -> None:
        """Adam on the log loss.  Only the strongest chunk of a filter passes
        its gradient on."""
        rng = np.random.default_rng(2)
        weights = [self.tables, self.dense]
        moments = [[np.zeros_like(w, np.float64) for w in weights] for _ in range(2)]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                data, response, chunks, first = self._chunks(texts.take(pa.array(rows)))
                pooled = self._pool(chunks, first)
                miss = (_sigmoid(pooled @ self.dense) - good[rows]) / len(rows)
                slopes = [np.zeros_like(self.tables), pooled.T @ miss + 1e-4 * self.dense]
                for f in range(FILTERS):
                    best = np.array([a + chunks[a:b, f].argmax() for a, b in zip(first[:-1], first[1:])])
                    place = np.minimum(best[:, None] * BLOCK + np.arange(2 * BLOCK), len(response) - 1)
                    on = (response[place, f] > 0) * (miss * self.dense[f] / (2 * BLOCK))[:, None]
                    for k in range(WIDTH):
                        slopes[0][k, :, f] += np.bincount(data[place + k].ravel(), on.ravel(), 256)
                slopes[0][:, 0] = 0
                step += 1
                for w, g, m, v in zip(weights, slopes, *moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(w.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_network(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork:
    """Train on at most ``rows`` labelled documents (labels: doc_id, quality)."""
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    network = ByteNetwork()
    network.train(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(np.float64))
    return network


def quality_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Probability of good quality of every whole text: doc_id and score.

    ``docs`` needs doc_id and text; other columns are ignored.  A null counts
    as an empty text, which gets a score too; repeated rows are scored each;
    an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, slice_bytes=256 << 10):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.predict(part.column("text")))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
