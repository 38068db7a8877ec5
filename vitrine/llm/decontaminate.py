"""Training documents that hold test items.

The questions of test items form a BM25 inverted index whose terms are pairs of neighbouring
words: single words are shared by so many texts that they rule out few
passages.  Every passage of every document is a
query against it; block-max WAND skips all postings that cannot bring an item
to the threshold.  What it retrieves is verified: the item's question and its
answer must both stand in the document, together or apart.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import PUNCTUATION, Words, text_slices, word_runs

#: Items in one index.  More items make more indexes, each searched by all
#: documents, so what a task holds does not grow with the test set.
ITEMS_PER_INDEX = 20_000
#: Questions are indexed in parts of this many words, and passages of twice as
#: many begin at every multiple of it, so each part lies whole in a passage.
PART_WORDS = 64
#: Share of its highest possible score that a part needs to be retrieved.
RETRIEVE = 0.6
RUN_WORDS = 5
LEAST_QUESTION, LEAST_ANSWER = 0.8, 0.5
BLOCK = 64
K1, B = 1.2, 0.75


class ItemIndex:
    """BM25 postings of question parts, each score divided by the part's highest."""

    def __init__(self, items: list[tuple[int, str]]):
        words = Words(pa.array([text for _, text in items], pa.string()), PUNCTUATION)
        self.items = []
        self.parts: list[int] = []
        bags = []
        for k, (item_id, text) in enumerate(items):
            own = words.hashes[words.offsets[k]:words.offsets[k + 1]]
            answer = Words(pa.array([_answer(text)]), PUNCTUATION).hashes
            answer_at = len(own) - len(answer)
            self.items.append((item_id, own, answer_at))
            # The answer may stand far from its question.  It is searched for
            # only if the question has no pair of words.
            sought = own[:answer_at] if answer_at > 1 else own[answer_at:] if len(answer) > 1 else own
            for at in range(0, len(sought), PART_WORDS):
                pairs = word_runs(sought[at:at + PART_WORDS], 2)
                if len(pairs) and (at == 0 or len(pairs) >= RUN_WORDS):
                    self.parts.append(k)
                    bags.append(np.unique(pairs, return_counts=True))
        mean = np.mean([c.sum() for _, c in bags]) if bags else 1.0
        found = np.unique(np.concatenate([t for t, _ in bags]), return_counts=True) if bags else (np.zeros(0, np.uint64),) * 2
        self.terms, held = found
        idf = np.log1p((len(bags) - held + 0.5) / (held + 0.5))
        postings = defaultdict(list)
        for part, (terms, counts) in enumerate(bags):
            at = np.searchsorted(self.terms, terms)
            score = idf[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean))
            for t, s in zip(at.tolist(), (score / score.sum()).tolist()):
                postings[t].append((part, s))
        self.postings = [([p for p, _ in postings[t]], [s for _, s in postings[t]]) for t in range(len(self.terms))]
        self.blocks = [[max(s[i:i + BLOCK]) for i in range(0, len(s), BLOCK)] for _, s in self.postings]
        self.most = np.array([max(b) for b in self.blocks]) if self.blocks else np.zeros(0)

    def term_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word pair in the index, -1 for pairs no item has."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def search(self, terms: list[int], least: float) -> list[int]:
        """All parts that score at least ``least`` for these distinct terms."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # part, position, term
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (part, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = part
                    break
            if pivot is None:
                break
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            # The blocks that would hold the pivot bound its score more closely.
            bound, ends = 0.0, []
            for _, at, t in cursors[:k + 1]:
                parts = self.postings[t][0]
                block = bisect_left(parts, pivot, at) // BLOCK
                if block < len(self.blocks[t]):
                    bound += self.blocks[t][block]
                    ends.append(parts[min((block + 1) * BLOCK, len(parts)) - 1])
            if bound >= least:
                score, target = 0.0, pivot + 1
                for _, at, t in cursors[:k + 1]:
                    parts, scores = self.postings[t]
                    at = bisect_left(parts, pivot, at)
                    if at < len(parts) and parts[at] == pivot:
                        score += scores[at]
                if score >= least - 1e-9:
                    found.append(pivot)
            else:
                target = min(ends, default=pivot) + 1
                if k + 1 < len(cursors):
                    target = min(target, cursors[k + 1][0])
                target = max(target, pivot + 1)
            for c in cursors[:k + 1]:
                parts = self.postings[c[2]][0]
                c[1] = bisect_left(parts, target, c[1])
                c[0] = parts[c[1]] if c[1] < len(parts) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def overlap(self, item: int, runs: dict[int, np.ndarray], hashes: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's words that stand in the
        document as part of a common run of five words, or of the whole question
        or answer if that is shorter."""
        _, own, answer_at = self.items[item]
        covered = np.zeros(len(own), bool)
        for first, after in {(0, len(own)), (0, answer_at), (answer_at, len(own))}:
            width = min(RUN_WORDS, after - first)
            if not width:
                continue
            if width not in runs:
                runs[width] = word_runs(hashes, width)
            for at in first + np.flatnonzero(np.isin(word_runs(own[first:after], width), runs[width])):
                covered[at:at + width] = True
        answer = covered[answer_at:].mean() if answer_at < len(own) else 1.0
        return (covered[:answer_at].mean() if answer_at else answer), answer


def _answer(text: str) -> str:
    """The last sentence or line of an item."""
    text = text.rstrip().rstrip(".?!")
    return text[max(text.rfind(x) for x in (". ", "? ", "! ", "\n")) + 1:]


def _matches(index: ItemIndex, texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
    """(text number, item id, question overlap, answer overlap) of all items held."""
    words = Words(texts, PUNCTUATION)
    ids = index.term_ids(word_runs(words.hashes, 2))
    # A passage whose pairs cannot add up to the threshold is done.
    sums = np.concatenate([[0.0], np.cumsum(np.append(index.most, 0.0)[ids])])
    for k in range(len(texts)):
        a, b = int(words.offsets[k]), int(words.offsets[k + 1])
        if b - a < 2:
            continue
        starts = np.arange(a, max(b - PART_WORDS, a + 1), PART_WORDS)
        stops = np.minimum(starts + 2 * PART_WORDS, b) - 1
        found = set()
        for at in np.flatnonzero(sums[stops] - sums[starts] >= RETRIEVE - 1e-6):
            terms = np.unique(ids[starts[at]:stops[at]])
            terms = terms[terms >= 0]
            if index.most[terms].sum() >= RETRIEVE - 1e-6:
                found.update(index.parts[p] for p in index.search(terms.tolist(), RETRIEVE))
        runs: dict[int, np.ndarray] = {}
        for item in sorted(found):
            question, answer = index.overlap(item, runs, words.hashes[a:b])
            if question >= LEAST_QUESTION and answer >= LEAST_ANSWER:
                yield k, index.items[item][0], float(question), float(answer)


def _indexes(benchmark: DataFrame, items_per_index: int) -> Iterator[Broadcast[ItemIndex]]:
    """The test items as indexes of bounded size, one after the other."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    indexes = -(-items.count() // items_per_index)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(indexes, 1)))
    for k in range(indexes):
        rows = [tuple(r) for r in items.where(shard == k).orderBy("item_id", "text").collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex(rows))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame,
                           items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Every pair of a document and a test item that it holds.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Letter case and punctuation do not count.  An item's
    last sentence is its answer, the rest its question.  Null texts and items
    of fewer than two words match nothing; of repeated items one is used; a
    repeated document is reported each time; empty tables give no rows."""
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"

    def searched(index: Broadcast[ItemIndex]) -> DataFrame:
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                found = list(_matches(index.value, part.column("text")))
                at, item, question, answer = zip(*found) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(question, pa.float64()), pa.array(answer, pa.float64())],
                    ["doc_id", "item_id", "question_overlap", "answer_overlap"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)

    parts = [searched(index) for index in _indexes(benchmark, items_per_index)]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_test_items(docs: DataFrame, benchmark: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """``docs`` without the documents that hold a test item, all columns unchanged."""
    def dropping(index: Broadcast[ItemIndex]):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                clean = np.ones(part.num_rows, bool)
                clean[[k for k, *_ in _matches(index.value, part.column("text"))]] = False
                yield part.filter(pa.array(clean))
        return keep

    schema = docs.schema
    for index in _indexes(benchmark, items_per_index):
        docs = docs.mapInArrow(dropping(index), schema)
    return docs
