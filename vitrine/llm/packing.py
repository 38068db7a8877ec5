"""Token windows for training, filled by best-fit decreasing.

Documents are tokenized whole and closed with an end token.  Overlong ones
are first cut into full windows; what remains of them, and all shorter
documents, go largest first into the open window that they fill best.  A
segment tree over remaining capacities finds that window.

Only the lengths travel: tokenizing runs where the texts are read, and the
piece table (a few numbers per piece) is shuffled into groups that are packed
independently, so memory does not grow with the corpus.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import text_slices

WINDOW = 4096
END_ID = 2
#: Documents packed together; large enough that only the last of some
#: thousand windows stays partly empty.
DOCS_PER_GROUP = 20_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
PLACED = PIECES + ", sequence_id long, offset long"


class WordTokenizer:
    """Token ids of many texts at once, for tokenizers whose pieces end with
    ``</w>`` and never hold white space.

    Ids of a word do not depend on its neighbours, so each distinct word of a
    batch is encoded once.  The end of a word is written as a zero byte, which
    the merge table holds in place of ``</w>``.  Texts with a special token, or
    with control characters that some count as white space, go through the
    tokenizer itself."""

    def __init__(self, definition: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer
        self.exact = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = "|".join([*special, r"[\x00\x1c-\x1f\x{85}]"])
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.blank = regex.compile(r"[^\S\n]+")
        byte_of = _printable_bytes()
        ranks, self.closes = {}, np.zeros(max(parts["model"]["vocab"].values()) + 1, bool)
        for token, rank in parts["model"]["vocab"].items():
            stem = token.removesuffix("</w>")
            self.closes[rank] = stem != token
            ranks[bytes(byte_of[c] for c in stem) + b"\x00" * (stem != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                                       special_tokens={})

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", texts) if odd.any() else texts
        words = pc.ascii_split_whitespace(plain)
        coded = words.flatten().dictionary_encode()
        ids, cuts = self._distinct(coded.dictionary)
        at = coded.indices.to_numpy()
        lengths = np.diff(cuts)[at]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(cuts[at] - ends + lengths, lengths)
        flat = ids[take]
        offsets = words.offsets.to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], ends])[offsets - offsets[0]]
        out = np.split(flat, bounds[1:-1])
        for i in np.flatnonzero(odd):
            out[i] = np.array(self.exact.encode(texts[int(i)].as_py(), add_special_tokens=False).ids,
                              np.uint32)
        return out

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        lines = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string()))
        text = pc.binary_join(lines, "\n")[0].as_py()
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Letters are lower-cased one by one: a final sigma stays a plain one.
        text = self.split.sub("\\g<0>\x00", text.replace("\u03a3", "\u03c3").lower())
        text = self.blank.sub("", text)
        raw = np.frombuffer(text.encode(), np.uint8)
        raw = raw[(raw == 0) | (raw == 10)]
        pieces = np.concatenate([[0], np.cumsum(raw == 0)])
        per_word = pieces[np.concatenate([[0], np.flatnonzero(raw == 10) + 1, [len(raw)]])]
        ids = np.array(self.merge.encode_ordinary(text.replace("\n", "")), np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self.closes[ids]) + 1])
        return ids, ends[per_word]


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write the printable Latin-1 characters as
    themselves and all other bytes as the characters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class Windows:
    """Open windows by remaining capacity.  ``tree`` is a segment tree whose
    leaf c counts the open windows with c free places."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.size, self.count = size, 0

    def _add(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.tree[node] += by
            node >>= 1

    def tightest(self, length: int) -> int:
        """Smallest capacity of an open window that holds ``length``, or 0."""
        tree, node = self.tree, self.leaves + length
        if tree[node]:
            return length
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return 0

    def place(self, length: int) -> tuple[int, int]:
        """The window and the offset in it where a piece of ``length`` goes."""
        capacity = self.tightest(length)
        if capacity:
            window = self.open[capacity].pop()
            self._add(capacity, -1)
        else:
            window, capacity = self.count, self.size
            self.count += 1
        left = capacity - length
        if left:
            self.open[left].append(window)
            self._add(left, 1)
        return window, self.size - capacity


def pack(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece, longest pieces first; pieces of
    one length keep their order."""
    windows = Windows(window)
    where = np.zeros((2, len(lengths)), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        where[:, i] = windows.place(int(lengths[i]))
    return where[0], where[1]


def document_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                    end_id: int = END_ID) -> DataFrame:
    """One row per piece: full windows of overlong documents, and the rest."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        for part in text_slices(batches, slice_bytes=8 << 20):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text"))):
                ids = np.append(ids, end_id).astype("<u4")
                rows += [(doc_id, at, min(window, len(ids) - at), zlib.crc32(ids[at:at + window]), len(ids))
                         for at in range(0, len(ids), window)]
            columns = np.array(rows, dtype=object).T
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                   docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """Pack every document into windows of at most ``window`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per piece: doc_id, start (its document's ids before it), length,
    ids_crc32 (of the little-endian 32-bit ids), doc_tokens, sequence_id and
    offset in that sequence.  A null or empty text is the end token alone; a
    repeated row is packed once per row; an empty table gives no rows."""
    groups = max(1, -(-docs.count() // docs_per_group))
    pieces = document_pieces(docs, tokenizer_path, window, end_id)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.Table.from_batches(tables).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        number, offset = pack(table["length"].to_numpy(), window)
        number += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    return pieces.repartition(groups, F.hash("doc_id", "start")).mapInArrow(place, PLACED)
