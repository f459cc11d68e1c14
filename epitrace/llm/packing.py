"""Training sequences filled with a document and its lexical neighbours."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TERMS = 1 << 16
#: Beside these characters a space may join a longer run of white space.
_WIDE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _spread(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for `lengths[i]` numbers, one i after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(first - before, lengths) + np.arange(int(lengths.sum()))


@dataclass
class Pieces:
    """What stands between single spaces in a block of texts: distinct values, and each text's run of codes."""

    values: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Pieces:
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        bounds = lists.offsets.to_numpy()
        return cls(words.dictionary, words.indices.to_numpy().astype(np.int64), bounds - bounds[0])

    def terms(self) -> np.ndarray:
        """The index term of every piece."""
        values = self.values.cast(pa.large_binary())
        ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        text = np.frombuffer(values.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends, size = ends - ends[0], np.diff(ends)
        factors = np.full(int(size.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64).cumprod()  # wraps at 64 bits
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * factors[_spread(0 * size, size)])])
        hashes = (sums[ends[1:]] - sums[ends[:-1]]) >> np.uint64(48)
        return hashes.astype(np.int64)[self.codes]


class Tokenizer:
    """Token ids of many texts by a byte-level BPE file of the `tokenizers` library.

    Pieces between single spaces never share a token, so each distinct piece of a block is
    encoded once. Texts with other white space beside a space, or a special token's string,
    go whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer as File

        self.file = File.from_file(path)
        special = [re.escape(t.content) for t in self.file.get_added_tokens_decoder().values()]
        self.context = "|".join(["^$", r"^[ \n]", r"[ \n]$", "  ", r" \n", r"\n ", f"[{_WIDE_SPACE}]", *special])
        vocabulary = self.file.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

        self.ranks = self._ranks(os.path.splitext(path)[0] + ".tiktoken")

    @staticmethod
    def _ranks(path: str):
        """The same vocabulary as rank file beside it, if there is one: it encodes faster."""
        if not os.path.exists(path):
            return None
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        return tiktoken.Encoding(os.path.basename(path), pat_str=split, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str, special: bool = False) -> np.ndarray:
        if self.ranks and not special:
            return np.array(self.ranks.encode_ordinary(text), np.uint32)
        return np.array(self.file.encode(text, add_special_tokens=False).ids, np.uint32)

    def ids(self, texts: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the closing id 0, and the bounds of the texts in them."""
        plain = np.flatnonzero(~pc.match_substring_regex(pieces.values, self.context).to_numpy(zero_copy_only=False))
        found, size = [np.zeros(1, np.uint32)], np.zeros(len(pieces.values) + len(texts) + 2, np.int64)
        for at in range(0, len(plain), 20_000):
            some = plain[at : at + 20_000]
            ids = self._encode(" " + " ".join(pieces.values.take(pa.array(some)).to_pylist()))
            size[some] = np.diff(np.append(np.flatnonzero(self.after_space[ids]), len(ids)))
            found.append(ids)
        # After the distinct pieces: each text's start, which follows no space; nothing; the closing id.
        start, nothing, close = len(pieces.values), len(size) - 2, len(size) - 1
        whole = pc.match_substring_regex(texts, self.context).to_numpy(zero_copy_only=False)
        first = pieces.values.take(pa.array(pieces.codes[pieces.bounds[:-1]]))
        for i, text in enumerate(pc.if_else(pa.array(whole), texts, first).to_pylist()):
            found.append(self._encode(text, special=bool(whole[i])))
            size[start + i] = len(found[-1])
        at = 1 + np.cumsum(size) - size
        at[close], size[close] = 0, 1
        codes = np.where(np.repeat(whole, np.diff(pieces.bounds)), nothing, pieces.codes)
        codes[pieces.bounds[:-1]] = start + np.arange(len(texts))
        codes = np.insert(codes, pieces.bounds[1:], close)
        ends = np.concatenate([[0], np.cumsum(size[codes])])[pieces.bounds + np.arange(len(texts) + 1)]
        return np.concatenate(found)[_spread(at[codes], size[codes])], ends


@cache
def tokenizer_at(path: str) -> Tokenizer:
    """The worker process's tokenizer, read once for all its tasks."""
    return Tokenizer(path)


def _blocks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """A task's rows in blocks that end when their texts reach `most_bytes`; null texts become empty."""
    waiting, total = [], 0
    for batch in batches:
        rows, start = pa.Table.from_batches([batch]), 0
        text = rows["text"].cast(pa.large_string()).fill_null("")
        rows = rows.set_column(rows.schema.get_field_index("text"), "text", text)
        for end, size in enumerate(pc.binary_length(text).to_pylist(), 1):
            total += size
            if total >= most_bytes:
                yield pa.concat_tables([*waiting, rows.slice(start, end - start)]).combine_chunks()
                waiting, start, total = [], end, 0
        waiting.append(rows.slice(start))
    if sum(map(len, waiting)):
        yield pa.concat_tables(waiting).combine_chunks()


@dataclass
class TermStatistics:
    """BM25's view of the whole corpus: inverse document frequencies and the mean length."""

    idf: np.ndarray
    mean_words: float


def count_terms(terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, document) pairs, sorted, and how often each occurs."""
    docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, n = np.unique(terms * len(bounds) + docs, return_counts=True)
    return pairs // len(bounds), pairs % len(bounds), n


def term_statistics(docs: DataFrame, block_bytes: int) -> TermStatistics:
    """Count documents by hashed term, and words, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_TERMS + 2, np.int64)
        for block in _blocks(batches, block_bytes):
            pieces = Pieces.of(block["text"].chunk(0))
            term, _, _ = count_terms(pieces.terms(), pieces.bounds)
            total[:-2] += np.bincount(term, minlength=_TERMS)
            total[-2:] += (len(block), len(pieces.codes))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    total = np.zeros(_TERMS + 2)
    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most one row a term
        total[row["term"]] = row["n"]
    n, words = total[-2], total[-1]
    return TermStatistics(np.log(np.maximum((n - total[:-2] + 0.5) / (total[:-2] + 0.5), 1)), max(words / max(n, 1), 1))


class InvertedIndex:
    """BM25 postings of one shard's documents, by term."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, corpus: TermStatistics, k1: float = 1.2, b: float = 0.75):
        term, doc, tf = count_terms(terms, bounds)
        telling = (corpus.idf[term] > 0) & (np.bincount(term, minlength=_TERMS)[term] > 1)  # the others link no documents
        term, self.doc, tf = term[telling], doc[telling], tf[telling]
        norm = k1 * (1 - b + b * np.diff(bounds) / corpus.mean_words)
        self.weight = corpus.idf[term] * tf * (k1 + 1) / (tf + norm[self.doc])
        self.first = np.searchsorted(term, np.arange(_TERMS + 1))
        self.size = len(bounds) - 1
        by_doc = np.argsort(self.doc, kind="stable")
        self.terms = np.split(term[by_doc], np.searchsorted(self.doc[by_doc], np.arange(1, self.size)))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents for the terms of one of them."""
        start, end = self.first[self.terms[doc]], self.first[self.terms[doc] + 1]
        at = _spread(start, end - start)
        return np.bincount(self.doc[at], self.weight[at], minlength=self.size)


def fill_windows(lengths: list[int], index: InvertedIndex, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length): each seed is followed by its best unused neighbours.

    A document longer than its window goes on in the next one, of which it is the seed, and
    so does a neighbour that is cut. All windows but the last are full.
    """
    unused, at, seed, next_unused = np.ones(len(lengths), bool), 0, None, 0
    while True:
        if seed is None:
            while next_unused < len(lengths) and not unused[next_unused]:
                next_unused += 1
            if next_unused == len(lengths):
                return
            seed, at = next_unused, 0
            unused[seed] = False
        take = min(window, lengths[seed] - at)
        pieces, room = [(seed, at, take)], window - take
        rest = (seed, at + take) if at + take < lengths[seed] else None
        if room and unused.any():
            scores = np.where(unused, index.scores(seed), -1)
            while room and scores[other := int(scores.argmax())] >= 0:
                take = min(room, lengths[other])
                pieces.append((other, 0, take))
                unused[other], scores[other], room = False, -1, room - take
                rest = (other, take) if take < lengths[other] else None
        yield pieces
        seed, at = rest or (None, 0)


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, shard_docs: int = 1024, block_bytes: int = 8_000_000) -> DataFrame:
    """Pack all documents into sequences of `window` tokens; one row for each piece.

    Each task reads its documents in blocks of about `block_bytes`, cuts these into shards of
    `shard_docs`, builds a shard's BM25 index, with weights from the whole corpus, and fills its
    sequences; no text is shuffled. A shard leaves one sequence unfilled at most. `sequence_id`
    joins the task's partition and a running number. A null or empty text is its closing id
    alone; rows that repeat are packed as often as they occur.
    """
    docs = docs.select("doc_id", "text")
    corpus = term_statistics(docs, block_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = tokenizer_at(tokenizer), TaskContext.get().partitionId() << 40
        for block in _blocks(batches, block_bytes):
            texts, doc_ids = block["text"].chunk(0), block["doc_id"].to_pylist()
            pieces = Pieces.of(texts)
            terms, (ids, ends) = pieces.terms(), encoder.ids(texts, pieces)
            ends, rows = ends.tolist(), []
            for at in range(0, len(block), shard_docs):
                bounds = pieces.bounds[at : at + shard_docs + 1]
                index = InvertedIndex(terms[bounds[0] : bounds[-1]], bounds - bounds[0], corpus)
                lengths = [ends[d + 1] - ends[d] for d in range(at, at + index.size)]
                for filled in fill_windows(lengths, index, window):
                    offset = 0
                    for doc, start, length in filled:
                        first = ends[at + doc] + start
                        check = crc32(ids[first : first + length])
                        rows.append((doc_ids[at + doc], start, length, check, lengths[doc], sequence, offset))
                        offset += length
                    sequence += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COLUMNS.split(", ")])

    return docs.mapInArrow(run, _COLUMNS)
