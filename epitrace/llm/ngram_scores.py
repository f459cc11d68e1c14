"""Score texts with an n-gram language model that is trained on part of the same corpus.

Probabilities are smoothed towards the shorter context: with n the times that a word followed
its context and N those of the context, p = (n + strength * shorter p) / (N + strength).

The model grows with the corpus, so no task holds it whole. Texts are cut into blocks. For
each order, a block sends its distinct n-grams with their training counts to the shard that
owns them. A shard adds up the counts, builds its part of the trie and sends the answers
back in the order of the questions, without the n-grams. Words get their numbers in the first
round, frequent ones the smallest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngram_trie import MISSING, TrieLevel, from_code, to_code
from .storage import few_rows_sent_at_once, rows_read_singly, shuffles_dropped_early, stored, stored_by

#: Bytes of text in a block, unless one text alone has more.
BLOCK_BYTES = 8 << 20
#: Bytes of text for each shard of the model.
SHARD_BYTES = 16 << 20
#: Buckets that Spark allows a table to have.
MOST_BUCKETS = 100_000
#: Bits of a context's hash that are kept, so that texts of any size confuse few contexts.
KEY_BITS = 50
#: A context seen more often has its successors dealt out over several shards.
SPREAD = 1 << 17
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: A block or one of the answers to it. With the same columns for both, Spark keeps their buckets together without a shuffle.
_PART = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths binary, tokens binary, words binary, "
    "level int, shard int, codes binary, counts binary, total_tokens long, total_types long"
)
_QUESTION = "shard int, block long, contexts binary, seen binary, followers binary, words binary, counts binary, shorter binary"


def packed(values: np.ndarray) -> bytes:
    """Compress an array, equal bytes of neighbouring numbers side by side."""
    values = np.ascontiguousarray(values)
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _mixed(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each n-gram from that of its context and its last word."""
    with np.errstate(over="ignore"):
        both = contexts >> np.uint64(29)
        both ^= contexts
        both *= np.uint64(0xBF58476D1CE4E5B9)
        both += words
        both ^= both >> np.uint64(32)
        both *= np.uint64(0x94D049BB133111EB)
        return both


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new key begins."""
    if not len(sorted_keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(sorted_keys[0]), bool)
    new[0] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _spans(*sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    first = _runs(*sorted_keys).tolist()
    return zip(first, [*first[1:], len(sorted_keys[0])][: len(first)], strict=True)


def _order(keys: np.ndarray) -> np.ndarray:
    """Places in order of key, which isn't negative.

    Places are sorted along in the low bits where these are free: numpy sorts values much faster than places.
    """
    bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()) >> (63 - bits):
        return np.argsort(keys)
    both = keys.astype(np.int64)
    both <<= bits
    both |= np.arange(len(keys), dtype=np.int32)
    both.sort()
    both &= (1 << bits) - 1
    return both


def _places(order: np.ndarray) -> np.ndarray:
    """Where each item went in a new order."""
    out = np.empty(len(order), np.int32)
    out[order] = np.arange(len(order), dtype=np.int32)
    return out


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = _order(keys)
    new = np.zeros(len(keys), np.int32)
    new[_runs(keys[order])[1:]] = 1
    out = np.empty(len(keys), np.int32)
    out[order] = np.cumsum(new, out=new)
    return out


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hashes for all shards, so that sorting by hash also sorts by shard."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def read_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, held_out) in blocks of numbered words.

    Words are what stands between ASCII white space, with A-Z in lower case; an end token follows each text.
    """

    def block(rows: pa.RecordBatch, number: int) -> dict:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(rows.column("text"), "")))
        words = lists.flatten()
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[real]
        words = words.filter(pa.array(real)).dictionary_encode()
        lengths = np.bincount(owner, minlength=len(lists)) + 1
        tokens = np.zeros(int(lengths.sum()), np.int32)  # 0 is the end token
        tokens[np.arange(len(owner)) + owner] = words.indices.to_numpy(zero_copy_only=False) + 1
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names), np.uint64, len(names))
        return {
            "block": (TaskContext.get().partitionId() << 32) + number,
            "doc_ids": rows.column("doc_id").to_pylist(),
            "held_out": pc.fill_null(rows.column("held_out"), False).to_pylist(),
            "lengths": packed(lengths.astype(np.int64)),
            "tokens": packed(tokens),
            "words": packed(np.append(END, hashes)),
        }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // BLOCK_BYTES
            for start, end in _spans(part):
                yield pa.RecordBatch.from_pylist([block(batch.slice(start, end - start), number)], _schema(_PART))
                number += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out").mapInArrow(cut, _PART)


class Positions:
    """The tokens of a block with what is known of them after the answers so far.

    Each token has the number of the n-gram that ends there, among the distinct ones of the
    block, and the logarithm of its probability. Hashes and training counts are kept once for
    each distinct n-gram; number 0 stands for all that aren't in the training texts.
    """

    def __init__(self, row: dict, shards: int, strength: float, totals: tuple[int, int] | None, answered: int, final: bool = False):
        self.shards, self.strength = shards, strength
        self.lengths, self.ids, self.hashes = unpacked(row["lengths"], np.int64), unpacked(row["tokens"], np.int32), unpacked(row["words"], np.uint64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.lengths)
        given = sorted((a for level in range(1, answered + 1) for a in row.get(f"answers_{level}") or []), key=lambda a: a["shard"])
        if answered:
            self.counts, self.numbers = np.zeros(len(self.hashes), np.int64), np.zeros(len(self.hashes), np.uint32)
            order, first = np.argsort(self.hashes), [a for a in given if a["level"] == 1]
            self.counts[order] = np.concatenate([unpacked(a["counts"], np.int64) for a in first])
            self.numbers[order] = np.concatenate([unpacked(a["codes"], np.uint32) * np.uint32(shards) + np.uint32(a["shard"]) for a in first])
            tokens, types = totals
            self.once = np.log10((self.counts + 1) / (tokens + types + 1))
            self.grams, self.score = self.ids + np.int32(1), self.once[self.ids]
            self.names, self.seen = np.append(np.uint64(0), self.hashes), np.append(0, self.counts)
        for level in range(2, answered + 1):
            self._learn([a for a in given if a["level"] == level], asks_more=level < answered or not final)

    def _contexts(self) -> tuple[np.ndarray, ...]:
        """The number of each token's context, and hashes and counts by number; the last is the start of a text."""
        contexts = np.roll(self.grams, 1)
        contexts[self.first] = len(self.names)
        return contexts, np.append(self.names, START), np.append(self.seen, self.counts[0])

    def _grams(self) -> tuple[np.ndarray, ...]:
        """Distinct n-grams of the next order in the order they are sent, and where each token's is among them.

        Returns the tokens in that order, where each n-gram's begin, and its key, context and last word. Left out
        are those whose context or last word isn't in the training texts: they can't be known.
        """
        contexts, names, seen = self._contexts()
        asked = np.flatnonzero((seen > 0)[contexts] & (self.counts > 0)[self.ids]).astype(np.int32)
        contexts, words = contexts[asked], self.ids[asked]
        parts = (1 + seen // SPREAD).astype(np.int32)
        before = np.cumsum(parts, dtype=np.int32) - parts
        owner = np.repeat(np.arange(len(parts), dtype=np.int32), parts)
        keys = _mixed(names[owner], (np.arange(len(owner), dtype=np.int32) - before[owner]).astype(np.uint64))
        keys >>= np.uint64(64 - KEY_BITS)
        del names, seen  # each array here may be as long as the block
        part = before[contexts]
        spread = np.flatnonzero((parts > 1)[contexts])
        part[spread] += ((self.hashes[words[spread]] >> np.uint64(32)) % parts[contexts[spread]].astype(np.uint64)).astype(np.int32)
        del contexts, parts, before, spread
        by_key, by_number = _order(keys).astype(np.int32), _order(self.numbers).astype(np.int32)
        both = _places(by_key)[part].astype(np.int64)
        del part
        both *= len(by_number)
        both += _places(by_number)[words]
        del words
        order = _order(both)
        asked, both = asked[order], both[order]
        del order
        first = _runs(both)
        part, word = np.divmod(both[first], len(by_number))
        del both
        part = by_key[part]
        return asked, first, keys[part], owner[part], by_number[word]

    def _learn(self, answers: list[dict], asks_more: bool) -> None:
        """Take in the answers for the next order; what only later questions need is left out after the last."""
        contexts, _, seen = self._contexts()
        self.score += np.log10(self.strength / (seen + self.strength))[contexts]
        del contexts, seen
        asked, first, keys, owner, words = self._grams()
        del keys
        if asks_more:
            self.names = np.append(np.uint64(0), _mixed(np.append(self.names, START)[owner], self.hashes[words]))
        del owner, words
        if asks_more:
            self.seen = np.concatenate([np.zeros(1, np.int64), *[unpacked(a["counts"], np.int64) for a in answers]])
        codes = np.concatenate([np.zeros(0, np.uint16), *[unpacked(a["codes"], np.uint16) for a in answers]])
        sizes = np.diff(np.append(first, len(asked)))
        found = np.repeat(codes, sizes)
        known = np.flatnonzero(found != MISSING)
        self.score[asked[known]] = from_code(found[known])
        del known
        if asks_more:
            self.grams = np.zeros(len(self.ids), np.int32)
            self.grams[asked] = np.repeat(np.arange(1, len(first) + 1, dtype=np.int32), sizes)

    def questions(self, level: int) -> Iterator[dict]:
        """One row for each shard that owns n-grams of this block."""
        if level == 1:
            order = np.argsort(self.hashes)
            shard = _shard(self.hashes[order], self.shards)
            times = np.bincount(self.ids[self.trained], minlength=len(self.hashes))[order]
            columns = {"contexts": self.hashes[order], "counts": times}
        else:
            asked, first, contexts, owner, words = self._grams()
            shard = _shard(contexts << np.uint64(64 - KEY_BITS), self.shards)
            times = np.add.reduceat(self.trained[asked], first, dtype=np.int64) if len(first) else first
            seen = np.append(self.seen, self.counts[0])[owner]
            columns = {"contexts": contexts, "seen": seen, "words": self.numbers[words], "counts": times, "shorter": to_code(self.score[asked[first]])}
            del asked, first, owner, words, times, seen
        del self  # what is known of the tokens isn't needed while questions are sent
        for start, end in _spans(shard):
            part = {name: column[start:end] for name, column in columns.items()}
            one = _runs(part["contexts"])
            part["followers"] = np.diff(np.append(one, end - start))
            part["contexts"] = np.diff(part["contexts"][one], prepend=np.uint64(0))
            if "seen" in part:
                part["seen"] = part["seen"][one]
            yield {"shard": int(shard[start]), **{name: packed(column) for name, column in part.items()}}


def answer_shard(level: int, strength: float, last: bool, rows: list[dict]) -> Iterator[dict]:
    """Add up the n-grams of one shard, build its part of the trie and look up what each block asked."""
    rows = sorted(rows, key=lambda r: r["block"])
    numbers = lambda name, kind, kept=None: np.concatenate([unpacked(r.pop(name), kind).astype(kept or kind, copy=False) for r in rows])
    followers = [unpacked(r.pop("followers"), np.int64).astype(np.int32) for r in rows]
    ends = np.cumsum([f.sum() for f in followers])
    contexts = np.concatenate([np.cumsum(unpacked(r.pop("contexts"), np.uint64), dtype=np.uint64) for r in rows])
    owner = np.repeat(np.arange(len(contexts), dtype=np.int32), np.concatenate(followers))
    words = np.zeros(len(owner), np.uint32) if level == 1 else numbers("words", np.uint32)
    both = _ranks(contexts)[owner].astype(np.int64)
    if level > 1:
        both *= int(words.max()) + 1
        both += words
    order = _order(both).astype(np.int32)
    first = _runs(both[order])
    del both  # each array here is as long as the shard
    times = np.add.reduceat(numbers("counts", np.int64, np.int32)[order], first, dtype=np.int64)  # a block has fewer than 2**31 tokens
    tokens, types = int(times.sum()), int((times > 0).sum())
    totals = np.zeros(len(owner), np.int8 if last else np.int64)  # nothing asks for the last ones
    if not last:
        totals[order] = np.repeat(times, np.diff(np.append(first, len(owner))))
    if level == 1:  # frequent words get small numbers, which take less room in later questions
        rank = np.empty(len(times), np.uint32)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(times), dtype=np.uint32)
        codes = np.empty(len(owner), np.uint32)
        codes[order] = np.repeat(rank, np.diff(np.append(first, len(owner))))
        del order, first, times, rank
    else:
        at, times = order[first][times > 0], times[times > 0]
        del order, first
        seen, shorter, smoothed = numbers("seen", np.int64), numbers("shorter", np.uint16), np.empty(len(at), np.uint16)
        for start in range(0, len(at), 1 << 16):  # in pieces, for the sake of the fractions in between
            part = slice(start, start + (1 << 16))
            likely = times[part] + strength * 10.0 ** from_code(shorter[at[part]])
            smoothed[part] = to_code(np.log10(likely / (seen[owner[at[part]]] + strength)))
        del times, seen, shorter
        trie = TrieLevel(contexts[owner[at]], words[at], smoothed)
        del at, smoothed
    for i, (row, start, end) in enumerate(zip(rows, [0, *ends], ends, strict=False)):
        part = slice(start, end)
        codes_here = codes[part] if level == 1 else trie.codes_of(contexts[owner[part]], words[part])
        counts_here = totals[part].astype(np.int64)
        yield {
            "level": level, "shard": row["shard"], "block": row["block"], "codes": packed(codes_here), "counts": packed(counts_here),
            "total_tokens": 0 if i else tokens, "total_types": 0 if i else types,
        }


_KINDS = {
    "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()),
}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _KINDS[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch]) -> list[dict]:
    return [row for batch in batches for row in batch.to_pylist()]


def _block(batches: Iterator[pa.RecordBatch]) -> dict:
    """A block and, in a list for each level, the answers it got."""
    rows = _rows(batches)
    out = next(row for row in rows if row["level"] is None)
    for row in rows:
        if row is not out:
            out.setdefault(f"answers_{row['level']}", []).append(row)
    return out


def _asking(level: int, shards: int, strength: float, totals: tuple[int, int] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = _block(batches)
        block, questions = row["block"], Positions(row, shards, strength, totals, level - 1).questions(level)
        del row  # its parts are unpacked by now
        for question in questions:
            yield pa.RecordBatch.from_pylist([{"block": block, **question}], _schema(_QUESTION))

    return ask


def _answering(level: int, strength: float, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answer(questions: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in answer_shard(level, strength, last, _rows(questions)):
            yield pa.RecordBatch.from_pylist([row], _schema(_PART))

    return answer


def _scoring(order: int, shards: int, strength: float, totals: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = _block(batches)
        at = Positions(row, shards, strength, totals, order, final=True)
        add = lambda values: pa.array(np.add.reduceat(values, at.first))
        columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), pa.array(at.lengths), add((at.counts > 0)[at.ids].astype(np.int64)),
                   pa.array(np.full(len(at.first), totals[0])), add(at.once[at.ids]), add(at.score)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, order: int = 3, strength: float = 200.0) -> DataFrame:
    """The log10 probability of each text under a model trained on the rows where held_out isn't true.

    Takes doc_id, text and held_out; other columns are left out. Returns one row for each given
    row: doc_id, held_out, n_tokens (words and one end), n_known (tokens in the training texts),
    train_tokens, base_score (single words with one added to each count) and score. A null text
    is an empty one. An empty table gives an empty result; without training texts both scores are
    those of unknown words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, parts = 1 + size // SHARD_BYTES, min(1 + size // (2 * BLOCK_BYTES), MOST_BUCKETS)
    with shuffles_dropped_early(docs.sparkSession):
        blocks = stored_by(read_blocks(docs), "block", parts, "text-blocks")  # stay in place for all rounds: only answers travel
    known, totals = blocks, None  # blocks and answers lie side by side: joined, they would make rows of many megabytes
    with shuffles_dropped_early(docs.sparkSession), few_rows_sent_at_once(docs.sparkSession), rows_read_singly(docs.sparkSession):
        for level in range(1, order + 1):
            last = level == order and level > 1
            questions = known.groupBy("block").applyInArrow(_asking(level, shards, strength, totals), _QUESTION)
            found = questions.groupBy("shard").applyInArrow(_answering(level, strength, last), _PART)
            found = found.repartition(parts, "block") if last else stored_by(found, "block", parts, "answers")  # the last are read only once
            if level == 1:
                totals = tuple(found.agg(F.coalesce(F.sum("total_tokens"), F.lit(0)), F.coalesce(F.sum("total_types"), F.lit(0))).first())
            known = known.union(found)
        kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return stored(known.groupBy("block").applyInArrow(_scoring(order, shards, strength, totals), kinds), "text-scores")
