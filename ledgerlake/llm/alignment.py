"""Aligning two tokenizers: which tokens of one cover the same bytes as which tokens of the other, and how often.

Wherever a token of both ends, a group ends; tokens of one group are linked. A first pass over the
texts counts for each linked pair of ids the documents that hold it: the distinct pairs get a minimal
perfect hash, every task counts into a dense vector indexed by it, and the vectors are summed as a
tree. A second pass aligns the texts again and looks the counts up; each entry holds its pair, so a
pair that was never counted isn't mistaken for another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.batches import bound_batches, slices, sum_arrays
from ledgerlake.llm.packing import encoding
from ledgerlake.session import ensure_checkpoint_dir

#: Pairs in one table of counts, about 20 bytes each; more pairs take several tables, and a look-up pass for each.
TABLE_PAIRS = 1 << 22
#: Counts in one block of a vector, and the number of vectors that a task sums first.
BLOCK, FAN_IN = 1 << 16, 32
_HELD_WORDS = 500_000
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_PAIR_BITS = 36


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - _ends(sizes)[:-1], sizes)


class Lexicon:
    """Words aligned by a byte-level BPE (a file of ranks) and a sentencepiece model; common ones are remembered.

    No token of either reaches over a single space into the next word, so texts are cut there and
    each distinct word is encoded once. ``counts`` has per word: tokens of the first, of the second,
    groups, links, and 1 if a vocabulary can't give the word back. ``groups`` has its groups as text,
    if ``named``.
    """

    def __init__(self, ranks: str, pieces: str, named: bool = True):
        self.named = named
        self.first, self.second = encoding(ranks), SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{pieces} has pieces that join words")
        self.bytes = (
            [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)],
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)],
        )
        if len(self.bytes[0]) * len(names) >= 1 << _PAIR_BITS:
            raise ValueError("the vocabularies have too many pairs")
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in self.bytes]
        numbers = [np.array([str(i) for i in range(len(tokens))], dtype=object) for tokens in self.bytes]
        self.names = [(numbers[0] + ",", numbers[0] + "|"), (numbers[1] + ",", numbers[1] + ";")]
        self.forget()

    def forget(self) -> None:
        self.forgotten = getattr(self, "forgotten", -1) + 1
        self.words: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)
        self.starts, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The words' numbers, after the new ones among them are aligned."""
        if len(self.words) > _HELD_WORDS:
            self.forget()
        new = list(set().union(*texts).difference(self.words))
        if new:
            self._learn(new)
        known = self.words.__getitem__
        return [np.fromiter(map(known, words), np.int64, len(words)) for words in texts]

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Both encodings; a word that either can't give back has no tokens."""
        first = [self.first.encode_ordinary(f" {word}") for word in words]
        second = self.second.encode(words, num_threads=1)
        lost = np.zeros(len(words), np.int64)
        for tokens, encoded in zip(self.bytes, (first, second), strict=True):
            if b"".join([tokens[i] for i in chain.from_iterable(encoded)]) != "".join([f" {w}" for w in words]).encode():
                lost |= [b"".join([tokens[i] for i in ids]) != f" {w}".encode() for w, ids in zip(words, encoded, strict=True)]
        for i in np.flatnonzero(lost):
            first[i], second[i] = [], []
        return first, second, lost

    def _learn(self, words: list[str]) -> None:
        *encoded, lost = self._encode(words)
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        lengths = [np.fromiter(map(len, ids), np.int64, len(words)) for ids in encoded]
        tokens = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(encoded, lengths, strict=True)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, tokens, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        inside = [np.bincount(g, minlength=len(shared)) for g in group]
        word = np.repeat(np.arange(len(words)), lengths[0])[_ends(inside[0])[:-1]]  # of each group

        def per_word(amounts: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(words), np.int64)
            np.add.at(sums, word, amounts)
            return sums

        counts = [*lengths, per_word(np.ones(len(word), np.int64)), per_word(inside[0] * inside[1]), lost]
        self.counts = np.concatenate([self.counts, np.stack(counts, axis=1)])
        if self.named:
            self._name_groups(tokens, ends, shared, group, lengths)
        self._add_pairs(tokens, group, word, len(words))

    def _name_groups(self, tokens: list, ends: list, shared: np.ndarray, group: list, lengths: list) -> None:
        names = [np.where(np.isin(e, shared), last[ids], other[ids]) for (other, last), ids, e in zip(self.names, tokens, ends, strict=True)]
        order = np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")
        owner = np.concatenate([np.repeat(np.arange(len(n)), n) for n in lengths])
        names = np.concatenate(names)
        sizes = np.bincount(owner, np.fromiter(map(len, names), np.int64, len(names)), len(lengths[0])).astype(np.int64)
        joined, edges = "".join(names[order]), _ends(sizes).tolist()
        self.groups += [joined[a : b - 1] if b > a else "" for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def _add_pairs(self, tokens: list, group: list, word: np.ndarray, words: int) -> None:
        """Each word's distinct pairs and how often it has them; a token that repeats in a group is multiplied, not expanded."""
        (a, n), (b, m) = [np.unique((g << 32) | ids, return_counts=True) for g, ids in zip(group, tokens, strict=True)]
        partners = np.bincount(b >> 32, minlength=len(word))
        each = partners[a >> 32]
        right = _ranges(_ends(partners)[a >> 32], each)
        pairs = np.repeat(a & 0xFFFFFFFF, each) * len(self.bytes[1]) + (b[right] & 0xFFFFFFFF)
        keys, place = np.unique((np.repeat(word[a >> 32], each) << _PAIR_BITS) | pairs, return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, place, np.repeat(n, each) * m[right])
        starts = np.cumsum(np.bincount(keys >> _PAIR_BITS, minlength=words)) + self.starts[-1]
        self.starts = np.concatenate([self.starts, starts])
        self.pairs = np.concatenate([self.pairs, keys & ((1 << _PAIR_BITS) - 1)])
        self.times = np.concatenate([self.times, times])

    def texts(self, texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Runs of texts, each with the first one's place, as the numbers of their words; none for a text that a vocabulary can't give back."""
        for start, some in slices([text or "" for text in texts]):
            numbers = self.numbers([_WORD_START.split(text) if text else [] for text in some])
            yield start, [n[:0] if self.counts[n, 4].any() else n for n in numbers]


@lru_cache(maxsize=1)
def lexicon(ranks: str, pieces: str, named: bool) -> Lexicon:
    """The lexicon of a Python process, which its tasks share."""
    return Lexicon(ranks, pieces, named)


class PairHash:
    """A minimal perfect hash: level by level, keys that are alone in their slot keep it; a slot's rank is the hash."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        found = 0
        while len(keys):
            slots = -(-2 * len(keys) // 64) * 64
            place = self._slot(keys, len(self.levels), slots)
            alone = np.bincount(place, minlength=slots) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            self.levels.append((slots, bits, found + _ends(np.bitwise_count(bits))[:-1]))
            found += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(slots)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place among the keys hashed; that of another key may be any, or 0."""
        places, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (slots, bits, before) in enumerate(self.levels):
            slot = self._slot(keys[left], level, slots)
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            places[left[here]] = (before[slot >> 6] + np.bitwise_count(below))[here]
            left = left[~here]
        return places


def _pairs_of_documents(texts: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """(pair, documents): how many of a task's documents hold each linked pair; a pair may come several times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lexicon(ranks, pieces, False)
        pairs, documents = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, texts in words.texts(batch.column(0).to_pylist()):
                seen = [np.unique(numbers) for numbers in texts]
                owner, numbers = np.repeat(np.arange(len(seen)), [len(s) for s in seen]), np.concatenate(seen)
                sizes = words.starts[numbers + 1] - words.starts[numbers]
                held = (np.repeat(owner, sizes) << _PAIR_BITS) | words.pairs[_ranges(words.starts[numbers], sizes)]
                new, more = np.unique(np.unique(held) & ((1 << _PAIR_BITS) - 1), return_counts=True)
                pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                documents = np.bincount(place, np.concatenate([documents, more]), len(pairs)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

    return texts.mapInArrow(count, "pair long, documents long")


def _count_vector(counted: DataFrame, keys: np.ndarray, place: PairHash) -> np.ndarray:
    """The documents of each of the ``keys``, in the order of their hash: a vector per task, summed as a tree."""

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(-(-len(keys) // BLOCK) * BLOCK)
        for batch in batches:
            np.add.at(vector, place(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        branch, blocks = TaskContext.get().partitionId() // FAN_IN, vector.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
        columns = [pa.array(np.full(len(used), branch, np.int32)), pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())]
        yield pa.record_batch(columns, names=["branch", "block", "amounts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(amounts.as_py()) for amounts in table.column("amounts"))
        return table.slice(0, 1).select(["block"]).append_column("amounts", pa.array([total.tobytes()], pa.binary()))

    parts = counted.mapInArrow(dense, "branch int, block int, amounts binary")
    sums = sum_arrays(parts.groupBy("branch", "block").applyInArrow(add, "block int, amounts binary"))
    vector = np.zeros((-(-len(keys) // BLOCK), BLOCK))
    for block, amounts in sums.items():
        vector[block] = amounts
    return vector.ravel()[: len(keys)].astype(np.int64)


def align_tokenizers(
    documents: DataFrame, ranks: str, pieces: str, key: str = "doc_id", text: Column | str = "text", table_pairs: int = TABLE_PAIRS
) -> DataFrame:
    """Per document: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``ranks`` is a byte-level BPE's file of ranks, ``pieces`` a sentencepiece model that sets a space
    before a text; both encode the text after one space, and every executor can open both files. The
    count of a pair of ids is the number of documents that have it linked. ``count_sum`` adds these
    counts over a document's links, ``n_best`` is the number of links whose count is the highest of their
    first id. ``groups`` lists the ids, such as ``5,8|3;7|2,4``. A text that is null, empty or changed
    by a vocabulary has no tokens. Rows that repeat a key are documents of their own.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(key), (F.col(text) if isinstance(text, str) else text).alias("_text"))
    counted = _pairs_of_documents(texts.select("_text"), ranks, pieces).checkpoint()
    tables = max(1, -(-counted.select("pair").distinct().count() // table_pairs))
    counted = counted.withColumn("table", F.pmod(F.xxhash64("pair"), F.lit(tables)))

    @lru_cache(maxsize=1)
    def table(number: int) -> tuple[PairHash, np.ndarray, np.ndarray]:
        part = counted.where(F.col("table") == number).select("pair", "documents")
        keys = part.select("pair").distinct().toArrow().column(0).to_numpy()
        place = PairHash(keys)
        ordered = np.empty_like(keys)
        ordered[place(keys)] = keys
        return place, ordered, _count_vector(part, keys, place)

    ids = Lexicon(ranks, pieces).bytes
    second_ids, best = len(ids[1]), np.zeros(len(ids[0]), np.int64)
    for number in range(tables):
        _, keys, counts = table(number)
        np.maximum.at(best, keys // second_ids, counts)

    found = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in reversed(range(tables)):
        last = number == 0
        found = _look_up(found, ranks, pieces, table(number), best, second_ids, last)
        found = found if last else found.checkpoint()
    return found


def _look_up(texts: DataFrame, ranks: str, pieces: str, table: tuple, best: np.ndarray, second_ids: int, last: bool) -> DataFrame:
    """Add one table's counts to each document's ``n_best`` and ``count_sum``; the last look-up also describes the alignment."""
    place, keys, counts = table
    key = texts.columns[0]
    described = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

    def amounts(words: Lexicon, known: int) -> np.ndarray:
        """The four counts, best links and summed counts of each word after the first ``known``."""
        starts = words.starts[known:]
        pairs, times = words.pairs[starts[0] :], words.times[starts[0] :]
        at = place(pairs)
        count = np.where(keys[at] == pairs, counts[at], 0) if len(keys) else np.zeros(len(at), np.int64)
        top = (count == best[pairs // second_ids]) & (count > 0)
        sums = [np.diff(_ends(times * value)[starts - starts[0]]) for value in (top, count)]
        return np.column_stack([words.counts[known:, :4], *sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, forgotten, each = lexicon(ranks, pieces, last), None, np.zeros((0, 6), np.int64)
        for batch in batches:
            for start, texts in words.texts(batch.column(1).to_pylist()):
                if words.forgotten != forgotten:
                    each, forgotten = np.zeros((0, 6), np.int64), words.forgotten
                each = np.concatenate([each, amounts(words, len(each))])
                totals = np.array([each[numbers].sum(axis=0) for numbers in texts]).T
                rows = batch.slice(start, len(texts))
                new = [totals[4] + rows.column(2).to_numpy(), totals[5] + rows.column(3).to_numpy()]
                if last:
                    groups = [";".join([words.groups[i] for i in numbers.tolist()]) for numbers in texts]
                    columns = [rows.column(0), *map(pa.array, [*totals[:4], *new]), pa.array(groups, pa.string())]
                    names = [key, *(c.split()[0] for c in described.split(", "))]
                else:
                    columns, names = [rows.column(0), rows.column(1), *map(pa.array, new)], [key, "_text", "n_best", "count_sum"]
                yield pa.record_batch(columns, names=names)

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(run, f"`{key}` {kind}, " + (described if last else "_text string, n_best long, count_sum long"))
