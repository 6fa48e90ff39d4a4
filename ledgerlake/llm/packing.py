"""Packing token sequences of several context sizes.

Documents go to the smallest tier (context size) that holds them; what is longer than the largest is
cut into full windows first. A tier's windows are filled from their own documents, then their gaps
from the shorter tiers, and the last gap by cutting one document. Each task packs what it reads, in
windows of bounded size; what doesn't fill a sequence waits for the next documents.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches

#: How a text is split before its parts are encoded; part of the vocabulary's definition.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The vocabulary's added token, which also counts as one where it stands in a text.
ADDED_TOKENS = (("<|endoftext|>", 50256),)
TIERS = (1024, 512, 256)
HELD_TOKENS = 1 << 20
STEP_TOKENS = 16_384


@cache
def encoding(path: str, added: tuple[tuple[str, int], ...] = ADDED_TOKENS) -> tiktoken.Encoding:
    """A byte-level BPE from a file of ranks (base64 token, rank) and ``added`` tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(added))


class Packer:
    """Packs pieces (document, start, length) of documents into sequences that are full but for the last."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = sorted(tiers, reverse=True)
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
        self.total = 0

    def add(self, document: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Take a document in; full windows of the largest tier come out at once."""
        start = 0
        while length - start >= self.tiers[0]:
            yield [(document, start, self.tiers[0])]
            start += self.tiers[0]
        self._wait(document, start, length - start)

    def _wait(self, document: int, start: int, length: int) -> None:
        if length:
            insort(self.waiting, (length, document, start))
            self.total += length

    def _take(self, place: int, most: int) -> tuple[int, int, int]:
        """A waiting piece, cut to ``most``; its rest waits on."""
        length, document, start = self.waiting.pop(place)
        self.total -= length
        self._wait(document, start + most, max(length - most, 0))
        return document, start, min(length, most)

    def full(self, last: bool = False) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences of the waiting pieces: each tier opens with its own documents, longest first.

        Pieces that can't fill a sequence of the smallest tier stay, unless this is the ``last`` call:
        then they make one short sequence.
        """
        for tier, below in zip(self.tiers, [*self.tiers[1:], 0], strict=True):
            while self.total >= tier and self.waiting[-1][0] > below:
                yield self._fill(tier)
        if last and self.waiting:
            yield self._fill(self.total)

    def _fill(self, tier: int) -> list[tuple[int, int, int]]:
        pieces, gap = [self._take(len(self.waiting) - 1, tier)], tier
        gap -= pieces[0][2]
        while gap:
            fits = bisect_right(self.waiting, (gap, 1 << 62, 0)) - 1
            place = fits if fits >= 0 else bisect_left(self.waiting, (gap, 0, 0))
            pieces.append(self._take(place, gap))
            gap -= pieces[-1][2]
        return pieces


def balance_steps(sequences: list[list[tuple[int, int, int]]], step_tokens: int) -> np.ndarray:
    """A step for each sequence: steps hold sequences of one size and about the same attention cost.

    The cost of a sequence is the sum of its pieces' squared lengths; the costliest are dealt to and fro.
    """
    sizes = np.array([sum(p[2] for p in s) for s in sequences])
    costs = np.array([sum(p[2] ** 2 for p in s) for s in sequences])
    steps, number = np.empty(len(sequences), np.int64), 0
    for size in np.unique(sizes)[::-1]:
        rows = np.flatnonzero(sizes == size)
        rows = rows[np.argsort(-costs[rows], kind="stable")]
        count = max(1, -(-len(rows) * int(size) // step_tokens))
        turn, place = np.divmod(np.arange(len(rows)), count)
        steps[rows] = number + np.where(turn % 2, count - 1 - place, place)
        number += count
    return steps


def pack(
    documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
    tiers: Sequence[int] = TIERS, end: int = 0, step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """The pieces of all packed sequences: ``key``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``, ``tier``, ``step``.

    ``vocabulary`` is a file of BPE ranks that every executor can open. A document is its tokens and
    ``end``; a null text is empty. Rows that repeat a key are packed one by one. ``ids`` holds the piece's tokens as little-endian unsigned 32-bit
    numbers. A sequence is exactly as long as its tier, but for one shorter one per task.
    """
    bound_batches(documents.sparkSession)
    source = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = source.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(vocabulary).encode_to_numpy
        packer, base = Packer(tiers), TaskContext.get().partitionId() << 33
        tokens: dict[int, np.ndarray] = {}
        keys: dict[int, pa.Scalar] = {}
        sequences: list = []
        document = held = done = steps = 0

        def rows() -> pa.RecordBatch:
            nonlocal done, steps, held
            step = balance_steps(sequences, step_tokens) if sequences else np.zeros(0, np.int64)
            flat = [(i, *piece) for i, sequence in enumerate(sequences) for piece in sequence]
            at, docs, starts, lengths = np.array(flat, dtype=np.int64).reshape(-1, 4).T
            sizes = np.bincount(at, lengths, len(sequences)).astype(np.int64)
            first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            batch = pa.record_batch(
                [
                    pa.array([keys[d] for d in docs], key_type),
                    pa.array(starts), pa.array(lengths), pa.array([len(tokens[d]) for d in docs], pa.int64()),
                    pa.array([tokens[d][s : s + n].tobytes() for d, s, n in zip(docs, starts, lengths, strict=True)], pa.binary()),
                    pa.array(base + done + at), pa.array(np.cumsum(lengths) - lengths - first[at]),
                    pa.array(sizes[at]), pa.array(base + steps + step[at]),
                ],
                names=[key, "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "tier", "step"],
            )
            done, steps = done + len(sequences), steps + int(step.max(initial=-1)) + 1
            sequences.clear()
            still = {d for _, d, _ in packer.waiting}
            for d in [d for d in tokens if d not in still]:
                del tokens[d], keys[d]
            held = 0
            return batch

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens[document], keys[document] = np.append(encode(words, allowed_special="all"), end).astype("<u4"), name
                sequences += packer.add(document, len(tokens[document]))
                held += len(tokens[document])
                document += 1
                if held >= HELD_TOKENS:
                    sequences += packer.full()
                    yield rows()
        sequences += packer.full(last=True)
        yield rows()

    return source.mapInArrow(
        run, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, tier long, step long"
    )
