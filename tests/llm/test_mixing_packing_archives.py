"""Mixing against its targets, and exact round trips of packed sequences and archives."""

from __future__ import annotations

import io
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import mixing, packing, queries, warc


def _targets(sizes: dict, weights: tuple, most: int) -> dict:
    """Share out all words by weight, cap, and share out the excess again until nothing is above its cap."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        still = {s: w for s, w in weight.items() if s not in fixed}
        target = {s: rest * w / sum(still.values()) for s, w in still.items()}
        over = {s: most * sizes[s] for s in still if target[s] > most * sizes[s]}
        if not over:
            return fixed | target
        fixed |= over


@pytest.mark.parametrize("counts", [{"a": 2000, "b": 3000, None: 2500}, {"a": 50, "b": 4000, "c": 900, "é": 30, None: 1}])
def test_mix_meets_its_targets(spark, counts):
    rows = [(i, s, (i * 37) % 90 + 10) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(frame).collect()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in counts}
    for source, target in _targets(sizes, (5, 2, 1), 3).items():
        own = [r for r in mixed if r.source == source]
        assert len(own) == counts[source] and abs(own[0].target - target) < 1e-3
        assert abs(sum(r.taken for r in own) - target) <= 55
        assert {r.copies for r in own} <= {int(target / sizes[source]), int(target / sizes[source]) + 1, 3}
    assert sorted(mixed) == sorted(mixing.mix_sources(frame.repartition(7)).collect())


def test_inclusion_follows_the_chances(spark):
    """Over many seeds, documents of each size are taken about as often as their chance says, longer ones more often."""
    sizes = [1, 6, 30, 200]
    rows = [(i, s, sizes[i % 4]) for s in ("a", "b") for i in range(400 if s == "a" else 1600)]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long").checkpoint()
    named = frame.select(F.concat(F.lit("="), "source").alias("_source"), "size")
    plan = mixing.source_targets(named, (1, 1), 3).where("_source = '=b'").collect()
    chance = {r._digits: r._whole + r._chance for r in plan}
    expected = [chance[size.bit_length()] for size in sizes]
    assert expected == sorted(expected) and expected[3] > 2 * expected[0] > 0
    assert abs(sum(400 * s * e for s, e in zip(sizes, expected, strict=True)) - plan[0].target) < 1
    taken = dict.fromkeys(sizes, 0)
    for seed in range(5):
        for r in mixing.mix_sources(frame, (1, 1), seed=seed).where("source = 'b'").groupBy("size").agg(F.sum("copies").alias("n")).collect():
            taken[r["size"]] += r.n
    for size, e in zip(sizes, expected, strict=True):
        assert abs(taken[size] / 2000 - e) < 0.05


def test_mix_of_odd_documents(spark, documents):
    mixed = mixing.mix_sources(documents.withColumn("size", mixing.word_count(F.col("text"))))
    assert mixed.count() == documents.count() and mixed.where("taken > 3 * size OR taken IS NULL").isEmpty()
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_packed_tokens_come_back(spark, documents):
    pieces = packing.pack(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), queries.vocabulary_file(), tiers=(64, 32, 16)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in documents.where("doc_id IS NOT NULL").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))] and own[0].doc_tokens == len(ids)
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    tasks = {s >> 33 for s in sequences}
    assert sum(n not in (64, 32, 16) for n in sequences.values()) <= len(tasks)
    assert packing.pack(documents.limit(0), queries.vocabulary_file()).count() == 0


def _pages(spark):
    rows = [(i, f"https://a.example/{i} x", ("<p>" + "text é " * (i % 7) + "</p>").encode()) for i in range(60)]
    noise = np.random.default_rng(0).integers(0, 256, 300_000, dtype=np.uint8).tobytes()
    rows += [(100, None, b""), (101, "b", b""), (102, "c", noise), (103, "d", b"\x1f\x8b\x08 not a member \x00\r\n\r\n"), (104, "e", b"long " * 4_000_000)]
    frame = spark.createDataFrame(rows, "rank long, target_uri string, payload binary")
    return rows, frame.withColumn("record_id", F.concat(F.lit("urn:x:"), "rank"))


def test_archives_come_back_whatever_the_ranges(spark):
    rows, frame = _pages(spark)
    path = tempfile.mkdtemp(prefix="ledgerlake-test-") + "/archives"
    warc.write_warc(warc.link_revisits(frame).repartition(3), path)
    payloads = {f"urn:x:{r[0]}": r[2] for r in rows}
    for size in (3_000, 1 << 25):
        found = warc.read_warc(spark, path, range_bytes=size).collect()
        assert sorted(r.record_id for r in found) == sorted(payloads)
        for r in found:
            payload = payloads[r.record_id]
            keeper = max((k for k, v in payloads.items() if v == payload), key=lambda k: int(k.rsplit(":")[-1]))
            assert r.refers_to == (None if keeper == r.record_id else keeper)
            assert r.record_type == ("response" if keeper == r.record_id else "revisit")
            assert r.payload_digest == warc.payload_digest(payload) and r.payload_bytes == len(payload)
            assert r.payload is None if r.refers_to else r.payload == payload


def test_every_record_belongs_to_one_range():
    data = b"".join(warc._record(f"urn:{i}", None, bytes([i]) * i * 9, None, "2026-01-01T00:00:00Z") for i in range(40)) + b"trailing"
    for size in (1, 7, 100, 5_000):
        found = [r["record_id"] for s in range(0, len(data), size) for r in warc.records_in(io.BytesIO(data), s, s + size)]
        assert found == [f"urn:{i}" for i in range(40)]


def test_added_tokens_in_texts_get_the_ids_of_the_tokenizers_library(spark):
    texts = ["a<|endoftext|>b", " <|endoftext|> ", "<|endoftext", "plain text", "<|endoftext|><|endoftext|>"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = sorted(packing.pack(frame, queries.vocabulary_file()).collect(), key=lambda r: (r.doc_id, r.start))
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == i), "<u4").tolist()
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 0]
