"""SimHash and embedding near-duplicates against brute force, and connected components."""

from __future__ import annotations

import numpy as np
import xxhash

from ledgerlake.llm import linking, simhash, vectors


def _smallest(keys: list, linked) -> dict:
    """The smallest key reachable from each, by repeated passes over all pairs."""
    found = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (200, 201), (201, 200)]
    found = linking.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}
    assert len(found) == len({r.node for r in found})
    assert linking.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_its_definition():
    def slow(text: str, width: int) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    texts = ["", "One", "one two", "ÄB c d e f", "a b c a b c a b c", "x\x0by\x1cz " * 50]
    assert simhash.fingerprints([t.encode() for t in texts], 3).tolist() == [slow(t, 3) for t in texts]


def test_near_fingerprints_equal_brute_force_in_small_and_hot_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)
    random = np.random.default_rng(0)
    centres = random.integers(-(1 << 62), 1 << 62, 12)
    values = {int(c) for c in centres}
    for centre in centres[:3]:
        for _ in range(60):
            values.add(int(centre ^ np.int64(sum(1 << int(b) for b in random.choice(62, random.integers(1, 4), replace=False)))))
    keys = sorted(values)
    expected = _smallest(keys, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 2)
    prints = spark.createDataFrame([(k,) for k in keys], "fingerprint long")
    found = {k: k for k in keys} | {r.node: r.component for r in simhash.near_fingerprints(prints).collect()}
    assert found == expected


def test_near_duplicate_documents(spark, documents):
    rows = simhash.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    found = {r.doc_id: r for r in rows}
    assert found[104].component_id == found[5].component_id
    assert {found[i].component_id for i in (100, 101, 102)} == {100} and found[100].fingerprint == 0
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", 16)
    random = np.random.default_rng(1)
    centres = random.normal(size=(25, 8))
    points = [(centres[i % 25] + random.normal(size=8) * 0.06).tolist() for i in range(300)] + [centres[0].tolist()] * 40
    rows = [(i, p, i % 2) for i, p in enumerate(points)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [], [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, points[0], None)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cells=5).collect()
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.arange(len(points)) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    component = _smallest(list(range(len(points))), lambda a, b: near[a, b])
    got = {r.vec_id: r for r in found}
    assert len(found) == len(rows)
    assert [got[i].n_links for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(points))] == [component[i] for i in range(len(points))]
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(1000, 1007), 2000])
