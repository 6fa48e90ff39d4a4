"""Common lines, aligned tokenizers and source divergence against plain Python versions; all texts are made up."""

from __future__ import annotations

import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlake.llm.alignment import PairHash, align_tokenizers
from ledgerlake.llm.divergence import source_divergence
from ledgerlake.llm.lines import drop_common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = "All rights reserved by the publishers of this Überblick, 2024"
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, _line string"


def _rows(spark, rows):
    """Documents with two columns that the operators use names of."""
    return spark.createDataFrame([(*row, "mine", "mine")[:6] for row in rows], SCHEMA)


def _line_rows() -> list[tuple]:
    rows = [(i, f"title {i}\n{'  ' * (i % 2)}{NOTICE.upper() if i % 3 else NOTICE}\t\nshort\nshort\n", "en", "a") for i in range(12)]
    rows += [(20, None, None, None), (21, "", "en", "a"), (22, f"{NOTICE}\n{NOTICE}", "en", "a"), (22, f"{NOTICE}\n{NOTICE}", "en", "a")]
    return [*rows, (None, f"{NOTICE}\nno id", "en", "a"), (3, f"other text of the same id\n{NOTICE}", "en", "b")]


def test_common_lines_stay_in_one_document(spark):
    rows = _line_rows()

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc)
    expected = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < 5 or doc == max(holders[key(x)])]
        expected.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_common_lines(_rows(spark, rows))
    assert found.columns == ["doc_id", "text", "lang", "source", "_line", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr) == sorted(expected, key=repr)
    assert sum(n for *_, n in expected) > 8
    assert drop_common_lines(_rows(spark, [])).count() == 0


def test_a_text_of_very_many_common_lines_takes_little_time(spark):
    lines = [f"line number {i} is long enough to be compared with others" for i in range(30_000)]
    mixed = [x for i, line in enumerate(lines) for x in (line, f"own {i}")]
    frame = spark.createDataFrame([(i, "\n".join(mixed)) for i in range(5)], "doc_id long, text string")
    start = time.monotonic()
    assert sorted(r.n_dropped for r in drop_common_lines(frame).collect()) == [0, 30_000, 30_000, 30_000, 30_000]
    assert time.monotonic() - start < 60


def _aligned(rows: list[tuple], folder: str) -> dict:
    """The same report from the whole texts, encoded by each tokenizer's own library."""
    bytewise, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    bytewise.encode_special_tokens = True
    shown = [chr(i) for i in [*range(33, 127), *range(161, 173), *range(174, 256)]]
    byte_of = {c: ord(c) for c in shown} | dict(zip(sorted(set(ByteLevel.alphabet()) - set(shown)), [i for i in range(256) if chr(i) not in shown], strict=True))
    aligned, documents = [], Counter()
    for doc, text in rows:
        a = bytewise.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pieces.encode(text or "")
        ours = [bytes(byte_of[c] for c in bytewise.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        theirs = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names, strict=True)]
        groups = []
        if text and b"".join(ours) == b"".join(theirs) == f" {text}".encode():
            ends = [list(np.cumsum(list(map(len, side)))) for side in (ours, theirs)]
            i = j = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                after = ends[0].index(end) + 1, ends[1].index(end) + 1
                groups.append((a[i : after[0]], b[j : after[1]]))
                i, j = after
        aligned.append((doc, groups))
        documents.update({(x, y) for g, h in groups for x in g for y in h})
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    found = {}
    for doc, groups in aligned:
        links = [(x, y) for g, h in groups for x in g for y in h]
        named = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        found[doc] = (*sizes, len(groups), len(links), sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links), named)
    return found


@pytest.mark.parametrize("table_pairs", [1 << 22, 40])
def test_alignment_equals_that_of_whole_texts(spark, table_pairs):
    texts = [None, "", " ", "a", "the quick brown fox", "the quick quick fox", "x  y\n\n z \t q", "日本語 テキスト🎉🎉", "<|endoftext|> <s> it's <0x0A>",
             "a text with ▁ can't be given back", "\x00 nul", " spaces around ", "a" * 50 + " " * 70 + "b", "no-break  space  b", "word " * 3_000]
    rows = list(enumerate(texts))
    folder = os.environ["TOKENIZER_DIR"]
    frame = _rows(spark, [(*row, "en", "a") for row in rows]).repartition(3)
    found = align_tokenizers(frame, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", table_pairs=table_pairs)
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == _aligned(rows, folder)


def test_alignment_of_an_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert align_tokenizers(_rows(spark, []), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0


def test_pair_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(5).choice(1 << 40, 20_000, replace=False)
    assert sorted(PairHash(keys)(keys)) == list(range(len(keys)))
    assert PairHash(keys)(keys + (1 << 41)).max() < len(keys)


def test_divergence_equals_that_of_whole_columns(spark):
    words = ["Über", "river", "Stone", "bridge", "qua1ity", "rain", "日本語", "no-one"]
    rows = [(i, " ".join(words[(i * j) % len(words)] for j in range(1, 9 + i % 5)), "en" if i % 4 else "de", f"s{i % 3}") for i in range(80)]
    rows += [(100, None, "en", "s1"), (101, "river river", None, None), (102, "", "fr", "x"), (103, "un", "fr", "y"), (103, "un", "fr", "y"), (104, "rain " * 5_000, "en", None)]
    terms = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        found = terms.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
        sources[lang or ""].add(source or "")
    expected = []
    for lang, own in sources.items():
        kept = [t for t, n in held[lang].items() if n >= 10]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def contrast(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        p = {s: shares(counts[lang, s]) for s in own}
        q = shares(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            others = sorted((-sum(contrast(p[s][t], p[o][t]) for t in kept), o) for o in own if o != s)
            above = sorted((-contrast(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:3]
            expected += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(others, 1)]
            expected += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(above, 1)]
    assert sorted(map(tuple, source_divergence(_rows(spark, rows), top_terms=3).collect())) == sorted(expected)
    assert source_divergence(_rows(spark, [])).count() == 0
