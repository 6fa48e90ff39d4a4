"""How far a language's sources differ in their words, and which words set each source apart.

The counts of each source's terms form a column. Terms are sorted so that equal counts lie together,
and each column is kept as runs of equal counts; a pair of sources is compared once per stretch
between their runs' edges, times its length. All arithmetic is on integers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches, utf8
from ledgerlake.session import ensure_checkpoint_dir

#: A term is a run of letters: ASCII ones, and everything beyond ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 1_000_000_000
MIN_DOCUMENTS, TOP_TERMS = 10, 10
_HELD_TERMS = 1_000_000
_BLOCK_COUNTS = 1 << 22


def _term_counts(texts: DataFrame) -> DataFrame:
    """(lang, part, term, times, documents) from (lang int, part int, bytes): each task's sums, so a term may come again."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, part), terms in times.items():
                held, found = documents[lang, part], list(terms)
                columns = [pa.array(np.full(len(found), n, np.int32)) for n in (lang, part)]
                columns += [pa.array(found, pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()), pa.array([held[t] for t in found], pa.int64())]
                yield pa.record_batch(columns, names=["lang", "part", "term", "times", "documents"])
            times.clear()
            documents.clear()

        held = 0
        for batch in batches:
            for lang, part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = TERM.findall(text.lower())
                known = times[lang, part]
                held -= len(known)
                known.update(terms)
                documents[lang, part].update(set(terms))
                held += len(known)
                if held > _HELD_TERMS:
                    yield from rows()
                    held = 0
        yield from rows()

    return texts.mapInArrow(count, "lang int, part int, term string, times long, documents long")


class Runs:
    """A column of counts as runs of equal ones, with the smoothed share of each run's count."""

    def __init__(self, counts: np.ndarray, total: int, terms: int):
        self.starts = np.flatnonzero(np.concatenate([[True], counts[1:] != counts[:-1]]))
        distinct, place = np.unique(counts[self.starts], return_inverse=True)
        shares = [1 + SCALE * (int(count) + 2) // (total + 2 * terms) for count in distinct]
        self.shares = np.array(shares, np.int64)[place]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.shares[np.searchsorted(self.starts, positions, side="right") - 1]


def contrast(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares lie apart; 0 if they are equal."""
    return (p - q) ** 2 // (p + q)


def compare_runs(a: Runs, b: Runs, length: int) -> int:
    """The sum of the contrasts of two columns of ``length`` counts."""
    edges = np.union1d(a.starts, b.starts)
    return int((contrast(a.at(edges), b.at(edges)) * np.diff(edges, append=length)).sum())


def source_divergence(
    documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): each source against the others of its language, and its own words.

    Terms are compared that at least ``min_documents`` documents of the language hold. A term's share is
    its smoothed count in parts per billion, and the contrast of two shares is the square of their
    difference by their sum. Part ``pair`` has the summed contrast with every other source (0 without
    terms), part ``term`` the ``top_terms`` terms that the source has more of than its language has.
    Nulls count as empty text; every row is a document of its own. The languages' and sources' names are
    held on the driver, since the result has a row for each pair of them.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    own = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))), utf8(text).alias("text"))
    names = sorted({(r.lang, r.source) for r in own.select("lang", "source").distinct().collect()})
    langs = sorted({name for name, _ in names})
    groups = spark.createDataFrame(
        [(langs.index(name), part, name, other) for part, (name, other) in enumerate(names)], "_lang int, part int, lang string, source string"
    )
    numbered = own.join(F.broadcast(groups), ["lang", "source"]).select(F.col("_lang").alias("lang"), "part", "text")

    # Dealt by term once: both sums below find a term's rows in one place.
    dealt = _term_counts(numbered).repartition("lang", "term")
    summed = dealt.groupBy("lang", "term", "part").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    kept = summed.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("times").alias("total"), F.sort_array(F.collect_list(F.struct("part", "times"))).alias("counts")
    )
    kept = kept.where(F.col("documents") >= min_documents).drop("documents").checkpoint()

    terms = {r.lang: r.terms for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    each = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.part").agg(F.sum("c.times").alias("times"))
    totals = {r.part: r.times for r in each.collect()}
    parts = {i: [p for p, (name, _) in enumerate(names) if name == langs[i]] for i in range(len(langs))}

    def compare(lang: int, total: np.ndarray, rows: pa.Array, found: pa.StructArray, words: pa.Array) -> Iterator[tuple]:
        """The contrasts of a block of terms: ``rows`` and ``found`` are the places and counts that aren't 0."""
        columns = {part: i for i, part in enumerate(parts[lang])}
        counts = np.zeros((len(columns), len(total)), np.int64)
        counts[[columns[p] for p in found.field("part").to_pylist()], rows] = found.field("times")
        runs = {p: Runs(counts[i], totals.get(p, 0), terms[lang]) for p, i in columns.items()}
        overall = Runs(total, sum(totals.get(p, 0) for p in columns), terms[lang])
        everywhere = np.arange(len(total))
        for place, part in enumerate(parts[lang]):
            for other in parts[lang][:place]:
                yield part, other, None, compare_runs(runs[part], runs[other], len(total))
            p, q = runs[part].at(everywhere), overall.at(everywhere)
            more = np.flatnonzero((counts[columns[part]] > 0) & (p > q))
            value = contrast(p[more], q[more])
            if len(more) > top_terms:
                best = value >= np.partition(value, -top_terms)[-top_terms]
                more, value = more[best], value[best]
            for negative, word in nsmallest(top_terms, zip((-value).tolist(), (words[i].as_py().encode() for i in more.tolist()), strict=True)):
                yield part, None, word.decode(), -negative

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            for code in pc.unique(table["lang"]).to_pylist():
                own = table.filter(pc.equal(table["lang"], code)).combine_chunks()
                lists = own["counts"].combine_chunks()
                rows = compare(code, own["total"].to_numpy(), pc.list_parent_indices(lists), lists.flatten(), own["term"])
                part, other, term, value = zip(*rows, strict=True)
                columns = [pa.array(part, pa.int32()), pa.array(other, pa.int32()), pa.array(term, pa.string()), pa.array(value, pa.int64())]
                yield pa.record_batch(columns, names=["part", "other", "term", "value"])
            held.clear()

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size * len(names) > _BLOCK_COUNTS:
                yield from result()
                size = 0
        yield from result()

    order = ["lang", "total", "_same", "term"]
    sorted_terms = kept.withColumn("_same", F.xxhash64("counts")).repartitionByRange(*order).sortWithinPartitions(*order)
    found = sorted_terms.select("lang", "total", "counts", "term").mapInArrow(blocks, "part int, other int, term string, value long").checkpoint()

    one_way = found.where("term IS NULL").groupBy("part", "other").agg(F.sum("value").alias("value"))
    both = one_way.unionByName(one_way.select(F.col("other").alias("part"), F.col("part").alias("other"), "value"))
    others = groups.select("_lang", F.col("part").alias("other"), F.col("source").alias("item"))
    pairs = groups.join(others, "_lang").where("part != other").join(both, ["part", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("kind"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    words = found.where("term IS NOT NULL").join(F.broadcast(groups), "part")
    words = words.select("lang", "source", F.lit("term").alias("kind"), F.col("term").alias("item"), "value")
    ranked = Window.partitionBy("lang", "source", "kind").orderBy(F.desc("value"), "item")
    rows = pairs.unionByName(words).withColumn("rank", F.row_number().over(ranked)).where((F.col("kind") == "pair") | (F.col("rank") <= top_terms))
    return rows.withColumnRenamed("kind", "part")
