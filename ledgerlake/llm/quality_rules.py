"""Quality rules: a learned decision list over text statistics.

``text_statistics`` counts what the rules look at. ``learn_rules`` grows and prunes conjunctions of
thresholds by sequential covering, on labelled statistics; the list is a plain Spark conditional
expression that can be read, stored and edited.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import bound_batches, lowest_hashes, utf8

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Counted in one pass each: name -> the bytes that count.
CLASSES = {"n_symbols": SYMBOLS, "n_capitals": bytes(range(65, 91)), "n_shouts": b"!?", "n_digits": b"0123456789"}
COUNTS = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters", *CLASSES)
_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_CONTINUED = bytes(range(0x80, 0xC0))
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) | 1 for k in range(1, WINDOW + 1)], dtype=np.uint64)

#: What rules may test: shares, so that a rule means the same for short and for long texts.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "digits_per_char": ("n_digits", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
}


def feature(name: str) -> Column:
    """One share as a column over the counts; 0 where there is nothing to divide by."""
    return F.coalesce(F.try_divide(*FEATURES[name]), F.lit(0.0))


def _repeated_words(words: list[bytes], codes: np.ndarray) -> int:
    """Words that lie in a window of eight words found twice or more, the first find included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    sums = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        sums += codes[k : k + n] * factor
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    maybe = np.zeros(n, bool)
    maybe[order[1:][same]] = maybe[order[:-1][same]] = True
    windows = {int(i): tuple(words[i : i + WINDOW]) for i in np.flatnonzero(maybe)}
    found = Counter(windows.values())
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.array([i for i, window in windows.items() if found[window] > 1], dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUED)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words, codes),
        int((codes[1:] == codes[:-1]).sum()),
        *(len(text) - len(text.translate(None, kind)) for kind in CLASSES.values()),
    )


def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([_count(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(COUNTS))


def text_statistics(text: Column | str = "text") -> Column:
    """A struct of the counts in ``COUNTS`` for a whole text; words are runs without blanks, tabs or line ends.

    ``n_stutters`` counts words equal to the one before. A null text counts as empty: all zero.
    """
    return F.arrow_udf(_statistics, ", ".join(f"{c} long" for c in COUNTS))(utf8(text))


@dataclass(frozen=True)
class Rule:
    """Reject a document if every condition (feature, is above, threshold) holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, above, threshold in self.conditions:
            holds = holds & ((feature(name) > threshold) if above else (feature(name) <= threshold))
        return holds

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        holds = np.ones(len(next(iter(table.values()))), bool)
        for name, above, threshold in self.conditions:
            holds &= (table[name] > threshold) if above else (table[name] <= threshold)
        return holds

    def __str__(self) -> str:
        return "reject if " + " and ".join(f"{n} {'>' if above else '<='} {x:.4g}" for n, above, x in self.conditions)


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression over the counts: true keeps the document."""
    if not rules:
        return F.lit(True)
    decided = F.when(rules[0].column(), F.lit(False))
    for rule in rules[1:]:
        decided = decided.when(rule.column(), F.lit(False))
    return decided.otherwise(F.lit(True))


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition of the highest information gain until only bad rows are covered."""
    conditions: list[tuple[str, bool, float]] = []
    inside = np.ones(len(bad), bool)
    while len(conditions) < max_conditions and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        base, best = np.log2(p / n), (1e-9, None)
        for name, values in table.items():
            here = values[inside]
            order = np.argsort(here, kind="stable")
            sorted_values, hits = here[order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
            if not len(cuts):
                continue
            middle = (sorted_values[cuts] + sorted_values[cuts + 1]) / 2
            for above, good_hits, size in ((False, hits[cuts], cuts + 1), (True, p - hits[cuts], n - cuts - 1)):
                gain = good_hits * (np.log2(np.maximum(good_hits, 1e-9) / size) - base)
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], (name, above, float(middle[k])))
        if best[1] is None:
            break
        name, above, _ = best[1]
        conditions = [c for c in conditions if c[:2] != (name, above)] + [best[1]]
        inside = Rule(tuple(conditions)).covers(table)
    return Rule(tuple(conditions))


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop last conditions while that doesn't lower (right - wrong) / covered on rows the rule was not grown on."""

    def worth(r: Rule) -> float:
        covered = r.covers(table)
        return (2 * bad[covered].sum() - covered.sum()) / max(covered.sum(), 1)

    best = rule
    for k in range(len(rule.conditions) - 1, 0, -1):
        if worth(shorter := Rule(rule.conditions[:k])) >= worth(best):
            best = shorter
    return best


def cover(table: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.9) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds, prune it on the rest, take out what it covers, go on.

    Ends when a new rule is right for less than ``min_precision`` of what it covers, so that a clean
    document is rather kept. Rows without bad or without good ones give no rule.
    """
    rules: list[Rule] = []
    split = np.random.default_rng(0).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (bad & left & split).any() and not bad[left].all():
        take = lambda rows: {k: v[rows] for k, v in table.items()}
        rule = _grow(take(left & split), bad[left & split], max_conditions)
        if not rule.conditions:
            break
        rule = _prune(rule, take(left & ~split), bad[left & ~split])
        covered = rule.covers(table) & left
        if bad[covered].sum() < max(2, min_precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def learn_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_precision: float = 0.9) -> list[Rule]:
    """Learn a decision list from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality; 1 is good, 0 bad).

    At most ``max_labelled`` labelled rows are used, drawn by a hash of the id. No labels: no rules.
    """
    bound_batches(documents.sparkSession)
    known = lowest_hashes(labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_good")), max_labelled, "doc_id")
    counted = documents.select("doc_id", "text").join(known, "doc_id").select("_good", text_statistics().alias("_c"))
    rows = counted.select("_good", "_c.*").select("_good", *(feature(k).alias(k) for k in FEATURES))
    values = np.array([tuple(r) for r in rows.collect()], dtype=float).reshape(-1, len(FEATURES) + 1)
    values = values[np.lexsort(values.T)]
    return cover({k: values[:, i + 1] for i, k in enumerate(FEATURES)}, values[:, 0] == 0, min_precision=min_precision)


def apply_rules(documents: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``documents`` with the counts, ``base_failed`` (fewer than 20 words, or over 30% of them repeated) and ``kept``.

    Columns of ``documents`` with these names are replaced. A null or empty text fails the base check.
    """
    bound_batches(documents.sparkSession)
    new = {*COUNTS, "base_failed", "kept"}
    own = [F.col(f"`{c}`") for c in documents.columns if c not in new]
    counted = documents.select(*own, text_statistics(documents[text]).alias("_counts"))
    counted = counted.select(*own, "_counts.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
