"""Dropping lines that many documents share, such as menus, disclaimers and licence headers.

Lines are exploded and hashed, the documents of each hash counted, and those of common lines dropped;
the text is then put together again from the lines between the dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.linking import look_up_by_share
from ledgerlake.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS, MIN_DOCUMENTS = 40, 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ``dropped`` positions (ascending, from 0): the runs between them, in a row."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.transform(F.arrays_zip(F.slice(edges, 1, F.size(edges) - 1).alias("a"), F.slice(edges, 2, F.size(edges)).alias("b")),
                       lambda edge: F.slice(lines, edge["a"] + 2, edge["b"] - edge["a"] - 1))
    return F.flatten(runs)


def drop_common_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``documents`` with ``text`` cleaned, and the columns ``n_lines`` (before) and ``n_dropped``, which replace others of that name.

    Lines are equal if they are so without blanks at both ends and with A-Z as a-z. One of at least
    ``min_chars`` characters that at least ``min_documents`` documents hold stays only in the document
    with the largest ``key``; shorter and rarer lines stay as they are. Rows that repeat a key count as
    one document. A null text is an empty line; rows without a key keep theirs and aren't counted.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    own = documents.drop("n_lines", "n_dropped").withColumn(text, F.coalesce(text, F.lit("")))
    own = own.withColumn("_version", F.xxhash64(text))
    lines = own.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), "_version", F.posexplode(F.split(text, "\n")).alias("_line", "_text"))
    lines = lines.withColumn("_text", F.btrim("_text", F.lit(BLANKS))).where(F.char_length("_text") >= min_chars)
    plain = F.translate("_text", _UPPER, _LOWER)
    lines = lines.select("_key", "_version", "_line", *(F.xxhash64(F.lit(i), plain).alias(name) for i, name in enumerate(("_hash", "_check"))))

    hashed = ["_hash", "_check"]
    common = lines.groupBy(*hashed).agg(F.count_distinct("_key").alias("_documents"), F.max("_key").alias("_keeper"), F.count("*").alias("_rows"))
    common = common.where(F.col("_documents") >= min_documents).drop("_documents").checkpoint()
    found = look_up_by_share(lines, common, hashed, F.struct("_key", "_line"), "_rows").where("_key != _keeper")
    dropped = found.groupBy(F.col("_key").alias(key), "_version").agg(F.sort_array(F.collect_set("_line")).alias("_dropped"))

    joined = own.join(dropped, [key, "_version"], "left").withColumn("_lines", F.split(text, "\n"))
    cleaned = F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(_without(F.col("_lines"), F.col("_dropped")), "\n"))
    return joined.select(
        *(cleaned.alias(text) if c == text else F.col(f"`{c}`") for c in own.columns if c != "_version"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
