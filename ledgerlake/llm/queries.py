"""The operators on training data, applied to the whole tables of a folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    alignment, divergence, extraction, language, lines, mixing, packing, quality_model, quality_rules, simhash, toxicity, vectors, warc,
)
from ledgerlake.session import table_path, work_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out(key: str = "doc_id") -> Column:
    """A fixed third of the documents, kept apart from training to measure models on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def vocabulary_file() -> str:
    """The byte-level BPE's ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of a decision list learnt from the labels."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(documents, _read(spark, data_dir, "labels"))
    return quality_rules.apply_rules(documents, rules).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of up to 1024; one row per piece, with a checksum of its tokens."""
    pieces = packing.pack(_read(spark, data_dir, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weights 5, 2, 1 in turn."""
    documents = _read(spark, data_dir, "documents")
    sized = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    return mixing.mix_sources(sized).drop("source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out third."""
    documents = _read(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), language.predict(model).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, class and verdict of every embedding: near-duplicates share a label and a cosine of 0.98 or more."""
    return vectors.near_duplicates(_read(spark, data_dir, "embeddings"))


def toxicity_scores(documents: DataFrame, labels: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The probability of each category for every document; ``toxic`` is the last category's at one half or more.

    Trained on the labels of documents that are not held out.
    """
    chain = toxicity.train(documents, labels.where(~held_out()), categories)
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(chain).alias("_p"))
    each = [F.col("_p")[c].alias(f"p_{c}") for c in categories]
    last = F.col("_p")[categories[-1]]
    return scored.select("doc_id", "held_out", *each, last.alias("score"), (last >= 0.5).alias("toxic"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back."""
    prefix = "urn:page:"
    pages = _read(spark, data_dir, "pages").select(
        F.concat(F.lit(prefix), F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"), F.col("page_id").alias("rank"),
    )
    path = work_dir(spark, "warc")
    warc.write_warc(warc.link_revisits(pages), path)

    def page(column: str) -> Column:
        return F.substring(column, len(prefix) + 1, 20).cast("long")

    return warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and class of every document; three-word shingles, links at two bits or fewer."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), width=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.main_text(_read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, by a model whose labels leave out the held-out third."""
    documents = _read(spark, data_dir, "documents")
    model = quality_model.train(documents, _read(spark, data_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_model.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, of lines dropped because many documents share them, and the digest of what stays."""
    cleaned = lines.drop_common_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, with a digest of the aligned groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokenizers(_read(spark, data_dir, "documents"), vocabulary_file(), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def source_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source against the others of its language, and the words that set it apart."""
    return divergence.source_divergence(_read(spark, data_dir, "documents"))
