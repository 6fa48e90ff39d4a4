"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

``run`` writes each stage's result as Parquet under the session's checkpoint folder and reads it
back for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, packing, quality_model, quality_rules, simhash
from ledgerlake.llm.queries import vocabulary_file
from ledgerlake.session import table_path, work_dir


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a rule of the learnt decision list."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality_rules.apply_rules(docs, rules).where("kept").select(*docs.columns)


def reject_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    model = quality_model.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality_model.quality(model) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each class of near-duplicates: three-word shingles, at most two bits apart."""
    found = simhash.near_duplicates(docs, width=3, distance=2)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    mixed = mixing.mix_sources(docs.withColumn("_words", mixing.word_count(F.col("text"))), size="_words")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed sequences, with their tokens."""
    return packing.pack(docs, vocabulary_file())


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_quality),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; the pieces of the last one."""
    root = work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
