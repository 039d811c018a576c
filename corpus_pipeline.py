"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents its
predecessor kept; every one but the last returns the columns of ``documents``.
``run`` stores each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import decontamination, line_dedup, near_dedup, packing, quality
from flightdeck.llm.encoding import read_tokenizer
from flightdeck.llm.jobs import END_ID, read_table
from flightdeck.session import run_folder


def keep_sound_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality.quality_verdicts(docs, read_table(spark, tables_dir, "labels"))
    return judged.where("kept").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that many documents share out of all but one of them."""
    kept = line_dedup.without_common_lines(docs, line_dedup.index_lines(docs)).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    repeats = near_dedup.near_duplicate_classes(docs).where("doc_id <> class_id")
    return docs.join(repeats.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place what is left in training sequences; one row per piece of a document."""
    return packing.pack_documents(docs, read_tokenizer(None, "byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality rules", keep_sound_documents),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
