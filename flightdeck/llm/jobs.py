"""Corpus operators applied to a folder of tables.

Every job takes ``(spark, tables_dir)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import (
    decontamination,
    hard_negatives,
    language,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    personal_data,
    pivot_search,
    quality,
    repeated_strings,
    token_files,
    whitening,
)
from flightdeck.llm.encoding import read_tokenizer
from flightdeck.llm.vectors import whole_vectors
from flightdeck.session import run_folder

# Id that ends every document in token files and training sequences.
END_ID = 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents into token files and return where each document lies in them."""
    path = f"{run_folder(spark, 'token-files')}/documents"
    documents = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(documents, path, read_tokenizer(tokenizer, "word_bpe_49k.json"), END_ID)
    return token_files.read_token_index(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into as few 1024-token training sequences as possible."""
    documents = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(documents, read_tokenizer(tokenizer, "byte_bpe_50k.json"), END_ID)


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines found in many documents go."""
    documents = read_table(spark, tables_dir, "documents")
    kept = line_dedup.without_common_lines(documents, line_dedup.index_lines(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.quality_verdicts(documents, read_table(spark, tables_dir, "labels")).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    documents, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_matches(documents, items)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data every document holds, and where.

    ``base_sha256`` covers the kinds written out in full, ``spans`` all kinds.
    """
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans, plain = F.col("personal_data"), ["email", "ip", "card", "phone"]
    of = lambda kinds: F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(personal_data.span_list(of(plain)), 256).alias("base_sha256"),
        personal_data.span_list(spans).alias("spans"),
    )


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once long strings found anywhere else go."""
    kept = repeated_strings.without_repeated_strings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that nearly repeats in another document."""
    return passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, learned from documents of known language."""
    pages, documents = (read_table(spark, tables_dir, name) for name in ("pages", "documents"))
    return language.page_languages(pages, documents)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector and its best matches of the same label, near misses of other labels.

    Every seventh label is moved on by one first, so that a label says little about where a vector lies.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    points = whole_vectors(read_table(spark, tables_dir, "embeddings"), 256, "vec_id", moved)
    return hard_negatives.hard_negatives(points, points.where("vec_id % 100 = 0"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    points = whole_vectors(read_table(spark, tables_dir, "embeddings"), 256, "vec_id")
    return pivot_search.greatest_products(points, points.where("vec_id % 50 = 0"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 32 directions of most variance, scaled to a variance of one; a row per direction."""
    points = whole_vectors(read_table(spark, tables_dir, "embeddings"), 64, "vec_id")
    points = points.withColumn("x", F.transform("x", lambda c: c + 1_000_000))
    found = whitening.whitened_vectors(points)
    return found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").cast("long"),
        "of.whitened",
        "of.explained",
        "identity_error",
    )
