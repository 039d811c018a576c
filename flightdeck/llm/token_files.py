"""Token-id files: Parquet list columns for training jobs to read selectively.

Documents are written in ascending id order.  Ids are dictionary encoded, so
a token takes about as many bits as the vocabulary needs; positions and
lengths are delta encoded.  Row groups and pages are kept small enough, and
page indexes written, for a reader to fetch single documents, or only the
metadata columns, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.encoding import WordEncoder, encoder

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10

_FILE_COLUMNS = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def id_lists(encoded: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list column of 32-bit ids."""
    offsets = np.zeros(len(encoded) + 1, dtype="<i4")
    np.cumsum([len(ids) for ids in encoded], out=offsets[1:])
    flat = np.concatenate(encoded) if encoded else np.empty(0, "<u4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view("<i4")))


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, to ``path``.

    Null texts count as empty and give the end id alone.  Rows are range
    partitioned by ``doc_id`` (a null id comes first), so every file holds one
    contiguous range; ``part`` numbers the ranges and ``part_start`` counts
    the tokens before a document within its range.  Fails if ``path`` exists.
    """
    end = np.array([end_id], dtype="<u4")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(WordEncoder, tokenizer_json)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = [
                np.concatenate([np.frombuffer(words.encode(text.as_py() or ""), dtype="<u4"), end])
                for text in batch.column("text")
            ]
            lengths = np.array([len(ids) for ids in encoded], dtype="int64")
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(encoded), part, dtype="int32")),
                    pa.array(starts),
                    pa.array(lengths),
                    id_lists(encoded),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"],
            )

    writer = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(tokenize, _FILE_COLUMNS)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.dictionary.page.size", 1 << 20)
    )
    for column in ("doc_id", "part_start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def document_positions(files: DataFrame) -> DataFrame:
    """``part`` and ``base``: the tokens in all files before each range.

    Reads two metadata columns.  One row per written range, so the window
    without a partition key sees file counts, never documents.
    """
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))


def token_checksums(files: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``part_start``, ``n_tokens`` and the CRC-32 of the stored ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            offsets = ids.offsets.to_pylist()
            sums = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "part", "part_start", "n_tokens")]
                + [pa.array(sums, type=pa.int64())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    return files.mapInArrow(
        checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream, checked against the stored ids.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (CRC-32 of the ids as
    little-endian unsigned 32-bit integers, read back from the files).
    """
    files = spark.read.schema(_FILE_COLUMNS).parquet(path)
    return (
        token_checksums(files)
        .join(document_positions(files), "part")
        .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the chosen documents; ids without a document have no row.

    Spark reads only the row groups and pages whose range of ``doc_id`` holds a
    chosen one.  The list becomes part of the query, so it should be short; join
    the files with a table of ids to fetch a large share of the documents.
    """
    files = spark.read.schema(_FILE_COLUMNS).parquet(path)
    # Longer lists are pushed to the files as one range from the smallest to the largest id.
    most = int(spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold"))
    wanted = sorted(set(doc_ids))
    chosen = F.lit(False)
    for first in range(0, len(wanted), most):
        chosen |= F.col("doc_id").isin(wanted[first : first + most])
    return files.where(chosen).select("doc_id", "ids")
