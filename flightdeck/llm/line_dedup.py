"""Drop lines that many documents share, reversibly.

An index keeps which documents hold which line (the exact reference table),
how many hold each common line and which document keeps it, and cuckoo
filters over the common lines, sharded by line.  Documents can be added and
removed at any time; the index then equals one built from the remaining
documents.  Lines of documents first pass the filters, and the few that may
be common are settled by the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.cuckoo import CuckooFilter
from flightdeck.session import run_folder

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
# Common lines in a filter: a few megabytes each.
SHARD_LINES = 1_000_000
# Tasks that share the rows of one shard, so that a line in every document spreads.
SHARD_TASKS = 16

SPACES = " \t\n\x0b\x0c\r"
_REFERENCES = pa.schema(
    [("doc_id", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("lines", pa.list_(pa.int32()))]
)


def _arrow(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def line_references(documents: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """One row per document and distinct long line: its 128-bit key and line numbers.

    A line's key ignores white space at both ends and the case of A to Z.
    Null texts and shorter lines have none; rows without ``doc_id`` are left out.
    """

    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lines: dict[bytes, list[int]] = {}
                for number, line in enumerate((text or "").split("\n")):
                    line = line.strip(SPACES)
                    if len(line) >= min_characters:
                        lines.setdefault(line.encode().lower(), []).append(number)
                for line, numbers in lines.items():
                    key = hashlib.blake2b(line, digest_size=16).digest()
                    high, low = (int.from_bytes(key[i : i + 8], "little", signed=True) for i in (0, 8))
                    rows.append((doc_id, high, low, numbers))
            yield _arrow(_REFERENCES, rows)

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(references, "doc_id long, high long, low long, lines array<int>")


@dataclass(frozen=True)
class LineIndex:
    """References of all documents, the common lines and their filters, each a written table."""

    references: DataFrame
    common: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int


def _written(table: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(table.sparkSession, 'line-index')}/{name}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _common(references: DataFrame, min_documents: int) -> DataFrame:
    counts = references.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    return _written(counts.where(F.col("documents") >= min_documents), "common")


def _shard(shards: int):
    return F.pmod("high", F.lit(shards)).cast("int").alias("shard")


def _updated_filters(changes: DataFrame) -> DataFrame:
    """Apply ``changes`` (shard, key, kind, filter) to the filters; kind 0 rows hold the present ones."""

    def update(group: pa.Table) -> pa.Table:
        kind, keys = group["kind"].to_numpy(), group["key"].to_numpy()
        present = [f for f in group["filter"].to_pylist() if f is not None]
        new = keys[kind == 1]
        if present:
            filter_ = CuckooFilter.from_bytes(present[0])
            filter_.delete(keys[kind == -1])
            # A filter that has become too small is built again from all of its keys.
            if not filter_.insert(new):
                filter_ = CuckooFilter.of(keys[kind >= 1])
        else:
            filter_ = CuckooFilter.of(new)
        return pa.table({"shard": group["shard"][:1], "filter": pa.array([filter_.to_bytes()], pa.binary())})

    return _written(changes.groupBy("shard").applyInArrow(update, "shard int, filter binary"), "filters")


def index_lines(
    documents: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS
) -> LineIndex:
    """Index the lines of ``documents``; lines in at least ``min_documents`` of them are common.

    Ids should be unique: rows that repeat one count as further documents.
    """
    references = _written(line_references(documents, min_characters), "references")
    common = _common(references, min_documents)
    shards = common.count() // SHARD_LINES + 1
    filters = _updated_filters(common.select(_shard(shards), F.col("low").alias("key"), *_kind(1)))
    return LineIndex(references, common, filters, shards, min_documents)


def _kind(kind: int) -> list:
    return [F.lit(kind).alias("kind"), F.lit(None).cast("binary").alias("filter")]


def _changed(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index after its references changed: only keys that became common, or ceased to be, touch the filters."""
    common, key = _common(references, index.min_documents), ["high", "low"]
    entry = lambda rows, kind: rows.select(_shard(index.shards), F.col("low").alias("key"), *_kind(kind))
    changes = (
        index.filters.select("shard", F.lit(0).cast("long").alias("key"), F.lit(0).alias("kind"), "filter")
        .unionByName(entry(index.common.join(common, key, "left_anti"), -1))
        .unionByName(entry(common.join(index.common, key, "left_anti"), 1))
        .unionByName(entry(common.join(index.common, key, "left_semi"), 2))
    )
    return LineIndex(references, common, _updated_filters(changes), index.shards, index.min_documents)


def add_documents(index: LineIndex, documents: DataFrame, min_characters: int = MIN_CHARACTERS) -> LineIndex:
    """The index with further documents, whose ids it doesn't hold yet."""
    added = _written(line_references(documents, min_characters), "references")
    return _changed(index, index.references.unionByName(added))


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in ``doc_ids``; lines they made common come back."""
    left = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")
    return _changed(index, _written(left, "references"))


def lines_to_drop(index: LineIndex) -> DataFrame:
    """``doc_id`` and the numbers of its lines (``dropped``) that are common and kept elsewhere."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, CuckooFilter] = {}
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            stored = batch.column("filter")
            if stored.null_count < len(stored):
                filters |= {s: CuckooFilter.from_bytes(f) for s, f in zip(shard.tolist(), stored.to_pylist()) if f}
            lines, maybe = batch.column("low").to_numpy(), np.zeros(len(shard), dtype=bool)
            for number, filter_ in filters.items():
                rows = np.flatnonzero(shard == number)
                maybe[rows] = filter_.contains(lines[rows])
            maybe &= stored.is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                batch.filter(pa.array(maybe)).columns[:4], names=["doc_id", "high", "low", "lines"]
            )

    task = F.pmod(F.xxhash64("doc_id"), F.lit(SHARD_TASKS)).cast("int").alias("task")
    lines = index.references.select("*", _shard(index.shards), task, F.lit(None).cast("binary").alias("filter"))
    filters = index.filters.select(
        *(F.lit(0).cast("long").alias(c) for c in ("doc_id", "high", "low")),
        F.array().cast("array<int>").alias("lines"),
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(SHARD_TASKS - 1))).alias("task"),
        "filter",
    )
    maybe = (
        lines.unionByName(filters)
        .repartition("shard", "task")
        .sortWithinPartitions(F.col("filter").isNull())
        .mapInArrow(probe, "doc_id long, high long, low long, lines array<int>")
    )
    return (
        maybe.join(index.common, ["high", "low"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped"))
    )


def without_common_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """``documents`` with common lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Every common line stays in the indexed document with the largest id.
    Null texts stay null and count as one empty line.  Other columns are
    kept, except for any already named like the two added ones.
    """

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        kept = []
        for text, numbers in zip(texts, dropped):
            gone = set() if numbers is None else set(numbers.tolist())
            kept.append(text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
        return pd.Series(kept, dtype=object)

    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    drops = lines_to_drop(index).select(F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"))
    touched = F.col("_dropped").isNotNull()
    return (
        documents.select(names)
        .join(drops, F.col("doc_id") == F.col("_id"), "left")
        .withColumns(
            {
                "n_lines": 1 + F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")), F.lit(0)).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                "text": F.coalesce(remaining(F.when(touched, F.col("text")), "_dropped"), "text"),
            }
        )
        .select(*names, "n_lines", "n_dropped")
    )
