"""Links between similar members of one bucket, however many members it holds.

Buckets are bands of hash values that candidates for a comparison share.  Most
members of a large bucket are soon tied together by comparing them with a few
leaders.  What is still apart then is compared here in full: members are dealt
to blocks, every two blocks that can hold a missing link meet in one task, and
a matrix product compares all their members at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two blocks are compared at a time: a million pairs.
BLOCK_MEMBERS = 500
# Columns of the matrices that are multiplied: 32 MB for two blocks.
SLAB = 4096

# Owner, id below 2^44, occurrences, and weight of the shingles of an array of contents, in order of owners.
Shingles = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def all_similarities(owner: np.ndarray, ids: np.ndarray, times: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each of ``size`` members and each other one."""
    total = np.bincount(owner, times * weights, size)
    # The second occurrence of a shingle is a column of its own, so that the smaller count is what two members share.
    again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner, weights = np.repeat(owner, times), np.repeat(weights, times)
    keys = np.repeat(ids, times) << np.uint64(20) | again.astype("uint64")
    _, first, column, holders = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    shared = holders > 1
    weights, kept = weights[first[shared]], shared[column]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((size, size))
    for start in range(0, len(weights), SLAB):
        part = slice(*np.searchsorted(column, [start, start + SLAB]))
        held = np.zeros((size, len(weights[start : start + SLAB])))
        held[owner[part], column[part] - start] = 1
        common += held * weights[start : start + SLAB] @ held.T
    union = total[:, None] + total - common
    return common / np.where(union > 0, union, 1)


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links out of a symmetric matrix that tie together all that it ties together, one fewer than members."""
    links, new = [], alike.any(axis=1)
    for root in np.flatnonzero(new).tolist():
        reached = [root] if new[root] else []
        new[root] = False
        while reached:
            member = reached.pop()
            found = np.flatnonzero(alike[member] & new).tolist()
            new[found] = False
            links += [(member, other) for other in found]
            reached += found
    return links


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, with those of one cell never apart."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        cells = rows["cell"].to_numpy()
        last = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if len(cells) and cells[0] != cells[-1] else 0
        if last:
            yield rows[:last]
        held = rows[last:]
    if held is not None and len(held):
        yield held


def links_across_groups(members: DataFrame, contents: DataFrame, shingles: Shingles, similarity: float) -> DataFrame:
    """Pairs (a, b) of ids that tie together all similar ``members`` of one ``bucket`` and different ``group``.

    ``members`` has ``bucket``, ``id`` and ``group``, ``contents`` an ``id``
    and the ``content`` that ``shingles`` takes apart.  Members of the group
    that most of a bucket belongs to are compared with the others only.
    """
    # A member picked by hash most likely belongs to the largest group.
    mixed = members.groupBy("bucket").agg(
        F.min_by("group", F.xxhash64("id")).alias("main"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    members = members.join(mixed.where("low <> high").select("bucket", "main"), "bucket")
    members = members.withColumn("other", F.col("group") != F.col("main"))
    blocks = lambda chosen: F.ceil(F.count_if(chosen) / BLOCK_MEMBERS)
    sizes = members.groupBy("bucket").agg(blocks(F.col("other")).alias("others"), blocks(~F.col("other")).alias("mains"))
    dealt = lambda count: F.pmod(F.xxhash64("id", F.lit(1)), count)
    cells = (
        members.join(sizes, "bucket")
        .withColumn("block", F.when(F.col("other"), dealt(F.col("others"))).otherwise(F.col("others") + dealt(F.col("mains"))))
        .withColumn("last", F.col("others") - 1 + F.when(F.col("other"), F.col("mains")).otherwise(0))
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")))
        .where("block <> partner")
        .select(F.xxhash64("bucket", F.least("block", "partner"), F.greatest("block", "partner")).alias("cell"), "id", "group")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            cell, ids, groups = (rows[c].to_numpy() for c in ("cell", "id", "group"))
            owner, *parts = shingles(rows["content"].combine_chunks())
            bounds = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell))
            places = np.searchsorted(owner, bounds)
            links = []
            for start, end, low, high in zip(bounds[:-1], bounds[1:], places[:-1], places[1:]):
                alike = all_similarities(owner[low:high] - start, *(p[low:high] for p in parts), end - start) >= similarity
                alike &= groups[start:end, None] != groups[start:end]
                links += [(start + a, start + b) for a, b in spanning_links(alike)]
            a, b = ids[np.array(links, dtype="int64").reshape(-1, 2)].T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return (
        cells.join(contents, "id")
        .select("cell", "id", "group", "content")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )
