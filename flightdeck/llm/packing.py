"""Pack token pieces into as few fixed-length training sequences as possible.

Bin packing only depends on how many pieces there are of each length, and a
length is at most the sequence length.  So the packing is solved on a table of
counts, whatever the size of the corpus: first the sets that Martello and
Toth's dominance criterion proves to be part of an optimal packing are fixed,
then the rest is packed best fit, longest first.  Spark then deals the places
out to the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.encoding import ByteLevelEncoder, encoder
from flightdeck.session import run_folder

SEQUENCE_TOKENS = 1024

Pattern = tuple[tuple[int, ...], int]


def fix_dominating_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Take the sets out of ``counts`` that an optimal packing may always contain.

    For the longest remaining piece, with the longest piece that fits beside
    it: the pair (or the piece alone) dominates every other set when it fills
    the sequence, when nothing fits beside the piece, or when no two pieces
    do.  Pieces without such a proof stay in ``counts``.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        partner = capacity - length
        if not partner:
            sets = int(counts[length])
        elif partner == length:
            sets = int(counts[length]) // 2
        else:
            sets = int(min(counts[length], counts[partner]))
        if sets:
            fixed.append(((length, partner) if partner else (length,), sets))
            counts[length] -= sets
            if partner:
                counts[partner] -= sets
    while counts.any():
        lengths = np.flatnonzero(counts)
        longest, room = int(lengths[-1]), capacity - int(lengths[-1])
        others = counts.copy()
        others[longest] -= 1
        left = np.flatnonzero(others)
        fitting = left[left <= room]
        if not len(fitting):
            sets, members = int(counts[longest]) if longest > room else 1, (longest,)
        else:
            smallest = int(left[0])
            second = smallest if others[smallest] > 1 else int(left[1]) if len(left) > 1 else capacity
            partner = int(fitting[-1])
            if smallest + second <= room:
                break
            # The proof holds as long as both lengths last.
            sets = int(counts[longest]) // 2 if partner == longest else int(min(counts[longest], counts[partner]))
            members = (longest, partner)
        fixed.append((members, sets))
        for member in members:
            counts[member] -= sets
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best fit, longest first, over the remaining ``counts``; equal sequences go together."""
    open_sets: dict[int, list[Pattern]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if open_sets.get(r)), capacity)
            members, sets = open_sets[room].pop() if room < capacity else ((), left)
            each = min(room // length, left)
            used = min(sets, left // each)
            if room < capacity and used < sets:
                open_sets[room].append((members, sets - used))
            open_sets.setdefault(room - each * length, []).append((members + (length,) * each, used))
            left -= used * each
    counts[:] = 0
    return [pattern for patterns in open_sets.values() for pattern in patterns]


def pack_lengths(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Sets of lengths with the number of sequences filled that way; ``counts[n]`` pieces have length n."""
    left = np.array(counts, dtype="int64")
    return fix_dominating_sets(left, capacity) + best_fit(left, capacity)


def places(patterns: list[Pattern], capacity: int) -> np.ndarray:
    """Runs of places: (key, sequence, offset), where key orders by length, then by rank.

    The pieces of one length are numbered from 0; a run starts at the rank in
    its key and gives each following rank the next sequence.
    """
    taken, rows, sequence = np.zeros(capacity + 1, dtype="int64"), [], 0
    for members, sets in patterns:
        offset = 0
        for length in members:
            rows.append((length << 48 | int(taken[length]), sequence, offset))
            taken[length] += sets
            offset += length
        sequence += sets
    return np.array(sorted(rows), dtype="int64").reshape(-1, 3)


def token_pieces(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, the end id included.

    Only longer documents are cut, from the back into full pieces, so the
    first piece takes what is left over.  ``rank`` numbers the pieces of one
    length within a partition (``part``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_level = encoder(ByteLevelEncoder, tokenizer_json)
        part, seen, end = TaskContext.get().partitionId(), [0] * (capacity + 1), np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([byte_level.encode(text.as_py() or ""), end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop]), part, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("piece", pa.int32()),
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids_crc32", pa.int64()),
            ("part", pa.int32()),
            ("rank", pa.int64()),
        ]
    )
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    )


def pack_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Place every document in training sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` and ``length``
    within the document, ``ids_crc32``, ``sequence_id`` and ``offset`` in the
    sequence.  Null and empty texts give a piece holding the end id alone; an
    empty table gives no rows.  The pieces are written once under the
    checkpoint folder, so that texts are tokenized once.
    """
    spark = documents.sparkSession
    stored = f"{run_folder(spark, 'packing')}/pieces"
    token_pieces(documents, tokenizer_json, end_id, capacity).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    per_part = pieces.groupBy("length", "part").count()
    # At most one row for each possible length.
    counts = np.zeros(capacity + 1, dtype="int64")
    for row in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    runs = places(pack_lengths(counts, capacity), capacity)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            run = runs[np.searchsorted(runs[:, 0], keys, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(run[:, 1] + keys - run[:, 0]), pa.array(run[:, 2])],
                names=batch.schema.names[:-1] + ["sequence_id", "offset"],
            )

    key = F.shiftleft(F.col("length"), 48) + F.col("base") + F.col("rank")
    return (
        pieces.join(bases, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", key.alias("key"))
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )
