"""Cut long strings of bytes that occur anywhere else in a corpus.

A suffix array puts equal beginnings next to each other.  Here, suffixes are
compared by prefix polynomial hashes, and only those that can have an equal
are sorted at all: every string of ``LENGTH`` bytes has an anchor, chosen by
its content alone, so equal strings share their anchor and can be sorted
apart from all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import BYTE_VALUES, TextChunk, mix, powers, text_chunks
from flightdeck.session import run_folder

LENGTH = 400
GRAM = 64
# Surroundings of one anchor that are sorted in one task; strings around more frequent ones are counted by hash.
GROUP_CONTEXTS = 4_000
# Bytes sorted at once.
SORT_BYTES = 4 << 20

_RUN = "doc_id long, places array<int>, starts int, anchor long, content long"


def anchor_runs(chunk: TextChunk) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text, first start, number of starts, anchor, content.

    The anchor of a string is the leftmost of its least hashed grams;
    ``content`` is a hash of all bytes that the strings of a run cover.
    """
    count = len(chunk.data) - LENGTH + 1
    if count <= 0:
        return (np.empty(0, dtype="int64"),) * 5
    grams = np.arange(len(chunk.data) - GRAM + 1)
    least, place = mix(chunk.hashes(grams, grams + GRAM)), grams.astype("int32")
    covered = 1
    while covered < LENGTH - GRAM + 1:
        step = min(covered, LENGTH - GRAM + 1 - covered)
        left, right = slice(None, len(least) - step), slice(step, None)
        lower = least[right] < least[left]
        least, place = np.where(lower, least[right], least[left]), np.where(lower, place[right], place[left])
        covered += step
    owner = np.repeat(np.arange(len(chunk)), np.diff(chunk.bounds))
    inside = owner[:count] == owner[LENGTH - 1 :]
    change = np.ones(count + 1, dtype=bool)
    change[1:-1] = (place[1:] != place[:-1]) | (owner[1:count] != owner[: count - 1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, ends = edges[:-1], edges[1:]
    first, ends = first[inside[first]], ends[inside[first]]
    content = mix(chunk.hashes(first, ends + LENGTH - 1) + (ends - first).astype("uint64"))
    return owner[first], first - chunk.bounds[owner[first]], ends - first, least[first], content


def document_runs(texts: DataFrame) -> DataFrame:
    """The anchor runs of all documents; ``places`` has the first start of each run of equal content.

    A text that repeats a word over and over has the same few runs at
    thousands of places, which are one row each here.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                owner, start, starts, anchor, content = anchor_runs(chunk)
                order = np.lexsort((start, content, anchor, owner))
                owner, start, starts, anchor, content = (x[order] for x in (owner, start, starts, anchor, content))
                new = np.ones(len(order), dtype=bool)
                new[1:] = (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
                first = np.flatnonzero(new)
                places = pa.ListArray.from_arrays(
                    pa.array(np.append(first, len(order)).astype("int32")), pa.array(start.astype("int32"))
                )
                columns = [starts[first].astype("int32"), anchor[first].view("int64"), content[first].view("int64")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[chunk.first + owner[first]]), places, *map(pa.array, columns)],
                    names=["doc_id", "places", "starts", "anchor", "content"],
                )

    return texts.mapInArrow(find, _RUN)


def string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes from each position on, by prefix polynomial hashes."""
    prefix = np.zeros(len(data) + 1, dtype="uint64")
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=prefix[1:])
    return (prefix[LENGTH:] - prefix[:-LENGTH]) * powers(len(data) + 1, inverse=True)[: len(data) - LENGTH + 1]


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``LENGTH`` bytes with another one.

    A merge sort by hash brings equal beginnings together.  Neighbours are
    then compared byte by byte: in full where a common stretch begins, and
    by their last byte where both starts move on by one.
    """
    hashes = string_hashes(data)[starts]
    order = np.argsort(hashes, kind="stable")
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    one, other = starts[order[equal]], starts[order[equal + 1]]
    by_start = np.argsort(one, kind="stable")
    one, other = one[by_start], other[by_start]
    follows = np.zeros(len(one), dtype=bool)
    follows[1:] = (one[1:] == one[:-1] + 1) & (other[1:] == other[:-1] + 1)
    same = data[one + LENGTH - 1] == data[other + LENGTH - 1]
    for head in np.flatnonzero(~follows):
        same[head] = data[one[head] : one[head] + LENGTH].tobytes() == data[other[head] : other[head] + LENGTH].tobytes()
    # A stretch is as sound as everything before it.
    stretch = np.cumsum(~follows) - 1
    wrong = np.cumsum(~same)
    before = wrong[np.flatnonzero(~follows)] - ~same[~follows] if len(one) else wrong
    same = wrong == before[stretch] if len(one) else same
    repeated = np.zeros(len(data), dtype=bool)
    repeated[one[same]] = repeated[other[same]] = True
    return repeated[starts]


def sort_contexts(contexts: list[bytes]) -> list[list[int]]:
    """For each context the stretches of starts that repeat: first, number, first, number ..."""
    data = np.frombuffer(b"".join(contexts), dtype="uint8")
    sizes = np.array([len(c) for c in contexts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(bounds, bounds[1:])])
    repeated = np.zeros(len(data) + 1, dtype=bool)
    repeated[starts] = repeated_starts(data, starts)
    return [stretches(repeated[a : b - LENGTH + 1]) for a, b in zip(bounds, bounds[1:])]


def stretches(repeated: np.ndarray) -> list[int]:
    """First and number of every run of True, one after the other."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype("int8")))
    return np.column_stack([edge[::2], edge[1::2] - edge[::2]]).reshape(-1).tolist()


def sorted_contexts(contexts: DataFrame) -> DataFrame:
    """Repeated starts within each context, from sorting the suffixes around each anchor."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes]] = []

        def done(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            found = sort_contexts([data for *_, data in rows]) if rows else []
            columns = [[r[0] for r in rows], [r[1] for r in rows], found]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "content", "repeats"]
            )

        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "data"))):
                if size > SORT_BYTES and row[0] != waiting[-1][0]:
                    yield done(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[2])
        yield done(waiting)

    return (
        contexts.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort, "anchor long, content long, repeats array<int>")
    )


def counted_contexts(contexts: DataFrame) -> DataFrame:
    """The same for anchors with too many contexts for one task: equal strings are counted by hash."""

    @F.arrow_udf("array<long>")
    def hashes(data: pa.Array) -> pa.Array:
        return pa.array([string_hashes(np.frombuffer(d, dtype="uint8")).view("int64") for d in data.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<int>")
    def joined(starts: pa.Array) -> pa.Array:
        found = []
        for places in starts.to_pylist():
            repeated = np.zeros(max(places) + 1, dtype=bool)
            repeated[places] = True
            found.append(stretches(repeated))
        return pa.array(found, pa.list_(pa.int32()))

    strings = contexts.select("anchor", "content", F.posexplode(hashes("data")).alias("at", "string"))
    often = strings.groupBy("anchor", "string").count().where("count > 1").drop("count")
    places = strings.join(often, ["anchor", "string"]).groupBy("anchor", "content").agg(F.collect_list("at").alias("places"))
    return places.select("anchor", "content", joined("places").alias("repeats"))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``: (first, number) of the string starts that occur elsewhere too."""
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "repeated-strings")
    document_runs(texts).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(_RUN).parquet(f"{folder}/runs")

    # Equal contexts count once; what a context holds is repeated throughout when there are two of it.
    one = F.struct("doc_id", F.col("places")[0].alias("start"), "starts")
    contents = runs.groupBy("anchor", "content").agg(F.sum(F.size("places")).alias("copies"), F.min(one).alias("one"))
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    anchors = contents.groupBy("anchor").agg(F.sum("copies").alias("seen"), F.count("*").alias("contexts"))
    contents = contents.join(anchors.where("seen > 1"), "anchor")

    wanted = contents.where("contexts > 1").select("anchor", "content", "contexts", "one.*")
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "contexts", "start", "starts")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = text.encode()
                for p in places:
                    end = p["start"] + p["starts"] + LENGTH - 1
                    rows.append((p["anchor"], p["content"], p["contexts"], data[p["start"] : end]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "content", "contexts", "data"]
            )

    cuts = texts.join(by_document.hint("merge"), "doc_id").select("text", "wanted")
    cuts.mapInArrow(cut, "anchor long, content long, contexts long, data binary").write.parquet(f"{folder}/contexts")
    contexts = spark.read.schema("anchor long, content long, contexts long, data binary").parquet(f"{folder}/contexts")
    few = F.col("contexts") <= GROUP_CONTEXTS
    partly = sorted_contexts(contexts.where(few)).unionByName(counted_contexts(contexts.where(~few)))

    repeats = F.when(F.col("copies") > 1, F.array(F.lit(0), F.col("starts"))).otherwise(F.col("repeats"))
    found = contents.where("copies > 1 or contexts > 1").select("anchor", "content", "copies")
    found = found.join(partly.where(F.size("repeats") > 0), ["anchor", "content"], "left").where("copies > 1 or repeats is not null")
    # Stored, so that both sides of the next join are shuffled and Spark can split the rows of a frequent content.
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema("anchor long, content long, copies long, repeats array<int>").parquet(f"{folder}/found")
    return (
        runs.join(found, ["anchor", "content"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("places", repeats.alias("repeats"))).alias("repeats"))
    )


def without_repeated_strings(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept``, the bytes left, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also
    starts at another place, in the same document or another one; all copies
    go, the first included.  Null texts are empty.  Rows without ``doc_id``
    stay whole and aren't compared.  Columns of these names are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts.to_pylist(), repeats.to_pylist()):
            if not runs:
                rows.append(None)
                continue
            data = np.frombuffer(text.encode(), dtype="uint8")
            steps = np.zeros(len(data) + 1, dtype="int64")
            for run in runs:
                places = np.array(run["places"])
                for first, number in zip(run["repeats"][::2], run["repeats"][1::2]):
                    steps[places + first] += 1
                    steps[places + first + number + LENGTH - 1] -= 1
            gone = np.cumsum(steps[:-1]) > 0
            rows.append({"kept": data[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": len(stretches(gone)) // 2})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    repeats = repeated_stretches(texts).select(F.col("doc_id").alias("_id"), F.col("repeats").alias("_repeats"))
    names = [c for c in documents.columns if c not in added]
    touched = F.when(F.col("_repeats").isNotNull(), F.col("text"))
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (
        documents.select(names)
        .join(repeats.hint("merge"), F.col("doc_id") == F.col("_id"), "left")
        .select(*names, whole.alias("_whole"), remove(touched, "_repeats").alias("_left"))
        .select(
            *names,
            F.coalesce("_left.kept", "_whole").alias("kept"),
            F.octet_length("_whole").cast("long").alias("n_bytes"),
            F.coalesce("_left.n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("_left.n_spans", F.lit(0)).alias("n_spans"),
        )
    )
