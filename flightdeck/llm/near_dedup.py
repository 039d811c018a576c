"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

Documents are weighted sets of five-word shingles; frequent shingles, such as
licence lines, weigh less.  Improved consistent weighted sampling draws
shingles so that two documents draw the same one about as often as their
weights overlap.  Documents that agree in a whole band of draws are compared
exactly, first with a few leaders, then with those that are still in another
class.  Verified pairs are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.bucket_links import links_across_groups
from flightdeck.llm.components import connected_groups
from flightdeck.llm.text_arrays import ASCII_WORD, TextChunk, mix, shingles, text_chunks
from flightdeck.session import checkpointed, run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Draws in bands of BAND_DRAWS: a pair at the limit agrees in some band 999 times in 1,000.
DRAWS, BAND_DRAWS = 64, 4
# Counters that document frequencies are hashed into: 2 MB, whatever the corpus.
FREQUENCY_BITS = 18
# Frequency tables added up in one place: 32 MB.
TABLES_PER_SUM = 16

_ID_BITS = 44
_ID_MASK = np.uint64((1 << _ID_BITS) - 1)


def _counter(ids: np.ndarray) -> np.ndarray:
    return (ids & np.uint64((1 << FREQUENCY_BITS) - 1)).astype("int64")


def shingle_counts(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, 44-bit shingle id, and occurrences, in this order.

    A text of one to four words is a single shingle.
    """
    starts, ends = chunk.runs(ASCII_WORD[chunk.data])
    owners = chunk.owners(starts)
    words = mix(chunk.hashes(starts, ends) + (ends - starts).astype("uint64"))
    hashed, first = shingles(words, owners, SHINGLE_WORDS)
    owner = owners[first]
    counts = np.bincount(owners, minlength=len(chunk))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(chunk), dtype="uint64")
        for place in range(SHINGLE_WORDS - 1):
            at = np.cumsum(counts)[short] - counts[short] + np.minimum(place, counts[short] - 1)
            whole[short] = mix(whole[short] + words[at] + np.uint64(place))
        hashed, owner = np.concatenate([hashed, whole[short]]), np.concatenate([owner, short])
    keys = np.sort(owner.astype("uint64") << np.uint64(_ID_BITS) | hashed >> np.uint64(64 - _ID_BITS))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, "int64")
    times = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(_ID_BITS)).astype("int64"), keys & _ID_MASK, times


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents hold the shingles of each hashed counter, and the number of documents.

    Every task fills a table of its own; the tables are added up in rounds.
    """
    size = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size + 1, dtype="int64")
        for batch in batches:
            table[size] += len(batch)
            for chunk in text_chunks(batch.column("text")):
                table[:size] += np.bincount(_counter(shingle_counts(chunk)[1]), minlength=size)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([table.tobytes()], pa.binary())],
            names=["number", "counts"],
        )

    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), dtype="int64") for c in group["counts"])
        return pa.table({"number": pa.array([key[0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})

    tables = texts.select("text").mapInArrow(count, "number long, counts binary")
    left = tables.rdd.getNumPartitions()
    while left > TABLES_PER_SUM:
        together = F.floor(F.col("number") / TABLES_PER_SUM)
        tables = tables.groupBy(together).applyInArrow(add, "number long, counts binary")
        left = -(-left // TABLES_PER_SUM)
    total = np.zeros(size + 1, dtype="int64")
    for row in tables.collect():
        total += np.frombuffer(row.counts, dtype="int64")
    return total[:size], int(total[size])


def shingle_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency of each counter, 1 for the rarest."""
    weights = np.log1p(documents / np.maximum(frequencies, 1))
    return (weights / weights.max()).astype("float64")


def _uniform(values: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1) that follow from ``values`` alone."""
    return ((mix(values + np.uint64(salt)) >> np.uint64(12)).astype("float64") + 0.5) / 2.0**52


def weighted_draws(owner: np.ndarray, ids: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """One consistent weighted sample for each text and draw; 0 where a text has no shingles.

    Shingles are dealt to the draws by hash, so that each is weighed once.
    A draw without shingles takes over another's sample, found in the same
    order for every text.
    """
    drawn = np.zeros((texts, DRAWS), dtype="uint64")
    if not len(ids):
        return drawn
    seeds = ids * np.uint64(0x9E3779B97F4A7C15)
    rate = -np.log(_uniform(seeds, 1) * _uniform(seeds, 2))
    level = np.floor(np.log(weights) / rate + _uniform(seeds, 3))
    cost = -np.log(_uniform(seeds, 4) * _uniform(seeds, 5)) / np.exp(rate * (level - _uniform(seeds, 3) + 1))

    # Ids are sorted within each text, so the shingles of a draw lie together.
    place = owner * DRAWS + (ids >> np.uint64(_ID_BITS - (DRAWS - 1).bit_length())).astype("int64")
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    least = np.minimum.reduceat(cost, starts)
    best = np.flatnonzero(cost == np.repeat(least, np.diff(np.append(starts, len(place)))))
    drawn.reshape(-1)[place[best]] = mix(seeds[best] + level[best].astype("int64").astype("uint64")) | np.uint64(1)

    rows, empty = np.nonzero((drawn == 0) & (drawn != 0).any(axis=1)[:, None])
    filled, attempt = drawn.copy(), 0
    while len(rows):
        attempt += 1
        donor = (mix(empty.astype("uint64") * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(DRAWS)).astype("int64")
        found = drawn[rows, donor]
        filled[rows, empty] = found
        rows, empty = rows[found == 0], empty[found == 0]
    return filled


def _sums(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    total = np.concatenate([np.zeros(1, dtype="uint64"), np.cumsum(values)])
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    return total[bounds[1:]] - total[bounds[:-1]]


def document_bands(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, a 128-bit key of its shingles with their counts, and its band values.

    Texts without words have null keys and bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for chunk in text_chunks(batch.column("text")):
                owner, ids, times = shingle_counts(chunk)
                drawn = weighted_draws(owner, ids, times * idf[_counter(ids)], len(chunk))
                bands = np.zeros((len(chunk), DRAWS // BAND_DRAWS), dtype="uint64")
                for place in range(BAND_DRAWS):
                    bands = mix(bands + drawn[:, place::BAND_DRAWS])
                one = mix(ids * np.uint64(0xC2B2AE3D27D4EB4F) + times.astype("uint64"))
                parts.append((_sums(one, owner, len(chunk)), _sums(mix(one + np.uint64(7)), owner, len(chunk)), bands))
            high, low, bands = (np.concatenate(p).view("int64") for p in zip(*parts)) if parts else [np.empty(0)] * 3
            none = pa.array((high == 0) & (low == 0)) if parts else pa.array([], pa.bool_())
            width = DRAWS // BAND_DRAWS
            offsets = pa.array(np.arange(0, len(high) * width + 1, width, dtype="int32"))
            lists = pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1), pa.int64()))
            blank = lambda column: pa.compute.if_else(none, pa.scalar(None, column.type), column)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), blank(pa.array(high, pa.int64())), blank(pa.array(low, pa.int64())), lists],
                names=["doc_id", "high", "low", "bands"],
            )

    return texts.mapInArrow(sketch, "doc_id long, high long, low long, bands array<long>")


def band_members(sketches: DataFrame) -> DataFrame:
    """``doc_id`` and ``bucket`` of the documents that share a band, with ``n`` documents and up to three ``leaders`` in each.

    The leaders are the same in most bands of a group.  The first two differ;
    the third, picked by hash, may be one of them.
    """
    members = sketches.select("doc_id", F.posexplode("bands").alias("band", "value"))
    leaders = members.groupBy("band", "value").agg(
        F.count("*").alias("n"),
        F.array(F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", F.xxhash64("doc_id"))).alias("leaders"),
    )
    shared = members.join(leaders.where("n > 1"), ["band", "value"])
    return shared.select("doc_id", F.xxhash64("band", "value").alias("bucket"), "n", "leaders")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``members`` and the leaders of their bands: all pairs of a band of up to three documents."""
    pairs = members.select("doc_id", F.explode("leaders").alias("leader"))
    return (
        pairs.where("doc_id <> leader")
        .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        .distinct()
    )


def weighted_similarity(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of two columns of lower-case texts, row by row; 0 without words."""
    both = pa.concat_arrays([left, right]).take(pa.array(np.arange(2 * len(left)).reshape(2, -1).T.reshape(-1)))
    result = []
    for chunk in text_chunks(both, together=2):
        owner, ids, times = shingle_counts(chunk)
        pair, weight = owner // 2, times * idf[_counter(ids)]
        order = np.lexsort((ids, pair))
        pair, ids, weight = pair[order], ids[order], weight[order]
        shared = np.flatnonzero((pair[1:] == pair[:-1]) & (ids[1:] == ids[:-1]))
        common = np.bincount(pair[shared], np.minimum(weight[shared], weight[shared + 1]), len(chunk) // 2)
        total = np.bincount(pair, weight, len(chunk) // 2) - common
        result.append(common / np.where(total > 0, total, 1))
    return np.concatenate(result) if result else np.empty(0)


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents it nearly repeats.

    Documents are in one class when a chain of pairs, each with a weighted
    Jaccard similarity of at least ``similarity``, joins them.  Case and
    punctuation don't count.  A document that repeats no other is its own
    class, as is every text without words; rows without ``doc_id`` are left
    out.  Equal texts are found by key and only one of each is compared.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = documents.where("doc_id is not null").select("doc_id", F.lower("text").alias("text"))
    frequencies, total = document_frequencies(texts)
    idf = shingle_weights(frequencies, max(total, 1))

    document_bands(texts, idf).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    first = sketches.where("high is not null").groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    band_members(sketches.join(first.select(F.col("first").alias("doc_id")), "doc_id")).write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    candidate_pairs(bands).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # The few texts that take part are stored by themselves, to be joined twice.  Their ids grow
    # with the corpus, so they are never broadcast.
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts.join(members.hint("merge"), "doc_id").write.parquet(f"{folder}/texts")
    compared = spark.read.schema("doc_id long, text string").parquet(f"{folder}/texts")

    @F.arrow_udf("double")
    def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(weighted_similarity(left, right, idf))

    links = (
        pairs.join(compared.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
        .join(compared.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", likeness("left", "right").alias("likeness"))
        .where(F.col("likeness") >= similarity)
        .select("a", "b")
        .transform(checkpointed)
    )
    groups = connected_groups(links)

    def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, ...]:
        parts = [(chunk.first, *shingle_counts(chunk)) for chunk in text_chunks(texts)]
        owner = np.concatenate([first + owner for first, owner, _, _ in parts])
        ids, times = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
        return owner, ids, times, idf[_counter(ids)]

    # Smaller bands were compared in full.
    large = bands.where("n > 3").select("bucket", F.col("doc_id").alias("id")).join(groups, "id", "left")
    large = large.select("bucket", "id", F.coalesce("group", "id").alias("group")).transform(checkpointed)
    contents = compared.select(F.col("doc_id").alias("id"), F.col("text").alias("content"))
    more = links_across_groups(large, contents, weighted_shingles, similarity).transform(checkpointed)
    if not more.isEmpty():
        groups = connected_groups(links.unionByName(more))
    groups = groups.select(F.col("id").alias("first"), "group")
    return (
        sketches.select("doc_id", "high", "low")
        .join(first, ["high", "low"], "left")
        .join(groups, "first", "left")
        .select("doc_id", F.coalesce("group", "first", "doc_id").alias("class_id"))
    )
