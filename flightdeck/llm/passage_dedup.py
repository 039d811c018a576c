"""Find passages that nearly repeat across documents.

Texts are taken apart into sentences, so that a passage is found wherever it
was pasted in.  Sentences that share a band of MinHash values are compared by the exact
Jaccard similarity of their five-word shingles, similar ones form classes, and
neighbouring sentences that repeat are joined into passages again.

Equal words are found whatever marks or line breaks part them: of every
``RUN_WINDOW`` runs of ``PASSAGE_WORDS`` words in a row, the one with the
smallest hash is looked up in the other texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.bucket_links import links_across_groups
from flightdeck.llm.components import connected_groups
from flightdeck.llm.text_arrays import ASCII_WORD, TextChunk, mix, shingles, text_chunks
from flightdeck.session import checkpointed, run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Single MinHash values tell which sentences may have a partner: 992 in 1,000 pairs at the limit share one of three.
DRAWS = 3
# Bands of three values find 993 in 1,000 pairs at the limit, and few that merely share a phrase.
BANDS = 7
BAND_VALUES = 3
# Shorter sentences repeat by chance.
SENTENCE_WORDS = 10
# Repeating sentences in a row that count as a passage hold this many words at least.
PASSAGE_WORDS = 25
# So that 50 equal words in a row always hold an equal run that was looked up.
RUN_WINDOW = 50 - PASSAGE_WORDS + 1

_SENTENCES = "doc_id long, number int, word int, start int, end int, n_words int, key long, words binary"
_RUNS = "doc_id long, word int, start int, end int, n_words int, class long"


def _sentence_breaks(data: np.ndarray) -> np.ndarray:
    """Positions after which a new sentence begins: a newline, or a full stop, ! or ? before white space."""
    stop = np.isin(data, np.frombuffer(b".!?", dtype="uint8"))
    space = np.isin(data, np.frombuffer(b" \t\r\n", dtype="uint8"))
    return np.flatnonzero((data == 10) | np.append(stop[:-1] & space[1:], stop[-1:])) + 1


def _chunk_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte and hash of every word."""
    starts, ends = chunk.runs(ASCII_WORD[chunk.data])
    return starts, ends, mix(chunk.hashes(starts, ends) + (ends - starts).astype("uint64"))


def _sliding(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def chunk_word_runs(chunk: TextChunk) -> tuple[np.ndarray, ...]:
    """Runs of words to look up: text, first word in it, first and last byte, words, and hash.

    Which runs these are depends on nothing but the words around them.  Where
    words repeat in a circle, equal runs that follow each other are one.
    """
    starts, ends, words = _chunk_words(chunk)
    reach = RUN_WINDOW + PASSAGE_WORDS - 1
    if len(words) < reach:
        return (np.empty(0, "int64"),) * 5 + (np.empty(0, "uint64"),)
    owners = chunk.owners(starts)
    hashed, first = shingles(words, owners, PASSAGE_WORDS)
    runs = np.zeros(len(words) - PASSAGE_WORDS + 1, dtype="uint64")
    runs[first] = hashed
    least = _sliding(np.minimum, runs, RUN_WINDOW)
    # Windows that reach into the next text choose nothing.
    least[owners[: len(least)] != owners[reach - 1 :]] = 0
    edge = np.zeros(RUN_WINDOW - 1, dtype="uint64")
    chosen = np.flatnonzero((_sliding(np.maximum, np.concatenate([edge, least, edge]), RUN_WINDOW) == runs) & (runs > 0))
    same = (runs[chosen[1:]] == runs[chosen[:-1]]) & (owners[chosen[1:]] == owners[chosen[:-1]])
    new = np.append(True, ~(same & (np.diff(chosen) <= RUN_WINDOW)))[: len(chosen)]
    first, last = chosen[new], chosen[np.append(new[1:], True)[: len(chosen)]] + PASSAGE_WORDS
    owner = owners[first]
    shift = chunk.bounds[owner]
    return owner, first - np.searchsorted(owners, owner), starts[first] - shift, ends[last - 1] - shift, last - first, runs[first]


def document_word_runs(texts: DataFrame) -> DataFrame:
    """Runs of words to look up in other texts, with word and byte positions; equal runs have one ``class``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                owner, *places, hashed = chunk_word_runs(chunk)
                columns = [pa.array(doc_ids[chunk.first + owner], pa.int64())]
                columns += [pa.array(x.astype("int32")) for x in places] + [pa.array(hashed.view("int64"))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "word", "start", "end", "n_words", "class"])

    return texts.mapInArrow(find, _RUNS)


def chunk_sentences(chunk: TextChunk) -> tuple[np.ndarray, ...]:
    """Sentences of ``SENTENCE_WORDS`` or more.

    Text, number, first word in the text, first and last byte, words, key, and where its words lie.
    """
    starts, ends, words = _chunk_words(chunk)
    limits = np.unique(np.concatenate([chunk.bounds, _sentence_breaks(chunk.data)]))
    first = np.unique(np.searchsorted(starts, limits[:-1]))
    first = first[first < len(starts)]
    last = np.append(first[1:], len(starts))
    weights = np.concatenate([[0], np.cumsum(words * (2 * np.arange(len(words), dtype="uint64") + np.uint64(1)))])
    plain = np.concatenate([[0], np.cumsum(words)])
    # Each word counts by its odd place within the sentence, so order matters.
    own, other = (x.astype("uint64")[last] - x.astype("uint64")[first] for x in (weights, plain))
    key = mix(own - other * np.uint64(2) * first.astype("uint64"))
    owner = chunk.owners(starts[first]) if len(first) else first
    before = np.searchsorted(owner, owner)
    number, word = np.arange(len(first)) - before, first - first[before]
    long = last - first >= SENTENCE_WORDS
    owner, number, word, first, last, key = (x[long] for x in (owner, number, word, first, last, key))
    shift = chunk.bounds[owner]
    return owner, number, word, starts[first] - shift, ends[last - 1] - shift, last - first, key, first, (words >> np.uint64(48)).astype("<u2")


def document_sentences(texts: DataFrame) -> DataFrame:
    """Long sentences with byte positions, a key of their words, and the words as 16-bit hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for chunk in text_chunks(batch.column("text")):
                if not len(chunk.data):
                    continue
                owner, number, word, start, end, count, key, first, words = chunk_sentences(chunk)
                data = [words[a : a + n].tobytes() for a, n in zip(first.tolist(), count.tolist())]
                columns = [pa.array(doc_ids[chunk.first + owner], pa.int64())]
                columns += [pa.array(x.astype("int32")) for x in (number, word, start, end, count)]
                columns += [pa.array(key.view("int64")), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "number", "word", "start", "end", "n_words", "key", "words"]
                )

    return texts.mapInArrow(find, _SENTENCES)


def sentence_shingles(sentences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sentence and hash of every shingle, from the binary words."""
    content = [np.frombuffer(s, dtype="<u2") for s in sentences.to_pylist()]
    if not content:
        return np.empty(0, dtype="int64"), np.empty(0, dtype="uint64")
    owner = np.repeat(np.arange(len(content)), [len(c) for c in content])
    hashed, first = shingles(np.concatenate(content).astype("uint64"), owner, SHINGLE_WORDS)
    return owner[first], hashed


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of keys whose ``texts`` are at least ``similarity`` alike."""

    @F.arrow_udf("double")
    def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = []
        for side in (left, right):
            owner, hashed = sentence_shingles(side)
            sides.append(np.unique(owner.astype("uint64") << np.uint64(44) | hashed >> np.uint64(20)))
        count = lambda shared: np.bincount((shared >> np.uint64(44)).astype("int64"), minlength=len(left))
        common = count(np.intersect1d(*sides, assume_unique=True))
        return pa.array(common / (count(sides[0]) + count(sides[1]) - common))

    return (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("words").alias("left")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("words").alias("right")), "b")
        .where(likeness("left", "right") >= similarity)
        .select("a", "b")
    )


def _distinct_shingles(sentences: pa.Array) -> tuple[np.ndarray, ...]:
    """Sentence, 44-bit id, occurrences and weight of every different shingle; all count the same."""
    owner, hashed = sentence_shingles(sentences)
    keys = np.unique(owner.astype("uint64") << np.uint64(44) | hashed >> np.uint64(20))
    once = np.ones(len(keys), dtype="int64")
    return (keys >> np.uint64(44)).astype("int64"), keys & np.uint64((1 << 44) - 1), once, once


def _min_hashes(bands: int, size: int) -> Callable[..., Column]:
    """A function of binary words: one hash for each of ``bands`` bands of ``size`` MinHash values."""

    @F.arrow_udf("array<long>")
    def hashes(words: pa.Array) -> pa.Array:
        owner, hashed = sentence_shingles(words)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        flat = np.empty((len(starts), bands), dtype="uint64")
        for band in range(bands if len(starts) else 0):
            flat[:, band] = band
            for draw in range(band * size, band * size + size):
                flat[:, band] = mix(flat[:, band] + np.minimum.reduceat(mix(hashed + np.uint64(draw)), starts))
        offsets = pa.array(np.arange(0, flat.size + 1, bands, dtype="int32"))
        return pa.ListArray.from_arrays(offsets, pa.array(flat.reshape(-1).view("int64")))

    return hashes


def _shared(rows: DataFrame, group: str, member: str) -> DataFrame:
    """The rows of every ``group`` that has different ``member`` values, with the ``least`` of these.

    The rows are shuffled once.  Joining them to a table of their groups would write them to disk twice.
    """
    same = Window.partitionBy(group)
    rows = rows.withColumns({"least": F.min(member).over(same), "most": F.max(member).over(same)})
    return rows.where("least <> most").drop("most")


def similar_keys(sentences: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of keys of different sentences that are at least ``similarity`` alike.

    Sentences that are linked through others need not be a pair.  Those of one
    band are compared with its leader first, and then with all of the band that
    no links tie them to.
    """
    # Copies of one sentence have one key, and only values of different sentences count.
    unique = sentences.where("key is not null").groupBy("key").agg(F.min("words").alias("words"))
    drawn = unique.select("key", F.explode(_min_hashes(DRAWS, 1)("words")).alias("value"))
    partnered = _shared(drawn, "value", "key").select("key").distinct()
    texts = unique.join(partnered, "key").transform(checkpointed)

    members = texts.select("key", F.explode(_min_hashes(BANDS, BAND_VALUES)("words")).alias("bucket"))
    # Keys are hashes, so sentences that share several bands have the same leader in most, and are compared with it once.
    members = _shared(members, "bucket", "key").transform(checkpointed)
    pairs = members.where("key <> least").select(F.col("least").alias("a"), F.col("key").alias("b")).distinct()
    links = _alike(pairs, texts, similarity).transform(checkpointed)
    members = members.select("bucket", F.col("key").alias("id")).join(connected_groups(links), "id", "left")
    members = members.select("bucket", "id", F.coalesce("group", "id").alias("group")).transform(checkpointed)
    contents = texts.select(F.col("key").alias("id"), F.col("words").alias("content"))
    return links.unionByName(links_across_groups(members, contents, _distinct_shingles, similarity))


def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages that occur elsewhere too: ``doc_id``, ``start``, ``end``, ``n_words``, ``classes``, ``first``.

    ``start`` and ``end`` count the bytes of the UTF-8 text, ``classes`` names
    the sentences and equal runs of words in order, and ``first`` is true where
    each of them is the first of its class, the one to keep.  Punctuation
    doesn't count.  Fifty or more words in a row that another document holds
    too are always found, though up to ``RUN_WINDOW`` words at either end may
    be left out.  Null and empty texts and rows without ``doc_id`` have no
    passages.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "passages")
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    document_sentences(texts).write.parquet(f"{folder}/sentences")
    sentences = spark.read.schema(_SENTENCES).parquet(f"{folder}/sentences")

    groups = connected_groups(similar_keys(sentences, similarity)).select(F.col("id").alias("key"), "group")
    classed = sentences.drop("words").join(groups, "key", "left").withColumn("class", F.coalesce("group", "key"))

    runs = document_word_runs(texts).withColumn("number", F.lit(None).cast("int"))
    part = F.struct("word", "number", "start", "end", "n_words", "class", (F.col("doc_id") == F.col("least")).alias("first"))
    repeated = (
        _shared(classed.drop("key", "group"), "class", "doc_id")
        .unionByName(_shared(runs, "class", "doc_id"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), batch.column("parts").to_pylist()):
                passages, number = [], None
                for part in found:
                    last = part["word"] + part["n_words"]
                    # Sentences join over one that doesn't repeat, runs of words where they meet.
                    near = None not in (number, part["number"]) and part["number"] <= number + 2
                    if not passages or not (near or part["word"] <= passages[-1]["last"] + 1):
                        passages.append({"parts": [], "start": part["start"], "end": 0, "last": 0, "count": 0})
                        number = None
                    passage = passages[-1]
                    passage["parts"].append(part)
                    passage["count"] += max(0, last - max(part["word"], passage["last"]))
                    passage["last"], passage["end"] = max(last, passage["last"]), max(part["end"], passage["end"])
                    number = number if part["number"] is None else part["number"]
                for passage in passages:
                    if passage["count"] >= PASSAGE_WORDS:
                        classes, first = [p["class"] for p in passage["parts"]], all(p["first"] for p in passage["parts"])
                        rows.append((doc_id, passage["start"], passage["end"], passage["count"], classes, first))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.bool_()]
            names = ["doc_id", "start", "end", "n_words", "classes", "first"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return repeated.mapInArrow(
        join, "doc_id long, start int, end int, n_words int, classes array<long>, first boolean"
    )
