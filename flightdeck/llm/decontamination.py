"""Find benchmark items inside training documents.

The items are indexed for BM25, and every passage of every document is a
query against them.  Passages are as long as two items, overlapping by half,
so that each item a document holds lies whole in one of them.  Block-max WAND
returns all items that share enough weight with a passage; consecutive words
then decide.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import ASCII_WORD, TextChunk, mix, shingles, text_chunks
from flightdeck.session import run_folder

SHINGLE_WORDS = 5
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
# Words in more items than this are common.
COMMON_ITEMS = 32
# About how many items a file of indexes covers; more items take further files.
INDEX_ITEMS = 4_000


def word_hashes(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word of lower-case texts; punctuation parts words."""
    starts, ends = chunk.runs(ASCII_WORD[chunk.data])
    return mix(chunk.hashes(starts, ends) + (ends - starts).astype("uint64")), chunk.owners(starts)


def word_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of one text."""
    return np.unique(shingles(words, np.zeros(len(words), dtype="int64"), size)[0])


def least_share(words: np.ndarray, weights: np.ndarray, size: int) -> float:
    """The least share of an item's weight that is left if ``OVERLAP`` of its shingles are.

    ``words`` are positions in ``weights``, which add up to 1.  A word is gone only
    when all its shingles are, so each shingle takes at most an equal part of the
    weight of every word in it.
    """
    windows = np.unique(np.lib.stride_tricks.sliding_window_view(words, size), axis=0)
    missing = int((1 - OVERLAP) * len(windows) + 1e-9)
    windows = np.sort(windows, axis=1)
    new = np.column_stack([np.ones(len(windows), bool), windows[:, 1:] != windows[:, :-1]])
    parts = weights / np.bincount(windows[new], minlength=len(weights))
    taken = np.sort((parts[windows] * new).sum(axis=1))[len(windows) - missing :].sum()
    return max(1 - taken - 1e-9, 1e-9)


class PassageIndex:
    """BM25 postings of items of similar length, in blocks that know their largest score.

    Scores are shares of an item's weight, over the least share that an item
    keeps when it overlaps enough.  So every item to find scores 1 or more.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [item_id for item_id, _ in items]
        # An item of fewer words is one shingle.
        self.sizes = [min(SHINGLE_WORDS, len(words)) for _, words in items]
        self.shingles = [word_shingles(words, size) for (_, words), size in zip(items, self.sizes)]
        self.longest = max(len(words) for _, words in items)
        distinct = [np.unique(words, return_counts=True) for _, words in items]
        self.terms, holders = np.unique(np.concatenate([terms for terms, _ in distinct]), return_counts=True)
        idf = np.log1p((len(items) - holders + 0.5) / (holders + 0.5))
        mean = np.mean([len(words) for _, words in items])
        postings, self.least = defaultdict(list), []
        for number, ((terms, times), (_, words)) in enumerate(zip(distinct, items)):
            at = np.searchsorted(self.terms, terms)
            scores = idf[at] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(words) / mean))
            scores = scores / scores.sum()
            self.least.append(least_share(np.searchsorted(terms, words), scores, self.sizes[number]))
            for term, score in zip(at.tolist(), (scores / self.least[-1]).tolist()):
                postings[term].append((number, score))
        self.postings = [tuple(zip(*postings[term])) for term in range(len(self.terms))]
        self.blocks = [
            [max(scores[i : i + BLOCK_ITEMS]) for i in range(0, len(scores), BLOCK_ITEMS)] for _, scores in self.postings
        ]
        self.highest = np.array([max(blocks) for blocks in self.blocks])
        self._prepare_bounds(holders)

    def _prepare_bounds(self, holders: np.ndarray) -> None:
        """Postings of the rarer words by block, and what the common ones can add to any item of a block."""
        highest, common = {}, np.zeros(len(self.ids))
        for term, (items, scores) in enumerate(self.postings):
            if holders[term] > COMMON_ITEMS:
                common[list(items)] += scores
            for item, score in zip(items, scores) if holders[term] <= COMMON_ITEMS else ():
                key = (term, item // BLOCK_ITEMS)
                highest[key] = max(score, highest.get(key, 0.0))
        keys = np.array(sorted(highest), dtype="int64").reshape(-1, 2)
        self.rare_blocks, self.rare_scores = keys[:, 1], np.array([highest[tuple(key)] for key in keys.tolist()])
        self.rare_starts = np.searchsorted(keys[:, 0], np.arange(len(self.terms) + 1))
        self.common = np.maximum.reduceat(common, np.arange(0, len(common), BLOCK_ITEMS))

    def promising(self, half: np.ndarray, term: np.ndarray, halves: int) -> np.ndarray:
        """Passages with a block of items that might score enough, from the distinct words of each half."""
        sizes = self.rare_starts[term + 1] - self.rare_starts[term]
        at = np.repeat(self.rare_starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        blocks = len(self.common)
        cells = np.repeat(half, sizes) * blocks + self.rare_blocks[at]
        scores = np.bincount(cells, self.rare_scores[at], minlength=(halves + 1) * blocks).reshape(-1, blocks)
        return np.flatnonzero((scores[:-1] + scores[1:] + self.common >= 1).any(axis=1))

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Every item that scores at least ``least`` for the distinct ``terms``."""
        found, end = [], len(self.ids)
        # Cursors: next item, position in the postings, term.
        cursors = [[self.postings[term][0][0], 0, term] for term in terms]
        while True:
            cursors = sorted(c for c in cursors if c[0] < end)
            bound, pivot = 0.0, None
            for place, (item, _, term) in enumerate(cursors):
                bound += self.highest[term]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                return found
            while place + 1 < len(cursors) and cursors[place + 1][0] == pivot:
                place += 1
            front = cursors[: place + 1]
            for cursor in front:
                self._advance(cursor, pivot, end)
            ahead = [(self.blocks[term][at // BLOCK_ITEMS], item, at, term) for item, at, term in front if item < end]
            if sum(block for block, *_ in ahead) >= least:
                score = sum(self.postings[term][1][at] for _, item, at, term in ahead if item == pivot)
                if score >= least:
                    found.append((pivot, score))
                beyond = pivot + 1
            else:
                # No item can score enough before one of these blocks ends or another cursor joins in.
                last = [self._block_end(term, at) for *_, at, term in ahead]
                beyond = max(pivot + 1, min([item + 1 for item in last] + [c[0] for c in cursors[place + 1 : place + 2]]))
            for cursor in front:
                self._advance(cursor, beyond, end)

    def _block_end(self, term: int, at: int) -> int:
        items = self.postings[term][0]
        return items[min((at // BLOCK_ITEMS + 1) * BLOCK_ITEMS, len(items)) - 1]

    def _advance(self, cursor: list, item: int, end: int) -> None:
        items = self.postings[cursor[2]][0]
        while cursor[0] < item:
            cursor[1] += 1
            cursor[0] = items[cursor[1]] if cursor[1] < len(items) else end

    def matches(self, words: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        """(text, item, score, overlap) for each item found in a passage of the texts."""
        if not len(words):
            return
        term = np.searchsorted(self.terms, words)
        term[term == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[term] == words)
        first = np.searchsorted(owners, np.arange(owners[-1] + 2))
        halves = -(-np.diff(first) // self.longest) + 1
        before = np.concatenate([[0], np.cumsum(halves)])
        half = before[owners[known]] + (known - first[owners[known]]) // self.longest
        keys = np.unique(half * len(self.terms) + term[known])
        half, term = keys // len(self.terms), keys % len(self.terms)
        # A passage is a half and the next one; each text has an empty half at its end.
        bounds = np.searchsorted(half, np.arange(before[-1] + 2))
        for passage in self.promising(half, term, int(before[-1])):
            text = int(np.searchsorted(before, passage, side="right")) - 1
            if passage + 1 == before[text + 1]:
                continue
            found = self.search(np.unique(term[bounds[passage] : bounds[passage + 2]]).tolist(), 1.0)
            if found:
                start = first[text] + (passage - before[text]) * self.longest
                own = words[start : min(start + 2 * self.longest, first[text + 1])]
                for item, score in found:
                    there = word_shingles(own, self.sizes[item])
                    overlap = float(np.isin(self.shingles[item], there).mean())
                    if overlap >= OVERLAP:
                        yield text, self.ids[item], score * self.least[item], overlap


def stored_indexes(items: DataFrame) -> list[str]:
    """Build indexes over about ``INDEX_ITEMS`` items each, in tasks of their own; returns the files that hold them."""
    spark, folder = items.sparkSession, run_folder(items.sparkSession, "benchmark-indexes")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text")).distinct()
    shards = items.count() // INDEX_ITEMS + 1

    def build(group: pa.Table) -> pa.Table:
        by_length, texts = defaultdict(list), group["text"].to_pylist()
        for item_id, text in sorted(zip(group["item_id"].to_pylist(), texts), key=lambda item: (item[0], item[1] or "")):
            for chunk in text_chunks(pa.array([text], pa.string())):
                words = word_hashes(chunk)[0]
                if len(words):
                    by_length[len(words).bit_length()].append((item_id, words))
        return pa.table({"index": pa.array([pickle.dumps(PassageIndex(same)) for same in by_length.values()], pa.binary())})

    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)).alias("shard")
    built = items.select("*", shard).repartition(shards, "shard").groupBy("shard").applyInArrow(build, "index binary")
    built.write.parquet(folder)
    return spark.read.schema("index binary").parquet(folder).inputFiles()


@lru_cache(maxsize=1)
def _indexes(file: str) -> list[PassageIndex]:
    """The indexes, one for each range of lengths, in a file that Spark has fetched for this executor."""
    return [pickle.loads(index) for index in pq.read_table(SparkFiles.get(file))["index"].to_pylist()]


def benchmark_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``overlap`` for every item that a document holds.

    An item counts as held when at least ``OVERLAP`` of its five-word shingles
    lie in one passage, whatever the case and punctuation.  Null and empty
    texts, on either side, match nothing.  Repeated rows, on either side, give
    one match.  The documents are read once; a task holds one file of indexes
    at a time, however many items there are.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    names = ["doc_id", "item_id", "score", "overlap"]
    paths = stored_indexes(items)
    for path in paths:
        spark.sparkContext.addFile(path)
    files = [path.rsplit("/", 1)[1] for path in paths]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            hashed = [(chunk.first, *word_hashes(chunk)) for chunk in text_chunks(batch.column("text"))]
            for file in files:
                for index in _indexes(file):
                    for first, words, owners in hashed:
                        rows += [(doc_ids[first + text], *match) for text, *match in index.matches(words, owners)]
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    found = texts.mapInArrow(search, "doc_id long, item_id long, score double, overlap double")
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))
