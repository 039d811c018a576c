"""Quality rules: text statistics, fixed limits, and an isolation forest over them.

Junk differs from prose in many ways that no single limit catches.  An
isolation forest splits documents at random values of their statistics;
unusual ones are cut off after few splits.  How short a path is too short is
read off labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import NON_SPACE, TextChunk, mix, shingles, text_chunks

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Labelled documents that the forest and its limit are fitted on, at most.
MAX_LABELLED = 5_000
TREES = 200
TREE_ROWS = 256
# Share of low-quality documents among those that trees are grown on: anomalies must be rare there.
TREE_ANOMALIES = 0.03
# Share of the good labelled documents that the limit may reject.
MAX_GOOD_REJECTED = 0.002

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA = ("n_chars", "n_upper", "n_marks")


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_SYMBOL, _NEWLINE = _table(SYMBOLS), _table(b"\n")
_UPPER = _table(bytes(range(65, 91)))
_MARK = _table(bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum()))
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    repeated[order], later[order] = same[1:] | same[:-1], same[:-1]
    return repeated, later


def chunk_statistics(chunk: TextChunk) -> np.ndarray:
    """One row of ``COUNTS`` and further counts for every text of the chunk."""
    data, own = chunk.data, lambda owners: mix(owners.astype("uint64") + np.uint64(1))
    inside = NON_SPACE[data]
    starts, ends = chunk.runs(inside)
    owners = chunk.owners(starts)
    words = mix(chunk.hashes(starts, ends) + (ends - starts).astype("uint64"))

    grams, first = shingles(words, owners)
    twice = first[_repeats(grams ^ own(owners[first]))[0]]
    covered = np.zeros(len(words) + 1, dtype="int64")
    np.add.at(covered, twice, 1)
    np.subtract.at(covered, np.minimum(twice + 5, len(words)), 1)
    covered = np.cumsum(covered[:-1]) > 0

    breaks = np.flatnonzero(_NEWLINE[data])
    line_starts = np.sort(np.concatenate([chunk.bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([chunk.bounds[1:], breaks]))
    counted = np.concatenate([[0], np.cumsum(inside)])
    full = counted[line_ends] > counted[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_owners = chunk.owners(line_starts)
    lines = mix(chunk.hashes(line_starts, line_ends) + (line_ends - line_starts).astype("uint64"))

    character = _CHARACTER[data]
    return np.column_stack(
        [
            chunk.per_text(owners),
            chunk.counts(inside & character),
            chunk.counts(_SYMBOL[data]),
            chunk.per_text(line_owners[_repeats(lines ^ own(line_owners))[1]]),
            chunk.per_text(owners[covered]),
            chunk.counts(character),
            chunk.counts(_UPPER[data]),
            chunk.counts(_MARK[data]),
        ]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Rows of statistics for a column of texts; null texts have none of anything."""
    rows = [chunk_statistics(chunk) for chunk in text_chunks(texts)]
    return np.concatenate(rows) if rows else np.empty((0, len(COUNTS) + len(_EXTRA)), dtype="int64")


def _saturated(share: np.ndarray, half: float) -> np.ndarray:
    """0 for none, 1/2 at ``half``, 1 for very many: random splits then fall where shares begin to be unusual."""
    return share / (share + half)


def features(counts: np.ndarray) -> np.ndarray:
    """Symbols, marks and repeated words for each word, capitals for each character.

    These don't depend on a text's length.  More statistics only make short
    but sound texts look unusual.
    """
    words, _, symbols, _, repeats, chars, upper, marks = counts.T.astype("float64")
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack(
        [_saturated(symbols / words, 0.1), _saturated(marks / words, 1), repeats / words, upper / chars]
    )


def _mean_path(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a random search tree over so many rows ends."""
    rows = np.maximum(rows, 2).astype("float64")
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


class IsolationForest:
    """Trees that split rows at random values of random columns until rows stand alone."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0):
        pick = np.random.default_rng(seed)
        self.limit = int(np.ceil(np.log2(max(2, min(tree_rows, len(rows)))))) + 2
        self.trees = [
            self._grow(rows[pick.choice(len(rows), min(tree_rows, len(rows)), replace=False)], pick)
            for _ in range(trees)
        ]
        self.scale = float(_mean_path(np.array([min(tree_rows, len(rows))]))[0])

    def _grow(self, rows: np.ndarray, pick: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Nodes as columns: split column, split value, first child, path length if it ends here."""
        nodes, waiting = [], [(rows, 0)]
        while len(nodes) < len(waiting):
            rows, depth = waiting[len(nodes)]
            low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
            able = np.flatnonzero(high > low)
            if depth == self.limit or not len(able):
                nodes.append((0, np.inf, len(nodes), depth + (_mean_path(np.array(len(rows))) if len(rows) > 1 else 0)))
                continue
            column = int(pick.choice(able))
            value = pick.uniform(low[column], high[column])
            nodes.append((column, value, len(waiting), 0.0))
            below = rows[:, column] <= value
            waiting += [(rows[below], depth + 1), (rows[~below], depth + 1)]
        column, value, child, length = zip(*nodes)
        return np.array(column), np.array(value), np.array(child), np.array(length, dtype="float64")

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores in (0, 1): near 1 after short paths, near 0.5 and below for the usual."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, child, length in self.trees:
            node = np.zeros(len(rows), dtype="int64")
            for _ in range(self.limit):
                node = child[node] + (rows[every, column[node]] > value[node])
            total += length[node]
        return 2.0 ** (-total / len(self.trees) / self.scale)


def fails_limits(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])


def fit_forest(counts: np.ndarray, good: np.ndarray, seed: int = 0) -> tuple[IsolationForest, float]:
    """A forest over labelled statistics, and the score above which documents are junk.

    Good documents that fail the fixed limits don't count.  The score lies
    between the one that ``MAX_GOOD_REJECTED`` of the good documents exceed
    and the first of a low-quality document beyond it.
    """
    judged = ~fails_limits(counts)
    counts, good, judged = (x[judged | ~good] for x in (counts, good, judged))
    rows = features(counts)
    bad = np.random.default_rng(seed).permutation(np.flatnonzero(~good))
    rare = bad[: max(1, int(TREE_ANOMALIES * good.sum()))]
    forest = IsolationForest(np.concatenate([rows[good], rows[rare]]), seed=seed)
    scores = forest.scores(rows)
    least = np.quantile(scores[good], 1 - MAX_GOOD_REJECTED)
    above = np.sort(scores[~good & judged & (scores > least)])
    return forest, float((least + above[0]) / 2) if len(above) else float("inf")


def labelled_statistics(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels (1: good) of at most ``most`` labelled documents, spread by a hash of their ids."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    texts = documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_quality", "text")
    rows = texts.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.int64()))],
                names=["good", "counts"],
            )
            for batch in batches
        ),
        "good int, counts array<long>",
    ).collect()
    rows.sort()
    return np.array([r.counts for r in rows], dtype="int64"), np.array([r.good == 1 for r in rows], dtype=bool)


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with their counts, ``base_failed``, ``anomaly`` and ``kept``.

    Null and empty texts have no words and fail the fixed limits: at least
    ``MIN_WORDS`` words, at most ``MAX_REPEATED_PERCENT`` percent of them in
    repeated five-word windows.  The forest judges the others; without
    labels of both kinds it keeps them all.  Columns of the same names are
    replaced.
    """
    counts, good = labelled_statistics(documents, labels)
    fitted = (good & ~fails_limits(counts)).any() if len(counts) else False
    forest, limit = fit_forest(counts, good) if fitted and not good.all() else (None, 0.0)
    added = [*COUNTS, "base_failed", "anomaly", "kept"]

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        counts = text_statistics(texts)
        failed = fails_limits(counts)
        scores = forest.scores(features(counts)) if forest else np.zeros(len(counts))
        columns = [*counts[:, : len(COUNTS)].T, failed, scores, ~failed & (scores <= limit)]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=added)

    names = [c for c in documents.columns if c not in added]
    return documents.select(*names, judge("text").alias("_verdict")).select(*names, "_verdict.*")
