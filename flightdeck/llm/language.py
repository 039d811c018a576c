"""The language of web pages, from everything that hints at it.

A page's words, the language its markup declares, the suffix of its address
and the other pages of its host each speak for some languages.  Bayes' rule
weighs them: how far a declaration can be trusted and what a host usually
holds are counted over all pages, and hosts with few pages lean on their
suffix, as rare suffixes lean on the whole web.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import BYTE_VALUES, TextChunk, mix, text_chunks
from flightdeck.session import run_folder

# Labelled texts that the letter statistics are learned from, at most.
MAX_LABELLED = 4_000
# Letter triples are hashed into so many counters.
TRIPLES = 1 << 14
# Neighbouring triples overlap, and so say less than their number suggests.
TEXT_WEIGHT = 0.2
# Pages that a host's suffix, a suffix's web, and a declaration's prior are worth.
PRIOR_PAGES = 5.0

# Scripts, styles, comments and tags, none of which hold text.  One that is never closed takes in the
# rest of the page, as in a browser, so that no part of a page is searched twice.
NO_TEXT = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*+(?:>|\z)|&[a-z0-9#]++;"


def text_triples(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Text and counter of every three bytes of lower-case texts; digits and marks count as spaces."""
    letters = chunk.data.copy()
    letters[(letters < 0x80) & ~((letters >= 97) & (letters <= 122))] = 32
    values = BYTE_VALUES[letters]
    found = mix(values[:-2] + values[1:-1] * np.uint64(3) + values[2:] * np.uint64(5))
    owner = chunk.owners(np.arange(max(0, len(letters) - 2)))
    # Three spaces in a row say nothing, and neither do triples across two texts.
    inside = np.flatnonzero((chunk.bounds[owner + 1] >= np.arange(len(owner)) + 3) & ((letters[:-2] | letters[1:-1] | letters[2:]) != 32))
    return owner[inside], (found[inside] % np.uint64(TRIPLES)).astype("int64")


@dataclass(frozen=True)
class LetterModel:
    """How often each triple occurs in each language, as logarithms."""

    languages: list[str]
    log_shares: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row of probabilities for each text, even ones where there are no letters."""
        rows = []
        for chunk in text_chunks(texts):
            owner, triples = text_triples(chunk) if len(chunk.data) > 2 else (np.empty(0, "int64"),) * 2
            logs = np.column_stack(
                [np.bincount(owner, shares[triples], minlength=len(chunk)) for shares in self.log_shares]
            )
            rows.append(_normalised(TEXT_WEIGHT * logs))
        return np.concatenate(rows) if rows else np.empty((0, len(self.languages)))


def _normalised(logs: np.ndarray) -> np.ndarray:
    shares = np.exp(logs - logs.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit_letters(labelled: DataFrame, most: int = MAX_LABELLED) -> LetterModel:
    """Learn from whole texts of at most ``most`` rows (doc_id, lang, text), spread by a hash of their ids."""
    chosen = (
        labelled.where("lang is not null and doc_id is not null")
        .select(F.col("doc_id").alias("_id"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(most)
    )
    texts = labelled.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("lang", F.lower("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for chunk in text_chunks(batch.column("text")):
                if len(chunk.data) > 2:
                    owner, triples = text_triples(chunk)
                    for text in np.unique(owner).tolist():
                        table = counts.setdefault(langs[chunk.first + text], np.zeros(TRIPLES, dtype="int64"))
                        table += np.bincount(triples[slice(*np.searchsorted(owner, [text, text + 1]))], minlength=TRIPLES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array([t.tobytes() for t in counts.values()], pa.binary())],
            names=["lang", "counts"],
        )

    total: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        total[row.lang] = total.get(row.lang, 0) + np.frombuffer(row.counts, dtype="int64")
    languages = sorted(total)
    if not languages:
        raise ValueError("no labelled texts to learn languages from")
    counts = np.array([total[lang] for lang in languages]) + 0.5
    return LetterModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def page_evidence(pages: DataFrame, letters: LetterModel) -> DataFrame:
    """``page_id``, the host and suffix of its address, the declared language, and what the text says."""

    @F.arrow_udf("array<double>")
    def say(texts: pa.Array) -> pa.Array:
        return pa.array(list(letters.probabilities(texts)), pa.list_(pa.float64()))

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1)
    visible = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), NO_TEXT, " "))
    return pages.select(
        "page_id",
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(declared).alias("declared"),
        say(visible).alias("text"),
    )


def _sums(column: str, count: int) -> Column:
    return F.array(*(F.sum(F.col(column)[i]) for i in range(count)))


def _smoothed(counts: Column, prior: Column, own: Column | None = None) -> Column:
    """Shares from counts, leaning on ``prior``; ``own`` is taken out, so that a page is no witness for itself."""
    others = counts if own is None else F.zip_with(counts, own, lambda a, b: F.greatest(a - b, F.lit(0.0)))
    total = F.aggregate(others, F.lit(0.0), lambda a, b: a + b) + PRIOR_PAGES
    return F.zip_with(others, prior, lambda a, b: (a + b * PRIOR_PAGES) / total)


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id``, ``lang``, its ``probability``, and ``text_lang``, what the text alone says.

    ``labelled`` has texts of known language (doc_id, lang, text).  A page
    without text, address or declaration goes by what it has, and by the
    languages of all pages in the end.
    """
    letters = fit_letters(labelled)
    count = len(letters.languages)
    path = f"{run_folder(pages.sparkSession, 'languages')}/evidence"
    page_evidence(pages, letters).write.parquet(path)
    evidence = pages.sparkSession.read.parquet(path)

    total = evidence.agg(_sums("text", count).alias("all")).first()["all"]
    even = np.array([x or 0.0 for x in total]) + 1.0
    web = F.array(*(F.lit(float(x)) for x in even / even.sum()))
    hosts = evidence.groupBy("suffix", "host").agg(_sums("text", count).alias("host_sum"))
    suffixes = hosts.groupBy("suffix").agg(_sums("host_sum", count).alias("suffix_sum"))
    # How often pages of each language declare this one.
    declared = evidence.groupBy("declared").agg(_sums("text", count).alias("declared_sum"))

    languages = F.array(*(F.lit(lang) for lang in letters.languages))
    prior = _smoothed(F.col("host_sum"), _smoothed(F.col("suffix_sum"), web, F.col("text")), F.col("text"))
    trust = F.when(F.col("declared") == "", web).otherwise(_smoothed(F.col("declared_sum"), web, F.col("text")))
    # The declaration's shares are over languages; divided by the web's they are likelihoods.
    joint = F.zip_with(F.zip_with(F.col("prior"), F.col("text"), lambda a, b: a * (b + 1e-9)), F.col("trust"), lambda a, b: a * b)
    joint = F.zip_with(joint, web, lambda a, b: a / b)
    best = lambda shares: F.element_at(languages, F.array_position(shares, F.array_max(shares)).cast("int"))
    return (
        evidence.join(hosts.drop("suffix"), "host")
        .join(suffixes, "suffix")
        .join(declared, "declared")
        .select("page_id", "text", prior.alias("prior"), trust.alias("trust"))
        .select("page_id", "text", joint.alias("joint"))
        .select(
            "page_id",
            best(F.col("joint")).alias("lang"),
            (F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
            best(F.col("text")).alias("text_lang"),
        )
    )
