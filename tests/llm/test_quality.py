"""Text statistics against plain Python, and the forest on held-out labels."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import quality


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_statistics_match_plain_python():
    pick = random.Random(1)
    texts = [None, "", "a", "\n", " \n \n", "a b c d e a b c d e", "é\né\n é", "b " * 400_000, "x" * 2_000_000, "é"]
    parts = ["é", "b", "c\n", "<|", "\td", "\x85", "$"]
    texts += [" ".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(2000)]
    counts = quality.text_statistics(pa.array(texts, pa.string()))
    np.testing.assert_array_equal(counts[:, :5], [plain_counts(t) for t in texts])


def test_long_lines_of_a_regular_pattern_differ():
    # Each half is the one before with a and b exchanged, which plain polynomial hashes modulo 2**64 can't see.
    line, other = "a", "b"
    for _ in range(12):
        line, other = line + other, other + line
        assert quality.text_statistics(pa.array([f"{line}\n{other}\n{line}"]))[0, 3] == 1


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels")]


def test_junk_goes_and_clean_documents_stay(tables):
    documents, labels = tables
    fitted, held_out = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    judged = quality.quality_verdicts(documents, fitted).join(held_out, "doc_id").where("n_words >= 10")
    share = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {row.quality: row.kept for row in share.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.02


def test_odd_tables(spark):
    rows = [(1, None, "x", 5), (2, "", None, 6), (None, "one two three four five six seven eight nine ten", "y", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.quality_verdicts(documents, none)
    assert judged.columns[:3] == ["doc_id", "text", "source"]
    assert sorted((r.n_words, r.base_failed, r.kept) for r in judged.collect()) == [
        (0, True, False),
        (0, True, False),
        (10, False, True),
    ]
    assert quality.quality_verdicts(documents.limit(0), none).count() == 0
