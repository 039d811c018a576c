"""Benchmark matches against plain shingle sets, and the index against scoring everything."""

from __future__ import annotations

import random

import numpy as np

from flightdeck.llm import decontamination
from flightdeck.llm.decontamination import PassageIndex


def words_of(text: str | None) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()


def shingle_set(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_search_finds_all_items_above_the_limit():
    pick = np.random.default_rng(3)
    vocabulary = pick.integers(1, 2**63, 300).astype("uint64")
    items = [(i, vocabulary[np.minimum(pick.zipf(1.3, pick.integers(5, 30)), 300) - 1]) for i in range(1000)]
    index = PassageIndex(items)
    for _ in range(200):
        terms = np.unique(pick.integers(0, len(index.terms), pick.integers(1, 60))).tolist()
        scores = np.zeros(len(items))
        for term in terms:
            for item, score in zip(*index.postings[term]):
                scores[item] += score
        assert [i for i, _ in index.search(terms, 0.5)] == np.flatnonzero(scores >= 0.5).tolist()


def test_matches_are_those_of_plain_shingles(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéfgü", k=pick.randint(1, 7))) for _ in range(900)]
    items = {i: " ".join(pick.choices(words, k=pick.choice([1, 3, 8, 20, 60, 300]))) for i in range(50)}
    items |= {50: None, 51: "", 52: " . "}
    documents = {0: None, 1: "", 2: "x"}
    for doc_id in range(3, 150):
        parts = [" ".join(pick.choices(words, k=pick.randint(0, 500))) for _ in range(3)]
        if doc_id % 3:
            leaked = (items[pick.randrange(50)]).split()
            if doc_id % 3 == 2:
                leaked[pick.randrange(len(leaked))] = "changed"
            parts.insert(1, ", ".join(leaked).upper())
        documents[doc_id] = "\n".join(parts)
    found = decontamination.benchmark_matches(
        spark.createDataFrame([(i, t, 1.0) for i, t in documents.items()], "doc_id long, text string, score double"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    expected = set()
    for item_id, item in items.items():
        item_words = words_of(item)
        size = min(5, len(item_words))
        wanted = shingle_set(item_words, size) if size else set()
        for doc_id, text in documents.items():
            if wanted and len(wanted & shingle_set(words_of(text), size)) >= 0.8 * len(wanted):
                expected.add((doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_items_of_common_words_are_found_without_their_rare_one(spark):
    common = [f"{a} and {b} of the {a} by {b}" for a, b in zip("abcdefghij", "klmnopqrst")]
    # Each item ends in a word of its own, which holds most of its weight and which the documents change.
    items = [(i, f"{text} rare{i}") for i, text in enumerate(common * 30)]
    documents = [(i, f"before it {text} other{i} and after") for i, text in enumerate(common)]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(documents * 2, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    size = len(words_of(items[0][1])) - 4
    assert size == 5 and {(r.doc_id, r.item_id) for r in found.collect()} == {(i % 10, i) for i in range(300)}


def test_many_items_take_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 30)
    items = [(i, " ".join(f"word{i * 7 + k}" for k in range(9 + i % 40))) for i in range(0, 2000, 10)]
    very_long = " ".join(f"filler{k % 5000}" for k in range(200_000))
    documents = [(i, f"Before {text} after") for i, text in items] + [(5000, f"{very_long} {items[7][1]} {very_long}")]
    documents, items = (rows + rows[:20] for rows in (documents, items))
    documents = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    assert len(decontamination.stored_indexes(items)) > 3
    found = [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(documents, items).collect()]
    assert sorted(found) == [(i, i) for i in range(0, 2000, 10)] + [(5000, 70)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words of text here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words of text here")], "item_id long, text string")
    assert decontamination.benchmark_matches(documents, items).count() == 1
    assert decontamination.benchmark_matches(documents.limit(0), items).count() == 0
    assert decontamination.benchmark_matches(documents, items.limit(0)).count() == 0
