"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from flightdeck.llm import near_dedup
from flightdeck.llm.components import connected_groups


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def likeness(left: str | None, right: str | None) -> float:
    a, b = shingle_set(left), shingle_set(right)
    return len(a & b) / max(1, len(a | b))


def invented_documents() -> dict[int, str | None]:
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéfgü", k=6)) for _ in range(5000)]
    documents = {0: None, 1: "", 2: "...", 3: "Two words", 4: "two, WORDS!", 5: "two others", 6: "x " * 50_000}
    for _ in range(60):
        original = pick.choices(words, k=pick.randint(60, 400))
        for _ in range(pick.choice([1, 1, 2, 3, 12])):
            copy = list(original)
            for _ in range(pick.randint(0, len(copy) // 150)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            documents[len(documents)] = " ".join(copy)
    return documents


def classes(pairs, ids) -> dict[int, int]:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_classes_match_all_pairs(spark):
    documents = invented_documents()
    rows = [(i, t, "clash") for i, t in documents.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table).collect()}
    near = {pair: likeness(*(documents[i] for i in pair)) for pair in itertools.combinations(documents, 2)}
    # Shingle weights move a likeness a little, so pairs right at the limit may fall on either side.
    surely = classes([p for p, x in near.items() if x >= 0.83], documents)
    perhaps = classes([p for p, x in near.items() if x >= 0.77], documents)
    assert sorted(found) == sorted(documents)
    for a, b in near:
        assert found[a] == found[b] or surely[a] != surely[b]
        assert found[a] != found[b] or perhaps[a] == perhaps[b]
    assert found[3] == found[4] == 3 and found[5] == 5 and found[0] == 0


def test_frequencies_add_up_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TABLES_PER_SUM", 2)
    texts = spark.createDataFrame([("one two three four five",), ("one two three four six",)] * 9, "text string")
    counts, documents = near_dedup.document_frequencies(texts.repartition(7))
    assert documents == 18 and sorted(counts[counts > 0]) == [9, 9]


def test_empty_table(spark):
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similarity_with_equal_weights_is_that_of_sets():
    texts = [t and t.lower() for t in invented_documents().values()]
    left, right = texts[:-1], texts[1:]
    equal = np.ones(1 << near_dedup.FREQUENCY_BITS)
    found = near_dedup.weighted_similarity(pa.array(left), pa.array(right), equal)
    distinct = [i for i, pair in enumerate(zip(left, right)) if not any((t or "").startswith("x x") for t in pair)]
    np.testing.assert_allclose(found[distinct], [likeness(left[i], right[i]) for i in distinct])


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_connected_groups(spark, shape):
    pick = random.Random(3)
    ids = pick.sample(range(1000), 200)
    links = {
        "chain": list(zip(ids, ids[1:])),
        "star": [(ids[0], i) for i in ids[1:]],
        "random": [(pick.choice(ids), pick.choice(ids)) for _ in range(120)],
        "none": [(ids[0], ids[0])],
    }[shape]
    found = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    expected = classes(links, ids)
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {r.id: r.group for r in found} == {i: expected[i] for i in linked} and len(found) == len(linked)


def test_near_copies_among_many_texts_unlike_them_are_found(spark):
    """Two near copies share their bands with hundreds of texts, so neither leads a band."""
    pick = random.Random(1)
    words = ["".join(pick.choices("abcdefgh", k=8)) for _ in range(3000)]
    common = pick.choices(words, k=300)
    texts = []
    for _ in range(400):
        one = list(common)
        for place in pick.sample(range(300), 2):
            one[place] = pick.choice(words)
        texts.append(" ".join(one))
    texts += [" ".join(common[:-1] + [end]) for end in ("first", "second")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table).collect()}
    assert found[400] == found[401]


def test_small_bands_are_compared_in_full(spark):
    """Whatever their ids, all pairs of three documents are candidates."""
    trios = [(3 * band + place, [band]) for band in range(40) for place in range(3)]
    members = near_dedup.band_members(spark.createDataFrame(trios, "doc_id long, bands array<long>"))
    pairs = {tuple(r) for r in near_dedup.candidate_pairs(members).collect()}
    assert pairs == {(3 * b + x, 3 * b + y) for b in range(40) for x, y in [(0, 1), (0, 2), (1, 2)]}


def test_two_alike_in_each_band_of_four_are_joined(spark, monkeypatch):
    """Texts made up so that each band holds four of them, of which the middle two nearly repeat."""
    pick = random.Random(5)
    invent = lambda: ["".join(pick.choices("abcdefgh", k=8)) for _ in range(60)]
    texts = []
    for _ in range(20):
        copied = invent()
        texts += [" ".join(words) for words in (invent(), copied, [*copied[:-1], "other"], invent())]

    def four_to_a_band(documents, idf):
        return documents.selectExpr("doc_id", "doc_id AS high", "doc_id AS low", "array(doc_id div 4) AS bands")

    monkeypatch.setattr(near_dedup, "document_bands", four_to_a_band)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table).collect()}
    assert found == {i: i - (i % 4 == 2) for i in range(80)}
