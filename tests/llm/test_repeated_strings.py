"""Removal of repeated strings against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flightdeck.llm import repeated_strings
from flightdeck.llm.repeated_strings import LENGTH


def expected(documents: dict[int, str | None]) -> dict[int, tuple[bytes, int, int, int]]:
    data = {i: (t or "").encode() for i, t in documents.items()}
    strings = Counter(d[s : s + LENGTH] for d in data.values() for s in range(len(d) - LENGTH + 1))
    result = {}
    for doc_id, content in data.items():
        gone = bytearray(len(content) + 1)
        for start in range(len(content) - LENGTH + 1):
            if strings[content[start : start + LENGTH]] > 1:
                gone[start : start + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(content, gone) if not g)
        spans = sum(b > a for a, b in zip(b"\0" + gone, gone))
        result[doc_id] = (kept, len(content), sum(gone), spans)
    return result


def invented_documents() -> dict[int, str | None]:
    pick = random.Random(6)
    prose = lambda n: "".join(pick.choices("abcdefgh éü\n", k=n))
    shared = [prose(n) for n in (300, 345, 350, 398, 400, 405, 600, 2000)]
    documents = {0: None, 1: "", 2: "x" * 399, 3: "y" * 401, 4: "ab" * 600, 5: "z" * 400, 6: "z" * 400}
    for doc_id in range(7, 90):
        parts = [prose(pick.randint(0, 900))]
        for _ in range(pick.randint(0, 3)):
            text = pick.choice(shared)
            cut = pick.randint(0, len(text) // 4)
            parts += [text[cut:] if pick.random() < 0.5 else text, prose(pick.choice([0, 1, 20, 700]))]
        documents[doc_id] = "".join(parts)
    documents[90] = documents[20]
    documents[91] = documents[30] + prose(5)
    return documents


@pytest.mark.parametrize("group_contexts", [4000, 3])
def test_only_repeated_strings_go(spark, monkeypatch, group_contexts):
    monkeypatch.setattr(repeated_strings, "GROUP_CONTEXTS", group_contexts)
    documents = invented_documents()
    rows = [(i, t, 5) for i, t in documents.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int").repartition(4)
    found = repeated_strings.without_repeated_strings(table).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == expected(documents)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.without_repeated_strings(none).count() == 0
