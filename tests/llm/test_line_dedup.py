"""Line removal against a plain-Python count, and an index that forgets what it is told to."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from flightdeck.llm import line_dedup
from flightdeck.llm.cuckoo import CuckooFilter

SPACES = " \t\n\x0b\x0c\r"


def invented_documents(n: int, seed: int) -> dict[int, str | None]:
    pick = random.Random(seed)
    shared = [f"Shared notice number {i}, é long enough to count as a line" for i in range(8)] + ["short line", ""]
    documents = {0: None, 1: "", 2: "\n\n", 3: (shared[0] + "\n") * 50}
    for doc_id in range(4, n):
        lines = [pick.choice(shared) for _ in range(pick.randint(0, 5))]
        lines = [pick.choice([str.upper, str.strip, lambda x: f"\t{x} \r"])(line) for line in lines]
        documents[doc_id] = "\n".join(lines + [f"A line that only document {doc_id} holds, long enough to count"])
    return documents


def expected(documents: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))

    holders = defaultdict(set)
    for doc_id, text in documents.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    result = {}
    for doc_id, text in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or doc_id == max(holders[key(x)])]
        result[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def frame(spark, documents):
    rows = [(i, text, "x", 7) for i, text in documents.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lines string, n_dropped long").repartition(3)


def outcome(documents, index) -> dict[int, tuple[str, int, int]]:
    rows = line_dedup.without_common_lines(documents, index).collect()
    return {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in rows}


def test_common_lines_go_except_in_the_last_document(spark):
    documents = invented_documents(60, 1)
    table = frame(spark, documents)
    assert outcome(table, line_dedup.index_lines(table)) == expected(documents)


def test_removing_documents_undoes_adding_them(spark):
    documents = invented_documents(60, 2)
    first = {i: t for i, t in documents.items() if i % 3}
    both, some, rest = (frame(spark, d) for d in (documents, first, {i: t for i, t in documents.items() if i not in first}))
    grown = line_dedup.add_documents(line_dedup.index_lines(some), rest)
    assert outcome(both, grown) == expected(documents)
    assert outcome(some, line_dedup.remove_documents(grown, rest)) == expected(first)


def test_repeated_rows_and_very_long_texts(spark):
    documents = invented_documents(40, 3)
    shared = next(line for line in documents[3].split("\n"))
    documents[50] = "\n".join([shared, *(f"One of very many lines, number {i:09}, long enough" for i in range(60_000)), shared])
    documents[60] = shared
    table = frame(spark, documents)
    twice = table.unionByName(table.where("doc_id = 50"))
    assert outcome(twice, line_dedup.index_lines(twice)) == expected(documents)


def test_empty_table(spark):
    none = frame(spark, {1: "x"}).limit(0)
    assert outcome(none, line_dedup.index_lines(none)) == {}


def test_filter_keeps_what_is_in_and_forgets_what_is_deleted():
    keys = np.random.default_rng(5).integers(-(2**63), 2**63, 60_000)
    inside, added, never = keys[:20_000], keys[20_000:24_000], keys[24_000:]
    made = CuckooFilter.from_bytes(CuckooFilter.of(inside).to_bytes())
    assert made.contains(inside).all() and made.contains(never).mean() < 0.001
    assert made.insert(added) and made.contains(keys[:24_000]).all()
    made.delete(inside)
    assert made.contains(added).all() and made.contains(inside).mean() < 0.001
    made.delete(added)
    assert not made.table.any()
