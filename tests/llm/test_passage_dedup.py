"""Repeated passages against a comparison of all pairs of sentences."""

from __future__ import annotations

import itertools
import random

from flightdeck.llm import passage_dedup
from flightdeck.llm.components import connected_groups


def shingle_set(sentence: list[str]) -> set[tuple[str, ...]]:
    return {tuple(sentence[i : i + 5]) for i in range(len(sentence) - 4)}


def test_pasted_passages_are_found_and_clean_documents_left_alone(spark):
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdeéfgü", k=pick.randint(2, 8))) for _ in range(3000)]
    sentence = lambda n: " ".join(pick.choices(words, k=n)).capitalize() + "."
    prose = lambda: " ".join(sentence(pick.randint(3, 25)) for _ in range(pick.randint(1, 12)))
    passages = [" ".join(sentence(n) for n in (14, 22, 17)) for _ in range(6)]
    documents: dict[int, str | None] = {0: None, 1: "", 2: "!!! ???", 3: "word " * 20_000}
    holders = {}
    for doc_id in range(4, 120):
        parts = [prose(), prose()]
        if doc_id % 3 == 0:
            holders[doc_id] = pick.randrange(6)
            text = passages[holders[doc_id]].split()
            if doc_id % 2:
                text[20] = "changed"
            parts.insert(1, " ".join(text).upper())
        documents[doc_id] = pick.choice([" ", "\n"]).join(parts)
    table = spark.createDataFrame([(i, t, 1) for i, t in documents.items()], "doc_id long, text string, start int")
    found = passage_dedup.repeated_passages(table.repartition(4)).collect()
    assert {r.doc_id for r in found} == set(holders)
    by_doc = {r.doc_id: r for r in found}
    for a, b in itertools.combinations(holders, 2):
        assert bool(set(by_doc[a].classes) & set(by_doc[b].classes)) == (holders[a] == holders[b])
    for passage in range(6):
        members = [i for i in holders if holders[i] == passage]
        assert [i for i in members if by_doc[i].first] in ([min(members)], [])
    for row in found:
        cut = documents[row.doc_id].encode()[row.start : row.end].decode()
        assert passages[holders[row.doc_id]].split()[-1].upper().strip(".") in cut


def test_equal_words_are_found_whatever_parts_them(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=8))
    prose = lambda n: " ".join(word() for _ in range(n))
    lines, inside, parted = ([word() for _ in range(50)] for _ in range(3))
    circle = [word() for _ in range(3)] * 20
    marks = lambda text, every: " ".join(w + "." * (i % every == 0) for i, w in enumerate(text))
    documents = [prose(200)]
    for every in (4, 7):
        documents.append("\n".join([prose(40), *lines, prose(30)]))
        documents.append(f"{prose(every * 9)} {' '.join(inside[:20])}. {' '.join(inside[20:])} {prose(60)}")
        documents.append(f"{prose(30)} {marks(parted, every)} {prose(every)}")
        documents.append(f"{prose(every)} {' '.join(circle)} {prose(50)}")
    table = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    found = {r.doc_id: r for r in passage_dedup.repeated_passages(table).collect()}
    assert set(found) == set(range(1, 9))
    for one in range(1, 5):
        cuts = [documents[i].encode()[found[i].start : found[i].end].decode() for i in (one, one + 4)]
        assert set(found[one].classes) & set(found[one + 4].classes)
        assert all(set(cut.replace(".", "").split()) <= {*lines, *inside, *parted, *circle} for cut in cuts)


def test_similarity_is_exact(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    sentences = []
    for _ in range(30):
        original = pick.choices(words, k=pick.randint(10, 90))
        for place in (None, 0, len(original) - 1, len(original) // 2):
            changed = list(original)
            if place is not None:
                changed[place] = "changed"
            sentences.append(changed)
    table = spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(sentences)], "doc_id long, text string")
    rows = passage_dedup.document_sentences(table)
    keys = {r.doc_id: r.key for r in rows.collect()}
    found = {(r.a, r.b) for r in passage_dedup.similar_keys(rows, 0.8).collect()}
    likely = {}
    for i, j in itertools.combinations(range(len(sentences)), 2):
        a, b = shingle_set(sentences[i]), shingle_set(sentences[j])
        likely[tuple(sorted((keys[i], keys[j])))] = len(a & b) / len(a | b)
    assert len(set(keys.values())) == len(sentences)
    assert found and all(likely[pair] >= 0.8 for pair in found)


def test_similar_sentences_with_a_common_phrase_are_linked(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefgh", k=8)) for _ in range(2000)]
    phrase = words[:24]
    sentences = []
    for _ in range(60):
        own = pick.choices(words, k=10)
        sentences += [" ".join(phrase + own), " ".join(phrase + own[:-1] + ["changed"])]
    table = spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    rows = passage_dedup.document_sentences(table)
    keys = {r.doc_id: r.key for r in rows.collect()}
    found = {(r.a, r.b) for r in passage_dedup.similar_keys(rows, 0.8).collect()}
    assert found == {tuple(sorted((keys[i], keys[i + 1]))) for i in range(0, len(sentences), 2)}


def test_empty_table(spark):
    assert passage_dedup.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_nearly_all_similar_sentences_end_up_in_one_group(spark):
    """Classes equal those of a comparison of all pairs, but for 2 in 100 links at most."""
    pick = random.Random(31)
    words = [f"w{i}" for i in range(400)]
    sentences = []
    for _ in range(25):
        core = pick.choices(words, k=pick.randint(16, 40))
        for _ in range(12):
            # Up to a third of the words at the ends differ, so many of one origin are unlike each other.
            cut = pick.randint(0, len(core) // 6)
            sentences.append(pick.choices(words, k=cut) + core[cut : len(core) - cut] + pick.choices(words, k=cut))
    sentences += [list(s) for s in sentences[:40]]
    table = spark.createDataFrame([(i, " ".join(s)) for i, s in enumerate(sentences)], "doc_id long, text string")
    rows = passage_dedup.document_sentences(table)
    keys = {r.doc_id: r.key for r in rows.collect()}
    links = passage_dedup.similar_keys(rows, 0.8)
    group = {r.id: r.group for r in passage_dedup.connected_groups(links).collect()}
    sets = [shingle_set(s) for s in sentences]
    alike = [
        (keys[i], keys[j])
        for i, j in itertools.combinations(range(len(sets)), 2)
        if keys[i] != keys[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    ]
    together = sum(group.get(a, a) == group.get(b, b) for a, b in alike)
    assert len(alike) > 100 and together >= 0.98 * len(alike)


def test_repeated_rows_change_nothing(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, f"Other words come first. {text}"), (3, "alone " * 3)]
    found = lambda rows: {
        (r.doc_id, r.start, r.end)
        for r in passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    }
    assert found(rows) == found(rows[1:]) and {r[0] for r in found(rows)} == {1, 2}
    assert found(rows[:2]) == set()


def test_sentences_unlike_their_leader_are_compared_with_its_class(spark):
    """Each sentence of a row is like its neighbours only, so a single lost link parts the row."""
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefgh", k=8)) for _ in range(4000)]
    sentences, rows = [], []
    for _ in range(60):
        line = pick.sample(words, 100)
        rows.append(range(len(sentences), len(sentences) + 6))
        # Five of 60 words move on at a time: neighbours share 51 of 61 shingles, others 46 of 66 at most.
        sentences += [" ".join(line[start : start + 60]) for start in range(0, 30, 5)]
    table = spark.createDataFrame(list(enumerate(sentences)), "doc_id long, text string")
    found = passage_dedup.document_sentences(table)
    keys = {r.doc_id: r.key for r in found.collect()}
    group = {r.id: r.group for r in connected_groups(passage_dedup.similar_keys(found, 0.8)).collect()}
    assert [row for row in rows if len({group.get(keys[i], keys[i]) for i in row}) > 1] == []


def test_sentences_and_runs_are_shuffled_once_to_find_their_copies(spark):
    table = spark.createDataFrame([(1, "word " * 60), (2, "other " * 60)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large tables are never broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = passage_dedup.repeated_passages(table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(class") == 2
