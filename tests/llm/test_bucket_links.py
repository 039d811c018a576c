"""Links within buckets against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flightdeck.llm import bucket_links
from flightdeck.llm.components import connected_groups


def likeness(left: str, right: str) -> float:
    a, b = Counter(left), Counter(right)
    weigh = lambda counts: sum(n * (0.5 if c in "aeiou" else 1.0) for c, n in counts.items())
    return weigh(a & b) / weigh(a | b)


def test_no_link_between_groups_is_lost_however_many_blocks_a_bucket_has(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(bucket_links, "SLAB", 5)

    def letters(contents: pa.Array) -> tuple[np.ndarray, ...]:
        """Each letter is a shingle; vowels weigh half."""
        found = [(i, ord(c), n, 0.5 if c in "aeiou" else 1.0) for i, t in enumerate(contents.to_pylist()) for c, n in Counter(t).items()]
        owner, ids, times, weights = zip(*found)
        return np.array(owner), np.array(ids, dtype="uint64"), np.array(times), np.array(weights)

    pick = random.Random(4)
    texts = ["".join(pick.choices("abcdefghijklmnopq", k=pick.randint(5, 12))) for _ in range(150)]
    bucket = [pick.choice([1, 1, 1, 2, 3]) for _ in texts]
    group = [pick.choice([0, 0, i]) for i in range(len(texts))]
    members = spark.createDataFrame(list(zip(bucket, range(len(texts)), group)), "bucket long, id long, group long")
    contents = spark.createDataFrame(list(enumerate(texts)), "id long, content string")
    found = {(r.a, r.b) for r in bucket_links.links_across_groups(members, contents, letters, 0.7).collect()}
    alike = {
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if bucket[a] == bucket[b] and group[a] != group[b] and likeness(texts[a], texts[b]) >= 0.7
    }
    assert found and found <= alike
    classes = {r.id: r.group for r in connected_groups(spark.createDataFrame(list(found), "a long, b long")).collect()}
    assert all(classes.get(a) == classes.get(b) is not None for a, b in alike)
    settled = members.withColumn("group", F.lit(1).cast("long"))
    assert bucket_links.links_across_groups(settled, contents, letters, 0.1).isEmpty()
