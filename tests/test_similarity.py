"""Close texts are found completely, on short and long texts made up for the test."""

from __future__ import annotations

import random

from flightdeck.operators.similarity import close_texts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_equal_a_full_comparison(spark):
    rng = random.Random(7)
    texts = {"", "A", "AAAA", "AAAAA", "AAAAAA", "ÄÖÜßÄ", "ÄÖÜßX", "𝔸𝔹ℂ𝔻𝔼", "𝔸𝔹ℂ𝔻"}
    for _ in range(60):
        text = "".join(rng.choice("ABC ") for _ in range(rng.randrange(1, 24)))
        texts.add(text)
        for _ in range(3):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "X", "AB"]) + text[at + rng.randrange(2) :]
            texts.add(text)
    expected = {(a, b) for a in texts for b in texts if a < b and 5 * edits(a, b) <= max(len(a), len(b))}
    found = close_texts(spark.createDataFrame([(t,) for t in texts] * 2, "text string")).collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected
