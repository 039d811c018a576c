"""Personal data spans against Python's regular expressions.  All data here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import personal_data


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, confirmed) in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if confirmed(m[0])
    ]


def found(spark, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, personal_data string")
    result = personal_data.find_personal_data(rows).orderBy("id").select("personal_data").collect()
    return [[(s.kind, s.start, s.end) for s in row.personal_data] for row in result]


def test_spans_match_plain_python(spark):
    pick = random.Random(8)
    parts = ["ann.b@mail1.example.com", "a@b", "@", "ü", "😀", " ", "\n", ".", "-", "+", "(", "1", "23", "_", "x", "c_d@e.f-g.h"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "1.2.3.256", "+1 (319) 555-5132", "+49", "000.1.2.03.4"]
    texts = [None, "", "+", "1"] + ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(3000)]
    for text, spans in zip(texts, found(spark, texts)):
        assert [s for s in spans if s[0] in PLAIN] == plain_spans(text), ascii(text)


def test_very_long_runs(spark):
    texts = ["7" * 300_000, "a." * 200_000, "1." * 100_000, "+1" * 100_000, "a@b.c " * 5000, "1 " * 100_000]
    for text, spans in zip(texts, found(spark, texts)):
        assert [s for s in spans if s[0] == "email"] == [s for s in plain_spans(text[:30_000]) if s[0] == "email"]
        assert not [s for s in spans if s[0] == "phone"]


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("IBAN GB82 WEST 1234 5698 7654 32.", ["iban"]),
        ("IBAN GB82 WEST 1234 5698 7654 33.", []),
        ("DE89 3704 0044 0532 0130 00 Bitte", ["iban"]),
        ("DE89370400440532013000 BIC COBADEFF", ["iban"]),
        ("NO93 8601 1117 947 2027 AB12 DE89 3704 0044 0532 0130 00 1", ["iban", "iban"]),
        ("Amex card 3782 822463 10005", ["short_card"]),
        ("Amex card 3782 822463 10005 12/27", ["short_card"]),
        ("Credit card 4222 2222 2222 2 12/27", ["short_card"]),
        ("Credit card 4111 1111 1111 1111 12/27", ["short_card"]),
        ("Credit card 4111 1111 1111 1111", ["card"]),
        ("Order 3782 822463 10005", []),
        ("Phone (319) 555-5132", ["local_phone"]),
        ("Part (319) 555-5132", []),
        ("Phone +1 (319) 555-5132", ["phone"]),
    ],
)
def test_checksums_and_context(spark, text, kinds):
    assert [kind for kind, *_ in found(spark, [text])[0]] == kinds


def test_span_list(spark):
    rows = personal_data.find_personal_data(spark.createDataFrame([("é 10.0.0.1 a@b.c",)], "text string"))
    assert rows.select(personal_data.span_list(F.col("personal_data"))).first()[0] == "email:11:16,ip:2:10"
