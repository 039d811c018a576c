"""Find personal data in texts with Spark's own functions.

Regular expressions propose spans, checksums and ranges confirm them, and
words just before a span raise its score.  Addresses, cards and phone numbers
that are written out in full count as they are; other numbers count only
where a checksum or such words speak for them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
MIN_SCORE = 0.5
CONTEXT_SCORE = 0.3

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Characters of a bank number, and the countries that prescribe so many.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in _IBAN_LENGTHS.items())

_MORE = r"(?:[\x20-]?[0-9])"
# Cards that begin like this have 15, 14, 13 or 16 digits, whatever number follows them.
# Those of 16 are left to the plain kind unless one does.
_SHORT_CARD = (
    rf"(?:3[47]{_MORE}{{13}}|3[0689]{_MORE}{{12}}|4{_MORE}{{12}}|[2-6]{_MORE}{{15}}(?=[\x20-][0-9]))(?![0-9])"
    rf"|[0-9]{_MORE}{{12,14}}+(?![\x20-]?[0-9])"
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _count_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


def _card(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most) & F.call_function("luhn_check", _digits(value))


def _iban_checksum(value: Column) -> Column:
    """The number, its first four characters moved to the end and letters read as 10 to 35, is 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def next_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char).cast("long")
        return F.when(code < 65, remainder * 10 + code - 48).otherwise(remainder * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0).cast("long"), next_remainder) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes, confirms and supports it, and its score without support.

    Unbounded quantifiers are possessive and matches start where a run of
    characters does, or where the last match ended.  That changes no match,
    but a long run without one takes linear time and no stack.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float = 0.6
    context: str = ""
    # A cheap test that every text with a match passes.
    hint: str = ""


KINDS = [
    Kind(
        "email",
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        context="mail|contact|write",
        hint="@",
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.rlike(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        context=r"\bip\b|address|host|server",
        hint=".",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card(16, 19), context="card|visa|master|credit|payment"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _count_between(8, 15),
        context=r"phone|\btel|call|mobile|fax",
        hint="+",
    ),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b", _iban_checksum, context="iban|account|bank"),
    Kind("short_card", rf"(?<![0-9])(?:{_SHORT_CARD})", _card(13, 16), 0.3, "card|amex|express|credit"),
    Kind(
        "local_phone",
        r"(?<![0-9]|\+[0-9]{1,3}[\x20.-]{0,1}\({0,1})(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        _count_between(10, 10),
        0.3,
        r"phone|\btel|call|mobile|fax",
    ),
]


def _sums_before(numbers: Column) -> Column:
    """For each number the sum of those before it.

    Growing an array copies it, so sums are taken in blocks, then over blocks.
    """
    block = 256

    def running(values: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(values, start, lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    starts = F.sequence(F.lit(0), F.floor(F.size(numbers) / block).cast("int"))
    within = F.transform(starts, lambda b: running(F.slice(numbers, b * block + 1, F.lit(block))))
    before = running(F.transform(within, lambda sums: F.element_at(sums, -1)))
    shifted = F.zip_with(
        within, F.slice(before, 1, F.size(within)), lambda sums, base: F.transform(sums, lambda x: x + base)
    )
    return F.flatten(F.transform(shifted, lambda sums: F.slice(sums, F.lit(1), F.size(sums) - 1)))


def kind_spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order; ``start`` and ``end`` count code points."""
    found, between = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    pairs = F.zip_with(
        found,
        F.slice(between, F.lit(1), F.size(found)),
        lambda value, gap: F.struct(value.alias("value"), gap.alias("gap"), F.length(gap).cast("long").alias("skipped")),
    )
    lengths = F.transform(pairs, lambda p: p["skipped"] + F.length(p["value"]))
    supported = lambda gap: F.rlike(F.lower(F.right(gap, F.lit(CONTEXT_CHARACTERS))), F.lit(kind.context))
    spans = F.zip_with(
        pairs,
        _sums_before(lengths),
        lambda p, before: F.struct(
            F.lit(kind.name).alias("kind"),
            (before + p["skipped"]).alias("start"),
            (before + p["skipped"] + F.length(p["value"])).alias("end"),
            (F.lit(kind.score) + F.when(supported(p["gap"]), CONTEXT_SCORE).otherwise(0.0)).alias("score"),
            kind.confirmed(p["value"]).alias("confirmed"),
        ),
    )
    sure = F.filter(spans, lambda s: s["confirmed"] & (s["score"] >= MIN_SCORE))
    there = F.rlike(text, F.lit(kind.pattern))
    if kind.hint:
        there = F.contains(text, F.lit(kind.hint)) & there
    kept = F.transform(sure, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))
    return F.when(there, kept).otherwise(F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``personal_data``: an array of (kind, start, end, score), by kind, then start.

    Null and empty texts have none.  A column of that name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumn("personal_data", F.concat(*(kind_spans(text, kind) for kind in KINDS)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
