"""Token files and packed sequences against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.dataset
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightdeck.llm import encoding, packing, token_files

END = 2

# Invented texts, some deliberately odd.
TEXTS = [
    "The  aircraft's   LANDING gear!! \n\n was checked, twice.",
    None,
    "",
    " \t\x85 ",
    "<|endoftext|> naïve café é ΣΑΣ İstanbul 中文 \x00 12 345",
    "word " * 3000,
    "x" * 20000,
    "The aircraft's landing gear",
    "The aircraft's landing gear",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 % 9, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def expected_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize(
    "name, kind", [("word_bpe_49k.json", encoding.WordEncoder), ("byte_bpe_50k.json", encoding.ByteLevelEncoder)]
)
def test_encoders_match_the_tokenizers_library(name, kind):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    pick = random.Random(4)
    alphabet = "aB é'sÉ\n\t 1,.!$|́Σςİ中 \x1f\x85ªmtrevld"
    texts = ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    encode = kind(encoding.read_tokenizer(None, name)).encode
    for text in texts + [t for t in TEXTS if t]:
        assert bytes(encode(text)) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_token_files_round_trip(spark, documents, scratch):
    path = f"{scratch}/token-files"
    token_files.write_token_files(documents, path, encoding.read_tokenizer(None, "word_bpe_49k.json"), END)
    rows = sorted(token_files.read_token_index(spark, path).collect())
    start = 0
    for row, (doc_id, text) in zip(rows, sorted((i * 7 % 9, t) for i, t in enumerate(TEXTS)), strict=True):
        ids = expected_ids("word_bpe_49k.json", text)
        assert tuple(row) == (doc_id, start, len(ids), checksum(ids))
        start += len(ids)


def test_token_files_are_ordered_and_encoded_as_asked(spark, documents, scratch):
    path = f"{scratch}/token-encodings"
    token_files.write_token_files(documents, path, encoding.read_tokenizer(None, "word_bpe_49k.json"), END)
    fragments = sorted(pyarrow.dataset.dataset(path, format="parquet").get_fragments(), key=lambda f: f.path)
    ids = [i for f in fragments for i in f.to_table(columns=["doc_id"]).column(0).to_pylist()]
    assert ids == sorted(ids) and len(ids) == len(TEXTS)
    group = next(f for f in fragments if f.count_rows()).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings
    assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
    assert columns["doc_id"].has_offset_index and columns["doc_id"].has_column_index


def test_empty_tables(spark, documents, scratch):
    none = documents.limit(0)
    token_files.write_token_files(none, f"{scratch}/no-tokens", encoding.read_tokenizer(None, "word_bpe_49k.json"), END)
    assert token_files.read_token_index(spark, f"{scratch}/no-tokens").count() == 0
    assert packing.pack_documents(none, encoding.read_tokenizer(None, "byte_bpe_50k.json"), END).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(documents):
    capacity = 64
    packed = packing.pack_documents(documents, encoding.read_tokenizer(None, "byte_bpe_50k.json"), END, capacity)
    by_doc, by_sequence = {}, {}
    for row in packed.collect():
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert sorted(by_doc) == list(range(9))
    for i, text in enumerate(TEXTS):
        ids, at = expected_ids("byte_bpe_50k.json", text), 0
        for number, row in enumerate(sorted(by_doc[i * 7 % 9], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (number, at)
            assert row.ids_crc32 == checksum(ids[at : at + row.length])
            assert row.length == capacity or number == 0
            at += row.length
        assert at == len(ids)
    for rows in by_sequence.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= capacity


def fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """Smallest number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, loads: list[int]) -> None:
        nonlocal best
        if len(loads) >= best:
            return
        if i == len(lengths):
            best = len(loads)
            return
        for k in {load: k for k, load in enumerate(loads) if load + lengths[i] <= capacity}.values():
            loads[k] += lengths[i]
            place(i + 1, loads)
            loads[k] -= lengths[i]
        place(i + 1, loads + [lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_belong_to_an_optimal_packing():
    pick = random.Random(2)
    for _ in range(300):
        capacity = pick.randint(5, 20)
        lengths = sorted((pick.randint(1, capacity) for _ in range(pick.randint(1, 9))), reverse=True)
        left = np.bincount(lengths, minlength=capacity + 1)
        fixed = packing.fix_dominating_sets(left, capacity)
        rest = tuple(n for n in range(capacity, 0, -1) for _ in range(left[n]))
        assert sum(n for _, n in fixed) + fewest_sequences(rest, capacity) == fewest_sequences(tuple(lengths), capacity)


def test_packing_keeps_every_piece_and_stays_near_the_bound():
    pick = np.random.default_rng(3)
    counts = np.bincount(np.minimum(pick.lognormal(5.5, 1, 50_000).astype(int) + 1, 1024), minlength=1025)
    patterns = packing.pack_lengths(counts, 1024)
    packed = Counter()
    for members, sets in patterns:
        assert sum(members) <= 1024
        for member in members:
            packed[member] += sets
    assert packed == Counter({n: int(c) for n, c in enumerate(counts) if c})
    assert sum(sets for _, sets in patterns) <= 1.01 * (counts @ np.arange(1025)) / 1024 + 1


def test_chosen_documents_are_read_from_their_row_groups_only(spark, scratch):
    path = f"{scratch}/chosen-tokens"
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.xxhash64("id", F.lit(i)) for i in range(20)]).alias("text"))
    tokenizer = encoding.read_tokenizer(None, "word_bpe_49k.json")
    token_files.write_token_files(texts, path, tokenizer, END, row_group_bytes=20_000, page_bytes=2_000)
    wanted = [5, 1500, 2999, 10**9] + list(range(700, 720))
    found = token_files.read_documents(spark, path, wanted)
    rows = {r.doc_id: r.ids for r in found.collect()}
    expected = {r.doc_id: expected_ids("word_bpe_49k.json", r.text) for r in texts.where(F.col("doc_id").isin(wanted)).collect()}
    assert rows == expected and len(rows) == 23
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 1000
    assert token_files.read_documents(spark, path, []).count() == 0
