"""What each stage of the corpus pipeline does to documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_what_they_should(spark, scratch):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    notice = "This notice stands in a lot of documents and says nothing new."
    items = [(i, prose(30)) for i in range(5)]
    documents = {i: f"{notice}\n{prose(150)}." for i in range(40)}
    documents[40] = "$$$ %%% " * 100
    documents[41] = documents[7] + " One more word"
    documents[42] = f"{prose(60)} {items[3][1]} {prose(60)}"
    documents[43] = None
    folder = f"{scratch}/corpus-tables"
    rows = [(i, t, "en", "here", len(t or "")) for i, t in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(documents)
    assert kept == [
        everything - {40, 43},
        everything - {40, 43},
        everything - {40, 41, 43},
        everything - {40, 41, 42, 43},
    ]
    assert docs.where(F.col("text").contains(notice)).count() <= 1
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[-1]
