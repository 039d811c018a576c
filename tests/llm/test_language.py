"""Page languages on held-out pages, and how the kinds of evidence outweigh each other."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import language


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_held_out_pages(spark, data_root, labelled):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    found = language.page_languages(pages, labelled)
    # The path of these addresses names the language, which the operator doesn't look at.
    truth = pages.select("page_id", F.regexp_extract("url", "//[^/]+/([a-z]{2})/", 1).alias("true"))
    right = found.join(truth, "page_id").agg(F.avg((F.col("lang") == F.col("true")).cast("int")), F.count("*")).first()
    assert right[0] > 0.98 and right[1] == pages.count()


def test_evidence_adds_up(spark, labelled):
    texts = {r.lang: r.text for r in labelled.groupBy("lang").agg(F.max_by("text", "n_chars").alias("text")).collect()}
    page = lambda lang, text: f'<html lang="{lang}"><script>var x = "{texts["en"]}"</script><p>{text}</p></html>'
    rows = [(i, f"https://de.example/{i}", page("de", texts["de"][:2000]), "x") for i in range(20)]
    rows += [(i, f"http://fr.example/{i}", page("fr", texts["fr"][:2000]), "x") for i in range(20, 40)]
    rows += [
        (100, "https://de.example/none", "", "x"),
        (101, "https://de.example/other", page("de", texts["fr"][:3000]), "x"),
        (102, None, page("fr", ""), "x"),
        (103, "https://new.example/", page("fr", "12 345"), "x"),
        (104, None, None, None),
        (105, "no address", "<p>" + texts["es"], "x"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang string")
    found = {r.page_id: r.lang for r in language.page_languages(pages, labelled).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in (0, 20, 100, 101, 102, 103, 105)] == ["de", "fr", "de", "fr", "fr", "fr", "es"]


def test_empty_tables(spark, labelled):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert language.page_languages(none, labelled).count() == 0
    with pytest.raises(ValueError):
        language.page_languages(none, labelled.limit(0))


def test_markup_that_is_never_closed_takes_linear_time(spark, labelled):
    french = labelled.where("lang = 'fr'").agg(F.max_by("text", "n_chars")).first()[0][:2000]
    broken = ["<!-- ", "<script ", "<p ", "<", "<html ", "&#", "</script ", "<style>a</style "]
    rows = [(i, None, f"<p>{french}</p>" + part * (1_000_000 // len(part))) for i, part in enumerate(broken)]
    start = time.monotonic()
    found = {r.page_id: r.lang for r in language.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled).collect()}
    assert time.monotonic() - start < 120
    assert found == dict.fromkeys(range(len(broken)), "fr")
