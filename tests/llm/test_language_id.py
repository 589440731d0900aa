import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from devicecensus.llm.language_id import declared_language, identify_languages, train_text_model, visible_text


def test_pages_of_known_language(spark, sf001):
    model = train_text_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    pages = spark.read.parquet(f"{sf001}/pages.parquet").withColumn("truth", F.regexp_extract("url", "//[^/]+/(..)/", 1))
    got = identify_languages(pages, model).join(pages.select("page_id", "truth"), "page_id").collect()
    assert len(got) == pages.count()
    assert np.mean([r["lang"] == r["truth"] for r in got]) > 0.97
    assert all(0 < r["probability"] <= 1 for r in got)


def test_other_evidence_decides_where_the_text_says_nothing(spark):
    english, german = "the house and the garden with the trees ", "das Haus und der Garten mit den Bäumen "
    docs = spark.createDataFrame([(i, (english, german)[i % 2] * 20, ("en", "de")[i % 2]) for i in range(10)]
                                 + [(99, None, None)], "doc_id long, text string, lang string")
    model = train_text_model(docs)
    assert model.languages == ["de", "en"]
    rows = [(i, "http://a.org/x", f"<p>{german}</p>") for i in range(20)]
    rows += [(20 + i, "http://b.org/x", f'<html lang="en"><script>{german}</script><p>{english}</p>') for i in range(20)]
    rows += [(100, "http://a.org/y", ""), (101, "http://b.org/y", None), (102, None, None),
             (103, None, '<html class="a" lang="en-GB"> '), (104, "http://a.org/z", english * 9), (0, "http://a.org/x", german)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS lang", "2 AS p0")
    found = identify_languages(pages, model).collect()
    got = {r["page_id"]: r["lang"] for r in found}
    assert len(found) == len(rows)
    assert [got[i] for i in (0, 19, 20, 39, 100, 101, 103, 104)] == ["de", "de", "en", "en", "de", "en", "en", "en"]
    assert identify_languages(pages.limit(0), model).collect() == []


def test_markup_is_hidden():
    page = b'<!DOCTYPE html><HTML class=x lang = "De-at"><!-- a > b --><style>p</style >1 < 2<br/>3</p><script>4'
    assert visible_text(page).split() == [b"1", b"<", b"2", b"3"]
    assert declared_language(page) == "de" and declared_language(b"<html><p lang='en'>") is None


@pytest.mark.parametrize("part", [b"<!-- x ", b"<html x ", b"<script x> ", b"<p ", b"</script ", b" lang = ", b"< "])
def test_unclosed_tags_take_linear_time(part):
    page = part * (10_000_000 // len(part))  # made up: a broken page of 10 MB
    start = time.process_time()
    visible_text(page)
    declared_language(page)
    declared_language(b"<html" + page)
    assert time.process_time() - start < 20
