"""Extra columns with names that operations use themselves, repeated rows, and very long awkward texts."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import page_text, quality_model, secret_scan, simhash_dedup, source_mixing

CLASHES = ("row_hash", "row_check", "template", "template_host", "page_and_template", "plan", "end", "whole", "planned_source", "described", "rest")


def clashing(df):
    return df.select("*", *(F.lit(f"own {name}").alias(name) for name in CLASHES))


def unchanged(df):
    return df.select(*CLASHES).distinct().collect() == [tuple(f"own {name}" for name in CLASHES)]


def test_columns_with_clashing_names_stay(spark):
    docs = clashing(spark.createDataFrame([(i, f"text number {i} of a few", "s", i) for i in range(6)],
                                          "doc_id long, text string, source string, n_chars long"))
    machine = quality_model.FactorisationMachine(np.zeros(quality_model.FEATURE_COUNT, np.float32),
                                                 np.zeros((quality_model.FEATURE_COUNT, 1), np.float32))
    assert unchanged(quality_model.score_quality(docs, machine))
    assert unchanged(simhash_dedup.drop_near_duplicates(docs))
    mixed = source_mixing.mix_sources(docs, docs.withColumn("tokens", F.lit(5)))
    assert unchanged(mixed) and mixed.columns == [*docs.columns, "pass", "position"]
    pages = clashing(spark.createDataFrame([(f"http://a.b/{i}", f"<p>page {i}</p>") for i in range(5)], "url string, html string"))
    texts = page_text.extract_text(pages)
    assert unchanged(texts) and {r.text for r in texts.collect()} == {f"page {i}" for i in range(5)}


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other words stand here"), (7, None), (8, ""), (8, "")]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == [(1, "a b c d"), (7, None), (None, "other words stand here")]


@pytest.mark.parametrize("html", [
    "<script" * 140_000 + "/>", "<!" * 500_000, "<div>" * 90_000 + "</b>" * 90_000, "<b>" * 90_000 + "x<p></p>" * 90_000,
], ids=["raw elements without an end", "declarations without an end", "stray end tags", "open inline elements"])
def test_a_long_broken_page_takes_time_in_proportion(html):
    start = time.process_time()
    page_text.walk_page(html)
    assert time.process_time() - start < 10  # minutes, if each tag looked through the whole page


def test_a_long_run_of_token_starts_takes_time_in_proportion():
    # made-up web tokens
    start = time.process_time()
    text = "eyJ" * 350_000 + ".eyJ"
    assert secret_scan.Scanner(secret_scan.RULES).scan([text, text + "a.b", "xeyJa.eyJb.c eyJ.eyJa.eyJb.c"]) == [
        [], [{"kind": "web_token", "start": 0, "end": len(text) + 3}],
        [{"kind": "web_token", "start": 1, "end": 12}, {"kind": "web_token", "start": 17, "end": 28}]]
    assert time.process_time() - start < 10


def test_the_rest_of_a_page_after_a_comment_or_raw_element():
    def text(html):
        return [block.text for block in page_text.walk_page(html).blocks]

    assert text("a<!-- <p>b</p> -->c<script>d</p></SCRIPT >e<svg/>f") == ["ac" + "e", "f"]
    assert text("a <script src='>x'></script>b<!-- c") == ["a b"]
    assert text("<p>a<li>b<li>c</p>d") == ["a", "b", "c", "d"]
