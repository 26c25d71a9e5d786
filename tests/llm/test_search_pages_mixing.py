"""Vector search, page text and source mixing on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm.hash_forest import nearest_neighbours
from kestrel.llm.page_text import extract_text, host_templates, main_text
from kestrel.llm.source_mixing import mix_sources, source_weights

VECTORS = "vec_id long, embedding array<float>"


def test_neighbours_are_exact_and_recall_is_high(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[300:600] = vectors[0]  # a third of all rows are copies
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], VECTORS)
    rows = nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, segment_rows=250).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    found = 0
    for query in range(0, 900, 20):
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and query not in {r.vec_id for r in own}
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        assert all(r.score == pytest.approx(scores[query, r.vec_id], rel=1e-12) for r in own)
        best = sorted(set(range(900)) - {query}, key=lambda i: (-round(scores[query, i], 9), i))[:10]
        found += len({r.vec_id for r in own} & set(best))
    assert found >= 0.9 * 450
    assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(300, 310))


def test_unsound_vectors_take_no_part(spark):
    bad = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
           (None, [1.0, 1.0]), (6, [2.0, 1.0]), (7, [1.0]), (8, [])]
    rows = nearest_neighbours(spark.createDataFrame(bad, VECTORS), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in rows) == [(0, 6, 2.0), (6, 0, 2.0)]
    assert nearest_neighbours(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []


def test_page_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>H</header><nav>n</nav>
      <div id=cookie-notice>We use <b>cookies</b></div><div class="content"><h1>A&amp;B</h1><p>one<b>two</b> th&nbsp;ree<br>four
      <p>five <span class="ad">buy</span> more<ul><li>six<li class="ad">no</ul></div><section id="comments"><p>bad</p></section>
      <form>f</form><script>if(a<b){"</p>"}</script><style>x</style>seven < 8<!-- c --></body></html>"""
    assert main_text(page, set()) == "A&B onetwo th ree four five more six seven < 8"
    assert main_text("<body>out<article><header><h1>T</h1></header>in<aside>x</aside></article><footer>f", set()) == "T in"
    assert main_text(None, set()) == main_text("", set()) == main_text("<p", set()).replace("<p", "") == ""


@pytest.mark.parametrize("page, text", [
    ('<div class="content-sidebar-wrap"><main><p>one</p><div class="ad">buy</div></main><div class="sidebar">s</div></div>', "one"),
    ('<div class="has-sidebar"><article>one</article><div class="sidebar">s</div></div>', "one"),
    ('<div class="has-sidebar"><p>one</p><div class="sidebar">s</div></div>', "one"),
    ('<body class="has-sidebar"><article>one</article>', "one"),
    ('<div id="sidebar-layout"><article>one</article><div class="related"><article>another one</article></div></div>', "one"),
    ('<article>one</article><div class="sidebar"><article>another one</article></div>', "one"),
    ('<main><h1>T</h1><div class="sidebar-layout"><article>one two</article></div></main>', "T one two"),
    ('<main>a long story<div class="related"><article>another</article></div></main>', "a long story"),
    ('<article>one</article><div class="comments"><article class="comment">bad</article></div>', "one"),
    ('<article>one<aside><article>another</article></aside></article>', "one")])
def test_an_article_counts_in_whatever_wrapper(page, text):
    assert main_text(page, set()) == text


def test_text_shared_by_a_hosts_pages_is_template(spark):
    pages = [(i, f"https://a.example/{i}", f"<body><div>Welcome to us</div><div><p>story {i}</p><p>more {i % 2}</p></div>") for i in range(8)]
    pages += [(20, "https://b.example/", "<body><div>Welcome to us</div><p>alone</p>"), (21, None, None), (22, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(df).collect()}
    assert texts[3] == "story 3 more 1" and texts[20] == "Welcome to us alone" and texts[21] == texts[22] == ""
    hosts = df.select(F.lit("a").alias("host"), F.col("page_id").alias("page"), "html")
    assert host_templates(hosts.where("page < 8")).count() == 1 and host_templates(hosts.where("page < 3")).count() == 0


def test_a_notice_inside_every_article_of_a_host_is_template(spark):
    notice = "<p>Support our work</p>"
    pages = [(i, f"https://a.example/{i}", f"<article><h1>title {i}</h1>{notice}<p>story {i}</p><div>More</div><p>end {i}</p><div>More</div></article>")
             for i in range(8)]
    pages += [(20 + i, f"https://b.example/{i}", f"<article><h1>one</h1><p>{'same story' if i < 5 else i}</p></article>") for i in range(8)]
    pages += [(40 + i, f"https://c.example/{i}", "<article><p>all alike</p></article>") for i in range(5)]
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts[3] == "title 3 story 3 end 3"
    assert texts[21] == "one same story" and texts[41] == "all alike"


def test_shared_headings_stay_and_repeated_pages_change_nothing(spark):
    pages = [(i, f"https://a.example/{i}", f"<div>Welcome</div><article><h1>title {i}</h1><p>Subscribe now</p><h2><a href='#s'>Summary</a></h2>"
              f"<p>Shared line story {i % 3}</p><h2>Details</h2><p>end {i}</p></article>") for i in range(8)]
    for rows in (pages, pages * 2):
        texts = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert len(texts) == len(rows)
        assert all(r.text == f"title {r.page_id} Summary Shared line story {r.page_id % 3} Details end {r.page_id}" for r in texts)


def test_mixing_lifts_small_sources_within_the_limit(spark):
    rows = [(i, "big" if i < 6000 else "small" if i < 7000 else None, 10 if i % 3 else 0) for i in range(7400)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    plan = {r.source: r for r in source_weights(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), 3.0).collect()}
    assert sum(r.weight for r in plan.values()) == pytest.approx(1) and max(r.passes for r in plan.values()) == pytest.approx(3, abs=1e-3)
    mixed = mix_sources(sizes, sizes, max_passes=3.0).groupBy("source").agg(
        F.sum("tokens").alias("tokens"), F.countDistinct("doc_id").alias("texts"), F.max("pass").alias("passes"))
    drawn = {r.source: r for r in mixed.collect()}
    total = sum(r.tokens for r in drawn.values())
    assert [drawn[s].texts for s in ("big", "small", None)] == [6000, 1000, 400]
    assert all(drawn[s].tokens / total == pytest.approx(plan[s].weight, abs=0.01) and drawn[s].passes <= 3 for s in plan)


def test_mixed_texts_come_in_the_order_of_the_mixture(spark):
    rows = [(i, "big" if i < 300 else "small", f"text {i}") for i in range(330)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    ids = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert set(ids) == set(range(330)) and len(ids) > 330
    assert len(set(ids[:330])) == 330 and ids[:330] != sorted(ids[:330])  # the first pass comes first, in a new order


def test_mixing_to_a_budget_and_an_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("none", 0)], "source string, tokens long")
    plan = source_weights(totals, max_passes=50.0, entropy=0.8, budget=500.0).collect()
    weights = np.array([r.weight for r in plan if r.tokens])
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, abs=1e-3)
    assert sum(r.passes * r.tokens for r in plan) == pytest.approx(500, abs=0.01)
    empty = totals.where("tokens < 0").withColumn("doc_id", F.lit(1))
    assert mix_sources(empty, empty).collect() == []
