"""Vector search against brute force, and page extraction. All rows are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import page_text, vector_search


def test_recall_and_order(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:400] = vectors[50]  # a very common vector, which is also a query
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, []), (9003, [0.0] * 24), (9050, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    own = vectors.astype(float)
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    hits = total = 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        cosines = np.round(own @ own[query], 12)
        cosines[query] = -2
        best = np.lexsort((np.arange(3000), -cosines))[:5]
        hits, total = hits + len({*best} & {*near.vec_id}), total + 5
        assert near["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(near.score, cosines[near.vec_id])
    assert found.query_id.nunique() == 60 and hits / total >= 0.9
    assert found[found.query_id == 50].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]


def test_fewer_vectors_are_compared_where_neighbours_are_nearer():
    random = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    sample, queries = unit(random.normal(size=(4000, 64))), unit(random.normal(size=(200, 64)))
    shares = []
    for distance, number in ((1.05, 50_000), (0.8, 5_000_000)):
        near = unit(queries[:, None] + distance * unit(random.normal(size=(200, 5, 64))))
        tables = vector_search.fit_tables(sample, queries, near, number)
        probes = tables.probes(queries)
        reached = (tables.cells(near.reshape(-1, 64)).reshape(-1, 200, 5)[..., None] == probes[:, :, None]).any(axis=(0, 3))
        assert reached.mean() >= 0.9
        shares.append((tables.cells(sample)[:, None, :, None] == probes[:, :20, None]).any(axis=(0, 3)).mean())
    assert shares[1] < 0.7 * shares[0]


def test_many_cells_are_probed_in_little_memory():
    """Coordinates of all cells around 200 vectors would take 200 MB, and as much again in each step."""
    random = np.random.default_rng(5)
    tables = vector_search.CellTables(random.normal(size=(8, 16, 7)), random.uniform(0, 1, (8, 7)), 3**7)
    vectors = random.normal(size=(200, 16))
    tracemalloc.start()
    probes = tables.probes(vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert probes.shape == (8, 200, 3**7) and peak < 100e6
    assert (probes[:, :, 0] == tables.cells(vectors)).mean() > 0.1
    assert (probes[:, 150:151] == tables.probes(vectors[150:151])).all()


def test_query_far_from_all_others(spark):
    vectors = np.random.default_rng(4).normal(scale=0.001, size=(3000, 16))
    vectors[:, 0] += 1
    vectors[7, [0, 4]] = -1, 1  # no other vector lies in its cells
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id").isin(7, 8)).orderBy("query_id", "rank").collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [r.vec_id for r in found if r.query_id == 7] == np.argsort(-(units @ units[7]))[1:6].tolist()
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] * 2


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in vector_search.nearest_vectors(table, F.col("vec_id") == 0).collect()] == [1]
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_article_is_kept_whole():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="ad">Buy</div>
        <article><header><h1>Head &amp; line</h1></header><p>One<b> bold</b>&nbsp;word<p>Two<div class="share-box">Tweet</div>
        <div class="ad"><p>1</p><p>2</p><p>3</p><p>4</p></div><p>Three</p><section id="comments"><p>First!</p></section></article>
        <script>var t="</p>"</script><footer>&copy; us</footer>"""
    assert page_text.main_text(page) == "Head & line One bold word Two Three"


def test_page_without_marked_article():
    page = "<body><div class=menu><p>a<p>b</div><div><h2>Title</h2><p>Some text</p><p>More</p></div><form><p>Name</form>"
    assert page_text.main_text(page) == "Title Some text More"


@pytest.mark.parametrize("page", [
    '<body><div class="content-sidebar-wrap"><main><p>One<p>Two</main><div class="sidebar">Links and more links</div></div>',
    '<div class="site has-sidebar"><nav>Home</nav><article><p>One<p>Two</article><div class="related"><article>x</article></div></div>',
    '<div class="site has-sidebar"><div><h1>One</h1><p>Two</div><div class="comments"><p>First!<p>Second!</div></div>',
    '<div class="site has-sidebar"><header>Site</header><div><p>One<p>Two</div><aside>Links</aside></div>',
    '<article><div class="widget"><p>One<p>Two</div></article>',
])
def test_wrapper_named_after_side_matter(page):
    assert page_text.main_text(page) == "One Two"


def test_side_matter_with_articles_stays_out():
    page = """<body><div><h1>Title</h1><p>Some text of the page</div><div id="comments"><article class="comment-body">
        <p>A long comment, much longer than the text of the page</article></div><div class="cookie-consent">We use cookies</div>"""
    assert page_text.main_text(page) == "Title Some text of the page"
    assert page_text.main_text('<div class="cookie-consent"><p>We use cookies</p><button>Fine</button></div>') == ""


def test_short_lead_before_an_advert():
    advert = '<div class="ad"><p>1</p><p>2</p><p>3</p><p>4</p></div>'
    page = f"<body><div><p>Lead</p>{advert}<p>{'Long text ' * 9}</p>{advert}<ul><li>End</ul></div>{advert}<div>Legal</div>"
    assert page_text.main_text(page) == f"Lead {'Long text ' * 9}End"


def test_text_is_chosen_by_surge_and_dive_points(monkeypatch):
    """The tags around the last lines are those of the article; only their distance and weight tell them apart."""
    page = f"<article><p>{'Long text ' * 9}</p><p>More text</p></article><nav>1<p>2<p>3<p>4</nav><article><p>A lone line</p></article>"
    assert page_text.main_text(page) == "Long text " * 9 + "More text"
    monkeypatch.setattr(page_text, "stretches", lambda lengths: [(0, len(lengths))])
    assert page_text.main_text(page).endswith("A lone line")


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "plain", "x"), (4, "u", "<p <b", "x")],
                                  "page_id long, url string, html string, n_chars string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_pages(pages).collect()}
    assert found == {1: ("", 0), 2: ("", 0), 3: ("plain", 5), 4: ("", 0)}
