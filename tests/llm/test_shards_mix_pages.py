"""Sharding, mixing sources and page text."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplake.llm import mixing, shards
from triplake.llm.corpus import import_on_workers
from triplake.llm.page_text import extract_text, main_text
from triplake.llm.page_tree import align


def test_shards_follow_weights_and_only_grow_into_the_new_one(spark):
    keys = spark.range(40_000)
    weights = [1, 2, 0, 1]
    got = keys.select(shards.shard_of(F.col("id"), weights).alias("a"), shards.shard_of(F.col("id"), [*weights, 1]).alias("b")).toPandas()
    share = np.bincount(got["a"], minlength=4) / len(got)
    assert np.abs(share - [0.25, 0.5, 0, 0.25]).max() < 0.01
    assert ((got["a"] == got["b"]) | (got["b"] == 4)).all()
    assert abs((got["b"] == 4).mean() - 0.2) < 0.01


def test_slots_are_gapless_for_frequent_and_null_keys(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 1000, F.col("id") % 2).alias("k"), F.lit(1).alias("slot"))
    got = shards.assign_shards(rows, shards.shard_of(F.col("k"), [1] * 5), {"k": F.col("k")}).toPandas()
    assert len(got) == 3000
    for _, one in got.groupby("shard"):
        assert sorted(one["slot"]) == list(range(len(one)))
    assert shards.assign_shards(rows.limit(0), F.lit(0), {"k": F.col("k")}).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 1000), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3 and 1: b stops at 30, c has nothing; a and the null source share 1080 alike until a stops at 300.
    assert got == {"a": 300.0, "b": 30.0, "c": 0.0, None: 780.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, monkeypatch):
    import_on_workers(spark)
    monkeypatch.setattr(mixing, "GROUP", 50)  # so that the tree has several levels
    rng = np.random.default_rng(9)
    rows = [(i, "word " * int(rng.integers(0, 80)), "hot" if i % 3 else None, i) for i in range(3000)] + [(1, None, "hot", 1)]
    table = spark.createDataFrame(rows, "id long, text string, source string, size long")

    def mixed(t):
        found = mixing.mix_sources(t, mixing.word_count(F.col("text")), F.col("source"), F.col("id"), {"id": F.col("id")})
        return found.toPandas().sort_values(["id", "size"]).reset_index(drop=True)

    got = mixed(table)
    assert len(got) == 3001 and got["copies"].between(0, 3).all()
    taken = (got["copies"] * got["size"]).groupby(got["target"]).sum()
    assert (np.abs(taken - taken.index) <= 80).all()
    assert got.equals(mixed(table.repartition(5)))
    assert len(mixed(table.limit(0))) == 0


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">Cookies</div><div class=story><h1>Title {n} &amp; more</h1><p>First  {n}<p>Share this page</p>
<ul><li>one {n}<li>two</ul></div><div id="comments"><p>Nice {n}</p></div><form>Mail</form><script>"</p>"</script>"""


def test_text_that_all_pages_share_is_template(spark):
    import_on_workers(spark)
    pages = [(i, f"https://host.example/{i}", PAGE.format(n=i)) for i in range(8)]
    pages += [(8, None, None), (9, "no url", ""), (10, "https://other.example", PAGE.format(n="x")), (10, "https://other.example", PAGE.format(n="x"))]
    table = spark.createDataFrame([(*p, 1) for p in pages], "id int, url string, html string, host int")
    got = extract_text(table, "html", "url", ["id", "host"]).orderBy("id").toPandas()
    assert got["main_text"][3] == "Title 3 & more\nFirst 3\none 3"
    assert got["main_text"][8] == got["main_text"][9] == ""
    # One page alone shows no template.
    assert got["main_text"][10] == got["main_text"][11] == "Title x & more\nFirst x\nShare this page\none x\ntwo"
    assert extract_text(table.limit(0), "html", "url", ["id"]).count() == 0


def test_broken_markup():
    assert main_text("<div>" * 3000 + "deep") == "deep"
    assert main_text("1 < 2 &lt;b&gt; <b>x</b>y<br>z") == "1 < 2 <b> xy z"
    assert main_text("<article>a<!-- b --><p>c</article><p>d") == "a\nc"


@pytest.mark.parametrize("html, want", [
    ('<article><div style="overflow:hidden">a</div><div aria-hidden="false">b</div><div hidden>c</div></article>', "a\nb"),
    ('<article><div class="article-header"><h1>Title</h1></div><p>a</article>', "Title\na"),
    ('<div class="site-header">Site</div><p>a', "a"),
    ("<article>a <svg/> b<svg><title>c</title></svg> d<svg viewBox='0 0'> e</article>", "a b d e"),
    ("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", "If x=2 holds"),
    ('<article>a</article><article class="comment">b</article><article class="post comments-open">c</article>', "a\nc"),
    ("<article>" + "<section>" * 58 + "<div>a</div><nav>menu</nav>b<div><div>c</div>d</div>" + "</section>" * 58 + "<p>e</article>", "a\nb\nc\nd\ne"),
])
def test_markup_that_surrounds_text(html, want):
    assert main_text(html) == want


def test_copied_pages_make_no_template(spark):
    import_on_workers(spark)
    pages = [(i, "https://copies.example", PAGE.format(n="same")) for i in range(9)] + [(9, "https://copies.example", PAGE.format(n="own"))]
    got = extract_text(spark.createDataFrame(pages, "id int, url string, html string"), "html", "url", ["id"]).toPandas()
    assert got["main_text"].str.startswith("Title ").all() and got["main_text"].str.contains("First ").all()


def best_match(a, b):
    """Most pairs of nodes in order, level by level, over all ways of pairing children."""
    if a[0] != b[0]:
        return 0
    n, m = len(a[1]), len(b[1])
    ways = [zip(x, y, strict=True) for k in range(min(n, m) + 1) for x in combinations(range(n), k) for y in combinations(range(m), k)]
    return 1 + max(sum(best_match(a[1][i], b[1][j]) for i, j in way) for way in ways)


def test_alignment_pairs_as_many_nodes_as_any():
    rng = np.random.default_rng(8)

    def tree(depth):
        return (str(rng.choice(["div", "p"])), tuple(tree(depth - 1) for _ in range(int(rng.integers(0, 4)) if depth else 0)))

    for _ in range(60):
        a, b = tree(2), tree(2)
        assert len(align(a, b)) == best_match(a, b)
