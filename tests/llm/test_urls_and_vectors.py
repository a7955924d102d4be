"""Url rules against plain string tests, and vector search against exact search."""

from __future__ import annotations

import numpy as np

from docstream.llm.neighbours import nearest_vectors
from docstream.llm.url_filters import Rule, build_cascade, is_listed, judge_urls


def test_the_longest_rule_wins(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]
    expected = {
        "http://a.NET/x": ("net/", "block"),
        "https://www.example.net/en/1?q": ("example.net/en/", "allow"),
        "https://example.net/fr/": ("net/", "block"),
        "https://badexample.com/de/": (None, "allow"),
        "https://m.example.com/de/#x": ("example.com/de/", "block"),
        "http://a.net": (None, "allow"),
        "http://": (None, "allow"),
        "a.net/x": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(url, 1) for url in expected], "url string, rule int")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()} == expected
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_urls_with_very_many_dots_and_clashing_columns(spark):
    urls = ["http://" + "a." * 20_000 + "net/x", "http://" + "." * 20_000, "http://net.", "http://b.a.net/"]
    pages = spark.createDataFrame([(url, i, "kept") for i, url in enumerate(urls)], "url string, hit int, _hit string")
    judged = judge_urls(pages, [Rule("block", "a.net"), Rule("block", "net", "/x")]).orderBy("hit")
    assert judged.columns == ["url", "hit", "_hit", "path", "host", "rule", "verdict"]
    assert [(r["_hit"], r["rule"]) for r in judged.collect()] == [("kept", "a.net/"), ("kept", None), ("kept", None), ("kept", "a.net/")]


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).selectExpr("cast(id as string) as key")
    levels = build_cascade(universe.where("cast(key as int) % 37 = 0"), universe)
    assert len(levels) > 1
    wrong = universe.where(is_listed(levels, universe["key"]) != (universe["key"].cast("int") % 37 == 0))
    assert wrong.count() == 0


def test_nearest_vectors_find_what_exact_search_finds(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5]
        hits += len({v for v, _ in found[query].values()} & set(best.tolist()))
        assert all(abs(score - unit[v] @ unit[query]) < 1e-12 for v, score in found[query].values())
    assert len(found) == 30 and hits >= 0.95 * 150
    assert [found[150][i][0] for i in range(1, 6)] == [100, 101, 102, 103, 104]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
