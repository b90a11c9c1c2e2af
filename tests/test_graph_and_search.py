"""Influence, groups of copies and ranked search against direct computations."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableworks.operators import graph as G
from tableworks.operators import search as SE
from tableworks.plans import community
from tableworks.session import new_output_dir
from tableworks.sources.schemas import COMMENTS, read_table
from tests.conftest import data_root


def dense_influence(links: dict[tuple[int, int], int]) -> dict[int, float]:
    nodes = sorted({n for pair in links for n in pair})
    place, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for (a, b), weight in links.items():
        passed[place[b], place[a]] += weight
    sums = passed.sum(axis=0)
    passed = np.where(sums > 0, passed / np.where(sums > 0, sums, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return dict(zip(nodes, solved))


def test_user_influence_equals_the_dense_solution(spark):
    base = os.path.join(data_root(), "odd")
    posts = {r.id: r for r in read_table(spark, base, "posts").collect()}
    links = Counter()
    for c in {r.id: r for r in read_table(spark, base, "comments").collect()}.values():
        if c.post_id in posts:
            links[c.user_id, posts[c.post_id].owner_user_id] += 1
    for p in posts.values():
        if p.parent_id in posts:
            links[posts[p.parent_id].owner_user_id, p.owner_user_id] += 1
    expected = dense_influence({k: v for k, v in links.items() if None not in k and k[0] != k[1]})
    got = dict(community.user_influence_rank(spark, base).collect())
    assert got.keys() == expected.keys() and math.isclose(sum(got.values()), 1, rel_tol=1e-9)
    assert all(math.isclose(got[u], expected[u], rel_tol=0.001) for u in got)


def test_influence_of_a_graph_without_links(spark):
    assert G.influence(spark.createDataFrame([], "a long, b long, weight long")).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (101, 100), (None, 3)]
    got = dict(G.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 51)} | {101: 100}


def comments_of(spark, texts, folder):
    """Made-up comments, the first one repeated."""
    rows = [(i, 1, None, text, None, 1, None) for i, text in enumerate(texts, 1)]
    spark.createDataFrame([*rows, rows[0]], COMMENTS).write.parquet(f"{folder}/comments.parquet")


def ranked(docs: dict[int, str], query: list[str], top: int) -> list[tuple[int, float]]:
    texts = {i: re.findall(r"[^\W_]+", re.sub("&#?[A-Za-z0-9]+;", " ", re.sub("<[^>]*>", " ", t)).lower()) for i, t in docs.items()}
    texts = {i: w for i, w in texts.items() if w}
    mean, scores = sum(map(len, texts.values())) / len(texts), Counter()
    for word in set(query):
        having = {i: w.count(word) for i, w in texts.items() if word in w}
        for i, f in having.items():
            rarity = math.log(1 + (len(texts) - len(having) + 0.5) / (len(having) + 0.5))
            scores[i] += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(texts[i]) / mean))
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:top]


def test_post_search(spark):
    base = os.path.join(data_root(), "odd")
    docs = {r.id: f"{r.title or ''} {r.body or ''}" for r in read_table(spark, base, "posts").collect()}
    index = community.build_post_index(spark, base)
    for words in ("headset bearing squeak", "Chain chain CHAIN, the"):
        # The folder does not exist: a search with an index reads no posts.
        got = community.post_search(spark, "/nowhere", words, 20, index).orderBy("rank").collect()
        expected = ranked(docs, re.findall(r"\w+", words.lower()), 20)
        assert [r.rank for r in got] == list(range(1, len(expected) + 1))
        assert [r.score for r in got] == pytest.approx([s for _, s in expected], rel=1e-9)
        assert {r.post_id for r in got[:5]} == {i for i, _ in expected[:5]}
    assert community.post_search(spark, "/nowhere", "?!", 20, index).count() == 0


def test_search_reads_only_its_words(spark):
    path = new_output_dir(spark, "test_index")
    # Made-up texts: other alphabets, digits, case, underscores, nothing to find.
    rows = [(1, "Straße ÉTÉ 12a"), (2, "été_été"), (3, ""), (4, None), (5, "—")]
    SE.write_index(spark.createDataFrame(rows, "doc_id long, text string"), path)
    assert spark.read.parquet(f"{path}/totals").first()[:] == (2, 5)
    found = SE.search(spark, path, "été", 10)
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [2, 1]
    scan = spark.read.parquet(f"{path}/words").where(F.col("word").isin(["été"]))
    assert "PushedFilters: [In(word" in scan._jdf.queryExecution().toString() or "EqualTo(word" in scan._jdf.queryExecution().toString()


def test_a_larger_index_has_more_files_of_the_same_size(spark, monkeypatch):
    monkeypatch.setattr(SE, "WORDS_PER_FILE", 100)
    # Made-up texts: one word in all of them, some repeated within their text.
    texts = {i: f"all all w{i % 7} w{i} v{i % 7} w{i}" for i in range(600)}
    path = new_output_dir(spark, "test_files")
    SE.write_index(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path)
    rows = spark.read.parquet(f"{path}/words")
    assert sorted((r.word, r.doc_id, r.occurrences, r.doc_words) for r in rows.collect()) == sorted((w, i, n, 6) for i, t in texts.items() for w, n in Counter(t.split()).items())
    sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 24 and max(sizes) < 200
