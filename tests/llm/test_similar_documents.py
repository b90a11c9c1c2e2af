"""Groups of similar documents against all pairs compared directly."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tableworks.llm.jaccard import group_similar, parity, shingle_set


def expected(texts: list[str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited(r: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = r.choice(["", "new", f"w{r.randrange(40)}", r.choice(words)])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a crowded family of edited copies, small families, a passage that many share, short and odd ones."""
    r = random.Random(11)
    prose = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    family, passage = prose(150), " ".join(prose(60))
    out = [edited(r, family, r.randrange(6)) for _ in range(120)]
    for _ in range(12):
        page = prose(r.randint(9, 200))
        out += [edited(r, page, r.randrange(3)) for _ in range(r.randint(2, 5))]
    out += [f"{passage} {' '.join(prose(r.randint(2, 40)))}" for _ in range(50)]
    out += [out[3]] * 4 + [out[0].upper(), "one", "One", "one two", "a b c", "", " \n ", None, None, "la " * 5000, "la la la", "é É ß"]
    r.shuffle(out)
    return out


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_same_groups_as_all_pairs(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, number int").repartition(3)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in group_similar(docs, size, percent).collect()}
    assert got == expected(texts, size, percent)


def test_odd_tables(spark):
    schema = "doc_id int, text string"
    assert group_similar(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "x y z"), (2, "x y z"), (None, None)]
    got = sorted(tuple(x) for x in group_similar(spark.createDataFrame(rows, schema)).fillna(-1).collect())
    assert got == [(-1, 0, -1), (-1, 2, 4), (2, 1, 2), (4, 1, 2), (4, 2, 4), (4, 2, 4)]


def test_sketches_never_differ_more_than_their_sets():
    r = random.Random(2)
    for _ in range(200):
        a, b = (shingle_set(" ".join(r.choice("abcdef") for _ in range(r.randint(1, 90))), 3) for _ in range(2))
        assert np.bitwise_count((parity(a) ^ parity(b)).view(np.uint64)).sum() <= len(np.setxor1d(a, b))
