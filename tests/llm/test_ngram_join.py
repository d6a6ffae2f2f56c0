"""The n-gram join against a comparison of all pairs, on texts made up for the test."""

import random

import numpy as np
import pytest

from eventloom.llm import ngram_join


def word_sets(texts):
    result = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").split(" ")
        words = [w for part in words for w in part.split("\n") if w]
        width = min(4, len(words))
        result.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    return result


def components(ids, texts):
    sets, least = word_sets(texts), list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return sorted(zip(ids, map(len, sets), least))


def edited(words, count, rng):
    words = list(words)
    for _ in range(count):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    found = [None, "", " \n ", "one", "One", "two words", "a b c d", "a b c d e f g h i", "a b c d e f g h i j", "A b c D e f g h i j k"]
    for length in (9, 30, 80, 300, 900):
        for _ in range(6):
            base = [rng.choice("the of and to in it is was for on".split()) + str(rng.randrange(40)) for _ in range(length)]
            found += [edited(base, k, rng) for k in (0, 0, *(round(length * x) for x in (0.01, 0.018, 0.02, 0.025, 0.05)))]
    passage = " ".join(f"shared{i}" for i in range(60))  # in many documents that have nothing else in common
    return found + [f"{passage} {' '.join(str(rng.random()) for _ in range(90))}" for _ in range(40)]


def report(spark, ids, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, key int")
    return sorted(tuple(r) for r in ngram_join.similar_documents(docs).collect())


def test_equals_comparison_of_all_pairs(spark, texts):
    ids = random.Random(1).sample(range(1000), len(texts))
    assert report(spark, ids, texts) == components(ids, texts)


def test_large_cells_and_clusters_lose_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL_SETS", 3)
    monkeypatch.setattr(ngram_join, "CLUSTER_SHINGLES", 500)
    ids = list(range(len(texts)))
    assert report(spark, ids, texts) == components(ids, texts)


def test_tree_finds_all_within_the_bound():
    rng = np.random.default_rng(3)
    points = rng.poisson(3, (700, 16)).astype(np.int32)
    points[300:] = np.maximum(0, points[:400] + rng.integers(-1, 2, (400, 16)))
    sizes = points.sum(1)
    tree = ngram_join.CountTree(points, sizes)
    for i in range(0, 700, 7):
        shared = np.minimum(points, points[i]).sum(1)
        expected = np.flatnonzero(185 * shared >= 85 * (sizes + sizes[i]))
        assert sorted(tree.near(points[i], sizes[i])) == expected.tolist()


def test_odd_rows(spark):
    assert report(spark, [], []) == []
    long = "word%d " * 50_000 % tuple(range(50_000))
    found = report(spark, [4, 4, 3, 9, 2], ["same words here", "same words here", None, long, long + "end"])
    assert [r[0::2] for r in found] == [(2, 2), (3, 3), (4, 4), (4, 4), (9, 2)]
