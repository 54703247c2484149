"""Title clusters against an all-pairs brute force."""

from __future__ import annotations

import hashlib
import re

import pytest
from tidemark.operators.similarity import connected_labels, title_clusters
from tidemark.plans.market import best_offers


def brute_force(texts):
    texts = [t for t in texts if t]
    keys = [hashlib.sha256(t.encode()).digest() for t in texts]
    sets = [frozenset(w for w in re.split(r"[ \t\n\f\r]", t) if w) for t in texts]
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(texts)):
        groups.setdefault(find(i), []).append(i)
    out = {}
    for g in groups.values():
        for i in g:
            out[keys[i]] = (min(keys[j] for j in g), len(g))
    return out


def test_made_up_titles(spark):
    # Made-up titles: spacing variants, one extra word, and an unrelated title.
    rows = [("Green Tea 50 Bags 0001",), ("green  tea 50 bags 0001",), ("Green Tea 50 Bags 0001 Travel",),
            ("Rice 1kg",), ("!!!",), (None,)]
    df = spark.createDataFrame(rows, "product_name string")
    got = title_clusters(df).collect()
    sizes = sorted(r["cluster_size"] for r in got)
    assert sizes == [1, 3, 3, 3]


def test_long_chain_of_similar_titles_is_one_cluster(spark):
    # Made-up titles: each shares nine of ten words with the next one only.
    titles = [(" ".join(f"w{j:03}" for j in range(i, i + 10)),) for i in range(250)]
    got = title_clusters(spark.createDataFrame(titles, "product_name string")).collect()
    assert len(got) == 250
    assert {r["cluster_size"] for r in got} == {250}
    assert {bytes(r["cluster_id"]) for r in got} == {min(bytes(r["product_name_sha256"]) for r in got)}


def test_random_titles_match_brute_force_on_both_link_paths(spark):
    import random
    # Made-up titles from a small vocabulary, so many sets overlap heavily
    # and some signatures are shared by many titles.
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(12)]
    texts = set()
    while len(texts) < 150:
        words = rng.sample(vocab, rng.randint(1, 11))
        texts.add(" ".join(words))
    texts = sorted(texts)
    expected = brute_force(texts)
    df = spark.createDataFrame([(t,) for t in texts], "product_name string")
    # 20 words: every set takes the signature path; 4: most sets take the
    # prefix-filtering path, and pairs mix both.
    for max_words in (20, 4):
        got = {bytes(r[0]): (bytes(r[1]), r[2])
               for r in title_clusters(df, max_signature_words=max_words).collect()}
        assert got == expected, max_words


def test_connected_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = [tuple(r) for r in connected_labels(spark.createDataFrame(edges, "a long, b long")).collect()]
    assert sorted(got) == [(i, 1) for i in range(1, 61)] + [(i, 100) for i in range(100, 140)]


def test_no_links_have_no_labels(spark):
    assert connected_labels(spark.createDataFrame([], "a long, b long")).isEmpty()
