"""Infilling, resampling and quality scores against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tests.llm.conftest import WORDS
from tidemark.llm import classifier, importance, infill

ODD = [(1, None), (2, ""), (3, "\n\n\n"), (4, "x"), (5, "één\nтwo\n🙂\nlast"), (5, "één\nтwo\n🙂\nlast"), (None, "n\nu\nl"),
       (6, "word\n" * 30_000), (7, "word " * 60_000), (8, "holds <P>\na mark")]


def draws(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def plainly_rearranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b, _, d = draws(7, doc_id)
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in infill.MARKS):
        return doc_id, len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if d % 100 < 50 else (
        "psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_fill_in_middle(table):
    rng = random.Random(1)
    rows = ODD + [(i, "".join(rng.choice("ab\n é") for _ in range(rng.randrange(40)))) for i in range(20, 120)]
    got = infill.fill_in_middle(table(rows)).select("*", infill.restored().alias("back")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted((plainly_rearranged(*r) for r in rows), key=repr)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_fill_in_middle_options(table):
    rows = [(i, "one two three four") for i in range(200)]
    got = infill.fill_in_middle(table(rows), percent=50, marks=("[pre]", "[suf]", "[mid]"), unit_end=" ").select(
        "*", infill.restored(marks=("[pre]", "[suf]", "[mid]")).alias("back")).collect()
    assert all(r.n == 4 and r.back == "one two three four" for r in got)
    assert 60 < sum(r.form == "plain" for r in got) < 140
    assert infill.fill_in_middle(table([])).count() == 0


def plainly_resampled(docs, target, percent, least_words, longest):
    def found(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    own = [(i, *found(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for x in target for b in found(x)[1])
    many, few = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, n, f in own:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * many / ((s[b] + 1) * few))) for b in f) // max(len(f), 1)
        share = (draws(2024, i)[0] + 0.5) / 2 ** 32
        rows.append([i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


def test_resampling(spark, table):
    rng = random.Random(2)
    rows = ODD + [(i, " ".join(rng.choices(WORDS, k=rng.randrange(30))).title() + rng.choice(["", ".", "-é"])) for i in range(20, 90)]
    target = ["river stone river Stone", "", None, "é cloud"]
    for longest, percent, least in ((1, 10, 20), (3, 60, 2)):
        got = importance.resample(table(rows), spark.createDataFrame([(t,) for t in target], "text string"), percent, least, longest)
        assert sorted(map(tuple, got.collect()), key=repr) == plainly_resampled(rows, target, percent, least, longest)


def test_resampling_empty_tables(spark, table):
    none = spark.createDataFrame([], "text string")
    assert importance.resample(table([]), none).count() == 0
    assert [r["rank"] for r in importance.resample(table([(1, "a b"), (2, None)]), none, 100, 1).orderBy("doc_id").collect()] == [1, None]


def junk(rng):
    """Deliberately bad text, made up for the test."""
    words = rng.choices(WORDS, k=rng.randrange(20, 200))
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w + rng.choice(["$$$", "###"]) for w in words)])


def test_quality_on_unseen_texts(spark, table):
    rng = random.Random(3)
    good = {i: i % 4 > 0 for i in range(100, 500)}
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(20, 200))) + "." if ok else junk(rng)) for i, ok in good.items()]
    labels = spark.createDataFrame([(i, int(ok), "x") for i, ok in good.items()] + [(None, 1, "x"), (7, None, "x"), (99_999, 0, "x")],
                                   "doc_id long, quality int, text string")
    got = classifier.classify(table(rows + ODD), labels).collect()
    assert len(got) == len(rows + ODD)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert [r.score for r in got if r.doc_id in (1, 2)] == [0, 0]
    unseen = [r for r in got if r.held_out and r.doc_id in good]
    assert len(unseen) > 50 and sum(r.predicted == good[r.doc_id] for r in unseen) >= 0.95 * len(unseen)


def test_quality_without_labels(spark, table):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.doc_id, r.score) for r in classifier.classify(table([(1, "a"), (2, None)]), none).collect()} == {(1, 0.5), (2, 0.0)}
    assert classifier.classify(table([]), none).count() == 0


def test_network_gradients_and_long_texts():
    rng = np.random.default_rng(4)
    network = classifier.Network()
    chunks, owner, labels = rng.integers(0, 256, (7, classifier.CHUNK), np.uint8), np.array([0, 0, 1, 2, 2, 2, 3]), np.array([1, 0, 1, 0.])
    slopes = network.gradients(chunks, owner, labels)

    def loss():
        n = np.bincount(owner)
        features = np.add.reduceat(network.pooled(chunks), np.cumsum(n) - n) / n[:, None]
        p = network.judge(features)[1]
        return -np.mean(np.where(labels > 0, np.log(p), np.log(1 - p)))

    for name in ("first", "second", "dense", "out", "bias"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        network.weights[name] = network.weights[name].astype(np.float64)
        network.weights[name][place] += 1e-4
        up = loss()
        network.weights[name][place] -= 2e-4
        assert abs((up - loss()) / 2e-4 - slopes[name][place]) < 2e-2 * abs(slopes[name][place]) + 1e-5
        network.weights[name][place] += 1e-4
    # Scores do not depend on which texts are scored together.
    texts = [b"", b"a", rng.bytes(700_000), b"b" * 300]
    together = network.score(texts)
    assert np.allclose(together, [network.score([t])[0] for t in texts], atol=1e-5)
