"""Title cleaning, product keys and raw-name hashes."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.names import clean_name, key_text, product_key, raw_name_hash

# Raw title, expected key text, expected display name.
CASES = [
    ("Zinc Plus 50mg", "zinc plus 50mg", "zinc plus 50mg"),
    ("  ZINC Plus 50mg ✨", "zinc plus 50mg", "zinc plus 50mg"),
    ("Zinc Plus (50mg!)", "zinc plus 50mg", "zinc plus (50mg)"),
    ("Zinc ✨ Plus", "zinc  plus", "zinc  plus"),
    ("A+B & C-D", "a+b & c-d", "a+b & c-d"),
    ("Iron 1.5mg", "iron 15mg", "iron 15mg"),
    ("Café", "caf", "caf"),
    ("Café", "cafe", "cafe"),
    ("น้ำผึ้ง ๕๐ ฿", "น้ำผึ้ง ๕๐", "น้ำผึ้ง ๕๐"),
    ("\tTea\n", "tea", "tea"),
    ("a\u000bb c", "abc", "abc"),
    ("( tea )", "tea", "( tea )"),
    ("!!!", "", ""),
    (None, None, None),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "name string")
    got = df.select("name", key_text("name").alias("k"), clean_name("name").alias("d"),
                    product_key("name").alias("h")).collect()
    by_name = {r["name"]: r for r in got}
    for raw, k, d in CASES:
        r = by_name[raw]
        assert r["k"] == k, raw
        assert r["d"] == d, raw
        if k is None:
            assert r["h"] is None
        else:
            assert bytes(r["h"]) == hashlib.sha256(k.encode("utf-8")).digest()


def test_known_digest(spark):
    h = spark.createDataFrame([("ABC",)], "n string").select(product_key("n")).first()[0]
    assert bytes(h).hex() == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"


def test_raw_hash_keeps_every_byte(spark):
    names = ["Tea", "tea", " Tea", "Tea ", "Tea ✨"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", raw_name_hash("n").alias("h")).collect()
    for r in got:
        assert r["h"] == hashlib.sha256(r["n"].encode("utf-8")).hexdigest()
    assert len({r["h"] for r in got}) == len(names)


titles = st.text(alphabet=st.sampled_from(list("aZ09 \t\n\r\f\u000b ()+&-.!✨฿ก๕ัéÉΣİK")),
                 max_size=30)


@settings(max_examples=5, deadline=None)
@given(st.lists(titles, min_size=1, max_size=40))
def test_cleaning_laws(spark, names):
    """D(D(x)) = D(x), K(D(x)) = K(x), and ASCII case never matters."""
    df = spark.createDataFrame([(n,) for n in names], "n string")
    d = clean_name("n")
    out = df.select(
        (clean_name(d) == d).alias("idem"),
        (key_text(d) == key_text("n")).alias("same_key"),
        (key_text(F.upper("n")) == key_text(F.lower("n"))).alias("case")).collect()
    for r in out:
        assert r["idem"] and r["same_key"]
    ascii_only = [n for n in names if n.isascii()]
    if ascii_only:
        rows = spark.createDataFrame([(n,) for n in ascii_only], "n string").select(
            (key_text(F.upper("n")) == key_text(F.lower("n"))).alias("c")).collect()
        assert all(r["c"] for r in rows)
