"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.conftest import WORDS

GERMAN = "der wald fluss garten papier wolke stein nicht und ein haus brücke schön hell winter straße".split()


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, table, scratch):
    rng = random.Random(1)

    def page(words):
        return [" ".join(rng.choices(words, k=rng.randrange(6, 14))) + f" {rng.randrange(10 ** 6)}" for _ in range(20)]

    clean = {i: page(GERMAN if i % 3 == 0 else WORDS) for i in range(1, 61)}
    near = {100 + i: [*clean[i][:7], *page(WORDS)[:1], *clean[i][8:15], *page(WORDS)[:1], *clean[i][16:]] for i in range(1, 21)}
    same = {200 + i: clean[i] for i in range(1, 11)}
    junk = {300: ["1234 5678"], 301: [""]}
    rows = [(i, "\n".join(lines)) for part in (clean, near, same, junk) for i, lines in part.items()] + [(302, None)]
    languages = {i: "de" if i in clean and i % 3 == 0 else "en" for i, _ in rows}
    docs = table(rows).toPandas().assign(lang=[languages[i] for i, _ in rows])
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(docs, table([]).schema).write.parquet(os.path.join(folder, "documents.parquet"))

    got = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in got} == set(clean)
    assert all(r.decoded == "\n".join(clean[r.doc_id]) for r in got)
    # One source is taken one and a half times.
    assert 80 <= len(got) <= 100


def test_pipeline_on_an_empty_table(spark, table, scratch):
    table([]).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
