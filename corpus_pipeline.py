"""Corpus pipeline: from raw documents to encoded training text.

Each stage is written to the shared work folder and read back by the next, so
a lost executor repeats at most one stage.

    python corpus_pipeline.py TABLE_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import language, lines, mixing, pieces, simhash
from tidemark.llm.work import documents, settle


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a recognisable language go."""
    return language.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that repeat an earlier one, exactly or but for one character, go,
    and so do near copies, which have few other lines."""
    return lines.without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are left out or repeated until the sources have their weights."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts become piece ids, with the text decoded from them beside."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    from tidemark.session import build_session
    run(build_session(), sys.argv[1]).groupBy().sum("n_pieces").show()
