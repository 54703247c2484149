"""Exactly-once output for ``foreachBatch`` streaming jobs.

A micro-batch may run again after a failure. Each batch writes its outputs to
folders of its own and then records them in a commit record; a batch whose
record already exists does nothing, and readers only read folders named by
records. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_markers, write_marker


class BatchLog:
    """Commit records of one streaming job under ``root/commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._done: set[int] | None = None

    def _record(self, batch_id: int) -> str:
        return os.path.join(self.root, "commits", f"batch_{batch_id:012d}.json")

    def entries(self) -> list[dict]:
        """All committed batches, in batch order."""
        found = [json.loads(t) for t in read_markers(self.spark, os.path.join(self.root, "commits"))]
        return sorted(found, key=lambda e: e["batch_id"])

    def committed(self, batch_id: int) -> bool:
        if self._done is None:
            self._done = {e["batch_id"] for e in self.entries()}
        return batch_id in self._done

    def new_folder(self, name: str, batch_id: int) -> str:
        """A fresh folder for one output of one batch attempt."""
        return os.path.join(self.root, name, f"batch_{batch_id}_{uuid.uuid4().hex[:8]}")

    def commit(self, batch_id: int, outputs: dict[str, str | None], **extra) -> None:
        record = {"batch_id": batch_id, "outputs": outputs, **extra}
        write_marker(self.spark, self._record(batch_id), json.dumps(record))
        if self._done is not None:
            self._done.add(batch_id)

    def paths(self, name: str, parts: set[str]) -> list[str]:
        """Where committed batches wrote the ``parts`` of output ``name``."""
        return [os.path.join(e["outputs"][name], f"part={p}") for e in self.entries() for p in e["parts"][name] if p in parts]

    def newest_paths(self, name: str, parts: set[str]) -> list[str]:
        """Where each of the ``parts`` of output ``name`` was written last."""
        last = {p: os.path.join(e["outputs"][name], f"part={p}") for e in self.entries() for p in e["parts"][name] if p in parts}
        return list(last.values())

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Output ``name`` of every committed batch, with its ``batch_id``."""
        paths = [e["outputs"][name] for e in self.entries() if e["outputs"].get(name)]
        if not paths:
            empty = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
            return self.spark.createDataFrame([], empty)
        df = self.spark.read.schema(schema).parquet(*paths)
        bid = F.regexp_extract(F.col("_metadata.file_path"), r"/batch_([0-9]+)_[0-9a-f]+/", 1)
        return df.withColumn("batch_id", bid.cast("bigint"))


def write_output(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def write_parts(df: DataFrame, path: str, part: Column) -> list[str]:
    """Write ``df`` with one folder per value of ``part`` and return the
    values, so that later batches can open only the folders they need."""
    df.withColumn("part", F.coalesce(part.cast("string"), F.lit("none"))).write.mode("errorifexists").partitionBy("part").parquet(path)
    schema = T.StructType([T.StructField("part", T.StringType())])
    return sorted(r[0] for r in df.sparkSession.read.schema(schema).parquet(path).distinct().collect())
