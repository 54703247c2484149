"""The current-price table under one lasting name: daily loads into it, and the
changes of each load published for copies kept elsewhere.

The table is stored in buckets of (key, platform), so a load shuffles the rows
it brings and not the table.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.incremental import PAIR, TABLE_COLUMNS, upsert_bucketed
from tidemark.operators.quality import watched, watched_report
from tidemark.plans.loads import (
    Stopped, _journal, _record, cleaned, day_stats, kept_rows, last_rows, load_initial, plan_runs, run_incremental,
    table_mark)
from tidemark.session import work_dir
from tidemark.sources.files import external_csv, partition_folder
from tidemark.sources.named import BUCKETS, in_buckets, layout, point_to, replace_table, write_version
from tidemark.sources.tables import CURRENT_SCHEMA, read_table, write_marker, write_table

CHANGE_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("change", T.StringType()), *CURRENT_SCHEMA])


def load_day(spark: SparkSession, feed: str, name: str, day: dt.date | None = None, folder: str | None = None,
             buckets: int = BUCKETS) -> DataFrame:
    """Load the CSV files in ``feed/ingest_date=day`` (default: today, UTC)
    into table ``name``, and return the check report on it.

    The first load creates the table, later ones upsert into it. A run that
    fails, on a missing folder or on a price or time that does not parse,
    leaves the table as it was. Failed checks are reported and undo nothing.
    """
    day = day or dt.datetime.now(dt.timezone.utc).date()
    rows = external_csv(spark, f"{name}_delivery", partition_folder(spark, feed, day)).withColumn("ingest_date", F.lit(day))
    known = spark.catalog.tableExists(name)
    new = run_incremental(spark, rows, spark.table(name), day, merge=upsert_bucketed) if known else load_initial(rows, day)
    new, seen = watched(new)
    return watched_report(replace_table(new, name, folder, PAIR, buckets, placed=known), seen)


def table_changes(target: DataFrame, kept: DataFrame) -> DataFrame:
    """What the runs that kept the rows ``kept(run_id, ...)`` change in
    ``target``: one row per table row taken away or brought, with its run.

    A run that keeps a listing's row puts it in the place of every row the
    listing had. The first such run takes the rows in ``target`` away, each
    later one those of the run before. Rows without a key or platform replace
    nothing and stay.
    """
    keyed = kept.where(F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull())
    first = keyed.groupBy(*PAIR).agg(F.min("run_id").alias("run_id"))
    old = target.join(first, PAIR).select("run_id", F.lit("removed").alias("change"), *TABLE_COLUMNS)
    held = old.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_held"))
    following = keyed.withColumn("_next", F.lead("run_id").over(Window.partitionBy(*PAIR).orderBy("run_id")))
    steps = F.filter(F.array(F.struct("run_id", F.lit("added").alias("change")),
                             F.struct(F.col("_next").alias("run_id"), F.lit("removed").alias("change"))), lambda s: s.run_id.isNotNull())
    times = F.sequence(F.lit(1), F.coalesce("_held", F.lit(1)))
    moved = following.join(held, PAIR, "left").select(F.explode(steps).alias("_step"), times.alias("_times"), *TABLE_COLUMNS).select(
        "_step.*", F.explode("_times"), *TABLE_COLUMNS).drop("col")
    loose = kept.where(F.col(PAIR[0]).isNull() | F.col(PAIR[1]).isNull())
    return old.unionByName(moved).unionByName(loose.select("run_id", F.lit("added").alias("change"), *TABLE_COLUMNS))


def publish_runs(spark: SparkSession, name: str, rows: DataFrame, runs: Sequence[tuple[int, dt.date]], state: str,
                 runs_per_commit: int = 16, stop_after: int | None = None) -> DataFrame:
    """Apply ``runs`` of cleaned ``rows`` to table ``name`` in run order, and
    return every change they made.

    Runs are committed in groups: the group's changes and the table's next
    version are written first, then one record under ``state/journal`` makes
    both count, then the name moves to the new version. Whoever follows the
    table reads the folders that the records name, each once. Calling again
    with the same ``state`` goes on after the last record, so no change is
    published twice and none is lost. A failed run changes nothing.
    ``stop_after`` stops after so many runs, to exercise restarts.
    """
    done = _journal(spark, state)
    if done:  # a stop may have come between the record and the name's move
        point_to(spark, name, done[-1]["base"], PAIR)
    mark = done[-1]["mark_after"] if done else table_mark(spark.table(name))
    todo = [r for r in sorted(runs) if not done or r[0] > done[-1]["run_id"]]
    stats = day_stats(rows, sorted({d for _, d in todo})) if todo else {}
    plan = plan_runs(todo, stats, mark)
    for start in range(0, len(plan), runs_per_commit):
        group = plan[start:start + runs_per_commit]
        target, changes = spark.table(name), None
        version = target.select("_metadata.file_path").first()
        version = os.path.dirname(version[0]) if version else None
        if any(r.outcome == "loaded" for r in group):
            changes = os.path.join(state, "changes", f"runs_{group[0].run_id}_{group[-1].run_id}_{uuid.uuid4().hex[:8]}")
            stored = layout(spark, name)
            with in_buckets(kept_rows(spark, rows, group), *stored) as kept:
                write_table(table_changes(target, kept), changes)
                version = write_version(upsert_bucketed(target, last_rows(kept)), os.path.join(state, "versions"), *stored, placed=True)
        records = [_record(r, stats[r.ingest_date][0] if r.outcome == "loaded" else r.mark_before, version,
                           changes if r.outcome == "loaded" else None) for r in group]
        write_marker(spark, os.path.join(state, "journal", f"runs_{group[-1].run_id:012d}.json"), json.dumps({"runs": records}))
        if changes:
            point_to(spark, name, version, PAIR)
        if stop_after is not None and stop_after <= start + len(group) < len(plan):
            raise Stopped(f"stopped after run {group[-1].run_id}")
    return published_changes(spark, state)


def published_changes(spark: SparkSession, state: str) -> DataFrame:
    """All changes that the journal under ``state`` records."""
    folders = dict.fromkeys(e["delta"] for e in _journal(spark, state) if e["delta"])
    return spark.read.schema(CHANGE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CHANGE_SCHEMA)


def publish_table_changes(spark: SparkSession, root: str, name: str = "listed_prices", state: str | None = None) -> DataFrame:
    """Run the load schedule on table ``name``, which starts as the stored
    current-price table, and return every change by run. With the ``state``
    folder of a stopped call it goes on after the last runs committed there."""
    state = state or work_dir(spark, "published_prices")
    if not _journal(spark, state):
        stored = read_table(spark, root, "current_prices").select(*TABLE_COLUMNS)
        replace_table(stored, name, os.path.join(state, "versions"), PAIR)
    schedule = read_table(spark, root, "load_schedule").select("run_id", "ingest_date")
    runs = [(r["run_id"], r["ingest_date"]) for r in schedule.collect()]
    return publish_runs(spark, name, cleaned(read_table(spark, root, "price_observations")), runs, state)
