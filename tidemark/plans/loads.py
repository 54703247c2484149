"""Loading the current-price table: first load, daily incremental runs, a
replay of many scheduled runs, and repairs.

A daily run cleans one ingest folder, keeps rows strictly newer than the
table's newest time (one global mark), keeps the newest row per product key
(or per key and platform), and upserts on (key, platform). Text that does not
parse fails the whole run and leaves the table as it was.

Several runs in a row need not be applied one by one. The mark before run i
is the greatest of the table's mark and the newest time of every earlier
successful run's day, so it follows from one small per-day summary; each
listing then ends with the row of the last run that kept it. ``apply_runs``
uses this to apply any contiguous segment of runs as a single plan, and
``replay`` commits segment after segment to a journal, so a stopped replay
resumes at the first uncommitted run.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import sql_text as S
from tidemark.functions.names import clean_name, product_key
from tidemark.operators.times import with_parsed_times
from tidemark.operators.incremental import (
    PAIR, TABLE_COLUMNS, TS, high_water_mark, keep_latest, newer_than_mark,
    upsert)
from tidemark.operators.latest import latest_per_key, lowest_price_first
from tidemark.operators.quality import check_report
from tidemark.session import work_dir
from tidemark.sources.files import external_csv, partition_folder
from tidemark.sources.landing import land_records, landing_records, read_landed
from tidemark.sources.tables import read_markers, read_table, write_marker, write_table, written

DEFAULT_DAY = dt.date(2025, 1, 1)
# Runs whose rows are found in one pass over the observations.
RUNS_PER_PASS = 16


class LoadFailed(RuntimeError):
    """A run's folder holds batch-time text that does not parse."""


def cleaned(obs: DataFrame) -> DataFrame:
    """Rows in the table's layout plus ``ingest_date`` and ``_bad`` (non-NULL
    text that does not parse). Times are parsed leniently here; strict runs
    refuse a day whose ``_bad`` count is not zero."""
    timed = with_parsed_times(obs, TS, "_t")
    return timed.select(
        product_key("product_name").alias("product_name_sha256"),
        clean_name("product_name").alias("product_name"),
        "sale_price", "ecommerce_name", F.col("_t").alias(TS), "ingest_date",
        (F.col(TS).isNotNull() & F.col("_t").isNull()).alias("_bad"))


def folder(obs: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one ingest folder; the equality reaches the Parquet scan."""
    return obs.where(F.col("ingest_date") == F.lit(day))


def day_stats(rows: DataFrame, days: Sequence[dt.date]) -> dict[dt.date, tuple]:
    """Per day: (newest time, has bad text). One row per day
    reaches the driver, so the size follows the calendar, not the data."""
    picked = rows.where(F.col("ingest_date").isin(list(days)))
    stats = picked.groupBy("ingest_date").agg(
        F.max(TS).alias("mx"), F.max("_bad").alias("bad"))
    return {r["ingest_date"]: (r["mx"], bool(r["bad"])) for r in stats.collect()}


def table_mark(target: DataFrame):
    """Newest non-NULL time of the table (None when there is none)."""
    return target.agg(F.max(TS)).first()[0]


def strict_rows(day_rows: DataFrame, day: dt.date) -> DataFrame:
    """Fail (``LoadFailed``) when the day holds text that does not parse."""
    bad = day_rows.agg(F.count_if("_bad")).first()[0]
    if bad:
        raise LoadFailed(f"{bad} rows of ingest_date={day} have unparseable batch times")
    return day_rows.select(*TABLE_COLUMNS)


def load_initial(obs: DataFrame, day: dt.date, dedup: bool = False) -> DataFrame:
    """First load (or full refresh) of one day: every cleaned row, or with
    ``dedup`` the newest row per (key, platform). A day that was never
    delivered is an error."""
    if folder(obs, day).isEmpty():
        raise FileNotFoundError(f"no rows for ingest_date={day}")
    rows = strict_rows(cleaned(folder(obs, day)), day)
    return keep_latest(rows, per_platform=True) if dedup else rows


@dataclass
class RunResult:
    run_id: int
    ingest_date: dt.date
    outcome: str  # 'loaded', 'unchanged' or 'failed'
    mark_before: dt.datetime | None


def plan_runs(runs: Sequence[tuple[int, dt.date]], stats: dict, mark) -> list[RunResult]:
    """Outcome and mark of each run, in run order, from the per-day summary."""
    out = []
    for run_id, day in runs:
        mx, bad = stats.get(day, (None, False))
        if bad:
            out.append(RunResult(run_id, day, "failed", mark))
            continue
        loads = mark is not None and mx is not None and mx > mark
        out.append(RunResult(run_id, day, "loaded" if loads else "unchanged", mark))
        if loads:
            mark = mx
    return out


def kept_rows(spark: SparkSession, rows: DataFrame, plan: Sequence[RunResult],
              per_platform: bool = False) -> DataFrame:
    """The rows each loaded run keeps, tagged with ``run_id``: strictly newer
    than the run's mark, then the newest per key (or per key and platform)."""
    loaded = [r for r in plan if r.outcome == "loaded"]
    # A day loads at most once (its run moves the mark past all its rows), so
    # the loaded runs form a small table keyed by day, one row per run: it is
    # joined by broadcast, and the day list is a literal that reaches the
    # Parquet scan, so only those folders are read, once.
    runs = spark.createDataFrame([(r.ingest_date, r.run_id, r.mark_before) for r in loaded],
                                 "_day date, run_id bigint, _mark timestamp_ntz")
    days = rows.where(F.col("ingest_date").isin([r.ingest_date for r in loaded]))
    candidates = (days.join(F.broadcast(runs), F.col("ingest_date") == F.col("_day"))
                  .where(F.col(TS) > F.col("_mark"))
                  .select("run_id", *TABLE_COLUMNS))
    keys = ["run_id"] + (PAIR if per_platform else ["product_name_sha256"])
    return latest_per_key(candidates, keys, TS,
                          tie_break=[lowest_price_first(), F.col("product_name")])


def last_rows(kept: DataFrame) -> DataFrame:
    """What several runs' kept rows leave in the table: each listing's row of
    the last run that kept it. Rows with a NULL in the pair never match, so
    every run's stay."""
    loose = F.col("product_name_sha256").isNull() | F.col("ecommerce_name").isNull()
    # A run keeps one row per key, so its number tells such rows apart.
    return latest_per_key(kept.withColumn("_loose", F.when(loose, F.col("run_id"))), [*PAIR, "_loose"], "run_id").select(*TABLE_COLUMNS)


def merge_runs(target: DataFrame, kept: DataFrame, merge=upsert) -> DataFrame:
    """The table after upserting the kept rows of several runs in run order,
    by ``merge`` (``upsert_bucketed`` for a table stored in buckets)."""
    return merge(target, written(last_rows(kept), "kept_rows"))


def apply_runs(spark: SparkSession, target: DataFrame, rows: DataFrame,
               plan: Sequence[RunResult], per_platform: bool = False, merge=upsert) -> DataFrame:
    """The table after applying the planned runs in order, as one plan."""
    if not any(r.outcome == "loaded" for r in plan):
        return target
    return merge_runs(target, kept_rows(spark, rows, plan, per_platform), merge)


def run_incremental(spark: SparkSession, obs: DataFrame, target: DataFrame, day: dt.date,
                    per_platform: bool = False, merge=upsert) -> DataFrame:
    """One daily run; raises ``LoadFailed`` (table unchanged) on bad text."""
    rows = cleaned(folder(obs, day))
    stats = day_stats(rows, [day])
    plan = plan_runs([(1, day)], stats, table_mark(target))
    if plan[0].outcome == "failed":
        raise LoadFailed(f"ingest_date={day} has unparseable batch times")
    return apply_runs(spark, target, rows, plan, per_platform, merge)


JOURNAL_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("mark_before", T.TimestampNTZType()),
    T.StructField("mark_after", T.TimestampNTZType()),
])


class Stopped(RuntimeError):
    """Raised by ``replay`` when asked to stop after a number of runs."""


def _journal(spark: SparkSession, state: str) -> list[dict]:
    """Committed runs recorded under ``state``, in run order (empty before the
    first commit). One small record per group of runs: the schedule, not the
    data."""
    entries = []
    for text in read_markers(spark, os.path.join(state, "journal")):
        entries.extend(json.loads(text)["runs"])
    for e in entries:
        e["ingest_date"] = dt.date.fromisoformat(e["ingest_date"])
        for k in ("mark_before", "mark_after"):
            e[k] = dt.datetime.fromisoformat(e[k]) if e[k] else None
    return sorted(entries, key=lambda e: e["run_id"])


def _record(run: RunResult, after, base: str | None, delta: str | None) -> dict:
    return {"run_id": run.run_id, "ingest_date": run.ingest_date.isoformat(),
            "outcome": run.outcome,
            "mark_before": run.mark_before.isoformat() if run.mark_before else None,
            "mark_after": after.isoformat() if after else None, "base": base, "delta": delta}


def replay(spark: SparkSession, initial: DataFrame, rows: DataFrame,
           runs: Sequence[tuple[int, dt.date]], state: str, per_platform: bool = False,
           runs_per_commit: int = 1, compact_every: int | None = None,
           stop_after: int | None = None, compact_last: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply ``runs`` in run_id order to ``initial`` and return the final
    table and the journal of run outcomes.

    Outcomes and marks follow from one per-day summary, and so do the rows that
    each loaded run keeps. They are written first, tagged with their run_id, to
    new folders under ``state/deltas``. One pass over the rows serves
    ``RUNS_PER_PASS`` runs: more would have a task sort more rows at once. Then
    the runs are committed in order, in groups of ``runs_per_commit``: a record
    under ``state/journal`` lists every run of the group with its outcome
    ('loaded', 'unchanged', 'failed'), marks, delta folder and base version.
    Rows of runs without a record don't count. The table is the base version
    merged with the committed rows in run order; it is compacted into a new
    base once ``compact_every`` loaded runs are pending, and at the end. Without
    ``compact_last`` they stay pending for a later call, and the table
    returned is the last base. Calling again with
    the same ``state`` resumes after the last committed group, so no run is
    applied twice; ``stop_after`` stops after the group that reaches that
    many runs, to exercise restarts. Nothing is ever overwritten: every
    attempt writes folders of its own.
    """
    runs = sorted(runs)
    attempt = uuid.uuid4().hex[:8]
    done = _journal(spark, state)
    base = done[-1]["base"] if done else None
    base_df = spark.read.parquet(base) if base else initial
    mark = done[-1]["mark_after"] if done else table_mark(initial)
    last_id = done[-1]["run_id"] if done else None
    todo = [r for r in runs if last_id is None or r[0] > last_id]
    stats = day_stats(rows, sorted({d for _, d in todo})) if todo else {}
    plan = plan_runs(todo, stats, mark)
    # Committed runs that the base lacks, with the folder of their rows.
    pending = [(e["delta"], e["run_id"]) for e in done if e["delta"] and e["base"] == base]

    def compact():
        nonlocal base, base_df, pending
        if not pending:
            return
        parts = [spark.read.parquet(path).where(F.col("run_id").isin([r for p, r in pending if p == path])).select("run_id", *TABLE_COLUMNS)
                 for path in dict.fromkeys(p for p, _ in pending)]
        kept = reduce(DataFrame.unionByName, parts)
        new_base = os.path.join(state, "versions", f"{len(pending)}_{attempt}_{uuid.uuid4().hex[:8]}")
        write_table(merge_runs(base_df, kept), new_base)
        base, base_df, pending = new_base, spark.read.parquet(new_base), []

    deltas = {}
    for start in range(0, len(plan), RUNS_PER_PASS):
        loads = [r for r in plan[start:start + RUNS_PER_PASS] if r.outcome == "loaded"]
        if loads:
            delta = os.path.join(state, "deltas", f"runs_{loads[0].run_id}_{loads[-1].run_id}_{attempt}")
            write_table(kept_rows(spark, rows, loads, per_platform), delta)
            deltas |= dict.fromkeys((r.run_id for r in loads), delta)
    step = max(1, runs_per_commit)
    for start in range(0, len(plan), step):
        group = plan[start:start + step]
        loaded = [(deltas[r.run_id], r.run_id) for r in group if r.outcome == "loaded"]
        records = [_record(r, stats[r.ingest_date][0] if r.outcome == "loaded" else r.mark_before,
                           base, deltas.get(r.run_id)) for r in group]
        write_marker(spark, os.path.join(state, "journal", f"runs_{group[-1].run_id:012d}.json"),
                     json.dumps({"runs": records}))
        pending += loaded
        if compact_every and len(pending) >= compact_every:
            compact()
        finished = start + len(group)
        if stop_after is not None and finished >= stop_after and finished < len(plan):
            raise Stopped(f"stopped after run {group[-1].run_id}")
    if compact_last:
        compact()
    entries = _journal(spark, state)
    journal = spark.createDataFrame(
        [(e["run_id"], e["ingest_date"], e["outcome"], e["mark_before"], e["mark_after"])
         for e in entries], JOURNAL_SCHEMA)
    return base_df, journal


def repair_keys(table: DataFrame) -> DataFrame:
    """One row per non-NULL (key, platform), the newest; NULL pairs kept as they are."""
    has_pair = F.col("product_name_sha256").isNotNull() & F.col("ecommerce_name").isNotNull()
    fixed = latest_per_key(table.where(has_pair), PAIR, TS,
                           tie_break=[lowest_price_first(), F.col("product_name")])
    return fixed.unionByName(table.where(~has_pair)).select(*TABLE_COLUMNS)


def load_csv_day(spark: SparkSession, feed: str, target: DataFrame | None, day: dt.date | None = None,
                 name: str = "delivered_prices") -> tuple[DataFrame, DataFrame]:
    """The daily job end to end: the table after loading the CSV files in
    ``feed/ingest_date=day`` (default: today, UTC), and the check report on it.

    The files show up as the external table ``name``. Without a ``target``
    all cleaned rows make the first table. The new table is written to a
    folder of its own, so a run that fails, on a missing folder or on a price
    or time that does not parse, leaves the old one as it was. Failed checks
    are reported and undo nothing.
    """
    day = day or dt.datetime.now(dt.timezone.utc).date()
    path = partition_folder(spark, feed, day)
    rows = external_csv(spark, name, path).withColumn("ingest_date", F.lit(day))
    new = load_initial(rows, day) if target is None else run_incremental(spark, rows, target, day)
    table = written(new, "current_prices_day")
    return table, check_report(table)


# Queries over a table root -------------------------------------------------


def load_prices_initial(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """First load of one day's folder: every row cleaned, keyed and typed."""
    obs = read_table(spark, root, "price_observations")
    return written(load_initial(obs, day), "current_prices_initial")


def load_prices_initial_dedup(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """First load reduced to the newest row per (key, platform)."""
    obs = read_table(spark, root, "price_observations")
    return written(load_initial(obs, day, dedup=True), "current_prices_initial_dedup")


def load_prices_incremental(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY,
                            per_platform: bool = False) -> DataFrame:
    """One daily incremental run onto the current-price table."""
    obs = read_table(spark, root, "price_observations")
    target = read_table(spark, root, "current_prices")
    new = run_incremental(spark, obs, target, day, per_platform)
    return written(new, "current_prices_incremental")


def load_prices_incremental_per_platform(spark: SparkSession, root: str,
                                         day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Daily run that keeps one row per (key, platform)."""
    return load_prices_incremental(spark, root, day, per_platform=True)


def upsert_prices(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Upsert one day's newest row per (key, platform) without any mark."""
    obs = read_table(spark, root, "price_observations")
    target = read_table(spark, root, "current_prices")
    rows = cleaned(folder(obs, day)).where(F.col(TS).isNotNull())
    source = written(keep_latest(rows.select(*TABLE_COLUMNS), per_platform=True), "kept_rows")
    return written(upsert(target, source), "current_prices_upsert")


def upsert_change_summary(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """What a per-platform run of ``day`` would change in the table."""
    obs = read_table(spark, root, "price_observations")
    target = read_table(spark, root, "current_prices")
    rows = cleaned(folder(obs, day))
    mark = target.agg(F.max(TS)).scalar()
    after = rows.where(F.col(TS) > mark)
    kept = after.select(*PAIR).distinct()
    held = (target.where(F.col("product_name_sha256").isNotNull() & F.col("ecommerce_name").isNotNull())
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_rows")))
    hits = kept.join(held, PAIR).agg(F.count(F.lit(1)).alias("pairs"),
                                     F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"))
    src = rows.agg(F.count(F.lit(1)).alias("n_source_rows"), F.max("_bad").alias("failed"),
                   F.count_if(F.col(TS) > mark).alias("n_after_mark"))
    n_target = target.agg(F.count(F.lit(1))).scalar()
    n_kept = kept.agg(F.count(F.lit(1))).scalar()
    hit_pairs = hits.select("pairs").scalar()
    hit_rows = hits.select("rows").scalar()
    failed = F.coalesce(F.col("failed"), F.lit(False))

    def unless_failed(c):
        return F.when(~failed, c)

    return src.select(
        F.lit(day).alias("ingest_date"), failed.alias("failed"), mark.alias("mark"),
        unless_failed(F.col("n_source_rows")).alias("n_source_rows"),
        unless_failed(F.col("n_after_mark")).alias("n_after_mark"),
        unless_failed(n_kept).alias("n_kept"),
        unless_failed(hit_rows).alias("n_updated"),
        unless_failed(n_kept - hit_pairs).alias("n_inserted"),
        unless_failed(n_target - hit_rows).alias("n_untouched"))


def replay_load_schedule(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Apply every requested run of the load schedule, in run_id order. With
    the ``state`` folder of a stopped call it goes on after the last run
    committed there."""
    obs = read_table(spark, root, "price_observations")
    schedule = read_table(spark, root, "load_schedule").select("run_id", "ingest_date")
    runs = [(r["run_id"], r["ingest_date"]) for r in schedule.collect()]
    initial = read_table(spark, root, "current_prices")
    table, _ = replay(spark, initial, cleaned(obs), runs, state or work_dir(spark, "replay"))
    return table


def replay_run_outcomes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The journal of the scheduled replay: one row per requested run, in
    run order, with its outcome ('loaded', 'unchanged' or 'failed') and the
    table's high-water mark before and after it.

    A run is 'failed' when its folder holds batch-time text that does not
    parse (the strict load refuses the day), 'unchanged' when nothing in its
    folder is newer than the mark (late, replayed or empty days), and
    'loaded' otherwise, moving the mark to the folder's newest time. ``state``
    as in :func:`replay_load_schedule`.
    """
    obs = read_table(spark, root, "price_observations")
    schedule = read_table(spark, root, "load_schedule").select("run_id", "ingest_date")
    runs = [(r["run_id"], r["ingest_date"]) for r in schedule.collect()]
    initial = read_table(spark, root, "current_prices")
    _, journal = replay(spark, initial, cleaned(obs), runs, state or work_dir(spark, "replay"))
    return journal


def repair_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-NULL (key, platform), written to a new location."""
    table = read_table(spark, root, "current_prices")
    return written(repair_keys(table), "current_prices_repaired")


def load_landing_days(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Validate the landed files, then load each landing day in date order.

    Quarantined records (bad timestamps included) never reach the load, so
    no day fails; each day is one incremental run committed before the next.
    With the ``state`` folder of a stopped call it goes on after the last day
    committed there.
    """
    feed = read_table(spark, root, "feed_files")
    records = landing_records(feed)
    state = state or work_dir(spark, "landing_loads")
    landed = land_records(records, os.path.join(state, f"landed_{uuid.uuid4().hex[:8]}"))
    good = read_landed(spark, landed, "good")
    days = [r["ingest_date"] for r in good.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    runs = list(enumerate(days, start=1))
    initial = read_table(spark, root, "current_prices")
    table, _ = replay(spark, initial, cleaned(good), runs, os.path.join(state, "runs"))
    return table


def high_water_mark_of_table(spark: SparkSession, root: str) -> DataFrame:
    """The current-price table's newest time and row count."""
    return high_water_mark(read_table(spark, root, "current_prices"))


def newer_than_table_mark(spark: SparkSession, root: str) -> DataFrame:
    """Every observation row, cleaned, strictly newer than the table's mark."""
    obs = read_table(spark, root, "price_observations")
    rows = cleaned(obs).select(*TABLE_COLUMNS, "ingest_date")
    return newer_than_mark(rows, read_table(spark, root, "current_prices"))


# Reference SQL (DuckDB) for the single-run queries above, over views named
# as the tables; each assumes the default day and that it loads.

_COLS = "product_name_sha256, product_name, sale_price, ecommerce_name, ingest_timestamp_utc"


def _day(day: dt.date = DEFAULT_DAY) -> str:
    return f"cleaned_day AS (SELECT * FROM cleaned WHERE ingest_date = DATE '{day.isoformat()}')"


def _latest(rows: str, keys: str) -> str:
    return (f"SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY {S.TIE_ORDER}) AS rn FROM {rows}) WHERE rn = 1")


_UPSERT = f"""hit AS (SELECT *, true AS hit FROM src),
upd AS (
  SELECT {", ".join(f"CASE WHEN s.hit THEN s.{c} ELSE t.{c} END AS {c}" for c in TABLE_COLUMNS)}
  FROM current_prices t LEFT JOIN hit s
    ON t.product_name_sha256 = s.product_name_sha256 AND t.ecommerce_name = s.ecommerce_name),
ins AS (
  SELECT {_COLS} FROM src s WHERE NOT EXISTS (
    SELECT 1 FROM current_prices t
    WHERE t.product_name_sha256 = s.product_name_sha256 AND t.ecommerce_name = s.ecommerce_name))
SELECT * FROM upd UNION ALL SELECT * FROM ins"""

HIGH_WATER_MARK_SQL = """SELECT max(ingest_timestamp_utc) AS mark, count(*)::BIGINT AS n_rows
FROM current_prices"""

NEWER_THAN_MARK_SQL = f"""WITH {S.CLEANED}
SELECT {_COLS}, ingest_date FROM cleaned
WHERE ingest_timestamp_utc > (SELECT max(ingest_timestamp_utc) FROM current_prices)"""

LOAD_PRICES_INITIAL_SQL = f"""WITH {S.CLEANED}, {_day()}
SELECT {_COLS} FROM cleaned_day"""

LOAD_PRICES_INITIAL_DEDUP_SQL = f"""WITH {S.CLEANED}, {_day()}
{_latest('cleaned_day', 'product_name_sha256, ecommerce_name')}"""

_AFTER_MARK = """after AS (SELECT * FROM cleaned_day
  WHERE ingest_timestamp_utc > (SELECT max(ingest_timestamp_utc) FROM current_prices))"""

LOAD_PRICES_INCREMENTAL_SQL = f"""WITH {S.CLEANED}, {_day()}, {_AFTER_MARK},
src AS ({_latest('after', 'product_name_sha256')}),
{_UPSERT}"""

LOAD_PRICES_INCREMENTAL_PER_PLATFORM_SQL = f"""WITH {S.CLEANED}, {_day()}, {_AFTER_MARK},
src AS ({_latest('after', 'product_name_sha256, ecommerce_name')}),
{_UPSERT}"""

UPSERT_PRICES_SQL = f"""WITH {S.CLEANED}, {_day()},
timed AS (SELECT * FROM cleaned_day WHERE ingest_timestamp_utc IS NOT NULL),
src AS ({_latest('timed', 'product_name_sha256, ecommerce_name')}),
{_UPSERT}"""

UPSERT_CHANGE_SUMMARY_SQL = f"""WITH {S.CLEANED}, {_day()}, {_AFTER_MARK},
kept AS (SELECT DISTINCT product_name_sha256, ecommerce_name FROM after),
held AS (SELECT product_name_sha256, ecommerce_name, count(*) AS n FROM current_prices
         WHERE product_name_sha256 IS NOT NULL AND ecommerce_name IS NOT NULL GROUP BY ALL),
hits AS (SELECT count(*) AS pairs, coalesce(sum(n), 0) AS rows FROM kept JOIN held
         USING (product_name_sha256, ecommerce_name)),
f AS (SELECT coalesce(bool_or(bad), false) AS failed FROM cleaned_day)
SELECT DATE '{DEFAULT_DAY.isoformat()}' AS ingest_date, f.failed,
       (SELECT max(ingest_timestamp_utc) FROM current_prices) AS mark,
       CASE WHEN NOT f.failed THEN (SELECT count(*) FROM cleaned_day) END::BIGINT AS n_source_rows,
       CASE WHEN NOT f.failed THEN (SELECT count(*) FROM after) END::BIGINT AS n_after_mark,
       CASE WHEN NOT f.failed THEN (SELECT count(*) FROM kept) END::BIGINT AS n_kept,
       CASE WHEN NOT f.failed THEN hits.rows END::BIGINT AS n_updated,
       CASE WHEN NOT f.failed THEN (SELECT count(*) FROM kept) - hits.pairs END::BIGINT AS n_inserted,
       CASE WHEN NOT f.failed THEN (SELECT count(*) FROM current_prices) - hits.rows END::BIGINT AS n_untouched
FROM f, hits"""

REPAIR_DUPLICATE_KEYS_SQL = f"""WITH paired AS (
  SELECT * FROM current_prices WHERE product_name_sha256 IS NOT NULL AND ecommerce_name IS NOT NULL)
{_latest('paired', 'product_name_sha256, ecommerce_name')}
UNION ALL
SELECT {_COLS} FROM current_prices WHERE product_name_sha256 IS NULL OR ecommerce_name IS NULL"""
