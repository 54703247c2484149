"""Streaming versions of the feed jobs.

Each job reads delivered files as a stream (``spark.readStream``), keeps its
state in Spark's checkpointed state store or in committed per-batch tables,
and can be stopped and restarted from its checkpoint without losing or
repeating output. ``run_available`` processes everything that has arrived and
stops, which is how a scheduled job or a test drives a stream.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.names import clean_name, product_key
from tidemark.functions.times import parse_ingest_ts
from tidemark.operators.latest import latest_per_key
from tidemark.plans import loads
from tidemark.plans.analytics import price_changes_of
from tidemark.plans.observations import ACCEPTED_PLATFORMS, KEY, PAIR, PLATFORM, TS, price_ok
from tidemark.sources.landing import landing_records
from tidemark.streaming.batches import BatchLog, write_output, write_parts

DEDUP_KEY = ["product_name", TS, PLATFORM]
# State lies on disk, in memory only a bounded part of it: it may hold every key that ever came.
STATE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    f"{STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}rocksdb.boundedMemoryUsage": "true",
    f"{STATE}rocksdb.changelogCheckpointing.enabled": "true"}


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(stream: DataFrame, checkpoint: str,
                  each: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", sink_path: str | None = None) -> StreamingQuery:
    """Process every file that has arrived, then stop (``availableNow``).

    The state is kept on disk (``STATE_ON_DISK``), unless the session names a
    state store of its own. A restart goes on with the store that the
    checkpoint was made with.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(availableNow=True))
    if each is not None:
        writer = writer.foreachBatch(each)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    conf = stream.sparkSession.conf
    own = {} if conf.get(f"{STATE}providerClass", None) else {k: v for k, v in STATE_ON_DISK.items() if conf.get(k, None) is None}
    for k, v in own.items():
        conf.set(k, v)
    try:
        query = writer.start()  # takes the session's settings as they are now
    finally:
        for k in own:
            conf.unset(k)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _keyed(rows: DataFrame) -> DataFrame:
    """Key, display name and lenient time, computed row by row (no lookups,
    so it works on a stream)."""
    return rows.select("*", product_key("product_name").alias("_key"),
                       clean_name("product_name").alias("_display"),
                       parse_ingest_ts(TS).alias("_time"))


# Landing validation ---------------------------------------------------------

GOOD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", T.DoubleType()), T.StructField("ingest_timestamp_utc", T.StringType()),
    T.StructField("ecommerce_name", T.StringType())])
BAD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("ingest_date", T.DateType()), T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType())])


def validate_landing_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> None:
    """Parse landed records as they arrive; good records and quarantined
    records go to separate outputs, each record exactly once."""
    log = BatchLog(spark, out)

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        records = landing_records(batch).persist()
        good = write_output(records.where(F.col("reason").isNull()).select(*GOOD_SCHEMA.names),
                            log.new_folder("good", batch_id))
        bad = write_output(records.where(F.col("reason").isNotNull()).select(*BAD_SCHEMA.names),
                           log.new_folder("quarantine", batch_id))
        records.unpersist()
        log.commit(batch_id, {"good": good, "quarantine": bad})

    run_available(feed, checkpoint, each)


def landed_records(spark: SparkSession, out: str) -> DataFrame:
    """Good and quarantined records written by ``validate_landing_stream``."""
    log = BatchLog(spark, out)
    good = log.read("good", GOOD_SCHEMA).select(
        "file_path", "line_no", "ingest_date", F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("line"), "product_name", "sale_price",
        "ingest_timestamp_utc", "ecommerce_name")
    bad = log.read("quarantine", BAD_SCHEMA).select(
        "file_path", "line_no", "ingest_date", "reason", "line",
        F.lit(None).cast("string").alias("product_name"), F.lit(None).cast("double").alias("sale_price"),
        F.lit(None).cast("string").alias("ingest_timestamp_utc"),
        F.lit(None).cast("string").alias("ecommerce_name"))
    return good.unionByName(bad)


# Deduplication -----------------------------------------------------------------


def dedup_stream(obs: DataFrame, out: str, checkpoint: str, keep_days: int | None = None) -> StreamingQuery:
    """Emit each (title, batch text, platform) the first time it is seen.

    The seen keys live in Spark's checkpointed state store, on disk; the
    Parquet sink commits each batch once. By default they stay there for good.
    With ``keep_days`` a key is forgotten
    once folders so many days younger have arrived: the state then holds a few
    days' keys however long the stream runs, a repeat that comes later counts
    as new, and rows of a folder that is itself that late are dropped.
    """
    if keep_days is None:
        first = obs.dropDuplicates(DEDUP_KEY)
    else:
        dated = obs.withColumn("_day", F.col("ingest_date").cast("timestamp")).withWatermark("_day", f"{keep_days} days")
        first = dated.dropDuplicatesWithinWatermark(DEDUP_KEY)
    return run_available(first.select(*DEDUP_KEY, "sale_price"), checkpoint, sink_path=out)


# Delivery volume ------------------------------------------------------------

COUNT_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.DateType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_null_price", T.LongType())])
FILE_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.DateType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField("item", T.StringType())])
VOLUME_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.DateType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_files", T.LongType()),
    T.StructField("n_titles", T.LongType()), T.StructField("n_null_price", T.LongType())])
FOLDER = ["ingest_date", PLATFORM]


def volume_stream(spark: SparkSession, obs: DataFrame, out: str, checkpoint: str) -> None:
    """Per (ingest folder, platform): rows, files, titles and NULL prices,
    re-emitted for every folder a batch touches.

    The state is three committed tables of per-batch partials, stored by date:
    row counts, distinct files and distinct titles. A batch adds its partials,
    then recomputes the totals of the folders it touched from the partials of
    those dates, and opens no others.
    """
    log = BatchLog(spark, out)

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        batch = batch.persist()
        partials = {
            "counts": batch.groupBy(*FOLDER).agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("sale_price").isNull()).alias("n_null_price")),
            "files": batch.select(*FOLDER, F.col("source_file").alias("item")).distinct(),
            "titles": batch.where(F.col("product_name").isNotNull()).select(
                *FOLDER, F.col("product_name").alias("item")).distinct(),
        }
        outputs = {name: log.new_folder(name, batch_id) for name in partials}
        parts = {name: write_parts(df, outputs[name], F.col("ingest_date")) for name, df in partials.items()}
        batch.unpersist()

        def part(name, schema):
            paths = log.paths(name, set(parts["counts"])) + [os.path.join(outputs[name], f"part={p}") for p in parts[name]]
            return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

        counts = part("counts", COUNT_SCHEMA).groupBy(*FOLDER).agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_null_price").alias("n_null_price"))
        files = part("files", FILE_SCHEMA).groupBy(*FOLDER).agg(F.count_distinct("item").alias("n_files"))
        titles = part("titles", FILE_SCHEMA).groupBy(*FOLDER).agg(F.count_distinct("item").alias("n_titles"))
        touched = spark.read.schema(COUNT_SCHEMA).parquet(outputs["counts"]).select(*FOLDER)
        cond = [touched[c].eqNullSafe(counts[c]) for c in FOLDER]
        totals = (counts.join(touched, cond, "left_semi")
                  .join(files, [counts[c].eqNullSafe(files[c]) for c in FOLDER], "left")
                  .join(titles, [counts[c].eqNullSafe(titles[c]) for c in FOLDER], "left")
                  .select(*[counts[c] for c in FOLDER], counts["n_rows"],
                          F.coalesce(files["n_files"], F.lit(0)).alias("n_files"),
                          F.coalesce(titles["n_titles"], F.lit(0)).alias("n_titles"),
                          counts["n_null_price"]))
        outputs["updates"] = write_output(totals, log.new_folder("updates", batch_id))
        log.commit(batch_id, outputs, parts=parts)

    run_available(obs, checkpoint, each)


def volume_view(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: the last update emitted for each folder and platform."""
    updates = BatchLog(spark, out).read("updates", VOLUME_SCHEMA)
    return latest_per_key(updates, FOLDER, "batch_id").select(*VOLUME_SCHEMA.names)


# Latest prices ----------------------------------------------------------------

LATEST_SCHEMA = T.StructType([
    T.StructField(KEY, T.BinaryType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("sale_price", T.DoubleType()),
    T.StructField(TS, T.TimestampNTZType())])


def latest_price_stream(spark: SparkSession, obs: DataFrame, out: str, checkpoint: str) -> None:
    """Keep each listing's newest row in Spark's state store; each batch
    emits the listings it changed. A row replaces the current one only when
    its time is later (ties go to the lowest price)."""
    k = _keyed(obs).where(F.col("product_name").isNotNull() & F.col(PLATFORM).isNotNull()
                          & F.col("_time").isNotNull())
    best = k.groupBy(F.col("_key").alias(KEY), PLATFORM).agg(F.max(F.struct(
        F.col("_time").alias("t"), (-F.col("sale_price")).alias("o"), F.col("_display").alias("n"),
        F.col("sale_price").alias("p"))).alias("m"))
    log = BatchLog(spark, out)

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        changed = batch.select(KEY, PLATFORM, F.col("m.n").alias("product_name"),
                               F.col("m.p").alias("sale_price"), F.col("m.t").alias(TS))
        log.commit(batch_id, {"updates": write_output(changed, log.new_folder("updates", batch_id))})

    run_available(best, checkpoint, each, output_mode="update")


def latest_price_view(spark: SparkSession, out: str) -> DataFrame:
    """The served table: each listing's last emitted row."""
    updates = BatchLog(spark, out).read("updates", LATEST_SCHEMA)
    return latest_per_key(updates, PAIR, "batch_id").select(*LATEST_SCHEMA.names)


# Price changes ----------------------------------------------------------------

BP_SCHEMA = T.StructType([
    T.StructField(KEY, T.BinaryType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField(TS, T.TimestampNTZType()), T.StructField("price", T.DoubleType())])
PAIR_SCHEMA = T.StructType(BP_SCHEMA.fields[:2])
EVENT_SCHEMA = T.StructType([
    T.StructField(KEY, T.BinaryType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField(TS, T.TimestampNTZType()), T.StructField("prev_time", T.TimestampNTZType()),
    T.StructField("prev_price", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType())])


def price_change_stream(spark: SparkSession, obs: DataFrame, out: str, checkpoint: str, buckets: int = 64) -> None:
    """Batch prices and price-change events per listing, kept up to date.

    Each micro-batch adds its lowest valid price per (listing, batch time) to
    the committed batch-price partials. Most listings only go on from their
    newest batch price, which is kept beside the partials, and get their new
    events from it. A late row may add a batch between two known ones or lower
    a price: such a listing's events are made anew from all its partials and
    replace its earlier ones. So a batch moves the rows it brings and one row
    per listing, however long the history is.

    Partials and newest prices are stored in ``buckets`` of product keys, and a
    batch opens only those that hold a key of its own; the number may change
    between runs only with a new ``out``.
    """
    log = BatchLog(spark, out)
    bucket = F.pmod(F.hash(KEY), F.lit(buckets))
    listing = Window.partitionBy("bucket", *PAIR)

    def stored(paths: list[str]) -> DataFrame:
        return spark.read.schema(BP_SCHEMA).option("recursiveFileLookup", True).parquet(*paths) if paths else spark.createDataFrame([], BP_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        k = _keyed(batch).where(F.col("product_name").isNotNull()
                                & F.col(PLATFORM).isin(*ACCEPTED_PLATFORMS)
                                & price_ok() & F.col("_time").isNotNull())
        part = k.groupBy(F.col("_key").alias(KEY), PLATFORM, F.col("_time").alias(TS)).agg(
            F.min("sale_price").alias("price"))
        outputs = {name: log.new_folder(name, batch_id) for name in ("batch_prices", "newest", "touched", "events")}
        parts = {"batch_prices": write_parts(part, outputs["batch_prices"], bucket)}
        touched = set(parts["batch_prices"])

        known = stored(log.newest_paths("newest", touched)).withColumn("new", F.lit(False))
        rows = known.unionByName(stored([outputs["batch_prices"]]).withColumn("new", F.lit(True))).withColumn("bucket", bucket)
        late = F.min(F.when(F.col("new"), F.col(TS))).over(listing) <= F.max(F.when(~F.col("new"), F.col(TS))).over(listing)
        rows = rows.repartition("bucket").withColumn("late", F.coalesce(late, F.lit(False))).persist()
        write_output(rows.where("late").select(*PAIR).distinct(), outputs["touched"])
        parts["newest"] = write_parts(rows.groupBy("bucket", *PAIR).agg(
            F.max(F.struct(TS, (-F.col("price")).alias("low"))).alias("m")).select(
            *PAIR, f"m.{TS}", (-F.col("m.low")).alias("price")), outputs["newest"], bucket)

        again = spark.read.schema(PAIR_SCHEMA).parquet(outputs["touched"])
        # Numbers for the listings are small enough to send to the history, where the keys may not be.
        number = F.xxhash64(*PAIR).alias("number")
        history = (stored(log.paths("batch_prices", touched) + [outputs["batch_prices"]]).withColumn("number", number)
                   .join(again.select(number), "number", "left_semi").join(again, PAIR, "left_semi")
                   .groupBy(*PAIR, TS).agg(F.min("price").alias("price")))
        going_on = price_changes_of(rows.where("not late"), "bucket")
        write_output(going_on.unionByName(price_changes_of(history)), outputs["events"])
        rows.unpersist()
        log.commit(batch_id, outputs, parts=parts)

    run_available(obs, checkpoint, each)


def price_change_view(spark: SparkSession, out: str) -> DataFrame:
    """Events of each listing since the last batch that made them all anew."""
    log = BatchLog(spark, out)
    last = log.read("touched", PAIR_SCHEMA).groupBy(*PAIR).agg(F.max("batch_id").alias("since"))
    events = log.read("events", EVENT_SCHEMA).join(last, PAIR, "left")
    return events.where("since is null or batch_id >= since").select(*EVENT_SCHEMA.names)


# Daily loads ------------------------------------------------------------------

# Days whose rows are kept beside the table before it is written anew.
DAYS_PER_VERSION = 64
RAW_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()), T.StructField("sale_price", T.DoubleType()),
    T.StructField(TS, T.StringType()), T.StructField(PLATFORM, T.StringType()),
    T.StructField("ingest_date", T.DateType())])


def _run_id(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def price_load_stream(spark: SparkSession, obs: DataFrame, initial: DataFrame, out: str,
                      checkpoint: str) -> DataFrame:
    """Apply each ingest folder once, in date order, as a daily incremental
    load of the current-price table.

    Arriving rows are staged per micro-batch. A folder is complete once a file
    of a later folder has arrived (files arrive oldest first); it is then
    applied through ``loads.replay``, whose journal makes every day's run
    happen exactly once across restarts. A day writes the rows it brings, and
    the whole table is written every ``DAYS_PER_VERSION`` days and at the end,
    so the work follows the rows and not the number of batches. The newest folder may still grow: the
    returned table includes what has arrived of it, but the day stays open, so
    a later call applies it again with the files that came since.
    """
    log = BatchLog(spark, out)
    state = os.path.join(out, "loads")

    def days_seen() -> list[dt.date]:
        return sorted({dt.date.fromisoformat(d) for e in log.entries() for d in e["days"]})

    def staged(days: list[dt.date]) -> DataFrame:
        return log.read("rows", RAW_SCHEMA).drop("batch_id").where(F.col("ingest_date").isin(days))

    def apply(days: list[dt.date], last: bool = True) -> DataFrame:
        table, _ = loads.replay(spark, initial, loads.cleaned(staged(days)), [(_run_id(d), d) for d in days], state,
                                compact_every=DAYS_PER_VERSION, compact_last=last)
        return table

    def each(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            rows = write_output(batch.select(*RAW_SCHEMA.names), log.new_folder("rows", batch_id))
            days = spark.read.schema(RAW_SCHEMA).parquet(rows).select("ingest_date").distinct().collect()
            log.commit(batch_id, {"rows": rows}, days=[r[0].isoformat() for r in days if r[0]])
        if complete := days_seen()[:-1]:
            apply(complete, last=False)

    run_available(obs, checkpoint, each)
    days = days_seen()
    if not days:
        return initial
    table = apply(days[:-1]) if days[:-1] else initial
    try:
        newest = loads.run_incremental(spark, staged(days[-1:]), table, days[-1])
    except loads.LoadFailed:
        return table
    return spark.read.parquet(write_output(newest, os.path.join(out, "tables", uuid.uuid4().hex)))
