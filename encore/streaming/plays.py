"""Structured Streaming jobs over the play log and raw drop lines.

Every job reads a folder as a file stream, writes its output table and keeps its
checkpoint under one folder, so a stopped job restarts where it left off without
losing or doubling rows:

* file sinks and the checkpoint make appends exactly once;
* ``foreachBatch`` writers overwrite the partition of their batch id, so a batch
  replayed after a failure replaces its own output;
* upserted tables keep one partition per batch; readers take each key's latest
  version (merge on read).

``run_available`` processes everything available now and returns; the same query
with a processing-time trigger runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import cleaning, sessions
from encore.schema import DEFAULT_GAP_SECONDS, PLAY_COLUMNS, PLAY_SCHEMA, TIME, TRACK_ID, TRACK_NAME, USER
from encore.sources import tsv
from encore.workspace import numbered, read_written

LINE_SCHEMA = "file_name string, line_no bigint, line string"
# Tables that batches write, with the batch that wrote each row.
SONG_COUNTS = f"{TRACK_ID} string, {TRACK_NAME} string, play_count bigint, batch_id bigint"
HOURLY_COUNTS = f"hour_start timestamp, {USER} string, plays bigint, batch_id bigint"
SESSION_STATE = (
    f"{USER} string, {sessions.BUCKET} bigint, _lo bigint, _hi bigint, _n bigint, _first_ts timestamp, _last_ts timestamp, batch_id bigint"
)
_BUCKET_FIELDS = [sessions.BUCKET, "_lo", "_hi", "_n", "_first_ts", "_last_ts"]
#: Session state after compaction: a row per user and UTC date.
COMPACT_STATE = (
    f"{USER} string, date date, buckets array<struct<{sessions.BUCKET}: bigint, _lo: bigint, _hi: bigint, _n: bigint,"
    " _first_ts: timestamp, _last_ts: timestamp>>"
)
#: Folders that this process has written, which compaction may remove.
_WRITTEN: set[str] = set()


def play_stream(spark: SparkSession, folder: str, pattern: str = "plays.parquet*", max_files: int | None = None) -> DataFrame:
    """The plays of ``folder`` as a stream. ``pattern`` can match files and folders of files."""
    r = spark.readStream.schema(PLAY_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    return r.parquet(f"{folder}/{pattern}").select(*PLAY_COLUMNS)


def line_stream(spark: SparkSession, folder: str, pattern: str = "play_lines.parquet*", max_files: int | None = None) -> DataFrame:
    """Raw drop lines of ``folder`` as a stream, chosen like plays."""
    r = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    return r.parquet(f"{folder}/{pattern}")


def clean_stream(stream: DataFrame, profiles: DataFrame) -> DataFrame:
    """Complete plays of known listeners: a stream-static semi-join."""
    return cleaning.clean_plays(stream, profiles)


def run_available(writer) -> None:
    """Start a configured ``DataStreamWriter``, process what is available, stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        (
            out.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )
        _WRITTEN.add(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key's latest batch in a merge-on-read table."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return table.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- stateless and aggregate jobs


def distinct_plays(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Pass each distinct play on once; a re-sent copy is dropped however late
    (the de-duplication state keeps every distinct row)."""
    q = stream.dropDuplicates(PLAY_COLUMNS).writeStream.format("parquet").option("path", out)
    run_available(q.option("checkpointLocation", checkpoint).outputMode("append"))


def song_play_counts(stream: DataFrame, profiles: DataFrame, out: str, checkpoint: str) -> None:
    """Running clean play counts per (track id, track name), updated per batch."""
    counts = clean_stream(stream, profiles).groupBy(TRACK_ID, TRACK_NAME).agg(F.count(F.lit(1)).alias("play_count"))
    w = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
    run_available(w.option("checkpointLocation", checkpoint))


def read_song_play_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_written(spark, out, SONG_COUNTS), [TRACK_ID, TRACK_NAME]).select(TRACK_ID, TRACK_NAME, "play_count")


def hourly_listeners(stream: DataFrame, profiles: DataFrame, out: str, checkpoint: str) -> None:
    """Plays per (UTC hour, user) in tumbling one-hour windows; late plays update
    their own window. Distinct listeners are counted when the table is read."""
    c = clean_stream(stream, profiles).where(F.col(TIME).isNotNull())
    per = c.groupBy(F.window(TIME, "1 hour").start.alias("hour_start"), USER).agg(F.count(F.lit(1)).alias("plays"))
    w = per.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
    run_available(w.option("checkpointLocation", checkpoint))


def read_hourly_listeners(spark: SparkSession, out: str) -> DataFrame:
    t = latest_per_key(read_written(spark, out, HOURLY_COUNTS), ["hour_start", USER])
    return t.groupBy("hour_start").agg(F.sum("plays").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners"))


def ingest_drops(lines: DataFrame, log_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Parse drop lines as they arrive: good plays to the log, bad lines with file,
    line number and reason to the quarantine, each batch exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tsv.classify_drop_lines(batch).persist()
        try:
            good = tagged.where(F.col("reason").isNull()).select(*PLAY_COLUMNS, "file_name")
            bad = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
            for df, path in ((good, log_path), (bad, quarantine_path)):
                (
                    df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            tagged.unpersist()

    run_available(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- sessions


def user_sessions(stream: DataFrame, profiles: DataFrame, out: str, checkpoint: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> None:
    """Keep the session state of clean timed plays as they stream in, in any order.

    The state is a table of bucket summaries (see :mod:`encore.operators.sessions`). Each
    batch adds those of its own plays, summed up before they are shuffled, so no task
    gets a user's plays. Sessions follow from the state when it is read; a late play that
    bridges two sessions merges them.
    """
    timed = clean_stream(stream, profiles).where(F.col(TIME).isNotNull()).select(USER, TIME)

    def summaries(batch: DataFrame) -> DataFrame:
        return sessions.summarize_buckets(sessions.with_buckets(batch, gap_seconds=gap_seconds))

    w = timed.writeStream.foreachBatch(_batch_writer(out, summaries))
    run_available(w.option("checkpointLocation", checkpoint))


def _compacted(out: str) -> str:
    return f"{out}-compacted"


def _merged_state(spark: SparkSession, out: str) -> DataFrame:
    """The state of each user's buckets: the newest complete compaction and later batches."""
    state = read_written(spark, out, SESSION_STATE)
    if done := numbered(spark, _compacted(out), "batches"):
        days = spark.read.schema(COMPACT_STATE).parquet(f"{_compacted(out)}/batches={done[-1]}")
        days = days.select(USER, F.explode("buckets").alias("b")).select(USER, "b.*")
        state = state.where(F.col("batch_id") >= done[-1]).select(*days.columns).union(days)
    return state.groupBy(USER, sessions.BUCKET).agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("_n"),
        F.min("_first_ts").alias("_first_ts"), F.max("_last_ts").alias("_last_ts"),
    )


def compact_user_sessions(spark: SparkSession, out: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> None:
    """Merge the state that batches have left into one table with a row per user and date.

    Call it between batches. The table counts once its write is complete: until then, and
    after a stop, readers get the one before and the batches since. What that one had
    replaced is removed then, if this process wrote it, so readers that began before the
    compaction can finish. Without new batches, nothing happens.
    """
    newest = read_written(spark, out, SESSION_STATE).agg(F.max("batch_id")).first()[0]
    done = numbered(spark, _compacted(out), "batches")
    if newest is None or (done and newest < done[-1]):
        return
    date = sessions.bucket_day(F.col(sessions.BUCKET), gap_seconds)
    days = _merged_state(spark, out).groupBy(USER, date.alias("date")).agg(F.collect_list(F.struct(*_BUCKET_FIELDS)).alias("buckets"))
    target = f"{_compacted(out)}/batches={newest + 1}"
    days.write.mode("overwrite").parquet(target)
    _WRITTEN.add(target)
    if done:
        _remove_written(spark, [f"{out}/batch_id={n}" for n in range(done[-1])] + [f"{_compacted(out)}/batches={n}" for n in done[:-1]])


def _remove_written(spark: SparkSession, folders: list[str]) -> None:
    for folder in _WRITTEN.intersection(folders):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _WRITTEN.discard(folder)


def _sessions(spark: SparkSession, out: str, gap_seconds: int) -> sessions.Sessions:
    return sessions.Sessions(sessions.number_buckets(_merged_state(spark, out), gap_seconds=gap_seconds), USER, TIME, gap_seconds)


def read_user_sessions(spark: SparkSession, out: str, now: int | None = None, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions of all plays so far. With ``now``, in epoch seconds, only those that are
    closed by then, having ended over ``gap_seconds`` before."""
    found = _sessions(spark, out, gap_seconds).timed()
    if now is not None:
        found = found.where(F.col("last_sec") + gap_seconds < now)
    return found.select(USER, "first_play", "last_play", "track_count")


def read_user_daily(spark: SparkSession, out: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per user and UTC date, sessions with a play on it, over all plays so far."""
    days = _sessions(spark, out, gap_seconds).daily_buckets().select(USER, "date", "_session").distinct()
    return days.groupBy(USER, "date").agg(F.count("*").alias("total_session_count"))
