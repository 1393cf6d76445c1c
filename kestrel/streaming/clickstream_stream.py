"""The clickstream preparation and its daily and hourly reports as restartable streams.

The raw log is read with Structured Streaming's file source (one or more files per
micro-batch):

1. rows are filtered (positive epoch, inside the window) and de-duplicated against everything
   the stream has seen. The rows seen are the stream's state, kept in RocksDB and in the
   checkpoint, so a batch looks up its own rows only and never reads earlier ones again. No
   watermark ends the state: a copy is dropped and a late row kept, however late they arrive;
2. each micro-batch's new rows are converted and written to the partitions
   ``batch_id = <this batch>`` with dynamic partition overwrite, so a batch that is replayed
   after a failure rewrites exactly its own rows;
3. every report is first worked out over the batch's new rows alone and stored as that batch's
   part (visitors per date, behaviours per hour, stretches of visits). Parts are much smaller
   than the rows. The daily and hourly tables are then refreshed from the parts of the touched
   dates.

The stream checkpoint records which files each batch read and the state after it, so a stopped
job resumes with the next unread file and every row lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.columns import BEHAVIORS, behavior_counts, epoch_to_wall_clock
from kestrel.plans.clickstream import (
    PREPARED_COLUMNS,
    SHOP_TZ,
    WINDOW_END,
    WINDOW_START,
    windowed_raw,
)
from kestrel.plans.shopping import abandoned_visits, visit_parts
from kestrel.session import new_work_dir

RAW_SCHEMA = "user_id bigint, item_id bigint, category_id bigint, behavior string, epoch bigint"
KEY_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "epoch"]
#: The rows seen are kept on disk, with a bounded part of them in memory; a batch stores its changes only.
#: Counting the rows seen would look each new one up once more.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
PREPARED_TABLE_SCHEMA = ("user_id string, item_id string, category_id string, behavior string, "
                         "ts timestamp_ntz, time string, epoch bigint, date date, batch_id bigint")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _convert(rows: DataFrame, tz: str) -> DataFrame:
    ts = epoch_to_wall_clock("epoch", tz)
    return rows.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("item_id").cast("string").alias("item_id"),
        F.col("category_id").cast("string").alias("category_id"),
        "behavior", ts.alias("ts"), F.date_format(ts, "HH:mm:ss").alias("time"), "epoch",
        ts.cast("date").alias("date"))


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by the stream; without a single row in the window there is none yet."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_prepared_table(spark: SparkSession, path: str) -> DataFrame:
    """The prepared rows written by the stream, in the prepared-events layout."""
    return _read_output(spark, path, PREPARED_TABLE_SCHEMA).select(*PREPARED_COLUMNS)


def visitor_days(events: DataFrame) -> DataFrame:
    """pv events per date and user."""
    return events.groupBy("date", "user_id").agg(F.count_if(F.col("behavior") == "pv").alias("page_views"))


def daily_traffic(events: DataFrame) -> DataFrame:
    """pv events and distinct users per date."""
    return daily_totals(visitor_days(events))


def daily_totals(days: DataFrame) -> DataFrame:
    """The :func:`daily_traffic` from the :func:`visitor_days` of any number of batches."""
    return days.groupBy("date").agg(F.sum("page_views").alias("page_views"),
                                    F.count_distinct("user_id").alias("visitors"))


def hourly_behavior(events: DataFrame) -> DataFrame:
    """Behaviour counts per date and hour of day."""
    return events.groupBy("date", F.hour("ts").cast("int").alias("hour")).agg(*behavior_counts())


def hourly_totals(parts: DataFrame) -> DataFrame:
    """The :func:`hourly_behavior` of several batches, added up."""
    return parts.groupBy("date", "hour").agg(*(F.sum(b).alias(b) for b in BEHAVIORS))


#: Per report, what is worked out over a batch's new rows, and how such parts make up the report.
#: Parts of visits are used as they are.
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame] | None]] = {
    "daily_traffic": (visitor_days, daily_totals),
    "hourly_behavior": (hourly_behavior, hourly_totals),
    "visit_parts": (visit_parts, None),
}


def make_batch_handler(prepared_path: str, reports: dict[str, str] | None = None, tz: str = SHOP_TZ):
    """The ``foreachBatch`` function: append one micro-batch of rows not seen before to the prepared
    table exactly once and refresh the named report tables (``{report name: output path}``) for the
    dates it touched."""
    reports = dict(reports or {})

    def write(rows: DataFrame, path: str, *partitions: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamp = F.lit(batch_id).cast("bigint")
        # The batch is read only here: reading it is what moves the stream's state on.
        write(_convert(batch, tz).withColumn("batch_id", stamp), prepared_path, "date", "batch_id")
        if not reports:
            return
        new_rows = (spark.read.schema(PREPARED_TABLE_SCHEMA).parquet(prepared_path)
                    .where(F.col("batch_id") == batch_id))
        dates = [r["date"] for r in new_rows.select("date").distinct().collect()]
        if not dates:
            return
        for name, out in reports.items():
            part, total = REPORTS[name]
            parts = part(new_rows).withColumn("batch_id", stamp)
            if total is None:
                write(parts, out, "date", "batch_id")
                continue
            write(parts, f"{out}_parts", "date", "batch_id")
            upto = (spark.read.schema(parts.schema).parquet(f"{out}_parts")
                    .where(F.col("date").isin(dates) & (F.col("batch_id") <= batch_id)))
            write(total(upto), out, "date")

    return handle


def start_prepare_stream(spark: SparkSession, source_dir: str, prepared_path: str,
                         checkpoint: str, file_glob: str = "*.parquet",
                         reports: dict[str, str] | None = None, files_per_batch: int = 1,
                         available_now: bool = True, start: str = WINDOW_START,
                         end: str = WINDOW_END, tz: str = SHOP_TZ) -> StreamingQuery:
    """Start streaming the raw log files matching ``file_glob`` in ``source_dir`` into the
    prepared table (and reports). With ``available_now`` the query processes everything
    present and stops; started again with the same ``checkpoint`` it resumes with files it
    has not read."""
    source = (spark.readStream.schema(RAW_SCHEMA)
              .option("maxFilesPerTrigger", int(files_per_batch))
              .option("pathGlobFilter", file_glob)
              .parquet(source_dir))
    unseen = windowed_raw(source, start, end, tz).dropDuplicates(KEY_COLUMNS)
    writer = (unseen.writeStream.foreachBatch(make_batch_handler(prepared_path, reports, tz))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query keeps the settings it was started with; the session gets its own back.
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_available(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
                  reports: tuple[str, ...] = (), files_per_batch: int = 1) -> dict[str, str]:
    """Stream every file currently in ``source_dir`` through the preparation (and reports)
    with state under ``work_dir``, wait for it, and return the output paths. Calling it
    again with the same ``work_dir`` continues from where the last run stopped."""
    paths = {"prepared": f"{work_dir}/prepared", "checkpoint": f"{work_dir}/checkpoint"}
    report_paths = {name: f"{work_dir}/{name}" for name in reports}
    query = start_prepare_stream(spark, source_dir, paths["prepared"], paths["checkpoint"],
                                 file_glob, report_paths, files_per_batch)
    query.awaitTermination()
    paths.update(report_paths)
    return paths


# ---------------------------------------------------------------------------------------
# Jobs over a data folder: stream ``behavior_log`` of ``data_dir`` into a work folder. Given the
# same ``work_dir`` again, a job goes on where it stopped; without one it starts anew.
# ---------------------------------------------------------------------------------------

FILES_PER_BATCH = 64


def _run_log(spark: SparkSession, data_dir: str, work_dir: str | None, *reports: str) -> dict[str, str]:
    # The log is one file or a folder of part files. Only a pattern may name either to a stream.
    return run_available(spark, f"{data_dir.rstrip('/')}/behavior_log.parque[t]",
                         work_dir or new_work_dir(spark, "behavior-stream"),
                         reports=reports, files_per_batch=FILES_PER_BATCH)


def stream_prepare_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The prepared clickstream built by the stream."""
    return read_prepared_table(spark, _run_log(spark, data_dir, work_dir)["prepared"])


def stream_daily_traffic_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily page views and distinct visitors maintained by the stream."""
    path = _run_log(spark, data_dir, work_dir, "daily_traffic")["daily_traffic"]
    return (_read_output(spark, path, "page_views bigint, visitors bigint, date date")
            .select("date", "page_views", "visitors").orderBy("date"))


def stream_hourly_behavior_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Behaviour counts per date and hour maintained by the stream."""
    path = _run_log(spark, data_dir, work_dir, "hourly_behavior")["hourly_behavior"]
    return (_read_output(spark, path, "hour int, pv bigint, fav bigint, cart bigint, buy bigint, date date")
            .select("date", "hour", "pv", "fav", "cart", "buy").orderBy("date", "hour"))


def stream_abandoned_visits_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Visits that filled a cart but bought nothing, from the visits that the stream maintains.

    A late event changes the visits of its date only, so it may lengthen or join visits, or withdraw one.
    """
    path = _run_log(spark, data_dir, work_dir, "visit_parts")["visit_parts"]
    return abandoned_visits(_read_output(spark, path, (
        "user_id string, stretch bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, carted array<string>, "
        "filled boolean, bought boolean, date date, batch_id bigint")))
