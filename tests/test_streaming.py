"""The streaming preparation must equal the batch preparation whatever the batch sizes,
stops and restarts, with copies of rows spread over different batches."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kestrel.plans import clickstream as ck
from kestrel.plans.shopping import ABANDONED_VISITS_SQL, abandoned_visits
from kestrel.streaming import clickstream_stream as st
from tests.duck import assert_same_rows, duck_connection, duck_rows, spark_rows


def _split_log(spark, small_dir, parts):
    """The log cut into ``parts`` Arrow tables, each also repeating a slice of the previous
    part, so exact copies arrive in different batches."""
    log = pq.read_table(f"{small_dir}/behavior_log.parquet").select(ck.RAW_COLUMNS)
    size = log.num_rows // parts + 1
    chunks = [log.slice(i * size, size) for i in range(parts)]
    tables = []
    for i, chunk in enumerate(chunks):
        extra = chunks[i - 1].slice(0, 25) if i else chunk.slice(0, 0)
        tables.append(pa.concat_tables([chunk, extra]))
    return tables


def test_stream_with_restart_equals_batch(spark, small_dir):
    tables = _split_log(spark, small_dir, 4)
    work = tempfile.mkdtemp(prefix="kestrel-stream-work-")
    # First run sees only the first two parts, then stops.
    staged = tempfile.mkdtemp(prefix="kestrel-stream-staged-")
    for i in range(2):
        pq.write_table(tables[i], f"{staged}/part{i:02d}.parquet")
    st.run_available(spark, staged, work, file_glob="*.parquet",
                     reports=("daily_traffic", "hourly_behavior", "visit_parts"))
    # Restart with the remaining parts added.
    for i in range(2, 4):
        pq.write_table(tables[i], f"{staged}/part{i:02d}.parquet")
    paths = st.run_available(spark, staged, work, file_glob="*.parquet",
                             reports=("daily_traffic", "hourly_behavior", "visit_parts"))
    expected = ck.prepare_events(ck.read_behavior_log(spark, small_dir))
    assert_same_rows(spark_rows(st.read_prepared_table(spark, paths["prepared"])), spark_rows(expected))
    daily = spark.read.parquet(paths["daily_traffic"]).select("date", "page_views", "visitors")
    ref = expected.groupBy("date").agg(F.count_if(F.col("behavior") == "pv").alias("page_views"),
                                       F.count_distinct("user_id").alias("visitors"))
    assert_same_rows(spark_rows(daily), spark_rows(ref))
    hourly = spark.read.parquet(paths["hourly_behavior"]).select("date", "hour", "pv", "fav", "cart", "buy")
    assert_same_rows(spark_rows(hourly), spark_rows(st.hourly_behavior(expected)))
    parts = spark.read.parquet(paths["visit_parts"])
    assert_same_rows(spark_rows(abandoned_visits(parts)),
                     duck_rows(duck_connection(small_dir), ABANDONED_VISITS_SQL))


def test_stream_does_not_count_the_rows_it_has_seen(spark, small_dir):
    work = tempfile.mkdtemp(prefix="kestrel-stream-work-")
    pq.write_table(_split_log(spark, small_dir, 1)[0], f"{work}/part.parquet")
    query = st.start_prepare_stream(spark, work, f"{work}/prepared", f"{work}/checkpoint")
    query.awaitTermination()
    seen = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
    assert sum(s["numRowsUpdated"] for s in seen) > 0 and all(s["numRowsTotal"] <= 0 for s in seen)


def _stream_rows(spark, staged, work, name, rows, reports=("daily_traffic", "visit_parts")):
    """Put one more file of made-up events into the log and stream it."""
    columns = zip(*rows)
    pq.write_table(pa.table({c: pa.array(v, pa.string() if c == "behavior" else pa.int64())
                             for c, v in zip(ck.RAW_COLUMNS, columns)}), f"{staged}/{name}.parquet")
    return st.run_available(spark, staged, work, reports=reports)


def test_a_batch_does_not_read_earlier_rows_again(spark):
    staged, work = (tempfile.mkdtemp(prefix="kestrel-stream-") for _ in range(2))
    start = 1511600000  # 2017-11-25 16:53:20 in the shop's zone
    first = [(1, 10, 5, "pv", start), (1, 10, 5, "pv", start + 1500), (1, None, 5, "pv", start + 3000)]
    paths = _stream_rows(spark, staged, work, "a", first)
    # Deliberately corrupted for the test: whoever reads the first batch's rows again fails.
    written = list(Path(paths["prepared"]).glob("date=*/batch_id=0/*.parquet"))
    assert written
    for file in written:
        file.write_bytes(b"made up for the test")
    # Copies of both earlier rows, one with a NULL, and two events of the same visit.
    _stream_rows(spark, staged, work, "b", [
        first[0], first[2], (1, 11, 5, "cart", start + 600), (1, 12, 5, "pv", start + 4500), (2, 10, 5, "pv", start)])
    new = spark.read.parquet(*map(str, Path(paths["prepared"]).glob("date=*/batch_id=1")))
    assert sorted((r.user_id, r.item_id) for r in new.collect()) == [("1", "11"), ("1", "12"), ("2", "10")]
    daily = spark.read.parquet(paths["daily_traffic"]).select("page_views", "visitors").collect()
    assert [tuple(r) for r in daily] == [(5, 2)]
    visits = abandoned_visits(spark.read.parquet(paths["visit_parts"])).collect()
    assert [(r.user_id, (r.end_ts - r.start_ts).seconds, r.cart_items) for r in visits] == [("1", 4500, 1)]


def test_hours_add_up_over_batches_without_the_earlier_rows(spark):
    staged, work = (tempfile.mkdtemp(prefix="kestrel-stream-") for _ in range(2))
    start = 1511600000  # 2017-11-25 16:53:20 in the shop's zone
    first = [(1, 10, 5, "pv", start), (1, 10, 5, "buy", start + 1500)]
    paths = _stream_rows(spark, staged, work, "a", first, ("hourly_behavior",))
    for file in Path(paths["prepared"]).glob("date=*/batch_id=0/*.parquet"):
        file.write_bytes(b"made up for the test")  # deliberately corrupted for the test
    _stream_rows(spark, staged, work, "b", [*first, (2, 10, 5, "pv", start)], ("hourly_behavior",))
    hourly = spark.read.parquet(paths["hourly_behavior"]).select("hour", "pv", "fav", "cart", "buy").collect()
    assert sorted(map(tuple, hourly)) == [(16, 2, 0, 0, 0), (17, 0, 0, 0, 1)]
