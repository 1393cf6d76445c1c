"""Written files give back what went in, and jobs hold on unusual but valid input."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from kestrel.functions.columns import epoch_to_wall_clock, strict_double
from kestrel.plans import clickstream as ck
from kestrel.plans import corpus as cp
from kestrel.sources.files import (
    read_written_csv,
    scan_category_links,
    scan_csv_header,
    sink_csv,
    sink_documents,
    sink_feature_matrix,
    sink_text,
    sql_over_views,
)
from kestrel.streaming import clickstream_stream as st
from tests.duck import assert_same_rows, spark_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="kestrel-files-")


def test_written_csv_reads_back_any_text(spark, folder):
    # Made-up values that a CSV file could confuse with its own marks.
    texts = ["buy\n", "a\r\nb", '"', 'say "x", y', "\\", "\\\\", "\\N", "\\n", "\\\\n", 'end\\"', "", " x ", None, ","]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for compression in ("gzip", None):
        sink_csv(df, f"{folder}/{compression}", compression)
        back = read_written_csv(spark, f"{folder}/{compression}", df.schema)
        assert [r.text for r in back.orderBy("id").collect()] == texts


def test_written_csv_is_read_back_without_taking_texts_apart(spark, folder, capsys):
    # Made-up texts that look like the marks used on the way.
    texts = ["\\0", "\\\\0n", "0\\", "\\\n\\0", "\\r\r\\\\", "plain"]
    sink_csv(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), f"{folder}/marks")
    back = read_written_csv(spark, f"{folder}/marks", "id long, text string")
    assert [r.text for r in back.orderBy("id").collect()] == texts
    capsys.readouterr()
    back.explain()
    assert "lambda" not in capsys.readouterr().out


def test_headed_csv_keeps_quotes_and_commas(spark, folder):
    texts = ['say "x", y', '"', "a,b", "plain", '""', "end,"]
    sink_csv(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), f"{folder}/head", None)
    rows = scan_csv_header(spark, f"{folder}/head").collect()
    assert {int(r.id): r.text for r in rows} == dict(enumerate(texts))


def test_other_sinks_read_back(spark, folder):
    sink_text(spark.createDataFrame([(1, "a"), (2, None)], "x int, y string").orderBy("x"), f"{folder}/text")
    assert [r.value for r in spark.read.text(f"{folder}/text").collect()] == ["1,a", "2,"]
    sink_documents(spark.createDataFrame([(1, None)], "id int, rating double"), f"{folder}/json")
    assert [r.value for r in spark.read.text(f"{folder}/json").collect()] == ['{"id":1,"rating":null}']
    weights = spark.createDataFrame([("d", 2, 0.5), ("d", 1, 0.25)], "doc_id string, term_id int, tf double")
    sink_feature_matrix(weights, f"{folder}/vectors", "tf")
    assert [tuple(v) for v in spark.read.parquet(f"{folder}/vectors").first().vector] == [(1, 0.25), (2, 0.5)]


def test_text_readers(spark, folder):
    with open(f"{folder}/links.csv", "w") as file:
        file.write('"7","a ""b"", c"\n"8",plain\n')
    assert [tuple(r) for r in scan_category_links(spark, f"{folder}/links.csv").collect()] == [
        ("7", 'a "b", c'), ("8", "plain")]
    with open(f"{folder}/head.csv", "w") as file:
        file.write("A,b\n01,x\n")
    table = scan_csv_header(spark, f"{folder}/head.csv")
    assert table.first().asDict() == {"A": "01", "b": "x"}
    assert sql_over_views(spark, "select a from t where B = 'x'", t=table).first()[0] == "01"


def test_numbers_with_line_ends_are_no_numbers(spark):
    df = spark.createDataFrame([("1.5",), ("1.5\n",), ("1.5\r",)], "t string")
    assert [r[0] for r in df.select(strict_double("t")).collect()] == [1.5, None, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_any_epoch_converts_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1511539200,), (1511539200000,), (10**13,), (2**63 - 1,)], "e long")
        got = [r[0] for r in df.select(epoch_to_wall_clock("e", "Asia/Shanghai").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2017-11-25 00:00:00", "+49868-10-09 00:00:00", None, None]


def test_tiny_scores_rank_by_their_real_value(spark):
    docs = spark.createDataFrame([("a", 1, 1e-13), ("b", 1, 3e-13)], "doc_id string, term_id int, weight double")
    query = spark.createDataFrame([("q", 1, 1.0)], "query_id string, term_id int, weight double")
    found = cp.similar_documents(query, docs, k=2).orderBy("rank").collect()
    assert [(r.doc_id, r.score) for r in found] == [("b", 3e-13), ("a", 1e-13)]
    links = spark.createDataFrame([("a", "x"), ("b", "y")], "doc_id string, category string")
    found = cp.knn_neighbors(query, docs, links, docs.select("doc_id"), k=2).orderBy("rank").collect()
    assert [(r.doc_id, r.score) for r in found] == [("b", 3e-13), ("a", 1e-13)]


def test_stream_reads_a_folder_of_files_and_resumes(spark, small_dir, folder):
    log = pq.read_table(f"{small_dir}/behavior_log.parquet")
    spark.createDataFrame([], "x int").write.parquet(f"{folder}/behavior_log.parquet")
    half = log.num_rows // 2
    pq.write_table(log.slice(0, half), f"{folder}/behavior_log.parquet/a.parquet")
    st.stream_prepare_job(spark, folder, f"{folder}/work")
    pq.write_table(log.slice(half), f"{folder}/behavior_log.parquet/b.parquet")
    again = st.stream_prepare_job(spark, folder, f"{folder}/work")
    expected = ck.prepare_events(ck.read_behavior_log(spark, small_dir))
    assert_same_rows(spark_rows(again), spark_rows(expected))
    assert_same_rows(spark_rows(st.stream_daily_traffic_job(spark, folder)), spark_rows(st.daily_traffic(expected)))


def test_stream_without_a_row_in_the_window_is_empty(spark, folder):
    spark.createDataFrame([(1, 1, 1, "pv", 5)], st.RAW_SCHEMA).write.parquet(f"{folder}/behavior_log.parquet")
    for job in (st.stream_prepare_job, st.stream_daily_traffic_job, st.stream_hourly_behavior_job):
        assert job(spark, folder).count() == 0


def test_time_window_reaches_the_scan(spark, small_dir):
    plan = ck.time_window_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(epoch" in plan and "LessThan(epoch" in plan


def test_approximate_counts_are_close(spark, small_dir):
    events = ck.prepare_events(ck.read_behavior_log(spark, small_dir))
    exact = {r.date: r.visitors for r in ck.daily_unique_visitors(events).collect()}
    for row in ck.approx_daily_unique_visitors(events).collect():
        assert abs(row.approx_visitors - exact[row.date]) <= max(1, 0.05 * exact[row.date])


def test_top_coefficient_words(spark):
    coefs = spark.createDataFrame([(-1, 9.0), (0, 0.5), (1, 2.0), (2, -3.0)], "term_id int, weight double")
    vocab = spark.createDataFrame([("a", 0, 1), ("b", 1, 1), ("c", 2, 1)], "word string, term_id int, n int")
    assert [r.word for r in cp.top_coefficient_words(coefs, vocab).collect()][:2] == ["b", "a"]
