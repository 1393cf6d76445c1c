"""Physical plan checks: filters and column pruning reach the Parquet scan, no Python UDF
runs in any job, and ranking jobs never pull a whole table into one partition."""

from __future__ import annotations

import pytest

from kestrel.plans import clickstream as ck
from kestrel.plans import corpus as cp
from kestrel.plans import summaries as sm
from kestrel.plans import trips as tr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(ck.prepare_events(ck.read_behavior_log(spark, small_dir)))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(epoch), GreaterThan(epoch,0), GreaterThanOrEqual(epoch," in scan


def test_projection_reaches_the_scan(spark, small_dir):
    text = plan_text(sm.rating_histogram(sm._ratings(spark, small_dir)))
    assert "ReadSchema: struct<rating:double>" in text
    text = plan_text(ck.behavior_by_hour(ck._events(spark, small_dir)))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,category_id:bigint,behavior:string,epoch:bigint>" in text


@pytest.mark.parametrize("name", ["events", "rf", "trips", "weights", "similar", "items"])
def test_no_python_udfs(spark, small_dir, name):
    build = {
        "events": lambda: ck.traffic_conversion_report(ck._events(spark, small_dir)),
        "rf": lambda: ck.rf_score(ck._events(spark, small_dir)),
        "trips": lambda: tr.hourly_summary(tr.clean_basic(tr.read_trips(spark, small_dir))),
        "weights": lambda: cp.fit_corpus(cp._docs(spark, small_dir))["weights"],
        "similar": lambda: cp.similar_documents_cosine_job(spark, small_dir),
        "items": lambda: ck.item_ranking(ck._events(spark, small_dir)),
    }[name]
    text = plan_text(build())
    assert not any(node in text for node in PYTHON_NODES)


def test_global_ranks_avoid_single_partition(spark, small_dir):
    events = ck._events(spark, small_dir)
    for df in (ck.rf_score(events), ck.recency_rank(events), ck.frequency_rank(events)):
        assert "SinglePartition" not in plan_text(df)


def test_top_k_is_not_a_full_sort(spark, small_dir):
    text = plan_text(tr.top_drivers_per_minute(tr.clean_basic(tr.read_trips(spark, small_dir))))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", ["similar_documents_dot_job", "similar_documents_cosine_job",
                                 "knn_neighbors_job"])
def test_retrieval_never_shuffles_the_score_table(spark, small_dir, job):
    import re

    text = plan_text(getattr(cp, job)(spark, small_dir))
    # Scores are summed where the document's vector lives: no shuffle by (query, document).
    assert not re.search(r"hashpartitioning\(query_id#\d+, doc_id#\d+", text)
    assert re.search(r"hashpartitioning\(doc_id#\d+", text)
    # The per-query cut runs inside each task before the shuffle by query.
    assert "WindowGroupLimit" in text
