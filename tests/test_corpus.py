"""Corpus parsing, features, retrieval and the classifier on small hand-built corpora."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.plans import corpus as cp


def corpus_lines(spark, lines):
    rows = [(line, "f", i) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line string, file string, row bigint")


# Documents built below are made up for the tests.
def doc(doc_id, text):
    return f'<doc id="{doc_id}" url="https://example.org/{doc_id}">{text}</doc>'


def test_scan_drops_untagged_lines_and_keeps_text(spark):
    lines = [doc("1", "Hello"), "", '<?xml version="1.0"?>', "plain text", "</doc>",
             '<doc id="9">no url</doc>', doc("2", ""), doc("AU3", "Déjà vu 42x")]
    docs = cp.scan_documents(corpus_lines(spark, lines)).select("doc_id", "text").collect()
    assert [tuple(d) for d in docs] == [("1", "Hello"), ("2", ""), ("AU3", "Déjà vu 42x")]


def test_tokens_pool_in_file_order(spark):
    lines = [doc("1", "B a"), doc("2", "x1y"), doc("1", "Zeta, éa")]
    toks = {r.doc_id: r.tokens for r in cp.tokenize_corpus(cp.scan_documents(corpus_lines(spark, lines))).collect()}
    assert toks == {"1": ["b", "a", "zeta", "a"], "2": ["x", "y"]}


def test_tf_and_tfidf_on_two_documents(spark):
    docs = cp.scan_documents(corpus_lines(spark, [doc("d1", "a a b"), doc("d2", "a c")]))
    fitted = cp.fit_corpus(docs)
    vocab = {r.word: r.term_id for r in fitted["vocab"].collect()}
    assert vocab == {"a": 0, "b": 1, "c": 2}
    tf = {(r.doc_id, r.term_id): r.tf for r in fitted["tf"].collect()}
    assert math.isclose(tf[("d1", 0)], 2 / 3) and math.isclose(tf[("d1", 1)], 1 / 3)
    w = {(r.doc_id, r.term_id): r.weight for r in fitted["weights"].collect()}
    assert w[("d1", 0)] == 0.0 and math.isclose(w[("d1", 1)], math.log(2) / 3)


def test_vocabulary_cap_and_ties(spark):
    docs = cp.scan_documents(corpus_lines(spark, [doc("d1", "b a c c"), doc("d2", "a b d")]))
    words = cp.word_counts(cp.term_counts(docs))
    vocab = [tuple(r) for r in cp.vocabulary(words, size=3).orderBy("term_id").collect()]
    assert vocab == [("a", 0, 2), ("b", 1, 2), ("c", 2, 2)]


def _weights(spark, rows, id_col):
    return spark.createDataFrame(rows, f"{id_col} string, term_id int, weight double")


def test_similar_documents_pads_with_zero_scores_in_key_order(spark):
    docs = _weights(spark, [("d3", 0, 1.0), ("d1", 1, 1.0), ("d2", 2, 1.0), ("d4", 0, 0.5)], "doc_id")
    queries = _weights(spark, [("q", 0, 2.0)], "query_id")
    got = [(r.rank, r.doc_id, r.score) for r in cp.similar_documents(queries, docs, k=4).orderBy("rank").collect()]
    assert got == [(1, "d3", 2.0), (2, "d4", 1.0), (3, "d1", 0.0), (4, "d2", 0.0)]
    cos = [(r.rank, r.doc_id, round(r.score, 9)) for r in
           cp.similar_documents(queries, docs, k=2, metric="cosine").orderBy("rank").collect()]
    assert cos == [(1, "d3", 1.0), (2, "d4", 1.0)]


def test_knn_links_and_votes(spark):
    docs = _weights(spark, [("d1", 0, 1.0), ("d2", 0, 0.5), ("d3", 1, 1.0)], "doc_id")
    queries = _weights(spark, [("q", 0, 1.0)], "query_id")
    # Made-up category labels, one with a comma; d9 is not in the corpus.
    links = spark.createDataFrame([("d1", "x, y"), ("d1", "z"), ("d1", "z"), ("d2", "z"),
                                   ("d3", "w"), ("d9", "z")], "doc_id string, category string")
    ids = spark.createDataFrame([("d1",), ("d2",), ("d3",)], "doc_id string")
    nn = [(r.rank, r.doc_id, r.category, r.score) for r in
          cp.knn_neighbors(queries, docs, links, ids, k=3).orderBy("rank").collect()]
    assert nn == [(1, "d1", "x, y", 1.0), (2, "d1", "z", 1.0), (3, "d2", "z", 0.5)]
    votes = [(r.rank, r.category, r.votes) for r in
             cp.knn_category_vote(cp.knn_neighbors(queries, docs, links, ids, k=4)).collect()]
    assert votes == [(1, "z", 2), (2, "w", 1), (3, "x, y", 1)]


def test_one_training_step_matches_numpy(spark):
    tf = spark.createDataFrame([("AU1", 0, 0.5), ("AU1", 1, 0.5), ("d2", 1, 1.0), ("d3", 2, 1.0)],
                               "doc_id string, term_id int, tf double")
    labels = spark.createDataFrame([("AU1", 1), ("d2", 0), ("d3", 0), ("d4", 0)], "doc_id string, label int")
    coefs, history = cp.logreg_minibatch(tf, labels, n_terms=3, iters=1, lr=5.0, l2=0.001, batch=1000)
    # A batch of 1000 expected rows out of 4 keeps every document; from zero weights every
    # margin is 0, so sigmoid is 0.5 everywhere.
    x = np.array([[0.5, 0.5, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]])
    y = np.array([1.0, 0.0, 0.0, 0.0])
    r = 0.5 - y
    w = -5.0 * (x.T @ r / 4)
    b = -5.0 * (r.sum() / 4)
    got = {row.term_id: row.weight for row in coefs.collect()}
    assert all(math.isclose(got[t], w[t]) for t in range(3))
    assert math.isclose(got[cp.INTERCEPT_ID], b)
    h = history.collect()[0]
    assert h.batch_docs == 4
    assert math.isclose(h.cost, 4 * math.log(2) + 0.001 * (float(w @ w) + b * b))


def test_training_batches_follow_per_step_samples_and_numpy(spark):
    # Forty documents, batches of about ten: each step's batch must be exactly the Bernoulli
    # sample with seed step + 1, and the weights must follow a plain NumPy run over them.
    ids = [f"AU{i}" if i % 3 == 0 else f"d{i}" for i in range(40)]
    rng = np.random.default_rng(5)
    x = np.zeros((40, 4))
    tf_rows = []
    for i in range(40):
        for t in rng.choice(4, size=int(rng.integers(0, 4)), replace=False):
            x[i, t] = float(rng.integers(1, 4))
        if x[i].sum():
            x[i] /= x[i].sum()
        tf_rows += [(ids[i], int(t), float(x[i, t])) for t in range(4) if x[i, t]]
    y = np.array([1.0 if d.startswith("AU") else 0.0 for d in ids])
    tf = spark.createDataFrame(tf_rows, "doc_id string, term_id int, tf double")
    labels = spark.createDataFrame([(d, int(v)) for d, v in zip(ids, y)], "doc_id string, label int")
    coefs, history = cp.logreg_minibatch(tf, labels, n_terms=4, iters=4, lr=2.0, l2=0.01, batch=10)

    w, b = np.zeros(4), 0.0
    hist = history.orderBy("iteration").collect()
    for i in range(4):
        chosen = {r.doc_id for r in cp.sample_bernoulli(labels, 10, seed=i + 1, key_cols=["doc_id"]).collect()}
        rows = [k for k, d in enumerate(ids) if d in chosen]
        assert hist[i].batch_docs == len(rows)
        if not rows:
            assert hist[i].cost is None
            continue
        z = x[rows] @ w + b
        r = 1 / (1 + np.exp(-z)) - y[rows]
        loss = float(np.sum(np.logaddexp(0, z) - y[rows] * z))
        w = w - 2.0 * (x[rows].T @ r / len(rows) + 2 * 0.01 * w)
        b = b - 2.0 * (r.sum() / len(rows) + 2 * 0.01 * b)
        assert math.isclose(hist[i].cost, loss + 0.01 * (float(w @ w) + b * b), rel_tol=1e-9)
    got = {row.term_id: row.weight for row in coefs.collect()}
    assert all(math.isclose(got[t], w[t], rel_tol=1e-9, abs_tol=1e-12) for t in range(4))
    assert math.isclose(got[cp.INTERCEPT_ID], b, rel_tol=1e-9, abs_tol=1e-12)


def test_confusion_counts_sum_to_rows(spark):
    preds = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], "label int, prediction int")
    r = cp.confusion_f1(preds).collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 1, 1, 2)
    assert math.isclose(r.f1, 1 / (1 + 1))
    none = spark.createDataFrame([(0, 0)], "label int, prediction int")
    assert cp.confusion_f1(none).collect()[0].f1 is None


def test_classifier_eval_laws(spark, small_dir):
    r = cp.court_classifier_eval_job(spark, small_dir).collect()[0]
    docs = cp.scan_documents(cp.read_corpus_lines(spark, small_dir)).select("doc_id").distinct()
    held = docs.where(cp.unit_hash(cp.HELD_OUT_SEED, "doc_id") < F.lit(cp.HELD_OUT_FRACTION))
    assert r.tp + r.fp + r.fn + r.tn == held.count()
    assert r.tp + r.fn == held.where(F.col("doc_id").startswith("AU")).count()
