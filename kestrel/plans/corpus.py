"""Text corpus analysis: parsing a tagged one-document-per-line corpus, tokens, vocabulary,
term-frequency and TF-IDF features, nearest-neighbour retrieval and category votes, and a
mini-batch logistic classifier separating court decisions from encyclopaedia articles.

Documents come from ``corpus_lines.line`` shaped ``<doc id="ID" url="URL">TEXT</doc>``.
Lines sharing an id pool their tokens. A token is a maximal run of ASCII letters,
lower-cased. The vocabulary is the ``size`` most frequent tokens (ties by word), numbered
from 0; vectors are stored sparsely as long tables ``doc_id, term_id, value`` rather than
dense arrays, so a document costs only its distinct terms.

Scale notes: token occurrences are counted per (document, word) with map-side partial
aggregation before any shuffle; the vocabulary, IDF and model weights are bounded by the
vocabulary size and are the only tables broadcast. Query scoring broadcasts the query
vectors only after counting them. Per-query top-k uses a window with a group limit, which
Spark applies inside each map task before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from kestrel.functions.columns import unit_hash
from kestrel.operators.ranking import top_k, top_k_per_group
from kestrel.operators.sampling import sample_bernoulli
from kestrel.session import new_work_dir, shared_root
from kestrel.sources.files import sink_csv, sink_feature_matrix
from kestrel.sources.tables import read_table
from kestrel.sources.tagged_documents import parse_tagged_documents

# Defaults: vocabulary size, neighbours per query, the id prefix of court decisions, the
# keywords whose mean counts are compared between the two classes, and the classifier's
# steps, rate, L2 weight and mini-batch size.
VOCAB_SIZE = 20_000
K_NEIGHBORS = 10
COURT_PREFIX = "AU"
KEYWORDS = ("applicant", "and", "attack", "protein", "court")
TRAIN_STEPS = 20
TRAIN_RATE = 5.0
TRAIN_L2 = 0.001
BATCH_SIZE = 256
# Mini-batches that are read in one job.
STEPS_AT_ONCE = 10
HELD_OUT_SEED = 2024
HELD_OUT_FRACTION = 0.2

# Scores are ranked by this many significant digits, so that equal scores summed in a
# different order still tie and fall back to the key order.
SCORE_DIGITS = 12

# Query vectors up to this many rows are broadcast to the document vectors.
BROADCAST_QUERY_ROWS = 1_000_000
INTERCEPT_ID = -1

# Pre-drawn classifier batches (about steps * batch size rows) up to this many rows are
# broadcast to the TF table.
BROADCAST_BATCH_ROWS = 2_000_000

TOKEN_PATTERN = "[A-Za-z]+"


# ---------------------------------------------------------------------------------------
# Documents and tokens
# ---------------------------------------------------------------------------------------

def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines with their file position (``file``, ``row``), which orders the lines of
    a pooled document."""
    return read_table(spark, data_dir, "corpus_lines").select(
        "line", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"))


def scan_documents(lines: DataFrame) -> DataFrame:
    """Parsed documents ``doc_id, text`` (one row per document line, with ``file`` and
    ``row`` when the lines carry them)."""
    order = [c for c in ("file", "row") if c in lines.columns]
    return parse_tagged_documents(lines, "line", order)


def tokens_of(text: Column) -> Column:
    """Lower-cased runs of ASCII letters of ``text``; digits, accented letters and
    punctuation separate tokens."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, tokens`` in text order; the lines of a pooled id
    follow their file order. Only one document's lines meet in a group."""
    per_line = docs.select("doc_id", F.struct("file", "row", tokens_of(F.col("text")).alias("t"))
                           .alias("line"))
    return (per_line.groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("line")).alias("lines"))
            .select("doc_id", F.flatten(F.transform("lines", lambda x: x["t"])).alias("tokens")))


def token_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per token occurrence: ``<id_col>, word``."""
    return docs.select(id_col, F.explode(tokens_of(F.col(text_col))).alias("word"))


def term_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Occurrences of each word per document ``<id_col>, word, n`` (pooled over lines)."""
    return (token_rows(docs, id_col, text_col).groupBy(id_col, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_counts(counts: DataFrame) -> DataFrame:
    """Total occurrences of every word: ``word, n``."""
    return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def all_words(docs: DataFrame) -> DataFrame:
    """Total occurrences of every word, counted without a step per document: ``word, n``."""
    return token_rows(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(words: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most frequent words (all if fewer), ties by word, numbered from 0:
    ``word, term_id, n``. The top-k never sorts the whole word table, and the numbering
    window runs over at most ``size`` rows."""
    top = top_k(words, size, [F.col("n").desc(), F.col("word").asc()])
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select("word", (F.row_number().over(w) - 1).cast("int").alias("term_id"), "n")


def vocabulary_ends(vocab: DataFrame, head: int = 10, tail: int = 20) -> DataFrame:
    """The two ends of a numbered vocabulary, to check where its size cap cut: the ``head``
    most frequent words (``list = 'top'``) and the ``tail`` least frequent kept words
    (``list = 'last'``), as ``list, term_id, word, n``. In a vocabulary shorter than
    ``head + tail`` a word may stand in both lists. The vocabulary is bounded by its size
    cap, so counting it is cheap."""
    size = vocab.count()
    top = vocab.where(F.col("term_id") < head).select(F.lit("top").alias("list"), "term_id", "word", "n")
    last = vocab.where(F.col("term_id") >= size - tail).select(
        F.lit("last").alias("list"), "term_id", "word", "n")
    return top.unionByName(last)


def encode_tokens(counts: DataFrame, vocab: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Map words to vocabulary positions, dropping unknown words: ``<id_col>, term_id, n``.
    The vocabulary is bounded by its size parameter and is broadcast."""
    return (counts.join(F.broadcast(vocab.select("word", "term_id")), on="word", how="inner")
            .select(id_col, "term_id", F.col("n").cast("bigint").alias("n")))


def term_frequency(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``tf`` = term count / the document's count of vocabulary tokens; only non-zero
    entries, and no rows for a document without vocabulary tokens."""
    total = F.sum("n").over(Window.partitionBy(id_col))
    return encoded.select(id_col, "term_id", (F.col("n") / total).alias("tf"))


def term_presence(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Binary bag of words: ``present`` = 1 for each vocabulary word a document contains."""
    return encoded.select(id_col, "term_id", F.lit(1).alias("present"))


def inverse_document_frequency(encoded: DataFrame, n_docs: int) -> DataFrame:
    """Document frequency and unsmoothed ``idf = ln(n_docs / df)`` per vocabulary term."""
    return (encoded.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
            .select("term_id", "df",
                    F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf")))


def tfidf(tf: DataFrame, idf: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``weight = tf * idf``, no length normalisation; the IDF table is bounded by the
    vocabulary and broadcast."""
    return (tf.join(F.broadcast(idf.select("term_id", "idf")), on="term_id", how="inner")
            .select(id_col, "term_id", (F.col("tf") * F.col("idf")).alias("weight")))


def fit_corpus(docs: DataFrame, size: int = VOCAB_SIZE) -> dict:
    """Vocabulary, counts and weights of a parsed corpus.

    Returns DataFrames ``counts`` (doc_id, word, n), ``words``, ``vocab``, ``encoded``,
    ``tf``, ``idf``, ``weights`` (TF-IDF) and the integer ``n_docs`` (distinct ids,
    including documents without vocabulary tokens). The text is tokenised once: everything
    comes from the checkpointed word counts.
    """
    shared_root(docs.sparkSession)
    counts = term_counts(docs).checkpoint(eager=True)
    words = word_counts(counts)
    vocab = vocabulary(words, size).checkpoint(eager=True)
    encoded = encode_tokens(counts, vocab)
    tf = term_frequency(encoded)
    n_docs = docs.select("doc_id").distinct().count()
    idf = inverse_document_frequency(encoded, n_docs)
    return {"counts": counts, "words": words, "vocab": vocab, "encoded": encoded, "tf": tf,
            "idf": idf, "weights": tfidf(tf, idf), "n_docs": n_docs}


def vectorize_with_vocabulary(texts: DataFrame, vocab: DataFrame, idf: DataFrame | None = None,
                              id_col: str = "query_id", text_col: str = "text") -> DataFrame:
    """Vectorise texts with a vocabulary fitted elsewhere: TF (``tf``) or, given an IDF
    table, TF-IDF (``weight``). Texts without vocabulary tokens have no rows."""
    encoded = encode_tokens(term_counts(texts, id_col, text_col), vocab, id_col)
    tf = term_frequency(encoded, id_col)
    return tf if idf is None else tfidf(tf, idf, id_col)


# ---------------------------------------------------------------------------------------
# Retrieval
# ---------------------------------------------------------------------------------------

def _query_side(query_weights: DataFrame) -> DataFrame:
    n = query_weights.count()
    return F.broadcast(query_weights) if n <= BROADCAST_QUERY_ROWS else query_weights


def _pad_with_smallest(scored: DataFrame, query_ids: DataFrame, candidates: DataFrame,
                       key_cols: list[str], k: int) -> DataFrame:
    """Add zero-score rows for the ``2k`` smallest candidate keys to every query, so that a
    query with fewer than ``k`` positive scores is filled in key order. Only ``2k`` keys are
    gathered (a bounded list), and they are attached by exploding that list."""
    smallest = top_k(candidates.select(*key_cols).distinct(), 2 * k,
                     [F.col(c).asc() for c in key_cols]).collect()
    if not smallest:
        return scored
    entries = F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in key_cols]) for r in smallest])
    padding = (query_ids.select("query_id", F.explode(entries).alias("p"))
               .select("query_id", *[F.col(f"p.{c}").alias(c) for c in key_cols],
                       F.lit(0.0).alias("score")))
    return (scored.unionByName(padding).groupBy("query_id", *key_cols)
            .agg(F.max("score").alias("score")))


def _by_document(doc_weights: DataFrame) -> DataFrame:
    """Document vectors clustered by document: one shuffle of the vectors, after which a
    document's (query, document) scores are complete inside its task, so neither the scores
    nor the norms are shuffled again."""
    return doc_weights.repartition("doc_id")


def _by_score() -> Column:
    """Ranks scores, which are never negative, from high to low by their leading digits."""
    unit = F.pow(F.lit(10.0), F.floor(F.log10("score")))
    digits = F.round(F.col("score") / unit, SCORE_DIGITS - 1)
    return F.when(F.col("score") > 0, digits * unit).otherwise(0.0).desc()


def _dot_scores(query_weights: DataFrame, doc_weights: DataFrame) -> DataFrame:
    """``query_id, doc_id, score`` for every pair sharing a term that has weight. With
    ``doc_weights`` clustered by document the sum needs no shuffle. Words of every document
    weigh 0; without them, a common word doesn't join all documents."""
    q = _query_side(query_weights.where("weight <> 0").select("query_id", "term_id", F.col("weight").alias("qw")))
    return (doc_weights.join(q, on="term_id", how="inner")
            .groupBy("query_id", "doc_id")
            .agg(F.sum(F.col("qw") * F.col("weight")).alias("score")))


def similar_documents(query_weights: DataFrame, doc_weights: DataFrame, k: int = K_NEIGHBORS,
                      metric: str = "dot") -> DataFrame:
    """Per query, the ``k`` nearest documents: ``query_id, rank, doc_id, score``.

    ``metric='dot'`` scores by the dot product of TF-IDF vectors over every document with a
    vector; ``'cosine'`` divides by both norms and leaves out all-zero documents (a zero
    query norm scores 0). Ties and zero scores are ordered by doc_id.
    """
    if metric not in ("dot", "cosine"):
        raise ValueError(f"unknown metric {metric!r}")
    docs = _by_document(doc_weights)
    scores = _dot_scores(query_weights, docs)
    candidates = docs.select("doc_id").distinct()
    if metric == "cosine":
        dnorm = docs.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("dn"))
        qnorm = _query_side(query_weights.groupBy("query_id").agg(
            F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("qn")))
        candidates = dnorm.where(F.col("dn") > 0).select("doc_id")
        scores = (scores.join(dnorm.where(F.col("dn") > 0), on="doc_id", how="inner")
                  .join(qnorm, on="query_id", how="inner")
                  .select("query_id", "doc_id",
                          F.when(F.col("qn") > 0, F.col("score") / (F.col("qn") * F.col("dn")))
                          .otherwise(F.lit(0.0)).alias("score")))
    order = [_by_score(), F.col("doc_id").asc()]
    # Scores are never negative, so padding (score 0) can only fill places the k best
    # positive scores leave open: cutting to k per query before padding changes nothing,
    # and the cut runs inside each task before the shuffle by query.
    best = top_k_per_group(scores, ["query_id"], order, k, name="__r").drop("__r")
    query_ids = query_weights.select("query_id").distinct()
    padded = _pad_with_smallest(best, query_ids, candidates, ["doc_id"], k)
    ranked = top_k_per_group(padded, ["query_id"], order, k, name="rank")
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "score")


# Two fields, each quoted (with inner quotes doubled) or bare, and nothing else on the line.
LINK_LINE = r'''\A(?:"((?:[^"]++|"")*+)"|([^",]*+)),(?:"((?:[^"]++|"")*+)"|([^",]*+))\z'''


def parse_link_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw quoted link lines as ``doc_id, category``, and the malformed lines as they are."""
    good = F.coalesce(F.col("line").rlike(LINK_LINE), F.lit(False))
    fields = [F.concat(F.replace(F.regexp_extract("line", LINK_LINE, i), F.lit('""'), F.lit('"')),
                       F.regexp_extract("line", LINK_LINE, i + 1)) for i in (1, 3)]
    return (lines.where(good).select(fields[0].alias("doc_id"), fields[1].alias("category")),
            lines.where(~good))


def existing_links(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Distinct exact (doc_id, category) pairs whose document exists in the corpus."""
    return (links.select("doc_id", "category").distinct()
            .join(doc_ids.select("doc_id").distinct(), on="doc_id", how="left_semi"))


def knn_neighbors(query_weights: DataFrame, doc_weights: DataFrame, links: DataFrame,
                  doc_ids: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """Per query, the ``k`` (document, category) links whose documents score highest by
    TF-IDF dot product: ``query_id, rank, doc_id, category, score``; ties by doc_id then
    category, and one document may fill several slots.

    Only the top ``k`` linked documents of a query can supply its top ``k`` links, so
    documents are cut to ``k`` per query before the links are attached.
    """
    valid = existing_links(links, doc_ids)
    linked_docs = valid.select("doc_id").distinct()
    docs = _by_document(doc_weights).join(linked_docs, on="doc_id", how="left_semi")
    scores = _dot_scores(query_weights, docs)
    order = [_by_score(), F.col("doc_id").asc()]
    # As in similar_documents: cut to k documents per query inside each task, then pad.
    best = top_k_per_group(scores, ["query_id"], order, k, "__r").drop("__r")
    query_ids = query_weights.select("query_id").distinct()
    docs_padded = _pad_with_smallest(best, query_ids, linked_docs, ["doc_id"], k)
    top_docs = top_k_per_group(docs_padded, ["query_id"], order, k, "__r")
    with_links = top_docs.drop("__r").join(valid, on="doc_id", how="inner")
    ranked = top_k_per_group(with_links, ["query_id"],
                             [_by_score(), F.col("doc_id").asc(), F.col("category").asc()],
                             k, name="rank")
    return ranked.select("query_id", F.col("rank").cast("int"), "doc_id", "category", "score")


def knn_category_vote(neighbors: DataFrame) -> DataFrame:
    """Categories of each query's neighbours with their votes, most votes first (ties by
    category), ranked from 1: ``query_id, rank, category, votes``."""
    votes = neighbors.groupBy("query_id", "category").agg(F.count(F.lit(1)).alias("votes"))
    w = Window.partitionBy("query_id").orderBy(F.col("votes").desc(), F.col("category").asc())
    return (votes.select("query_id", F.row_number().over(w).cast("int").alias("rank"),
                         "category", "votes")
            .orderBy("query_id", "rank"))


def category_counts(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Per category: ``links`` (its rows, repeats included) and ``documents`` (distinct
    linked documents present in the corpus), by documents descending then category."""
    present = doc_ids.select("doc_id").distinct().withColumn("__present", F.lit(True))
    flagged = links.join(present, on="doc_id", how="left")
    return (flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct(F.when(F.col("__present"), F.col("doc_id"))).alias("documents"))
        .orderBy(F.col("documents").desc(), F.col("category").asc()))


def category_features(links: DataFrame, weights: DataFrame) -> DataFrame:
    """One weighted vector per (category, document) link: ``category, doc_id, term_id,
    weight``; documents without links and links to unknown documents drop out."""
    pairs = links.select("doc_id", "category").distinct()
    return weights.join(pairs, on="doc_id", how="inner").select("category", "doc_id", "term_id", "weight")


# ---------------------------------------------------------------------------------------
# Classes and keywords
# ---------------------------------------------------------------------------------------

def label_by_prefix(doc_ids: DataFrame, prefix: str = COURT_PREFIX) -> DataFrame:
    """``label`` = 1 when doc_id starts with ``prefix`` (case-sensitive), else 0."""
    return doc_ids.select("doc_id").distinct().select(
        "doc_id", F.col("doc_id").startswith(prefix).cast("int").alias("label"))


def keyword_mean_count(counts: DataFrame, words: tuple[str, ...] = KEYWORDS,
                       prefix: str = COURT_PREFIX) -> DataFrame:
    """Per class and keyword, the mean count of the keyword over the class's documents that
    contain it: ``label, word, mean_count``. Keywords are filtered before any shuffle."""
    kw = counts.where(F.col("word").isin(*words))
    return (kw.groupBy(F.col("doc_id").startswith(prefix).cast("int").alias("label"), "word")
            .agg(F.avg("n").alias("mean_count")).orderBy("label", "word"))


# ---------------------------------------------------------------------------------------
# Mini-batch logistic regression on term frequencies
# ---------------------------------------------------------------------------------------

_HISTORY_SCHEMA = StructType([StructField("iteration", IntegerType(), False),
                              StructField("batch_docs", LongType(), False),
                              StructField("cost", DoubleType(), True),
                              StructField("loss", DoubleType(), True),
                              StructField("penalty", DoubleType(), True)])


def logreg_minibatch(tf: DataFrame, labels: DataFrame, n_terms: int, iters: int = TRAIN_STEPS,
                     lr: float = TRAIN_RATE, l2: float = TRAIN_L2, batch: int = BATCH_SIZE):
    """Logistic regression on TF features plus an intercept, from zero weights.

    Step ``i`` draws a Bernoulli batch of about ``batch`` documents with seed ``i + 1``
    (reproducible, independent of partitioning) and applies
    ``w -= lr * (mean((sigmoid(w.x) - y) * x) + 2 * l2 * w)`` to every weight, intercept
    included. An empty batch is skipped. The logged cost is the batch's summed log-loss at
    the old weights plus the L2 penalty at the new ones.

    All batches are drawn in one pass before training: each document's list of steps comes
    from the same seeded hashes a per-step sample would use, and the TF rows of the chosen
    documents are written once under the shared folder, partitioned by step. A step then
    reads only its own partition (about ``batch`` documents), never the whole TF table, and
    the written batches survive a lost executor. Each batch document also gets an intercept
    row (term -1, value 1).

    The steps themselves run on the driver, which holds ``STEPS_AT_ONCE`` batches: about ``batch``
    documents each, with at most ``n_terms + 1`` rows each.

    Returns ``(coefficients, history)``: ``term_id, weight`` (intercept as term_id -1) and
    ``iteration, batch_docs, cost, loss, penalty``, where the cost is the sum of the last two.
    """
    spark = tf.sparkSession
    batches_path = f"{new_work_dir(spark, 'logreg-batches')}/batches"
    docs = labels.select("doc_id", F.col("label").cast("double").alias("y")).checkpoint(eager=True)
    n_docs = docs.count()
    p = min(1.0, float(batch) / n_docs) if n_docs else 0.0
    batches = None
    if iters > 0 and n_docs:
        steps = F.filter(F.sequence(F.lit(0), F.lit(iters - 1)),
                         lambda i: unit_hash(i + 1, "doc_id") < F.lit(p))
        members = docs.select("doc_id", "y", F.explode(steps).alias("step")).checkpoint(eager=True)
        # About iters * batch rows: broadcast when within the bound, else a shuffled join.
        member_rows = members.count()
        chosen = F.broadcast(members) if member_rows <= BROADCAST_BATCH_ROWS else members
        # Spark moves this filter below the term frequencies, which only chosen documents need.
        picked = tf.select("doc_id", "term_id", "tf").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        term_rows = picked.join(chosen, on="doc_id", how="inner")
        intercept_rows = members.select("doc_id", F.lit(INTERCEPT_ID).cast(tf.schema["term_id"].dataType)
                                        .alias("term_id"), F.lit(1.0).alias("tf"), "y", "step")
        if member_rows:
            (term_rows.select("doc_id", "term_id", "tf", "y", "step").unionByName(intercept_rows)
             .repartition("step", "doc_id").write.partitionBy("step").parquet(batches_path))
            batches = spark.read.parquet(batches_path)

    w = np.zeros(n_terms)
    b = 0.0
    history = []
    ahead = None
    for i in range(iters):
        # A few batches, of about ``batch`` documents each, are small enough for one machine.
        if batches is not None and i % STEPS_AT_ONCE == 0:
            ahead = batches.where(F.col("step").between(i, i + STEPS_AT_ONCE - 1)).toArrow()
        rows = None if ahead is None else ahead.filter(pc.equal(ahead["step"], i))
        if rows is None or not rows.num_rows:
            history.append((i, 0, None, None, float(l2 * (np.sum(w * w) + b * b))))
            continue
        ids, at = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
        term, value = rows["term_id"].to_numpy(), rows["tf"].to_numpy()
        size = len(ids)
        y = np.zeros(size)
        y[at] = rows["y"].to_numpy()
        is_word = term != INTERCEPT_ID
        weights = np.where(is_word, w[np.where(is_word, term, 0)] if n_terms else 0.0, b)
        z = np.bincount(at, value * weights, size)
        batch_loss = float(np.sum(np.logaddexp(0.0, z) - y * z))
        residual = np.exp(-np.logaddexp(0.0, -z)) - y
        slope = residual[at] * value
        g = np.bincount(term[is_word], slope[is_word], n_terms)
        g_b = float(slope[~is_word].sum())
        w = w - lr * (g / size + 2 * l2 * w)
        b = b - lr * (g_b / size + 2 * l2 * b)
        penalty = l2 * (float(np.dot(w, w)) + b * b)
        history.append((i, size, batch_loss + penalty, batch_loss, penalty))
    coef_rows = [(INTERCEPT_ID, float(b))] + [(int(t), float(v)) for t, v in enumerate(w)]
    coefs = spark.createDataFrame(coef_rows, "term_id int, weight double")
    return coefs, spark.createDataFrame(history, _HISTORY_SCHEMA)


def top_coefficient_words(coefs: DataFrame, vocab: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vocabulary words with the largest coefficients (the intercept is not a
    word): ``word, term_id, weight``."""
    words = coefs.where(F.col("term_id") != INTERCEPT_ID).join(
        F.broadcast(vocab.select("word", "term_id")), on="term_id", how="inner")
    return top_k(words.select("word", "term_id", "weight"), k,
                 [F.col("weight").desc(), F.col("word").asc()])


def classify_documents(tf: DataFrame, doc_ids: DataFrame, coefs: DataFrame,
                       use_intercept: bool = True) -> DataFrame:
    """Predict 1 when a document's margin (``sum(tf * w)``, plus the intercept unless
    ``use_intercept`` is off) is strictly positive: ``doc_id, margin, prediction``."""
    b = coefs.where(F.col("term_id") == INTERCEPT_ID).select(F.col("weight").alias("b"))
    weights = coefs.where(F.col("term_id") != INTERCEPT_ID)
    margins = (tf.join(F.broadcast(weights), on="term_id", how="inner").groupBy("doc_id")
               .agg(F.sum(F.col("tf") * F.col("weight")).alias("m")))
    intercept = b.collect()[0]["b"] if use_intercept else 0.0
    return (doc_ids.select("doc_id").distinct().join(margins, on="doc_id", how="left")
            .select("doc_id", (F.coalesce(F.col("m"), F.lit(0.0)) + F.lit(float(intercept))).alias("margin"))
            .withColumn("prediction", (F.col("margin") > 0).cast("int")))


def confusion_f1(predictions: DataFrame, label_col: str = "label",
                 prediction_col: str = "prediction") -> DataFrame:
    """``tp, fp, fn, tn`` and ``f1 = tp / (tp + (fp + fn) / 2)`` (NULL when that is 0), in
    one aggregation."""
    y, p = F.col(label_col), F.col(prediction_col)
    counts = predictions.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                             F.count_if((y == 0) & (p == 1)).alias("fp"),
                             F.count_if((y == 1) & (p == 0)).alias("fn"),
                             F.count_if((y == 0) & (p == 0)).alias("tn"))
    return counts.withColumn(
        "f1", F.try_divide(F.col("tp").cast("double"),
                           F.col("tp") + (F.col("fp") + F.col("fn")) / F.lit(2.0)))


# ---------------------------------------------------------------------------------------
# Jobs over a data folder: each reads ``corpus_lines`` (and where needed ``category_links``
# and ``search_queries``) from ``data_dir``.
# ---------------------------------------------------------------------------------------

def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_documents(read_corpus_lines(spark, data_dir))


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries").select("query_id", "text")


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_links").select("doc_id", "category")


def scan_documents_job(spark, data_dir):
    """Document lines parsed into ``doc_id, text``."""
    return _docs(spark, data_dir).select("doc_id", "text")


def tokenize_job(spark, data_dir):
    """Token arrays per document."""
    return tokenize_corpus(_docs(spark, data_dir))


def word_counts_job(spark, data_dir):
    """Occurrences of every word."""
    return all_words(_docs(spark, data_dir))


def vocabulary_job(spark, data_dir):
    """The numbered vocabulary."""
    return vocabulary(all_words(_docs(spark, data_dir)))


def vocabulary_ends_job(spark, data_dir):
    """The ten most frequent and the twenty least frequent words of the vocabulary. The
    vocabulary (at most 20,000 rows) is computed once into the shared checkpoint folder, so
    counting it and taking both ends do not tokenise the corpus three times."""
    shared_root(spark)
    vocab = vocabulary(all_words(_docs(spark, data_dir))).checkpoint(eager=True)
    return vocabulary_ends(vocab)


def encode_tokens_job(spark, data_dir):
    """Vocabulary term counts per document."""
    docs = _docs(spark, data_dir)
    counts = term_counts(docs)
    return encode_tokens(counts, vocabulary(word_counts(counts)))


def term_frequency_job(spark, data_dir):
    """Term frequencies per document (no IDF, so no document count is needed)."""
    counts = term_counts(_docs(spark, data_dir))
    return term_frequency(encode_tokens(counts, vocabulary(word_counts(counts))))


def term_presence_job(spark, data_dir):
    """Binary bag of words per document."""
    docs = _docs(spark, data_dir)
    counts = term_counts(docs)
    return term_presence(encode_tokens(counts, vocabulary(word_counts(counts))))


def idf_job(spark, data_dir):
    """Document frequency and IDF per vocabulary term."""
    return fit_corpus(_docs(spark, data_dir))["idf"]


def tf_vectors_job(spark, data_dir):
    """The TF job: vocabulary ends reported, per-document TF vectors written as Parquet."""
    work = new_work_dir(spark, "tf-vectors")
    counts = term_counts(_docs(spark, data_dir))
    vocab = vocabulary(word_counts(counts)).checkpoint(eager=True)
    sink_csv(vocabulary_ends(vocab).coalesce(1), f"{work}/vocabulary_ends", compression=None)
    tf = term_frequency(encode_tokens(counts, vocab)).checkpoint(eager=True)
    sink_feature_matrix(tf, f"{work}/vectors", "tf")
    return tf


def tfidf_vectors_job(spark, data_dir):
    """The TF-IDF job: per-document TF-IDF vectors written as Parquet."""
    work = new_work_dir(spark, "tfidf-vectors")
    shared_root(spark)
    weights = fit_corpus(_docs(spark, data_dir))["weights"].checkpoint(eager=True)
    sink_feature_matrix(weights, f"{work}/vectors", "weight")
    return weights


def _query_and_doc_weights(spark, data_dir):
    fitted = fit_corpus(_docs(spark, data_dir))
    idf = fitted["idf"].checkpoint(eager=True)
    doc_weights = tfidf(fitted["tf"], idf).checkpoint(eager=True)
    query_weights = vectorize_with_vocabulary(_queries(spark, data_dir), fitted["vocab"], idf).checkpoint(eager=True)
    return fitted, query_weights, doc_weights


def vectorize_queries_job(spark, data_dir):
    """TF-IDF vectors of the search queries."""
    fitted = fit_corpus(_docs(spark, data_dir))
    return vectorize_with_vocabulary(_queries(spark, data_dir), fitted["vocab"], fitted["idf"])


def knn_neighbors_job(spark, data_dir):
    """Ten highest-scoring category links per query."""
    docs = _docs(spark, data_dir)
    _fitted, qw, dw = _query_and_doc_weights(spark, data_dir)
    return knn_neighbors(qw, dw, _links(spark, data_dir), docs.select("doc_id"))


def knn_category_vote_job(spark, data_dir):
    """Category votes among each query's ten nearest links. Document vectors are
    checkpointed once and reused for every query."""
    docs = _docs(spark, data_dir)
    _fitted, qw, dw = _query_and_doc_weights(spark, data_dir)
    return knn_category_vote(knn_neighbors(qw, dw, _links(spark, data_dir), docs.select("doc_id")))


def similar_documents_dot_job(spark, data_dir):
    """Ten documents with the largest dot product per query."""
    _fitted, qw, dw = _query_and_doc_weights(spark, data_dir)
    return similar_documents(qw, dw, metric="dot")


def similar_documents_cosine_job(spark, data_dir):
    """Ten most cosine-similar documents per query."""
    _fitted, qw, dw = _query_and_doc_weights(spark, data_dir)
    return similar_documents(qw, dw, metric="cosine")


def keyword_mean_count_job(spark, data_dir):
    """Mean keyword counts per class."""
    return keyword_mean_count(term_counts(_docs(spark, data_dir)))


def category_counts_job(spark, data_dir):
    """Documents and links per category."""
    return category_counts(_links(spark, data_dir), _docs(spark, data_dir).select("doc_id"))


def category_features_job(spark, data_dir):
    """TF-IDF vectors attached to each (category, document) link."""
    weights = fit_corpus(_docs(spark, data_dir))["weights"]
    return category_features(_links(spark, data_dir), weights)


def label_by_prefix_job(spark, data_dir):
    """Court-decision labels per document."""
    return label_by_prefix(_docs(spark, data_dir).select("doc_id"))


def sample_bernoulli_job(spark, data_dir, expected_rows: int = BATCH_SIZE, seed: int = 1):
    """A reproducible Bernoulli sample of document ids."""
    ids = _docs(spark, data_dir).select("doc_id").distinct()
    return sample_bernoulli(ids, expected_rows, seed, key_cols=["doc_id"])


def _train(docs: DataFrame, iters: int = TRAIN_STEPS, lr: float = TRAIN_RATE, l2: float = TRAIN_L2):
    """Vocabulary and classifier fitted on ``docs``. The per-document word counts are
    computed once into the shared checkpoint folder and both the vocabulary and the term
    frequencies come from them, so the corpus text is tokenised only once."""
    shared_root(docs.sparkSession)
    counts = term_counts(docs).checkpoint(eager=True)
    vocab = vocabulary(word_counts(counts)).checkpoint(eager=True)
    tf = term_frequency(encode_tokens(counts, vocab))
    labels = label_by_prefix(docs.select("doc_id"))
    coefs, history = logreg_minibatch(tf, labels, vocab.count(), iters, lr, l2)
    return vocab, coefs, history


def court_logreg_train_job(spark, data_dir):
    """Train the court classifier on the whole corpus; returns ``term_id, word, weight``
    (intercept as term_id -1 with no word) and writes the cost history beside the run."""
    work = new_work_dir(spark, "court-logreg")
    vocab, coefs, history = _train(_docs(spark, data_dir))
    sink_csv(history.coalesce(1), f"{work}/history", compression=None)
    return (coefs.join(F.broadcast(vocab.select("term_id", "word")), on="term_id", how="left")
            .select("term_id", "word", "weight").orderBy("term_id"))


def top_coefficient_words_job(spark, data_dir):
    """The five words with the largest coefficients of the court classifier."""
    vocab, coefs, _history = _train(_docs(spark, data_dir))
    return top_coefficient_words(coefs, vocab)


def court_classifier_eval_job(spark, data_dir, seed: int = HELD_OUT_SEED,
                              held_out: float = HELD_OUT_FRACTION):
    """Train on a reproducible training split (vocabulary fitted on it alone) and report
    the confusion counts and F1 on the held-out documents; the cost per step is written
    beside the run."""
    work = new_work_dir(spark, "court-eval")
    docs = _docs(spark, data_dir)
    is_held_out = unit_hash(seed, "doc_id") < F.lit(held_out)
    train_docs = docs.where(~is_held_out)
    test_docs = docs.where(is_held_out)
    vocab, coefs, history = _train(train_docs)
    sink_csv(history.coalesce(1), f"{work}/history", compression=None)
    test_tf = vectorize_with_vocabulary(test_docs, vocab, id_col="doc_id")
    predictions = classify_documents(test_tf, test_docs.select("doc_id"), coefs)
    labelled = predictions.join(label_by_prefix(test_docs.select("doc_id")), on="doc_id")
    return confusion_f1(labelled)


def import_category_links_job(spark, data_dir):
    """A delivery of raw category links; malformed lines go to a quarantine beside the run."""
    links, malformed = parse_link_lines(read_table(spark, data_dir, "category_link_lines").select("line"))
    malformed.write.parquet(f"{new_work_dir(spark, 'category-links')}/quarantine")
    return links


def court_logreg_long_job(spark, data_dir, iters: int = 100, lr: float = 29.75, l2: float = 0.0002475):
    """Cost history of the court classifier's long preset; final weights are written beside the run."""
    shared_root(spark)
    docs = _docs(spark, data_dir)
    counts = term_counts(docs).checkpoint(eager=True)
    vocab = vocabulary(word_counts(counts)).checkpoint(eager=True)
    tf = term_frequency(encode_tokens(counts, vocab))
    labels = label_by_prefix(tf.select("doc_id"))
    coefs, history = logreg_minibatch(tf, labels, vocab.count(), iters, lr, l2)
    coefs.write.parquet(f"{new_work_dir(spark, 'court-logreg-long')}/weights")
    return history.select((F.col("iteration") + 1).alias("step"), F.col("batch_docs").alias("documents"),
                          F.coalesce("loss", F.lit(0.0)).alias("loss"), "penalty",
                          (F.coalesce("loss", F.lit(0.0)) + F.col("penalty")).alias("cost"))
