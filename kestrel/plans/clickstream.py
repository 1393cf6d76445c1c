"""Shop clickstream analysis: preparation, traffic, conversion, rankings, recency and
frequency scores, and the purchase-intent model.

Raw log columns: ``user_id, item_id, category_id`` (64-bit ids), ``behavior`` (``pv`` view,
``fav``, ``cart``, ``buy``; dirty values kept as they are) and ``epoch`` (seconds, UTC).

Preparation keeps each exact duplicate row once, drops missing or non-positive epochs,
converts epochs to wall-clock time in the shop's zone and cuts to the analysis window.
Everything after that works on the prepared events ``user_id, item_id, category_id``
(decimal text), ``behavior``, ``ts`` (TIMESTAMP_NTZ), ``date`` and ``time`` (HH:mm:ss).

Scale notes: the log's largest user (a crawler) can hold a tenth or more of all rows, so
every per-user or per-item count is a partial (map-side) aggregation before its shuffle,
and de-duplication shuffles on all five columns, never on one hot id. Window filters are
also pushed to the Parquet scan as a widened epoch range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, TimestampNTZType, DateType

from kestrel.functions.columns import (
    BEHAVIORS,
    behavior_counts,
    epoch_to_wall_clock,
    wall_clock_to_epoch_bounds,
)
from kestrel.operators.profile import (
    distinct_rows,
    profile_describe,
    profile_duplicates,
    profile_nulls,
    value_counts,
)
from kestrel.operators.ranking import global_dense_rank, global_ntile, running_totals
from kestrel.operators.sampling import sample_exact, split_train_test
from kestrel.session import new_work_dir, shared_root
from kestrel.sources.files import read_written_csv, sink_csv
from kestrel.sources.tables import read_table

# Defaults: shop time zone, the nine-day analysis window (end excluded), its one full
# Monday-to-Sunday week, the recency reference day and the size of the exact sample written
# beside the prepared table.
SHOP_TZ = "Asia/Shanghai"
WINDOW_START = "2017-11-25 00:00:00"
WINDOW_END = "2017-12-04 00:00:00"
WEEK_FIRST_DAY = "2017-11-27"
WEEK_LAST_DAY = "2017-12-03"
AS_OF = "2017-12-04"
SAMPLE_ROWS = 10_000_000
SAMPLE_SEED = 7
SPLIT_SEED = 42

RAW_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "epoch"]
PREPARED_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts", "date", "time"]

# Schema of the prepared table as written and read back.
PREPARED_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("item_id", StringType()),
    StructField("category_id", StringType()),
    StructField("behavior", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("date", DateType()),
    StructField("time", StringType()),
])


# ---------------------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------------------

def read_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw clickstream log ``behavior_log`` of ``data_dir``."""
    return read_table(spark, data_dir, "behavior_log").select(*RAW_COLUMNS)


def _converted(raw: DataFrame, tz: str) -> DataFrame:
    ts = epoch_to_wall_clock("epoch", tz)
    return raw.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("item_id").cast("string").alias("item_id"),
        F.col("category_id").cast("string").alias("category_id"),
        F.col("behavior"),
        ts.alias("ts"),
        ts.cast("date").alias("date"),
        F.date_format(ts, "HH:mm:ss").alias("time"),
    )


def normalize_time(raw: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Drop rows whose epoch is missing or not positive and convert the rest: wall-clock
    ``ts`` in ``tz``, its ``date`` and ``time``; ids become decimal text (NULL stays NULL);
    behaviour is kept exactly. Duplicates are kept."""
    return _converted(raw.where(F.col("epoch") > 0), tz)


def time_window(events: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Keep events with ``start <= ts < end`` (wall-clock bounds)."""
    return events.where((F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("ts") < F.lit(end).cast("timestamp_ntz")))


def windowed_raw(raw: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                 tz: str = SHOP_TZ) -> DataFrame:
    """Raw rows with a positive epoch whose wall-clock time lies in ``[start, end)``.

    A widened epoch range is applied first so the Parquet scan can skip row groups; the
    exact wall-clock test follows."""
    lo, hi = wall_clock_to_epoch_bounds(start, end)
    ts = epoch_to_wall_clock("epoch", tz)
    return raw.where((F.col("epoch") > 0) & (F.col("epoch") >= lo) & (F.col("epoch") < hi)
                     & (ts >= F.lit(start).cast("timestamp_ntz"))
                     & (ts < F.lit(end).cast("timestamp_ntz")))


def prepared_raw(raw: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                 tz: str = SHOP_TZ) -> DataFrame:
    """Distinct raw rows in the window (five raw columns). Row filters come before the
    de-duplication, which is valid because copies agree on every column."""
    return distinct_rows(windowed_raw(raw, start, end, tz))


def prepare_events(raw: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                   tz: str = SHOP_TZ) -> DataFrame:
    """The prepared clickstream: exact duplicates once, positive epochs, converted times,
    inside the window."""
    return _converted(prepared_raw(raw, start, end, tz), tz)


def write_prepared(events: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Write prepared events as compressed CSV with a header."""
    sink_csv(events.select(*PREPARED_COLUMNS), path, compression=compression)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read prepared events written by :func:`write_prepared`, with their declared schema."""
    return read_written_csv(spark, path, PREPARED_SCHEMA)


def preprocess(spark: SparkSession, raw: DataFrame, out_dir: str, sample_rows: int = SAMPLE_ROWS,
               seed: int = SAMPLE_SEED, start: str = WINDOW_START, end: str = WINDOW_END,
               tz: str = SHOP_TZ) -> dict[str, DataFrame]:
    """The preparation job.

    Profiles the raw log (NULLs per column, behaviour frequencies, duplicate counts), drops
    duplicates and bad epochs, converts times, cuts to the window, writes the prepared rows
    as compressed CSV with a header under ``out_dir/prepared`` and an exact-size sample of
    them under ``out_dir/sample``. The profiles are written as CSV beside them. Returns the
    prepared and sampled tables as read back from disk, and the profiles.
    """
    nulls = profile_nulls(raw)
    behaviors = value_counts(raw, "behavior")
    duplicates = profile_duplicates(raw)
    for name, table in (("profile_nulls", nulls), ("behavior_counts", behaviors),
                        ("duplicates", duplicates)):
        sink_csv(table.coalesce(1), f"{out_dir}/{name}", compression=None)
    write_prepared(prepare_events(raw, start, end, tz), f"{out_dir}/prepared")
    prepared = read_prepared(spark, f"{out_dir}/prepared")
    write_prepared(sample_exact(prepared, sample_rows, seed), f"{out_dir}/sample")
    return {
        "prepared": prepared,
        "sample": read_prepared(spark, f"{out_dir}/sample"),
        "profile_nulls": nulls,
        "behavior_counts": behaviors,
        "duplicates": duplicates,
    }


# ---------------------------------------------------------------------------------------
# Traffic and conversion
# ---------------------------------------------------------------------------------------

def traffic_totals(events: DataFrame) -> DataFrame:
    """``page_views`` (pv events) and ``users`` (distinct users over all events)."""
    return events.agg(F.count_if(F.col("behavior") == "pv").alias("page_views"),
                      F.count_distinct("user_id").alias("users"))


def daily_page_views(events: DataFrame) -> DataFrame:
    """pv events per date; a date without pv has no row."""
    return (events.where(F.col("behavior") == "pv").groupBy("date")
            .agg(F.count(F.lit(1)).alias("page_views")).orderBy("date"))


def daily_unique_visitors(events: DataFrame) -> DataFrame:
    """Distinct users per date over all behaviours."""
    return (events.groupBy("date").agg(F.count_distinct("user_id").alias("visitors"))
            .orderBy("date"))


def approx_daily_unique_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per date estimated with HyperLogLog++ sketches (relative standard
    deviation ``rsd``): fixed-size state per date however many users it has, merged
    map-side, so no per-date user set is ever shuffled."""
    return (events.groupBy("date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_visitors"))
            .orderBy("date"))


def _per_user_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(*behavior_counts(), F.count(F.lit(1)).alias("events"))


def repeat_buyer_rate(events: DataFrame) -> DataFrame:
    """``repeat_buyers`` (users with more than one buy), ``users`` (all users with any event)
    and ``repeat_rate`` = round(100 * repeat_buyers / users, 5)."""
    per_user = events.groupBy("user_id").agg(F.count_if(F.col("behavior") == "buy").alias("b"))
    totals = per_user.agg(F.count_if(F.col("b") > 1).alias("repeat_buyers"),
                          F.count(F.lit(1)).alias("users"))
    return totals.select("repeat_buyers", "users",
                         F.round(F.try_divide(F.col("repeat_buyers") * F.lit(100.0), F.col("users")),
                                 5).alias("repeat_rate"))


def _funnel_rates(pv, fav, cart, buy):
    interest = fav + cart
    return [
        (F.round(F.try_divide(interest.cast("double"), pv), 5) * F.lit(100)).alias("view_to_interest"),
        (F.round(F.try_divide(buy.cast("double"), interest), 5) * F.lit(100)).alias("interest_to_buy"),
        (F.round(F.try_divide(buy.cast("double"), pv), 5) * F.lit(100)).alias("view_to_buy"),
    ]


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Behaviour totals and funnel rates: (fav+cart)/pv, buy/(fav+cart), buy/pv, each
    rounded to 5 decimals then times 100. Rates compare event totals, so they can exceed
    100; a zero denominator gives NULL."""
    totals = events.agg(*behavior_counts())
    return totals.select("pv", "fav", "cart", "buy",
                         *_funnel_rates(F.col("pv"), F.col("fav"), F.col("cart"), F.col("buy")))


def behavior_by_hour(events: DataFrame) -> DataFrame:
    """Behaviour counts per hour of day (0-23), in hour order."""
    return (events.groupBy(F.hour("ts").cast("int").alias("hour")).agg(*behavior_counts())
            .orderBy("hour"))


def behavior_by_weekday(events: DataFrame, first_day: str = WEEK_FIRST_DAY,
                        last_day: str = WEEK_LAST_DAY) -> DataFrame:
    """Behaviour counts per weekday (0 = Sunday ... 6 = Saturday) over dates from
    ``first_day`` to ``last_day`` inclusive."""
    in_range = events.where(F.col("date").between(F.lit(first_day).cast("date"),
                                                  F.lit(last_day).cast("date")))
    return (in_range.groupBy((F.dayofweek("date") - 1).cast("int").alias("weekday"))
            .agg(*behavior_counts()).orderBy("weekday"))


def item_ranking(events: DataFrame, k: int | None = None) -> DataFrame:
    """Behaviour counts per item, by purchases descending then item id (as text); every
    item unless ``k`` is given."""
    ranked = (events.where(F.col("item_id").isNotNull()).groupBy("item_id")
              .agg(*behavior_counts()).orderBy(F.col("buy").desc(), F.col("item_id").asc()))
    return ranked.limit(k) if k else ranked


def category_ranking(events: DataFrame, k: int | None = None) -> DataFrame:
    """Behaviour counts per category, by purchases descending then category id (as text)."""
    ranked = (events.where(F.col("category_id").isNotNull()).groupBy("category_id")
              .agg(*behavior_counts()).orderBy(F.col("buy").desc(), F.col("category_id").asc()))
    return ranked.limit(k) if k else ranked


def category_conversion(events: DataFrame) -> DataFrame:
    """Per category: behaviour counts, distinct buyers, distinct items and view-to-buy
    conversion (buy / pv as a fraction, NULL without views).

    Behaviours are counted per item first, so no task holds a row for each user's items. Buyers come
    from the purchases alone, which are few."""
    cat = events.where(F.col("category_id").isNotNull())
    per_item = cat.groupBy("category_id", "item_id").agg(*behavior_counts())
    counts = per_item.groupBy("category_id").agg(
        *(F.sum(b).alias(b) for b in BEHAVIORS), F.count("item_id").alias("items"))
    buyers = (cat.where(F.col("behavior") == "buy").select("category_id", "user_id").distinct()
              .groupBy("category_id").agg(F.count("user_id").alias("buyers")))
    return (counts.join(buyers, "category_id", "left")
            .select("category_id", *BEHAVIORS, F.coalesce("buyers", F.lit(0)).alias("buyers"), "items",
                    F.try_divide(F.col("buy").cast("double"), F.col("pv")).alias("view_to_buy"))
            .orderBy(F.col("buy").desc(), F.col("category_id")))


def traffic_conversion_report(events: DataFrame) -> DataFrame:
    """The traffic and conversion figures as named metrics (``metric, value``): page_views,
    users, repeat_buyer_rate, view_to_interest, interest_to_buy, view_to_buy.

    One shuffle: per-user behaviour counts, then a single global aggregation of them."""
    per_user = _per_user_counts(events)
    t = per_user.agg(F.sum("pv").alias("pv"), F.sum("fav").alias("fav"),
                     F.sum("cart").alias("cart"), F.sum("buy").alias("buy"),
                     F.count(F.lit(1)).alias("users"),
                     F.count_if(F.col("buy") > 1).alias("repeat_buyers"))
    rates = _funnel_rates(F.col("pv"), F.col("fav"), F.col("cart"), F.col("buy"))
    wide = t.select(
        F.col("pv").cast("double").alias("page_views"),
        F.col("users").cast("double").alias("users"),
        F.round(F.try_divide(F.col("repeat_buyers") * F.lit(100.0), F.col("users")), 5)
        .alias("repeat_buyer_rate"),
        *rates)
    names = ["page_views", "users", "repeat_buyer_rate", "view_to_interest",
             "interest_to_buy", "view_to_buy"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in names])).alias("m")).select("m.*")


# ---------------------------------------------------------------------------------------
# Recency and frequency
# ---------------------------------------------------------------------------------------

def buyer_recency_frequency(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per buyer: ``r`` = days from the last buy date to ``as_of``, ``f`` = buy events."""
    buys = events.where(F.col("behavior") == "buy")
    return (buys.groupBy("user_id").agg(F.max("date").alias("__last"),
                                        F.count(F.lit(1)).alias("f"))
            .select("user_id",
                    F.datediff(F.lit(as_of).cast("date"), F.col("__last")).cast("int").alias("r"),
                    "f"))


def recency_rank(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per buyer ``user_id, r, r_rank``: dense rank of r ascending (1 = most recent),
    sorted by rank descending then user id."""
    rf = buyer_recency_frequency(events, as_of).select("user_id", "r")
    ranked = global_dense_rank(rf, "r", ascending=True, name="r_rank")
    return (ranked.select("user_id", "r", "r_rank")
            .orderBy(F.col("r_rank").desc(), F.col("user_id").asc()))


def frequency_rank(events: DataFrame) -> DataFrame:
    """Per buyer ``user_id, f, f_rank``: dense rank of purchase count descending (1 = most
    purchases), sorted by rank descending then user id."""
    rf = buyer_recency_frequency(events).select("user_id", "f")
    ranked = global_dense_rank(rf, "f", ascending=False, name="f_rank")
    return (ranked.select("user_id", "f", "f_rank")
            .orderBy(F.col("f_rank").desc(), F.col("user_id").asc()))


def rf_score(events: DataFrame, as_of: str = AS_OF, tiles: int = 5) -> DataFrame:
    """Recency-frequency scores of buyers.

    Buyers sorted by (r_rank, user_id) are cut into ``tiles`` tiles (the first
    ``N mod tiles`` one row larger) and ``r_score = tiles + 1 - tile``; ``f_score`` likewise
    from (f_rank, user_id); ``score`` is their sum. Ranks and tiles are computed with
    distributed global numbering, not a single-partition window.
    """
    shared_root(events.sparkSession)
    rf = buyer_recency_frequency(events, as_of).checkpoint(eager=True)  # one row per buyer
    rf = global_dense_rank(rf, "r", ascending=True, name="r_rank")
    rf = global_dense_rank(rf, "f", ascending=False, name="f_rank")
    rf = global_ntile(rf, ["r_rank", "user_id"], tiles, name="__r_tile")
    rf = global_ntile(rf, ["f_rank", "user_id"], tiles, name="__f_tile")
    scored = rf.select(
        "user_id", "r", "r_rank",
        (F.lit(tiles + 1) - F.col("__r_tile")).cast("int").alias("r_score"),
        "f", "f_rank",
        (F.lit(tiles + 1) - F.col("__f_tile")).cast("int").alias("f_score"))
    return (scored.withColumn("score", (F.col("r_score") + F.col("f_score")).cast("int"))
            .orderBy(F.col("score").desc(), F.col("user_id").asc()))


def user_profile(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per user: event count, behaviour counts, first and last event time, and the
    recency ``r`` and frequency ``f`` of purchases (NULL for users who never buy)."""
    is_buy = F.col("behavior") == "buy"
    prof = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), *behavior_counts(),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.when(is_buy, F.col("date"))).alias("__last_buy"))
    return prof.select(
        "user_id", "events", "pv", "fav", "cart", "buy", "first_ts", "last_ts",
        F.datediff(F.lit(as_of).cast("date"), F.col("__last_buy")).cast("int").alias("r"),
        F.when(F.col("buy") > 0, F.col("buy")).alias("f"))


# ---------------------------------------------------------------------------------------
# Purchase-intent model
# ---------------------------------------------------------------------------------------

def intent_features(events: DataFrame) -> DataFrame:
    """Model inputs per event: ``category_num`` (category id as a number), ``hour`` of ts and
    ``label`` = 0 for pv, 1 for fav/cart/buy, NULL otherwise; ids carried as text."""
    b = F.col("behavior")
    label = F.when(b == "pv", F.lit(0)).when(b.isin("fav", "cart", "buy"), F.lit(1))
    return events.select(
        "user_id", "item_id",
        F.col("category_id").try_cast("double").alias("category_num"),
        F.hour("ts").cast("int").alias("hour"),
        label.cast("int").alias("label"))


def train_test_split(events: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.5) -> DataFrame:
    """Each event goes to ``train`` or ``test`` independently from the seed and its own
    values, so repartitioning never moves it."""
    base = events.select("user_id", "item_id", "category_id", "behavior", "ts")
    return split_train_test(base, seed, train_fraction,
                            key_cols=["user_id", "item_id", "category_id", "behavior", "ts"])


def intent_training_rows(events: DataFrame, seed: int = SPLIT_SEED,
                         train_fraction: float = 0.5) -> DataFrame:
    """Labelled events with a category, their features and a reproducible split."""
    b = F.col("behavior")
    label = F.when(b == "pv", F.lit(0)).when(b.isin("fav", "cart", "buy"), F.lit(1))
    rows = (split_train_test(events.select("user_id", "item_id", "category_id", "behavior", "ts"),
                             seed, train_fraction,
                             key_cols=["user_id", "item_id", "category_id", "behavior", "ts"])
            .select("user_id", "item_id", "ts", "split",
                    F.col("category_id").try_cast("double").alias("category_num"),
                    F.hour("ts").cast("double").alias("hour"),
                    label.cast("int").alias("label")))
    return rows.where(F.col("label").isNotNull() & F.col("category_num").isNotNull())


def intent_logreg(rows: DataFrame, max_iter: int = 200, tol: float = 1e-10):
    """Fit an unpenalised logistic regression of ``label`` on ``category_num`` and ``hour``
    over the train rows, by maximum likelihood (MLlib, L-BFGS), and score the test rows.

    Returns ``(predictions, model, summary)``: predictions are ``user_id, item_id, ts, label,
    probability, prediction`` for test rows; summary holds the training positive rate and
    score statistics.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembler = VectorAssembler(inputCols=["category_num", "hour"], outputCol="features")
    data = assembler.transform(rows)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=True,
                            maxIter=max_iter, tol=tol, weightCol="weight")
    # Rows with equal features and label are one row with their number as weight: the likelihood
    # is the same, and each pass reads a table that no longer grows with the number of events.
    grouped = (rows.where(F.col("split") == "train").groupBy("category_num", "hour", "label")
               .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    model = lr.fit(assembler.transform(grouped))
    scored = model.transform(test)
    prob = vector_to_array("probability")[1]
    predictions = scored.select(
        "user_id", "item_id", "ts", "label",
        prob.alias("probability"),
        F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("prediction"))
    summary = train.agg(F.count(F.lit(1)).alias("train_rows"),
                        F.avg(F.col("label").cast("double")).alias("train_positive_rate"))
    return predictions, model, summary


def roc_auc(scores: DataFrame, score_col: str = "probability", label_col: str = "label") -> DataFrame:
    """Exact area under the ROC curve, ties counting one half, with no binning:
    ``auc, n_test, positives``.

    Scores are grouped to (score, positives, negatives); the negatives below each score come
    from a distributed running total, and AUC = sum(pos * (neg_below + neg / 2)) / (P * N).
    """
    grouped = (scores.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
               .groupBy(F.col(score_col).alias("s"))
               .agg(F.count_if(F.col(label_col) == 1).alias("pos"),
                    F.count_if(F.col(label_col) != 1).alias("neg")))
    ranked = running_totals(grouped, ["s"], ["neg"], prefix="below_")
    totals = ranked.agg(
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") / F.lit(2.0))).alias("u"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"))
    return totals.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
        (F.coalesce(F.col("positives"), F.lit(0)) + F.coalesce(F.col("negatives"), F.lit(0)))
        .cast("bigint").alias("n_test"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"))


# ---------------------------------------------------------------------------------------
# Jobs over a data folder: each reads ``behavior_log`` from ``data_dir``.
# ---------------------------------------------------------------------------------------

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_events(read_behavior_log(spark, data_dir))


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job into a fresh folder and return the prepared table."""
    out = preprocess(spark, read_behavior_log(spark, data_dir), new_work_dir(spark, "behavior-prepared"))
    return out["prepared"]


def profile_nulls_job(spark, data_dir):
    """NULL counts per column of the raw log."""
    return profile_nulls(read_behavior_log(spark, data_dir))


def value_counts_job(spark, data_dir):
    """Behaviour value frequencies of the raw log."""
    return value_counts(read_behavior_log(spark, data_dir), "behavior")


def profile_duplicates_job(spark, data_dir):
    """First occurrences and surplus copies in the raw log."""
    return profile_duplicates(read_behavior_log(spark, data_dir))


def distinct_rows_job(spark, data_dir):
    """The raw log without exact duplicate rows."""
    return distinct_rows(read_behavior_log(spark, data_dir))


def normalize_time_job(spark, data_dir):
    """All raw rows with a positive epoch, converted to shop wall-clock time."""
    return normalize_time(read_behavior_log(spark, data_dir))


def time_window_job(spark, data_dir):
    """Converted rows inside the analysis window, duplicates kept."""
    return normalize_time(windowed_raw(read_behavior_log(spark, data_dir)))


def sample_exact_job(spark, data_dir, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED):
    """An exact-size sample of the prepared clickstream."""
    return sample_exact(_events(spark, data_dir), n, seed)


def profile_describe_job(spark, data_dir):
    """Numeric summaries of the prepared rows' raw id and epoch columns."""
    rows = prepared_raw(read_behavior_log(spark, data_dir))
    return profile_describe(rows, ["user_id", "item_id", "category_id", "epoch"])


def traffic_totals_job(spark, data_dir):
    """Page views and distinct users of the prepared clickstream."""
    return traffic_totals(_events(spark, data_dir))


def daily_page_views_job(spark, data_dir):
    """Page views per date."""
    return daily_page_views(_events(spark, data_dir))


def daily_unique_visitors_job(spark, data_dir):
    """Distinct visitors per date."""
    return daily_unique_visitors(_events(spark, data_dir))


def approx_daily_unique_visitors_job(spark, data_dir):
    """Sketch-based distinct visitors per date."""
    return approx_daily_unique_visitors(_events(spark, data_dir))


def repeat_buyer_rate_job(spark, data_dir):
    """Share of users who bought more than once."""
    return repeat_buyer_rate(_events(spark, data_dir))


def conversion_funnel_job(spark, data_dir):
    """Behaviour totals and funnel rates."""
    return conversion_funnel(_events(spark, data_dir))


def behavior_by_hour_job(spark, data_dir):
    """Behaviour counts per hour of day."""
    return behavior_by_hour(_events(spark, data_dir))


def behavior_by_weekday_job(spark, data_dir):
    """Behaviour counts per weekday of the analysis week."""
    return behavior_by_weekday(_events(spark, data_dir))


def item_ranking_job(spark, data_dir):
    """Items ranked by purchases."""
    return item_ranking(_events(spark, data_dir))


def category_ranking_job(spark, data_dir):
    """Categories ranked by purchases."""
    return category_ranking(_events(spark, data_dir))


def category_conversion_job(spark, data_dir):
    """Per-category counts, buyers, items and view-to-buy conversion."""
    return category_conversion(_events(spark, data_dir))


def user_profile_job(spark, data_dir):
    """One profile row per user."""
    return user_profile(_events(spark, data_dir))


def traffic_conversion_report_job(spark, data_dir):
    """Prepare and write the clickstream, read it back, and produce the metrics table with
    the daily page-view and visitor tables written beside it."""
    work = new_work_dir(spark, "behavior-report")
    write_prepared(_events(spark, data_dir), f"{work}/prepared")
    events = read_prepared(spark, f"{work}/prepared")
    sink_csv(daily_page_views(events), f"{work}/daily_page_views", compression=None)
    sink_csv(daily_unique_visitors(events), f"{work}/daily_unique_visitors", compression=None)
    report = traffic_conversion_report(events)
    sink_csv(report.coalesce(1), f"{work}/metrics", compression=None)
    return read_written_csv(spark, f"{work}/metrics", "metric string, value double")


def recency_rank_job(spark, data_dir):
    """Recency ranks of buyers, also written as CSV."""
    result = recency_rank(_events(spark, data_dir))
    path = new_work_dir(spark, "recency-rank")
    sink_csv(result, path, compression=None)
    return read_written_csv(spark, path, "user_id string, r int, r_rank int") \
        .orderBy(F.col("r_rank").desc(), F.col("user_id").asc())


def frequency_rank_job(spark, data_dir):
    """Frequency ranks of buyers, also written as CSV."""
    result = frequency_rank(_events(spark, data_dir))
    path = new_work_dir(spark, "frequency-rank")
    sink_csv(result, path, compression=None)
    return read_written_csv(spark, path, "user_id string, f bigint, f_rank int") \
        .orderBy(F.col("f_rank").desc(), F.col("user_id").asc())


def rf_score_job(spark, data_dir):
    """Prepare and write the clickstream, read it back with its schema, score buyers and
    write the score table as CSV with a header."""
    work = new_work_dir(spark, "rf-score")
    write_prepared(_events(spark, data_dir), f"{work}/prepared")
    scores = rf_score(read_prepared(spark, f"{work}/prepared"))
    sink_csv(scores, f"{work}/scores", compression=None)
    schema = ("user_id string, r int, r_rank int, r_score int, f bigint, f_rank int, "
              "f_score int, score int")
    return (read_written_csv(spark, f"{work}/scores", schema)
            .orderBy(F.col("score").desc(), F.col("user_id").asc()))


def intent_features_job(spark, data_dir):
    """Intent-model inputs per prepared event."""
    return intent_features(_events(spark, data_dir))


def train_test_split_job(spark, data_dir):
    """Reproducible train/test assignment of prepared events."""
    return train_test_split(_events(spark, data_dir))


def intent_logreg_job(spark, data_dir):
    """Train the intent model and score held-out events; the training summary and score
    statistics are written beside the run."""
    work = new_work_dir(spark, "intent-model")
    rows = intent_training_rows(_events(spark, data_dir)).checkpoint(eager=True)
    predictions, _model, summary = intent_logreg(rows)
    sink_csv(summary.coalesce(1), f"{work}/training_summary", compression=None)
    stats = profile_describe(predictions.select(F.col("probability")), ["probability"]) \
        .drop("min", "max")
    sink_csv(stats.coalesce(1), f"{work}/score_summary", compression=None)
    return predictions


def intent_auc_job(spark, data_dir):
    """Exact ROC AUC of the intent model on held-out events."""
    return roc_auc(intent_logreg_job(spark, data_dir))
