"""Shopping behaviour beyond single events: visits, returning shoppers, carts, baskets, money.

All analyses start from the prepared clickstream: distinct events inside the analysis window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import BEHAVIORS, behavior_counts
from kestrel.operators.profile import distinct_rows, tasks_for
from kestrel.operators.ranking import global_dense_rank, global_ntile
from kestrel.plans.clickstream import (
    AS_OF,
    WINDOW_END,
    WINDOW_START,
    buyer_recency_frequency,
    prepare_events,
    read_behavior_log,
    windowed_raw,
    write_prepared,
)
from kestrel.session import new_work_dir, shared_root
from kestrel.sources.files import scan_csv_header, sink_csv, sql_over_views
from kestrel.sources.tables import read_table

#: Shoppers who put an item in the cart, and those of them who bought it from then on. The extract
#: marks a missing value as \\N.
CART_ABANDONMENT_SQL = r"""
    SELECT ITEM_ID AS item_id, count(*) AS carted, count_if(last_buy >= first_cart) AS bought,
           count(*) - count_if(last_buy >= first_cart) AS abandoned,
           1 - count_if(last_buy >= first_cart) / count(*) AS abandonment_rate
    FROM (SELECT Item_Id, User_Id, min(CASE WHEN Behavior = 'cart' THEN ts END) AS first_cart,
                 max(CASE WHEN Behavior = 'buy' THEN ts END) AS last_buy
          FROM events WHERE item_id <> r'\N'
          GROUP BY item_id, user_id)
    WHERE first_cart IS NOT NULL
    GROUP BY item_id
"""

#: Visits with a cart event and no purchase.
ABANDONED_VISITS_SQL = """
    WITH events AS (
        SELECT *, to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' AS ts FROM (SELECT DISTINCT * FROM behavior_log)
        WHERE epoch > 0 AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' >= '2017-11-25'
          AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' < '2017-12-04'),
    starts AS (SELECT *, coalesce(epoch - lag(epoch) OVER (PARTITION BY user_id ORDER BY epoch) > 1800, true) AS new
               FROM events),
    visits AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY epoch) AS visit FROM starts)
    SELECT user_id::VARCHAR AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
           count(DISTINCT item_id) FILTER (behavior = 'cart') AS cart_items
    FROM visits GROUP BY visits.user_id, visit
    HAVING count_if(behavior = 'cart') > 0 AND count_if(behavior = 'buy') = 0
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_events(read_behavior_log(spark, data_dir))


def _by_pause(rows: DataFrame, keys: list[str], start: str, end: str, name: str, minutes: int) -> DataFrame:
    """Number each key's rows by stretch in ``name``; a pause of more than ``minutes`` starts the next.

    Rows may overlap: a pause counts from the latest end so far.
    """
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    order = Window.partitionBy(*keys).orderBy(start)
    latest = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col(start) > latest + pause, F.lit(True))
    return rows.withColumn("new", new).withColumn(name, F.sum(F.col("new").cast("long")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("new")


def sessions(events: DataFrame, minutes: int = 30, tasks: int | None = None) -> DataFrame:
    """Visits of each user; a pause of more than ``minutes`` starts the next one.

    Events of one second are first counted together, wherever they are, and then joined to stretches
    within a day: a very busy user has at most 86,400 rows in a task. Only stretches are ordered per user.
    Each step is shared by ``tasks`` tasks, or as many as the session sets.
    """
    def dealt(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(tasks, *keys) if tasks else rows

    seconds = dealt(events, "user_id", "date", "ts").groupBy("user_id", "date", "ts").agg(F.count(F.lit(1)).alias("events"), *behavior_counts())
    counts = [F.sum(c).alias(c) for c in ("events", *BEHAVIORS)]
    stretches = (_by_pause(dealt(seconds, "user_id", "date"), ["user_id", "date"], "ts", "ts", "stretch", minutes)
                 .groupBy("user_id", "date", "stretch")
                 .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *counts))
    return (_by_pause(dealt(stretches, "user_id"), ["user_id"], "start_ts", "end_ts", "session", minutes)
            .groupBy("user_id", "session")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *counts))


def visit_parts(events: DataFrame, minutes: int = 30) -> DataFrame:
    """The stretches of visits that lie within one date: ``user_id, date, stretch, start_ts, end_ts``,
    the different ``carted`` items, whether anything was ``filled`` into the cart and ``bought``."""
    cart, flags = F.col("behavior") == "cart", [F.max(c).alias(c) for c in ("filled", "bought")]
    # Events of one second are one row, and one more for each item that it put into the cart.
    seconds = events.groupBy("user_id", "date", "ts", F.when(cart, F.col("item_id")).alias("item")).agg(
        F.coalesce(F.bool_or(cart), F.lit(False)).alias("filled"),
        F.coalesce(F.bool_or(F.col("behavior") == "buy"), F.lit(False)).alias("bought"))
    return (_by_pause(seconds, ["user_id", "date"], "ts", "ts", "stretch", minutes)
            .groupBy("user_id", "date", "stretch")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.collect_set("item").alias("carted"), *flags))


def abandoned_visits(parts: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits that filled a cart but bought nothing, from their parts.

    Parts may meet at midnight, and overlap if they come from different batches of events.
    """
    items = F.size(F.array_distinct(F.flatten(F.collect_list("carted")))).cast("long")
    return (_by_pause(parts, ["user_id"], "start_ts", "end_ts", "session", minutes)
            .groupBy("user_id", "session")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), items.alias("cart_items"),
                 F.max("filled").alias("filled"), F.max("bought").alias("bought"))
            .where("filled AND NOT bought").select("user_id", "start_ts", "end_ts", "cart_items"))


def retention(events: DataFrame, end: str = WINDOW_END) -> DataFrame:
    """Of the users first seen on a date, how many are active on each later day before ``end``."""
    active = events.select("user_id", "date").distinct()
    first = active.groupBy("user_id").agg(F.min("date").alias("cohort_date"))
    seen = (active.join(first, "user_id")
            .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("active_users")))
    last = F.date_sub(F.lit(end).cast("timestamp_ntz").cast("date"), 1)
    days = (first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
            .withColumn("day", F.explode(F.sequence(F.lit(0), F.datediff(last, "cohort_date")))))
    users = F.coalesce("active_users", F.lit(0))
    return (days.join(seen, ["cohort_date", "day"], "left")
            .select("cohort_date", "day", "cohort_users", users.alias("active_users"),
                    (users / F.col("cohort_users")).alias("retention")))


def bought_together(events: DataFrame) -> DataFrame:
    """Every two items that a user bought both of, with support, confidences and lift.

    The purchases are stored once, as they are read four times.
    """
    shared_root(events.sparkSession)
    bought = (events.where((F.col("behavior") == "buy") & F.col("item_id").isNotNull())
              .select("user_id", "item_id").distinct().checkpoint(eager=True))
    items = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    buyers = bought.select("user_id").distinct().count()
    other = bought.withColumnRenamed("item_id", "item_b")
    pairs = (bought.withColumnRenamed("item_id", "item_a").join(other, "user_id").where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("buyers_both")))
    both = F.col("buyers_both")
    return (pairs.join(items.toDF("item_a", "buyers_a"), "item_a").join(items.toDF("item_b", "buyers_b"), "item_b")
            .select("item_a", "item_b", "buyers_a", "buyers_b", "buyers_both",
                    (both / F.lit(buyers)).alias("support"), (both / F.col("buyers_a")).alias("confidence_ab"),
                    (both / F.col("buyers_b")).alias("confidence_ba"),
                    (both * F.lit(buyers) / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift")))


def rfm_score(events: DataFrame, order_values: DataFrame, as_of: str = AS_OF, tiles: int = 5) -> DataFrame:
    """Scores of buyers by last purchase, number of purchases and money spent, and their sum.

    ``order_values`` has ``user_id`` as text and ``amount_cents``; refunds are negative.
    """
    spent = order_values.groupBy("user_id").agg(F.sum("amount_cents").alias("spent"))
    shared_root(events.sparkSession)
    scores = (buyer_recency_frequency(events, as_of).join(spent, "user_id", "left")
              .select("user_id", "r", "f", F.coalesce("spent", F.lit(0)).cast("long").alias("m_cents"))
              .checkpoint(eager=True))
    for value, name in (("r", "r"), ("f", "f"), ("m_cents", "m")):
        scores = global_dense_rank(scores, value, ascending=name == "r", name=f"{name}_rank")
        scores = global_ntile(scores, [f"{name}_rank", "user_id"], tiles, name="tile")
        scores = scores.withColumn(f"{name}_score", (F.lit(tiles + 1) - F.col("tile")).cast("int")).drop("tile")
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scores.select("user_id", "r", "r_rank", "r_score", "f", "f_rank", "f_score", "m_cents", "m_rank",
                         "m_score", total.alias("score")).orderBy(F.desc("score"), "user_id")


def sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's visits, with a pause of more than 30 minutes between them."""
    return sessions(_events(spark, data_dir), tasks=tasks_for(read_behavior_log(spark, data_dir)))


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning shoppers by the date of their first visit."""
    return retention(_events(spark, data_dir))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs with common buyers, for cross-selling."""
    return bought_together(_events(spark, data_dir))


def cart_abandonment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts left behind per item, reported by SQL over a written extract of the log."""
    path = f"{new_work_dir(spark, 'log-extract')}/events"
    write_prepared(_events(spark, data_dir), path)
    return sql_over_views(spark, CART_ABANDONMENT_SQL, events=scan_csv_header(spark, path))


def rfm_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money scores of all buyers, also written as CSV."""
    values = distinct_rows(windowed_raw(read_table(spark, data_dir, "order_values"), WINDOW_START, WINDOW_END))
    scores = rfm_score(_events(spark, data_dir), values.withColumn("user_id", F.col("user_id").cast("string")))
    scores = scores.checkpoint(eager=True)
    sink_csv(scores, f"{new_work_dir(spark, 'rfm')}/scores", compression=None)
    return scores.orderBy(F.desc("score"), "user_id")
