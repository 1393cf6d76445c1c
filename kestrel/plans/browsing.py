"""How shoppers move through the shop: visitors of any period, items that browsing ends up at, and
categories bought one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.clickstream import (
    WINDOW_END,
    WINDOW_START,
    prepare_events,
    prepared_raw,
    read_behavior_log,
)
from kestrel.session import new_work_dir, shared_root

#: Size of a day's visitor sketch: 2**14 registers estimate within about 0.8 % (one deviation).
SKETCH_BITS = 14
#: Share of the rank that follows moves, and the relative change at which ranks have settled.
DAMPING = 0.85
SETTLED = 1e-8

#: All moves from an item to the next one of the same user, and the events they come from.
ITEM_MOVES_SQL = """
    SELECT item_id AS source, next AS target, count(*) AS moves FROM (
        SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY epoch, item_id) AS next FROM (
            SELECT DISTINCT * FROM behavior_log
            WHERE epoch > 0 AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' >= '2017-11-25'
              AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' < '2017-12-04' AND item_id IS NOT NULL))
    WHERE next <> item_id GROUP BY ALL
"""


def visitor_sketches(events: DataFrame) -> DataFrame:
    """A mergeable summary of each date's visitors: ``date, visitors``."""
    return events.groupBy("date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"))


def visitors_of_ranges(sketches: DataFrame, first: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Approximate visitors of every range of dates from ``first`` up to, not including, ``end``.

    Only the stored summaries are read: a range merges those of its dates.
    """
    start, stop = (F.to_date(F.lit(day).cast("timestamp_ntz")) for day in (first, end))
    ranges = (sketches.sparkSession.range(1)
              .select(F.explode(F.sequence(start, F.date_sub(stop, 1))).alias("first_date"))
              .select("first_date", F.explode(F.sequence("first_date", F.date_sub(stop, 1))).alias("last_date"))
              .withColumn("date", F.explode(F.sequence("first_date", "last_date"))))
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors"))
    return (ranges.join(sketches, "date", "left").groupBy("first_date", "last_date")
            .agg(F.coalesce(merged, F.lit(0)).cast("long").alias("approx_visitors")))


def item_moves(log: DataFrame) -> DataFrame:
    """How often a user's event on one item is directly followed by one on another.

    ``log`` holds distinct raw rows. Each user's hours are ordered apart and then tied together by their
    first and last items, so a very busy user is spread over tasks.
    """
    rows = (log.where(F.col("item_id").isNotNull())
            .select("user_id", "item_id", "epoch", F.floor(F.col("epoch") / 3600).alias("hour")))
    within = Window.partitionBy("user_id", "hour").orderBy("epoch", "item_id")
    moves = rows.select(F.lag("item_id").over(within).alias("source"), F.col("item_id").alias("target"))
    place = F.struct("epoch", "item_id")
    hours = rows.groupBy("user_id", "hour").agg(F.min(place)["item_id"].alias("target"), F.max(place)["item_id"].alias("last"))
    between = hours.select(F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")).alias("source"), "target")
    return (moves.union(between).where("source <> target").groupBy("source", "target")
            .agg(F.count(F.lit(1)).alias("moves")))


def flow_rank(items: DataFrame, moves: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The share of endless browsing that each item gets: ``item_id, flow_rank``, in all 1.

    A browser follows the moves away from an item by their frequency; from an item without any, and
    with a chance of 1 - ``damping`` anyhow, they go on at a random item. Steps are repeated until no
    rank changes by more than one part in 10**8; each is checkpointed.
    """
    shared_root(items.sparkSession)
    away = moves.groupBy("source").agg(F.sum("moves").alias("away"))
    shares = (moves.join(away, "source").select("source", "target", (F.col("moves") / F.col("away")).alias("share"))
              .repartition("source").checkpoint())
    items = items.select("item_id").distinct()
    count = items.count()
    ranks = (items.join(away, items["item_id"] == away["source"], "left")
             .select("item_id", F.col("away").isNull().alias("ends"), F.lit(1 / max(count, 1)).alias("rank"))
             .checkpoint())
    ending = ranks.agg(F.sum(F.when(F.col("ends"), F.col("rank")))).first()[0] or 0.0
    change = 1.0 if count else 0.0
    while change > SETTLED:
        led = (shares.join(ranks, shares["source"] == ranks["item_id"]).groupBy("target")
               .agg(F.sum(F.col("rank") * F.col("share")).alias("led")))
        rank = F.lit((1 - damping + damping * ending) / count) + damping * F.coalesce("led", F.lit(0.0))
        moved = (ranks.join(led, ranks["item_id"] == led["target"], "left")
                 .select("item_id", "ends", rank.alias("rank"), F.col("rank").alias("before")).checkpoint())
        ending, change = moved.agg(F.coalesce(F.sum(F.when(F.col("ends"), F.col("rank"))), F.lit(0.0)),
                                   F.max(F.abs(F.col("rank") / F.col("before") - 1))).first()
        ranks = moved.drop("before")
    return ranks.select("item_id", F.col("rank").alias("flow_rank"))


def frequent_paths(log: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Category sequences of two or more that at least ``least_share`` of the buyers, and two, follow.

    A buyer follows a path by buying its categories in that order, each in a later second. Purchases of
    one second form one step of the buyer's history.
    """
    steps = (log.where((F.col("behavior") == "buy") & F.col("category_id").isNotNull())
             .groupBy("user_id", "epoch").agg(F.collect_set("category_id").alias("categories")))
    histories = steps.groupBy("user_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("epoch", "categories"))), lambda s: s["categories"]).alias("sequence"))
    shared_root(log.sparkSession)
    histories = histories.select("sequence").checkpoint()
    buyers = histories.count()
    least = max(2, -(-round(buyers * least_share * 10**9) // 10**9))
    found = PrefixSpan(minSupport=(least - 0.5) / max(buyers, 1), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(histories)
    path = F.flatten("sequence")
    # Steps of several categories at once are no paths.
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return found.where(single & (F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.array_join(path.cast("array<string>"), ",").alias("path"), F.size("sequence").alias("length"),
        F.col("freq").alias("buyers"), (F.col("freq") / F.lit(float(max(buyers, 1)))).alias("support"))


def visitors_any_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate visitors of all date ranges, from summaries stored once per date."""
    path = f"{new_work_dir(spark, 'visitors')}/daily"
    sketches = visitor_sketches(prepare_events(read_behavior_log(spark, data_dir)))
    sketches.write.parquet(path)
    return visitors_of_ranges(spark.read.schema(sketches.schema).parquet(path))


def item_flow_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items by how strongly browsing leads to them."""
    shared_root(spark)
    log = prepared_raw(read_behavior_log(spark, data_dir)).where(F.col("item_id").isNotNull()).checkpoint()
    ranks = flow_rank(log, item_moves(log))
    return ranks.select(F.col("item_id").cast("string").alias("item_id"), "flow_rank")


def frequent_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that many shoppers buy one after another."""
    return frequent_paths(prepared_raw(read_behavior_log(spark, data_dir)))
