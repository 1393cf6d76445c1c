"""The till's orders against the clickstream: what led to an order, and what either side lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import epoch_to_wall_clock
from kestrel.operators.profile import distinct_rows
from kestrel.plans.clickstream import SHOP_TZ, WINDOW_END, WINDOW_START, prepared_raw, read_behavior_log, windowed_raw
from kestrel.session import new_work_dir
from kestrel.sources.tables import read_table

#: The rows of both tables that count, each once; ``ts`` is the shop's wall-clock time.
_ROWS_SQL = """
    WITH log AS (SELECT DISTINCT *, to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' AS ts FROM behavior_log
                 WHERE epoch > 0 AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' >= '2017-11-25'
                   AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' < '2017-12-04'),
    till AS (SELECT DISTINCT *, to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' AS ts FROM order_values
             WHERE epoch > 0 AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' >= '2017-11-25'
               AND to_timestamp(epoch) AT TIME ZONE 'Asia/Shanghai' < '2017-12-04'
               AND (amount_cents >= 0 OR amount_cents IS NULL))"""

#: Each order with the same user's last cart event before it.
ORDER_ATTRIBUTION_SQL = _ROWS_SQL + """,
    carts AS (SELECT user_id, epoch, ts, min(item_id) AS item_id FROM log WHERE behavior = 'cart' GROUP BY ALL)
    SELECT t.order_id::VARCHAR AS order_id, t.user_id::VARCHAR AS user_id, t.item_id::VARCHAR AS item_id,
           t.ts AS ordered_at, t.amount_cents, c.ts AS carted_at, c.item_id::VARCHAR AS cart_item_id,
           t.epoch - c.epoch AS seconds_to_order
    FROM till t ASOF LEFT JOIN carts c ON t.user_id = c.user_id AND t.epoch > c.epoch
"""

#: Purchases and orders per date, and how many of them the other side lacks.
ORDER_RECONCILIATION_SQL = _ROWS_SQL + """,
    bought AS (SELECT DISTINCT user_id, item_id, epoch, ts FROM log WHERE behavior = 'buy'),
    sides AS (
        SELECT ts::DATE AS date, 1 AS purchase, NULL AS cents, EXISTS (
            SELECT 1 FROM till t WHERE t.user_id = b.user_id AND t.epoch = b.epoch
            AND t.item_id IS NOT DISTINCT FROM b.item_id) AS matched FROM bought b
        UNION ALL
        SELECT ts::DATE, 0, coalesce(amount_cents, 0), EXISTS (
            SELECT 1 FROM bought b WHERE t.user_id = b.user_id AND t.epoch = b.epoch
            AND t.item_id IS NOT DISTINCT FROM b.item_id) FROM till t)
    SELECT date, sum(purchase)::BIGINT AS purchases, count_if(purchase = 1 AND NOT matched) AS purchases_without_order,
           count_if(purchase = 0) AS orders, count_if(purchase = 0 AND NOT matched) AS orders_without_purchase,
           coalesce(sum(cents), 0)::BIGINT AS order_cents,
           coalesce(sum(cents) FILTER (NOT matched), 0)::BIGINT AS unmatched_cents
    FROM sides GROUP BY date
"""


def orders_in_window(order_values: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Distinct order rows in the window, refunds left out; orders without an amount stay."""
    rows = distinct_rows(windowed_raw(order_values, start, end))
    return rows.where((F.col("amount_cents") >= 0) | F.col("amount_cents").isNull())


def order_attribution(log: DataFrame, orders: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Each order with its user's last cart event of an earlier second.

    ``log`` and ``orders`` are prepared raw rows. Carts of one second become one first: the lowest item
    id counts. Then carts and orders are sorted together by user and time, and each order takes the last
    cart before it, so no pairs of orders and carts ever arise.
    """
    carts = (log.where(F.col("behavior") == "cart").groupBy("user_id", "epoch")
             .agg(F.min("item_id").alias("cart_item")))
    nothing = F.lit(None)
    events = orders.select("user_id", "epoch", F.struct("order_id", "item_id", "amount_cents").alias("ordered"),
                           nothing.cast("struct<epoch: bigint, item: bigint>").alias("cart")).unionByName(
        carts.select("user_id", "epoch", nothing.cast("struct<order_id: bigint, item_id: bigint, amount_cents: bigint>")
                     .alias("ordered"), F.struct("epoch", F.col("cart_item").alias("item")).alias("cart")))
    # Orders come before carts of the same second.
    order = Window.partitionBy("user_id").orderBy("epoch", F.col("cart").isNotNull())
    traced = (events.withColumn("last", F.last("cart", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("ordered IS NOT NULL"))
    return traced.select(
        F.col("ordered.order_id").cast("string").alias("order_id"), F.col("user_id").cast("string").alias("user_id"),
        F.col("ordered.item_id").cast("string").alias("item_id"), epoch_to_wall_clock("epoch", tz).alias("ordered_at"),
        "ordered.amount_cents", epoch_to_wall_clock("last.epoch", tz).alias("carted_at"),
        F.col("last.item").cast("string").alias("cart_item_id"),
        (F.col("epoch") - F.col("last.epoch")).alias("seconds_to_order"))


def reconciled(log: DataFrame, orders: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Purchases of the log and orders of the till as rows of one table, each ``matched`` or not.

    They match by user, item (NULLs equal) and second. Columns: ``side`` (purchase or order),
    ``order_id``, ``user_id``, ``item_id``, ``epoch``, ``date``, ``amount_cents``, ``matched``.
    """
    keys = ["user_id", "item_id", "epoch"]
    bought = log.where(F.col("behavior") == "buy").select(*keys).distinct()

    def flagged(rows: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(*(F.col(c).alias(f"other_{c}") for c in keys)).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in keys]
        return (rows.join(others, same, "left").withColumn("matched", F.col("other_user_id").isNotNull())
                .drop(*others.columns))

    columns = ["side", "order_id", *keys, epoch_to_wall_clock("epoch", tz).cast("date").alias("date"),
               "amount_cents", "matched"]
    purchases = flagged(bought, orders).withColumns({
        "side": F.lit("purchase"), "order_id": F.lit(None).cast("long"), "amount_cents": F.lit(None).cast("long")})
    return purchases.select(*columns).unionByName(
        flagged(orders, bought).withColumn("side", F.lit("order")).select(*columns))


def reconciliation_report(sides: DataFrame) -> DataFrame:
    """Counts and money per date from the rows of :func:`reconciled`."""
    order, lacking = F.col("side") == "order", ~F.col("matched")

    def cents(which):
        return F.coalesce(F.sum(F.when(which, F.col("amount_cents"))), F.lit(0)).cast("long")

    return sides.groupBy("date").agg(
        F.count_if(~order).alias("purchases"), F.count_if(~order & lacking).alias("purchases_without_order"),
        F.count_if(order).alias("orders"), F.count_if(order & lacking).alias("orders_without_purchase"),
        cents(order).alias("order_cents"), cents(order & lacking).alias("unmatched_cents"))


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (prepared_raw(read_behavior_log(spark, data_dir)),
            orders_in_window(read_table(spark, data_dir, "order_values")))


def order_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order traced back to its shopper's last cart event."""
    return order_attribution(*_sides(spark, data_dir))


def order_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and purchases per date; unmatched rows are written beside the run for follow-up."""
    path = new_work_dir(spark, "reconciliation")
    sides = reconciled(*_sides(spark, data_dir))
    sides.write.parquet(f"{path}/sides", partitionBy="matched")
    written = spark.read.schema(sides.schema).parquet(f"{path}/sides")
    written.where(~F.col("matched")).drop("matched").write.parquet(f"{path}/unmatched")
    return reconciliation_report(written)
