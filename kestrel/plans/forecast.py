"""Which shoppers will buy on the next day: a model of the days before, checked against that day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import BEHAVIORS, behavior_counts
from kestrel.plans.clickstream import WEEK_LAST_DAY, prepare_events, read_behavior_log, roc_auc
from kestrel.session import new_work_dir, shared_root

#: A shopper's past is seen through this many days before the day to forecast.
PAST_DAYS = 4


def daily_habits(events: DataFrame) -> DataFrame:
    """Events and behaviours per user and date, all that the model sees: a few rows for each user."""
    return events.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("events"), *behavior_counts())


def _examples(habits: DataFrame, first: dt.date, days: list[dt.date]) -> DataFrame:
    """One row for each day and each user seen before it: features, and whether they bought that day.

    ``first`` is the first date of the log; habits a day are averages since then.
    """
    names = ["events", *BEHAVIORS]
    aimed = habits.withColumn("day", F.explode(F.array(*[F.lit(day) for day in days])))
    before = F.datediff("day", "date")
    recent = [F.log1p(F.sum(F.when((before > 0) & (before <= past), F.col(name)).otherwise(0))).alias(f"{name}_{past}")
              for name in names for past in (1, PAST_DAYS)]
    usual = [F.log1p(F.sum(F.when(before > 0, F.col(name)).otherwise(0)) / F.max(F.datediff("day", F.lit(first))))
             .alias(f"{name}_a_day") for name in names]
    return (aimed.groupBy("user_id", "day")
            .agg(*recent, *usual, F.max(F.when(before > 0, 1)).alias("seen"),
                 F.least(F.min(F.when(before > 0, before)), F.lit(PAST_DAYS + 1)).alias("away"),
                 F.max(F.when((before == 0) & (F.col("buy") > 0), 1).otherwise(0)).alias("bought"))
            .where("seen = 1").drop("seen"))


def next_day_buyers(events: DataFrame, day: dt.date) -> DataFrame:
    """For each user seen before ``day``, the forecast that they buy on it, and whether they did.

    The model learns from earlier days, each seen through the days before it, so nothing of ``day``
    reaches a probability. Without an earlier buyer, or without an earlier non-buyer, all forecasts
    are 0 or 1.
    """
    shared_root(events.sparkSession)
    habits = daily_habits(events).checkpoint()
    first = habits.agg(F.min("date")).first()[0] or day
    earliest = first + dt.timedelta(PAST_DAYS)
    days = [day - dt.timedelta(back) for back in range(1, (day - earliest).days + 1)] or [day - dt.timedelta(1)]
    known, asked = _examples(habits.where(F.col("date") < day), first, days), _examples(habits, first, [day])
    features = [c for c in known.columns if c not in ("user_id", "day", "bought")]
    wide = VectorAssembler(inputCols=features, outputCol="features")
    training = wide.transform(known).select("features", F.col("bought").cast("double").alias("label")).checkpoint()
    share = training.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return asked.select("user_id", F.lit(share).alias("probability"), F.col("bought").cast("int"))
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(training)
    return model.transform(wide.transform(asked)).select(
        "user_id", vector_to_array("probability")[1].alias("probability"), F.col("bought").cast("int"))


def next_day_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the log's last day; the area under the ROC curve is written beside the run."""
    forecast = next_day_buyers(prepare_events(read_behavior_log(spark, data_dir)), dt.date.fromisoformat(WEEK_LAST_DAY))
    forecast = forecast.checkpoint()
    roc_auc(forecast, label_col="bought").write.parquet(f"{new_work_dir(spark, 'next-day-buyers')}/area")
    return forecast
