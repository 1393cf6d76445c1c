"""Taxi trip analysis: parsing and validating raw trip lines, driver and cab rankings,
hourly reports, and least-squares and gradient-descent fits of fares.

Raw input is ``taxi_trip_lines.line``: one headerless comma-separated record per line (see
``kestrel.sources.delimited.TRIP_FIELDS``). Lines are parsed once into typed columns;
malformed numbers become NULL instead of failing the job.

Three validation rules are used by different reports:

- basic: exactly 17 fields, distance and fare numeric and not zero (negatives pass);
- positive: 17 fields, duration over 60 s, distance, fare and total all above 0;
- regression: basic, plus duration 120-3600 s, fare 3-200, distance 1-50 (inclusive) and
  tolls of at least 3.

Scale notes: every ranking is one partial aggregation keyed by driver, cab or hour followed
by a top-k that never sorts the whole table. Distinct drivers per cab are counted from a
(cab, driver) pre-aggregation, so a cab shared by thousands of drivers does not pile onto
one task. The descent fits need only the data's first and second moments, gathered in a
single distributed aggregation; the 100 steps then run on that small summary.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from kestrel.functions.columns import strict_double, written_floor
from kestrel.operators.ranking import top_k
from kestrel.session import new_work_dir, shared_root
from kestrel.sources.delimited import parse_trip_lines
from kestrel.sources.files import sink_text
from kestrel.sources.tables import read_table

TOP_K = 10


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trip lines of ``taxi_trip_lines`` in ``data_dir``, one row per line."""
    return parse_trip_lines(read_table(spark, data_dir, "taxi_trip_lines"))


# ---------------------------------------------------------------------------------------
# Validation rules
# ---------------------------------------------------------------------------------------

def is_basic() -> Column:
    """Basic rule: 17 fields, distance and fare numeric and non-zero."""
    return ((F.col("n_fields") == 17)
            & F.col("trip_distance").isNotNull() & (F.col("trip_distance") != 0)
            & F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0))


def is_positive() -> Column:
    """Positive rule: 17 fields, duration over 60 s, distance, fare and total above 0."""
    return ((F.col("n_fields") == 17) & (F.col("trip_time_in_secs") > 60)
            & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
            & (F.col("total_amount") > 0))


def is_regression() -> Column:
    """Regression rule: basic plus plausible duration, fare, distance and tolls."""
    return (is_basic()
            & F.col("trip_time_in_secs").between(120, 3600)
            & F.col("fare_amount").between(3, 200)
            & F.col("trip_distance").between(1, 50)
            & (F.col("tolls_amount") >= 3))


def _rule(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def clean_basic(trips: DataFrame) -> DataFrame:
    """Rows passing the basic rule, repeated lines kept."""
    return trips.where(_rule(is_basic()))


def clean_positive(trips: DataFrame) -> DataFrame:
    """Rows passing the positive rule, repeated lines kept."""
    return trips.where(_rule(is_positive()))


def clean_regression(trips: DataFrame) -> DataFrame:
    """Rows passing the regression rule, repeated lines kept."""
    return trips.where(_rule(is_regression()))


def line_quality_report(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of lines by validation outcome, in one pass plus one distinct count:
    ``lines, lines_17_fields, non_numeric_distance_or_fare, basic_rows, positive_rows,
    regression_rows, repeated_lines``."""
    trips = parse_trip_lines(lines.withColumn("__line", F.col(line_col)), line_col,
                             keep=["__line"])
    counts = trips.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_fields") == 17).alias("lines_17_fields"),
        F.count_if(F.col("trip_distance").isNull() | F.col("fare_amount").isNull())
        .alias("non_numeric_distance_or_fare"),
        F.count_if(_rule(is_basic())).alias("basic_rows"),
        F.count_if(_rule(is_positive())).alias("positive_rows"),
        F.count_if(_rule(is_regression())).alias("regression_rows"),
        F.count_distinct(F.col("__line")).alias("distinct_lines"))
    return counts.select(
        "lines", "lines_17_fields", "non_numeric_distance_or_fare", "basic_rows",
        "positive_rows", "regression_rows",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"))


# ---------------------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------------------

def top_taxis_by_drivers(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Cabs with the most distinct drivers: ``medallion, drivers``, ties by medallion."""
    drivers = trips.groupBy("medallion").agg(F.count_distinct("hack_license").alias("drivers"))
    return top_k(drivers, k, [F.col("drivers").desc(), F.col("medallion").asc()])


def approx_drivers_per_taxi(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct drivers per cab estimated with HyperLogLog++ sketches: fixed-size state per
    cab, merged map-side, exact-like for small counts."""
    return trips.groupBy("medallion").agg(
        F.approx_count_distinct("hack_license", rsd).cast("bigint").alias("approx_drivers"))


def _rate_per_minute() -> Column:
    secs = F.col("trip_time_in_secs")
    return F.when(secs == 0, F.lit(0.0)).otherwise(F.col("total_amount") / (secs / F.lit(60.0)))


def top_drivers_per_minute(trips: DataFrame, k: int = TOP_K, pooled: bool = False) -> DataFrame:
    """Drivers by earnings per minute.

    Default: the mean of per-trip ``total / (seconds / 60)`` (a 0-second trip counts 0),
    column ``mean_rate``. ``pooled=True``: total money over total minutes of trips with both
    values, 0 when the seconds sum to 0, column ``pooled_rate``.
    """
    if pooled:
        both = trips.where(F.col("total_amount").isNotNull() & F.col("trip_time_in_secs").isNotNull())
        agg = both.groupBy("hack_license").agg(F.sum("total_amount").alias("__m"),
                                               F.sum("trip_time_in_secs").alias("__s"))
        rated = agg.select("hack_license", F.when(F.col("__s") == 0, F.lit(0.0))
                           .otherwise(F.col("__m") / (F.col("__s") / F.lit(60.0))).alias("pooled_rate"))
        return top_k(rated, k, [F.col("pooled_rate").desc(), F.col("hack_license").asc()])
    rated = (trips.groupBy("hack_license").agg(F.avg(_rate_per_minute()).alias("mean_rate"))
             .where(F.col("mean_rate").isNotNull()))
    return top_k(rated, k, [F.col("mean_rate").desc(), F.col("hack_license").asc()])


def top_drivers_per_mile(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Drivers by the mean of ``(surcharge + tip) / distance``: ``hack_license, mean_value``."""
    value = (F.col("surcharge") + F.col("tip_amount")) / F.col("trip_distance")
    rated = (trips.groupBy("hack_license").agg(F.avg(value).alias("mean_value"))
             .where(F.col("mean_value").isNotNull()))
    return top_k(rated, k, [F.col("mean_value").desc(), F.col("hack_license").asc()])


def _with_hour(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("pickup_datetime").isNotNull())
            .withColumn("hour", F.hour("pickup_datetime").cast("int")))


def best_hour_by_surcharge(trips: DataFrame, k: int = 1, pooled: bool = False) -> DataFrame:
    """Pickup hours with the highest surcharge per mile, ties by smaller hour.

    Default: mean of per-trip ``surcharge / distance`` (``hour, mean_value``).
    ``pooled=True``: total surcharge over total distance of trips with a surcharge; hours
    whose distances sum to 0 are left out (``hour, pooled_value``).
    """
    hourly = _with_hour(trips)
    if pooled:
        agg = (hourly.where(F.col("surcharge").isNotNull()).groupBy("hour")
               .agg(F.sum("surcharge").alias("__s"), F.sum("trip_distance").alias("__d"))
               .where(F.col("__d") != 0)
               .select("hour", (F.col("__s") / F.col("__d")).alias("pooled_value")))
        return top_k(agg, k, [F.col("pooled_value").desc(), F.col("hour").asc()])
    agg = (hourly.groupBy("hour").agg(F.avg(F.col("surcharge") / F.col("trip_distance"))
                                      .alias("mean_value"))
           .where(F.col("mean_value").isNotNull()))
    return top_k(agg, k, [F.col("mean_value").desc(), F.col("hour").asc()])


def card_share_by_hour(trips: DataFrame) -> DataFrame:
    """Per pickup hour, card trips over card plus cash trips (a fraction). Hours lacking
    either type have no row. One aggregation; no join."""
    agg = (_with_hour(trips).groupBy("hour")
           .agg(F.count_if(F.col("payment_type") == "CRD").alias("crd"),
                F.count_if(F.col("payment_type") == "CSH").alias("csh"))
           .where((F.col("crd") > 0) & (F.col("csh") > 0)))
    return (agg.withColumn("card_share", F.col("crd") / (F.col("crd") + F.col("csh")))
            .orderBy("hour"))


def top_trips_by_surcharge(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Single trips with the highest ``surcharge / distance``, with their pickup time; ties
    by pickup time, medallion, driver."""
    valued = (trips.where(F.col("surcharge").isNotNull())
              .select("pickup_datetime", "medallion", "hack_license",
                      (F.col("surcharge") / F.col("trip_distance")).alias("value")))
    return top_k(valued, k, [F.col("value").desc(), F.col("pickup_datetime").asc_nulls_last(),
                             F.col("medallion").asc_nulls_last(),
                             F.col("hack_license").asc_nulls_last()])


def hourly_summary(trips: DataFrame) -> DataFrame:
    """One row per pickup hour: trips, mean fare, mean surcharge per mile and card share
    (NULL without card or cash trips)."""
    per_mile = F.when(F.col("surcharge").isNotNull(), F.col("surcharge") / F.col("trip_distance"))
    agg = _with_hour(trips).groupBy("hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"),
        F.avg(per_mile).alias("mean_surcharge_per_mile"),
        F.count_if(F.col("payment_type") == "CRD").alias("__crd"),
        F.count_if(F.col("payment_type") == "CSH").alias("__csh"))
    return agg.select(
        "hour", "trips", "mean_fare", "mean_surcharge_per_mile",
        F.try_divide(F.col("__crd").cast("double"), F.col("__crd") + F.col("__csh")).alias("card_share")
    ).orderBy("hour")


# ---------------------------------------------------------------------------------------
# Regression
# ---------------------------------------------------------------------------------------

def ols_simple(df: DataFrame, x: str = "trip_distance", y: str = "fare_amount") -> DataFrame:
    """Least-squares ``slope, intercept`` of ``y`` on ``x`` and the rows used ``n``; slope and
    intercept are NULL with fewer than two rows or a constant ``x``."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                     F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                     F.count(F.lit(1)).alias("n"))


def moments(df: DataFrame, xs: list[str], y: str) -> dict:
    """Row count, means, and centred cross-products of the features and target, from one
    distributed aggregation (Spark's covariance aggregates merge partial results stably)."""
    cols = xs + [y]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(F.col(a), F.col(cols[j])).alias(f"cov_{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    n = int(row["n"])
    d = len(cols)
    mean = np.array([row[f"mean_{i}"] or 0.0 for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"cov_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    return {"n": n, "mean": mean, "scatter": cov * n}


def descend_linear(stats: dict, lr: float = 1e-4, iters: int = 100, grow: float = 1.0001,
                   start: float = 0.1) -> list[tuple]:
    """Full-batch gradient descent with a bold-driver rate on a moment summary.

    With residual ``e = y - (w.x + b)`` from the original ``y``: cost = sum(e^2), gradients
    ``-(2/n) sum(x e)`` and ``-(2/n) sum(e)``; all parameters update together. After a step
    the rate halves if the cost did not fall, else it is multiplied by ``grow``. Each history
    row holds the step index, the updated parameters and the cost before the update.
    """
    n = stats["n"]
    d = len(stats["mean"]) - 1
    mx, my = stats["mean"][:d], stats["mean"][d]
    sxx = stats["scatter"][:d, :d]
    sxy = stats["scatter"][:d, d]
    syy = stats["scatter"][d, d]
    w = np.full(d, start)
    b = start
    prev = math.inf
    history = []
    for i in range(iters):
        offset = my - w @ mx - b
        # Centred decomposition: sum(e^2) = S_yy - 2 w.S_xy + w'S_xx w + n * offset^2.
        cost = float(syy - 2 * w @ sxy + w @ sxx @ w + n * offset * offset) if n else 0.0
        if n:
            grad_w = -(2.0 / n) * (sxy - sxx @ w + mx * n * offset)
            grad_b = -2.0 * offset
        else:
            grad_w, grad_b = np.zeros(d), 0.0
        w = w - lr * grad_w
        b = b - lr * grad_b
        lr = lr / 2 if cost >= prev else lr * grow
        prev = cost
        history.append((i, *[float(v) for v in w], float(b), cost))
    return history


def gd_linear(df: DataFrame, xs: list[str], y: str, names: list[str], lr: float = 1e-4,
              iters: int = 100, grow: float = 1.0001) -> DataFrame:
    """Gradient-descent history as a DataFrame ``iteration, <names...>, b, cost``. Rows with a
    NULL feature or target are skipped."""
    spark = df.sparkSession
    usable = df.where(F.lit(True) if not xs else
                      F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in xs + [y])))
    history = descend_linear(moments(usable, xs, y), lr, iters, grow)
    schema = StructType([StructField("iteration", IntegerType(), False)]
                        + [StructField(nm, DoubleType(), True) for nm in names]
                        + [StructField("b", DoubleType(), True), StructField("cost", DoubleType(), True)])
    return spark.createDataFrame(history, schema)


def gd_linear_simple(df: DataFrame, x: str = "trip_distance", y: str = "fare_amount",
                     lr: float = 1e-4, iters: int = 100, grow: float = 1.0001) -> DataFrame:
    """One-feature descent history ``iteration, m, b, cost``."""
    return gd_linear(df, [x], y, ["m"], lr, iters, grow)


MULTI_FEATURES = ["trip_time_in_secs", "trip_distance", "fare_amount", "surcharge"]
MULTI_NAMES = ["w_duration", "w_distance", "w_fare", "w_surcharge"]


def gd_linear_multi(df: DataFrame, xs: list[str] | None = None, y: str = "total_amount",
                    lr: float = 1e-4, iters: int = 100, grow: float = 1.01,
                    names: list[str] | None = None) -> DataFrame:
    """Multi-feature descent history on unscaled features (it may diverge, as a bold-driver
    rate on unscaled data can)."""
    return gd_linear(df, xs or MULTI_FEATURES, y, names or MULTI_NAMES, lr, iters, grow)


def gd_linear_multi_scaled(df: DataFrame, xs: list[str] | None = None, y: str = "total_amount",
                           lr: float = 0.05, iters: int = 100, grow: float = 1.01,
                           names: list[str] | None = None) -> DataFrame:
    """Multi-feature descent on standardised features, which converges where the unscaled
    descent overshoots: ``iteration, <names...>, b, cost``.

    Each feature is centred and divided by its population standard deviation (a constant
    feature is only centred, so its weight stays put). The descent starts from 0.1 for every
    standardised parameter and runs exactly as :func:`descend_linear`; each history row is
    reported in the original units (``w = w_z / sd``, ``b = b_z - sum(w_z * mean / sd)``),
    with the cost before the step, which does not depend on the units. Like the unscaled
    fit it reads the data once: standardising the moment summary needs no second pass.
    """
    xs = xs or MULTI_FEATURES
    names = names or MULTI_NAMES
    spark = df.sparkSession
    usable = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in xs + [y])))
    stats = moments(usable, xs, y)
    d = len(xs)
    n = stats["n"]
    sd = np.sqrt(np.diag(stats["scatter"])[:d] / n) if n else np.ones(d)
    sd = np.where(sd > 0, sd, 1.0)
    scale = np.append(sd, 1.0)
    z_stats = {"n": n,
               "mean": np.append(np.zeros(d), stats["mean"][d]),
               "scatter": stats["scatter"] / np.outer(scale, scale)}
    history = []
    for row in descend_linear(z_stats, lr, iters, grow):
        w_z = np.array(row[1:1 + d])
        b_z = row[1 + d]
        w = w_z / sd
        b = b_z - float(w @ stats["mean"][:d])
        history.append((row[0], *[float(v) for v in w], float(b), row[-1]))
    schema = StructType([StructField("iteration", IntegerType(), False)]
                        + [StructField(nm, DoubleType(), True) for nm in names]
                        + [StructField("b", DoubleType(), True), StructField("cost", DoubleType(), True)])
    return spark.createDataFrame(history, schema)


def ols_multi(df: DataFrame, xs: list[str] | None = None, y: str = "total_amount",
              names: list[str] | None = None) -> DataFrame:
    """Exact least-squares fit of ``y`` on several features, the optimum the multi-feature
    descent is heading for: ``<names...>, b, n, r2`` in one row.

    Solved from the same single moment aggregation the descent uses (centred scatter
    matrix), so the data is read once however many features there are. Rows with a NULL
    feature or target are skipped. Coefficients are NULL when the features are collinear
    (or constant) or there are too few rows; ``r2`` is NULL when the target is constant.
    """
    xs = xs or MULTI_FEATURES
    names = names or MULTI_NAMES
    spark = df.sparkSession
    usable = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in xs + [y])))
    stats = moments(usable, xs, y)
    d = len(xs)
    n = stats["n"]
    sxx = stats["scatter"][:d, :d]
    sxy = stats["scatter"][:d, d]
    syy = float(stats["scatter"][d, d])
    coefs, b, r2 = [None] * d, None, None
    if n > d and np.linalg.matrix_rank(sxx) == d:
        w = np.linalg.solve(sxx, sxy)
        coefs = [float(v) for v in w]
        b = float(stats["mean"][d] - w @ stats["mean"][:d])
        if syy > 0:
            r2 = float(1.0 - max(syy - float(w @ sxy), 0.0) / syy)
    schema = StructType([StructField(nm, DoubleType(), True) for nm in names]
                        + [StructField("b", DoubleType(), True), StructField("n", LongType(), False),
                           StructField("r2", DoubleType(), True)])
    return spark.createDataFrame([(*coefs, b, n, r2)], schema)


# ---------------------------------------------------------------------------------------
# Jobs over a data folder: each reads ``taxi_trip_lines`` from ``data_dir``. Reports that are
# delivered as text are written as one text file in a fresh folder and returned.
# ---------------------------------------------------------------------------------------

def _report(spark: SparkSession, result: DataFrame, label: str) -> DataFrame:
    """Write a small report (a top-k, a fit, a step history) as text and return it. The
    result is computed once into the shared checkpoint folder, so writing the report and
    using the returned DataFrame do not parse the trip lines twice."""
    shared_root(spark)
    result = result.checkpoint(eager=True)
    sink_text(result, new_work_dir(spark, label))
    return result


def parse_lines_job(spark, data_dir):
    """Every trip line parsed into typed fields."""
    return read_trips(spark, data_dir)


def clean_basic_job(spark, data_dir):
    """Lines passing the basic rule."""
    return clean_basic(read_trips(spark, data_dir))


def clean_positive_job(spark, data_dir):
    """Lines passing the positive rule."""
    return clean_positive(read_trips(spark, data_dir))


def clean_regression_job(spark, data_dir):
    """Lines passing the regression rule."""
    return clean_regression(read_trips(spark, data_dir))


def line_quality_report_job(spark, data_dir):
    """Counts of lines by validation outcome."""
    return line_quality_report(read_table(spark, data_dir, "taxi_trip_lines"))


def top_taxis_by_drivers_job(spark, data_dir):
    """Ten cabs with the most distinct drivers over basic rows, written as text."""
    return _report(spark, top_taxis_by_drivers(clean_basic(read_trips(spark, data_dir))),
                   "top-taxis-by-drivers")


def approx_drivers_per_taxi_job(spark, data_dir):
    """Approximate distinct drivers per cab over basic rows."""
    return approx_drivers_per_taxi(clean_basic(read_trips(spark, data_dir)))


def top_drivers_per_minute_job(spark, data_dir):
    """Ten drivers by mean earnings per minute over basic rows, written as text."""
    return _report(spark, top_drivers_per_minute(clean_basic(read_trips(spark, data_dir))),
                   "top-drivers-per-minute")


def top_drivers_per_minute_positive_job(spark, data_dir):
    """Ten drivers by mean earnings per minute over positive rows."""
    return top_drivers_per_minute(clean_positive(read_trips(spark, data_dir)))


def top_drivers_per_minute_pooled_job(spark, data_dir):
    """Ten drivers by pooled earnings per minute over basic rows."""
    return top_drivers_per_minute(clean_basic(read_trips(spark, data_dir)), pooled=True)


def top_drivers_per_mile_job(spark, data_dir):
    """Ten drivers by mean surcharge plus tip per mile over basic rows, written as text."""
    return _report(spark, top_drivers_per_mile(clean_basic(read_trips(spark, data_dir))),
                   "top-drivers-per-mile")


def best_hour_by_surcharge_job(spark, data_dir):
    """The hour with the highest mean surcharge per mile over basic rows, written as text."""
    return _report(spark, best_hour_by_surcharge(clean_basic(read_trips(spark, data_dir))),
                   "best-hour-surcharge")


def best_hour_by_surcharge_pooled_job(spark, data_dir):
    """The hour with the highest pooled surcharge per mile over basic rows."""
    return best_hour_by_surcharge(clean_basic(read_trips(spark, data_dir)), pooled=True)


def card_share_by_hour_job(spark, data_dir):
    """Card share per pickup hour over basic rows, written as text."""
    return _report(spark, card_share_by_hour(clean_basic(read_trips(spark, data_dir))),
                   "card-share-by-hour")


def top_trips_by_surcharge_job(spark, data_dir):
    """Ten trips with the highest surcharge per mile over positive rows."""
    return top_trips_by_surcharge(clean_positive(read_trips(spark, data_dir)))


def hourly_summary_job(spark, data_dir):
    """One profile row per pickup hour over basic rows."""
    return hourly_summary(clean_basic(read_trips(spark, data_dir)))


def ols_job(spark, data_dir):
    """Least-squares fare on distance over regression rows, written as text."""
    return _report(spark, ols_simple(clean_regression(read_trips(spark, data_dir))),
                   "fare-distance-ols")


def gd_simple_job(spark, data_dir):
    """100-step descent fit of fare on distance, history written as text."""
    return _report(spark, gd_linear_simple(clean_regression(read_trips(spark, data_dir))),
                   "fare-distance-descent")


def gd_multi_job(spark, data_dir):
    """100-step descent fit of total on four unscaled features, history written as text."""
    return _report(spark, gd_linear_multi(clean_regression(read_trips(spark, data_dir))),
                   "total-multi-descent")


def ols_multi_job(spark, data_dir):
    """Exact least-squares fit of total on the four descent features over regression rows,
    written as text."""
    return _report(spark, ols_multi(clean_regression(read_trips(spark, data_dir))),
                   "total-multi-ols")


def gd_multi_scaled_job(spark, data_dir):
    """100-step descent fit of total on the four features, standardised, over regression
    rows; history written as text."""
    return _report(spark, gd_linear_multi_scaled(clean_regression(read_trips(spark, data_dir))),
                   "total-multi-descent-scaled")


def top_taxis_by_drivers_all_lines_job(spark, data_dir):
    """Ten cabs with the most distinct drivers over every trip line, with no validation
    rule, written as text."""
    return _report(spark, top_taxis_by_drivers(read_trips(spark, data_dir)),
                   "top-taxis-by-drivers-all-lines")


def route_flows(lines: DataFrame) -> DataFrame:
    """Trips, mean fare and mean minutes between cells of a hundredth of a degree.

    Cells are worked out on the written decimals, since a binary number can fall just below the
    border that its text names. Lines that fail the basic rule or hold a missing, zero or
    impossible coordinate are left out.
    """
    part = F.split("line", ",", -1)
    numbers = {name: strict_double(part[i]) for i, name in ((4, "seconds"), (5, "distance"), (11, "fare"))}
    places = ("from_lon", "from_lat", "to_lon", "to_lat")
    rows = lines.where(F.size(part) == 17).select(
        *(value.alias(name) for name, value in numbers.items()),
        *(strict_double(part[6 + i]).alias(name) for i, name in enumerate(places)),
        *(part[6 + i].alias(f"{name}_text") for i, name in enumerate(places)))
    valid = (F.col("distance") != 0) & (F.col("fare") != 0)
    for name in places:
        valid &= (F.col(name) != 0) & (F.abs(name) <= (180 if name.endswith("lon") else 90))
    cells = [written_floor(F.col(f"{name}_text"), 2).try_cast("int").alias(name) for name in places]
    return (rows.where(valid).groupBy(*cells)
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("mean_fare"),
                 (F.avg("seconds") / 60).alias("mean_minutes")))


def route_flows_job(spark, data_dir):
    """Traffic between every two areas of the city."""
    return route_flows(read_table(spark, data_dir, "taxi_trip_lines"))


def pickup_hotspots(lines: DataFrame, least_share: float = 0.0001) -> DataFrame:
    """Connected areas of busy cells, each a thousandth of a degree wide, by their busiest cell.

    A cell is busy if it holds at least ``least_share`` of all pickups, so however many trips there
    are, no more than 1 / ``least_share`` cells are left to connect, which one task does.
    """
    part = F.split("line", ",", -1)
    numbers = {name: strict_double(part[i]) for i, name in ((5, "distance"), (11, "fare"), (6, "lon"), (7, "lat"))}
    valid = (F.col("distance") != 0) & (F.col("fare") != 0) & (F.col("lon") != 0) & (F.col("lat") != 0)
    valid &= (F.abs("lon") <= 180) & (F.abs("lat") <= 90)
    cells = (lines.where(F.size(part) == 17)
             .select(*(value.alias(name) for name, value in numbers.items()),
                     written_floor(part[6], 3).try_cast("int").alias("cell_lon"),
                     written_floor(part[7], 3).try_cast("int").alias("cell_lat"))
             .where(valid).groupBy("cell_lon", "cell_lat").agg(F.count(F.lit(1)).alias("pickups")))
    shared_root(lines.sparkSession)
    cells = cells.checkpoint()
    total = cells.agg(F.sum("pickups")).first()[0] or 0
    least = -(-round(total * least_share * 10**9) // 10**9)
    return cells.where(F.col("pickups") >= least).groupBy().applyInPandas(
        lambda busy: _connected(busy, total),
        "peak_lon int, peak_lat int, cells long, pickups long, share double")


def _connected(busy: pd.DataFrame, total: int) -> pd.DataFrame:
    """Groups of cells that touch by side or corner, with their busiest cell."""
    left = {(lon, lat): n for lon, lat, n in busy.itertuples(index=False)}
    areas = []
    while left:
        start = next(iter(left))
        reached = [(start, left.pop(start))]
        for (lon, lat), _ in reached:  # grows while it is read
            for cell in [(lon + x, lat + y) for x in (-1, 0, 1) for y in (-1, 0, 1)]:
                if cell in left:
                    reached.append((cell, left.pop(cell)))
        peak = min(reached, key=lambda cell: (-cell[1], cell[0]))[0]
        pickups = sum(n for _, n in reached)
        areas.append((*peak, len(reached), pickups, pickups / total))
    return pd.DataFrame(areas, columns=["peak_lon", "peak_lat", "cells", "pickups", "share"])


def pickup_hotspots_job(spark, data_dir):
    """Where most trips begin."""
    return pickup_hotspots(read_table(spark, data_dir, "taxi_trip_lines"))
