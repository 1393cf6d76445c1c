"""Table profiling: null counts, value frequencies, numeric summaries and duplicate counts.

Each profile is one aggregation pass over the table (partial aggregation on the map side,
then a tiny final merge); results with one row per column are produced by unpivoting the
single aggregated row, never by one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a table that one task looks through for copies.
ROWS_PER_TASK = 1_000_000


def _one_row_per_column(wide: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn one aggregated row with ``<field>__<column>`` names into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"`{f}__{c}`").alias(f) for f in fields])
        for c in columns
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL and non-NULL counts per column: ``column, nulls, non_nulls``.

    Empty strings and zeros are values, not NULLs. ``nulls + non_nulls`` is the row count.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"non_nulls__{c}") for c in columns]
    wide = df.agg(*aggs)
    for c in columns:
        wide = wide.withColumn(f"nulls__{c}", F.col("__rows") - F.col(f"`non_nulls__{c}`"))
    return _one_row_per_column(wide, columns, ["nulls", "non_nulls"])


def value_counts(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value of ``col``, most common first, ties by value.

    Values compare exactly (case and surrounding spaces matter; the empty string is a
    value)."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(col).asc()))


def profile_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per numeric column:
    ``column, count, mean, stddev, min, max``. NULLs are skipped; stddev is NULL below two
    values. Unlike ``DataFrame.describe`` the figures stay numeric."""
    aggs = []
    for c in columns:
        x = F.col(f"`{c}`")
        aggs += [
            F.count(x).alias(f"count__{c}"),
            F.avg(x.cast("double")).alias(f"mean__{c}"),
            F.stddev_samp(x.cast("double")).alias(f"stddev__{c}"),
            F.min(x).cast("bigint").alias(f"min__{c}"),
            F.max(x).cast("bigint").alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    return _one_row_per_column(wide, columns, ["count", "mean", "stddev", "min", "max"])


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks should share the rows of a large table, so that each holds ``ROWS_PER_TASK`` at
    most however large it is. None if the session's number of shuffle partitions is enough."""
    tasks = 0 if df.isStreaming else -(-df.count() // ROWS_PER_TASK)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with exact duplicates removed (NULLs compare equal), optionally over a
    projection. The shuffle is on all chosen columns, so no single hot value of one column
    concentrates the work. Copies are merged map-side before the shuffle; only a table whose rows
    would fill the memory of a task is first dealt out to more tasks."""
    if columns:
        df = df.select(*columns)
    tasks = tasks_for(df)
    if tasks:
        df = df.repartition(tasks, *[F.col(f"`{c}`") for c in df.columns])
    return df.distinct()


def profile_duplicates(df: DataFrame) -> DataFrame:
    """``rows, distinct_rows, surplus``: total rows, distinct whole rows, and surplus copies
    (rows minus distinct rows). NULLs compare equal."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (groups.agg(F.sum("__n").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .select("rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("surplus")))
