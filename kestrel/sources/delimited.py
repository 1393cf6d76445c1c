"""Headerless delimited text read by position, and taxi trip records in particular."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import strict_double

# The 17 positional fields of a taxi trip record, in file order, with the type each is
# parsed to: medallion and hack_license identify the cab and the driver, times are wall
# clock, distance in miles, money in dollars.
TRIP_FIELDS = [
    ("medallion", "string"),
    ("hack_license", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("trip_time_in_secs", "double"),
    ("trip_distance", "double"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("payment_type", "string"),
    ("fare_amount", "double"),
    ("surcharge", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS] + ["n_fields"]

# Wall-clock timestamps in trip records: yyyy-MM-dd HH:mm:ss.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strict_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; any other text (or an impossible date)
    is NULL."""
    return F.when(col.rlike(DATETIME_PATTERN), col.try_cast("timestamp_ntz"))


def split_fields(lines: DataFrame, fields: list[tuple[str, str]], sep: str,
                 line_col: str = "line", count_name: str | None = "n_fields",
                 keep: list[str] | None = None) -> DataFrame:
    """Split each line at every literal ``sep`` and type the pieces by position.

    A piece beyond the line's length is NULL and pieces past the declared fields are
    ignored. ``count_name`` receives the number of pieces (an empty line has 1; trailing
    empty pieces count). Numbers follow :func:`strict_double`; bad values become NULL
    instead of failing the job. Columns named in ``keep`` are carried along.
    """
    parts = F.split(F.col(line_col), _literal_regex(sep), -1)
    cols = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "string":
            value = raw
        elif kind == "double":
            value = strict_double(raw)
        elif kind in ("bigint", "int", "long"):
            value = F.when(F.trim(raw).rlike(r"^[+-]?[0-9]+$"), F.trim(raw).try_cast(kind))
        elif kind == "timestamp_ntz":
            value = strict_timestamp(raw)
        else:
            value = raw.try_cast(kind)
        cols.append(value.cast(kind if kind != "long" else "bigint").alias(name))
    if count_name:
        cols.append(F.size(parts).cast("int").alias(count_name))
    return lines.select(*cols, *[F.col(c) for c in (keep or [])])


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def scan_delimited(spark: SparkSession, path: str, sep: str,
                   fields: list[tuple[str, str]], count_name: str | None = "n_fields") -> DataFrame:
    """Read headerless text files (plain or compressed) split on a literal separator such
    as ``,`` or ``::``, with no quoting."""
    return split_fields(spark.read.text(path).withColumnRenamed("value", "line"),
                        fields, sep, "line", count_name)


def parse_trip_lines(lines: DataFrame, line_col: str = "line",
                     keep: list[str] | None = None) -> DataFrame:
    """Raw comma-separated trip lines to the 17 typed trip fields plus ``n_fields``, one
    row per line, bad and repeated lines included."""
    return split_fields(lines, TRIP_FIELDS, ",", line_col, "n_fields", keep)
