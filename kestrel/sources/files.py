"""CSV readers, report and table sinks, and SQL over named tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text form of wall-clock timestamps in written CSV files, read back with the same pattern.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# NULL marker in written CSV files. Written text never equals it: there, a backslash is doubled,
# and line breaks become ``\\n`` and ``\\r``, so every record stays on one line.
NULL_TOKEN = "\\N"


def _escaped(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    # Doubled backslashes are marked first, so that none of them is read as part of a break. No written
    # text has a backslash before a zero.
    for written, plain in (("\\\\", "\\0"), ("\\n", "\n"), ("\\r", "\r"), ("\\0", "\\")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema))


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV (plain or compressed) with names from the header; every value stays text. A quote inside
    a quoted value is written twice."""
    return spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType | str,
                    header: bool = False, null_value: str | None = None) -> DataFrame:
    """CSV read into declared types; a value that does not parse becomes NULL (permissive
    mode), and a header row is skipped when ``header`` is set. Surrounding spaces are
    kept. ``null_value`` names the NULL marker (files written by :func:`sink_csv` use
    ``NULL_TOKEN``)."""
    reader = (spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
              .option("timestampNTZFormat", TIMESTAMP_FORMAT)
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"'))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a table written by :func:`sink_csv`, with its schema."""
    return _each_text(scan_csv_schema(spark, path, schema, header=True, null_value=NULL_TOKEN), _unescaped)


def scan_category_links(spark: SparkSession, path: str) -> DataFrame:
    """Quoted ``doc_id, category`` pairs (plain or compressed CSV). Quotes are honoured, so a
    category containing a comma stays whole; the quotes themselves are removed."""
    return scan_csv_schema(spark, path, "doc_id string, category string", header=False)


def sink_text(df: DataFrame, path: str, sep: str = ",", single_file: bool = True) -> None:
    """Write a report as delimited text, one line per row. For small reports a single part
    file is written; row order is kept."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
                              for c in df.columns]).alias("value")
    out = df.select(line)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def sink_csv(df: DataFrame, path: str, compression: str | None = "gzip",
             mode: str = "overwrite") -> None:
    """Write CSV with a header that :func:`read_written_csv` reads back without loss (no
    trimming; NULL as ``NULL_TOKEN``, distinct from the empty string; backslashes and line
    breaks escaped). Compressed output keeps one file per task, so reading it back stays
    parallel."""
    writer = (_each_text(df, _escaped).write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", NULL_TOKEN)
              .option("escape", '"')
              .option("timestampNTZFormat", TIMESTAMP_FORMAT)
              .option("timestampFormat", TIMESTAMP_FORMAT))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def sink_feature_matrix(weights: DataFrame, path: str, value_col: str,
                        key: str = "doc_id", term_col: str = "term_id") -> None:
    """Store sparse vectors as Parquet, one record per document holding its
    ``(term_id, value)`` pairs sorted by term."""
    vectors = weights.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(term_col).alias(term_col),
                                             F.col(value_col).alias(value_col)))).alias("vector"))
    vectors.write.mode("overwrite").parquet(path)


def sink_documents(df: DataFrame, path: str) -> None:
    """Append nested records to a JSON document collection; earlier records stay. Fields that
    are NULL are written as such."""
    df.write.mode("append").option("ignoreNullFields", False).json(path)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over the given tables registered as temporary views under their keyword
    names. Column names are case-insensitive, as in Spark SQL."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)
