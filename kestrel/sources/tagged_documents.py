"""One-document-per-line corpora shaped ``<doc id="ID" url="URL">TEXT</doc>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Length of the closing tag that ends every document line.
CLOSING_TAG_LENGTH = 6


def parse_tagged_documents(lines: DataFrame, line_col: str = "line",
                           order_cols: list[str] | None = None) -> DataFrame:
    """Tagged lines to ``doc_id, text`` (plus ``order_cols``, carried for file order).

    A line is a document when it contains ``id`` and ``url=``. The id is the text between
    the first ``id="`` and the next ``" url=``; the text is everything after the first
    ``">``, less the closing tag (its last six characters), so empty text stays empty.
    Lines without those markers are dropped. Repeated lines and ids stay separate rows.
    """
    line = F.col(line_col)
    id_start = F.instr(line, 'id="')
    after_id = F.substring(line, id_start + F.lit(4), F.lit(1 << 30))
    id_len = F.instr(after_id, '" url=') - F.lit(1)
    body_start = F.instr(line, '">')
    body = F.substring(line, body_start + F.lit(2), F.lit(1 << 30))
    text = F.when(F.length(body) > F.lit(CLOSING_TAG_LENGTH),
                  F.substring(body, F.lit(1), F.length(body) - F.lit(CLOSING_TAG_LENGTH))
                  ).otherwise(F.lit(""))
    is_doc = (line.contains("id") & line.contains("url=") & (id_start > 0) & (id_len >= 0)
              & (body_start > 0))
    keep = list(order_cols or [])
    return (lines.where(is_doc)
            .select(F.substring(after_id, F.lit(1), id_len).alias("doc_id"), text.alias("text"),
                    *keep))


def scan_tagged_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a tagged corpus from text files (plain or compressed)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_tagged_documents(lines)
