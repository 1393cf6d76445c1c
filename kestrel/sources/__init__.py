"""Readers for raw inputs and writers for results."""

from kestrel.sources.delimited import (
    TRIP_COLUMNS,
    TRIP_FIELDS,
    parse_trip_lines,
    scan_delimited,
    split_fields,
)
from kestrel.sources.files import (
    read_written_csv,
    scan_category_links,
    scan_csv_header,
    scan_csv_schema,
    sink_csv,
    sink_documents,
    sink_feature_matrix,
    sink_text,
    sql_over_views,
)
from kestrel.sources.tables import read_table
from kestrel.sources.tagged_documents import parse_tagged_documents, scan_tagged_documents

__all__ = [
    "TRIP_COLUMNS",
    "TRIP_FIELDS",
    "parse_tagged_documents",
    "parse_trip_lines",
    "read_table",
    "read_written_csv",
    "scan_category_links",
    "scan_csv_header",
    "scan_csv_schema",
    "scan_delimited",
    "scan_tagged_documents",
    "sink_csv",
    "sink_documents",
    "sink_feature_matrix",
    "sink_text",
    "split_fields",
    "sql_over_views",
]
