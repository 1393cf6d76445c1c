"""kestrel: batch analytics on Spark for trip records, shop clickstreams and text corpora.

The library is a set of plain functions from DataFrames to DataFrames, grouped as:

- ``kestrel.sources``: readers for raw inputs (delimited trip lines, tagged corpus lines,
  CSV with a header or a declared schema) and sinks (single text reports, CSV, vector
  Parquet, appended JSON documents).
- ``kestrel.functions``: column expressions shared by the jobs (strict numeric parsing,
  epoch to wall-clock conversion, behaviour counts, seeded hashes).
- ``kestrel.operators``: generic operators (profiling, de-duplication, reproducible
  sampling, distributed global ranks and tiles, nesting, top-k).
- ``kestrel.plans``: the analyses themselves, one module per domain.
- ``kestrel.streaming``: the clickstream preparation and daily reports as restartable
  Structured Streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
