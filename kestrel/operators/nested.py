"""Document-shaped records built from flat tables: embedded sub-records, embedded child
arrays, and reference records that list member ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_attributes(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """One-to-one embedding: move ``cols`` into a sub-record ``name``, keeping the other
    columns in place."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.struct(*[F.col(c) for c in cols]).alias(name))


def embed_children(parents: DataFrame, children: DataFrame, key: str, name: str,
                   fields: list[str], sort_by: list[str] | None = None) -> DataFrame:
    """One-to-many embedding: each parent carries the array of its children's ``fields``.

    Children are grouped by ``key`` (partial aggregation before the shuffle) and the array
    is sorted by ``sort_by`` (fields compared in that order, NULLs first). A parent with no
    child gets an empty array; children of unknown parents are not embedded.
    """
    sort_by = list(sort_by or fields)
    sort_struct = F.struct(*[F.col(c) for c in sort_by],
                           *[F.col(c) for c in fields if c not in sort_by])
    grouped = children.groupBy(key).agg(F.sort_array(F.collect_list(sort_struct)).alias("__kids"))
    reorder = F.transform(F.col("__kids"),
                          lambda x: F.struct(*[x[c].alias(c) for c in fields]))
    joined = parents.join(grouped, on=key, how="left")
    empty = F.array().cast(_array_type(children, fields))
    return joined.select(*parents.columns,
                         F.coalesce(reorder, empty).alias(name))


def _array_type(children: DataFrame, fields: list[str]):
    from pyspark.sql.types import ArrayType, StructField, StructType
    return ArrayType(StructType([StructField(c, children.schema[c].dataType, True)
                                 for c in fields]), False)


def group_references(df: DataFrame, attrs: list[str], id_col: str, name: str) -> DataFrame:
    """One record per distinct combination of ``attrs``, listing the distinct member ids
    in ascending order under ``name``."""
    return df.groupBy(*attrs).agg(F.sort_array(F.collect_set(id_col)).alias(name))
