"""Generic DataFrame operators used by the analyses."""

from kestrel.operators.nested import embed_children, group_references, nest_attributes
from kestrel.operators.profile import (
    distinct_rows,
    profile_describe,
    profile_duplicates,
    profile_nulls,
    value_counts,
)
from kestrel.operators.ranking import (
    global_dense_rank,
    global_ntile,
    numbered,
    running_totals,
    tile_of,
    top_k,
    top_k_per_group,
)
from kestrel.operators.sampling import sample_bernoulli, sample_exact, split_train_test

__all__ = [
    "distinct_rows",
    "embed_children",
    "global_dense_rank",
    "global_ntile",
    "group_references",
    "nest_attributes",
    "numbered",
    "profile_describe",
    "profile_duplicates",
    "profile_nulls",
    "running_totals",
    "sample_bernoulli",
    "sample_exact",
    "split_train_test",
    "tile_of",
    "top_k",
    "top_k_per_group",
    "value_counts",
]
