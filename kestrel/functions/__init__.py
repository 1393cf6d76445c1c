"""Column expressions shared by the jobs. All are built-in Spark SQL functions, so they stay
inside whole-stage code generation."""

from kestrel.functions.columns import (
    BEHAVIORS,
    behavior_counts,
    epoch_to_wall_clock,
    strict_double,
    unit_hash,
    wall_clock_to_epoch_bounds,
)

__all__ = [
    "BEHAVIORS",
    "behavior_counts",
    "epoch_to_wall_clock",
    "strict_double",
    "unit_hash",
    "wall_clock_to_epoch_bounds",
]
