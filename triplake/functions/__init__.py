"""Column-level building blocks: pure `Column -> Column` expressions.

Every function here compiles to Spark built-ins, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from triplake.functions.columns import (
    col_ci,
    epoch_seconds,
    guarded_ratio,
    minutes_between,
    part_at,
    round2,
    seconds_between,
)

__all__ = [
    "col_ci",
    "epoch_seconds",
    "guarded_ratio",
    "minutes_between",
    "part_at",
    "round2",
    "seconds_between",
]
