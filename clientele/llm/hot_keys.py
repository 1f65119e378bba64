"""Join rows to their groups when one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that hold more than this share of all rows are fewer than its inverse, so they can be sent to all tasks.
HOT_SHARE = 1e-3


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size_col: str, n_rows: int) -> DataFrame:
    """``rows`` joined to ``groups`` on ``keys``; ``size_col`` is how many of the ``n_rows`` rows a group has.

    Rows of large groups stay where they are, the others are shuffled by key.
    """
    hot = F.broadcast(groups.where(F.col(size_col) > n_rows * HOT_SHARE))
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(groups, keys))
