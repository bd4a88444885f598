"""Vectors in array columns: which can be used, as matrices, and in groups of
equal ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups with more than this share of all rows are sent to every task.
LARGE_GROUP = 1 / 1000


def all_finite(column: str) -> Column:
    """Whether an array column holds numbers only, and at least one."""
    return F.expr(
        f"coalesce(size({column}) > 0 and forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')), false)"
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of an array column, all of one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usual_length(df: DataFrame, column: str) -> int:
    """The length that most arrays have; of several, the smallest.  0 without rows."""
    lengths = df.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    return lengths[0].length if lengths else 0


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``size`` counts a group's rows.

    Of the groups larger than LARGE_GROUP of all rows there can't be more than
    1 / LARGE_GROUP.  These are sent to every task, so no task of the shuffled
    join gets more than a small share of the rows for one key."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total * LARGE_GROUP
    few = F.broadcast(groups.where(large))
    return rows.join(few, keys).unionByName(
        rows.join(F.broadcast(groups.where(large).select(keys)), keys, "left_anti").join(groups.where(~large), keys)
    )
