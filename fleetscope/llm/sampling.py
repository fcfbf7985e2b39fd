"""Samples of bounded size that depend on the ids alone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_id(rows: DataFrame, size: int, id_col: str = "id") -> DataFrame:
    """The ``size`` rows whose ids hash lowest, or all rows where there are fewer.

    Rows beyond a bound that leaves a few more than ``size`` are dropped where
    they are read, so only about ``size`` rows meet for the final choice.
    """
    share = (size + 10 * math.sqrt(size) + 10) / max(1, rows.count())
    order = F.xxhash64(id_col)
    if share < 1:
        # Repeated ids hash alike, which can leave too few rows below the bound.
        near = rows.filter(order < int(-2**63 + share * 2**64))
        rows = near if near.count() >= size else rows
    return rows.orderBy(order, *rows.columns).limit(size)
