"""Floating point arithmetic with IEEE results under ANSI mode.

With ANSI mode on, Spark raises on division by zero.  Queries over metrics
want the IEEE answer instead: x/0 is +Inf or -Inf, 0/0 and NaN/0 are NaN.
Spark orders NaN above every number, so comparisons guard it explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def div(n, d) -> Column:
    """IEEE division of two double columns (null if either is null)."""
    n, d = _c(n).cast("double"), _c(d).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(F.isnan(n) | (n == 0), F.lit(NAN))
        .when(n > 0, F.lit(INF))
        .otherwise(F.lit(-INF))
    )


def gt(x, k) -> Column:
    """x > k, false for NaN."""
    x = _c(x)
    return ~F.isnan(x) & (x > _c(k))


def compare(x, op: str, k) -> Column:
    """Comparison of a double with a constant where NaN never holds."""
    x, k = _c(x), _c(k)
    ops = {
        ">": x > k,
        ">=": x >= k,
        "<": x < k,
        "<=": x <= k,
        "==": x == k,
        "!=": x != k,
    }
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    if op == "!=":
        return F.isnan(x) | ops[op]
    return ~F.isnan(x) & ops[op]


def nan_free(x) -> Column:
    """NaN turned into null, so min/max/avg leave it out."""
    x = _c(x)
    return F.when(~F.isnan(x), x)


def number(text: Column) -> Column:
    """Double written in ``text``, or null; unlike a cast, type suffixes such as ``5d`` are no numbers."""
    written = text.rlike(r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i)nan|(?i)inf(inity)?)$")
    return F.when(written, text.try_cast("double"))
