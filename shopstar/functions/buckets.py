"""Labelling values by right-closed bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(x: Column, edges: Sequence[float], labels: Sequence[str], include_lowest: bool = False) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]`` holding ``x``; null outside every bin.

    When edges repeat (equal quantiles), the lowest matching bin wins. With ``include_lowest`` the first bin
    is closed on the left too. The result is one ``CASE`` expression, evaluated inside generated code.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower = (x >= F.lit(lo)) if (include_lowest and i == 0) else (x > F.lit(lo))
        cond = lower if hi == float("inf") else lower & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_ordinal(x: Column, edges: Sequence[float], include_lowest: bool = False) -> Column:
    """1-based ordinal of the bin holding ``x``, following the same rules as `bucketize`."""
    return bucketize(x, edges, [str(i + 1) for i in range(len(edges) - 1)], include_lowest).cast("int")
