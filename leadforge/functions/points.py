"""Points rules of the weighted expert score.

Each rule maps one raw feature onto a 0-100 style scale.  A NULL input gives
a NULL output; none of the rules silently turns a missing value into points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def capped_points(x: Column, k: float = 5.0, cap: float = 100.0) -> Column:
    """``min(k * x, cap)``; NULL stays NULL (``least`` would skip it)."""
    scaled = x * F.lit(k)
    return F.when(scaled > F.lit(cap), F.lit(cap)).otherwise(scaled).cast("double")


def code_points(x: Column, mapping: dict[int, float]) -> Column:
    """Points per code; an unmapped code keeps its own value."""
    out = None
    for code, pts in mapping.items():
        cond = x == F.lit(code)
        out = F.when(cond, F.lit(float(pts))) if out is None else out.when(cond, F.lit(float(pts)))
    return out.otherwise(x.cast("double"))


def band_points(x: Column, edges: Sequence[float], points: Sequence[float]) -> Column:
    """Right-closed bands: ``x <= edges[i]`` gives ``points[i]``, above the last
    edge ``points[-1]``.  ``len(points) == len(edges) + 1``."""
    out = F.when(x.isNull(), F.lit(None).cast("double"))
    for edge, pts in zip(edges, points):
        out = out.when(x <= F.lit(edge), F.lit(float(pts)))
    return out.otherwise(F.lit(float(points[-1])))


def linear_points(x: Column, k: float) -> Column:
    """``k * x`` without a cap."""
    return (x * F.lit(k)).cast("double")


def minmax_points(x: Column, lo, hi) -> Column:
    """``100 (x - lo) / (hi - lo)``; 0 when the range is empty, NULL for NULL.

    ``lo`` and ``hi`` are the population extremes, computed once by the caller.
    """
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (F.lit(100) * (x - F.lit(lo))) / F.lit(hi - lo)


def weighted_sum(terms: Sequence[tuple[float, Column]], divisor: float = 1.0) -> Column:
    """``(w1 x1 + w2 x2 + ...) / divisor``, summed left to right."""
    total = None
    for w, c in terms:
        term = F.lit(w) * c
        total = term if total is None else total + term
    return total / F.lit(divisor) if divisor != 1.0 else total
