"""Completion percentage and score bands of a (course, user) pair.

Bands compare with strict inequalities, so exactly 25, 50 and 90 percent all
score 0. The comparisons are done on integers (``100 * viewed`` against
``bound * total``), which is exact, rather than on the rounded percentage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score of each completion band: over 90% -> 10, (50, 90) -> 4, (25, 50) -> 2,
# anything else, including the exact boundaries, -> 0.
BAND_SCORES = {"over_90": 10, "50_to_90": 4, "25_to_50": 2}
# Band names in percent order, with the exact boundaries as their own bands.
BAND_NAMES = ["under_25", "at_25", "25_to_50", "at_50", "50_to_90", "at_90", "over_90"]


def percent(viewed: Column | str = "viewed", total: Column | str = "total") -> Column:
    """100 * viewed / total as a double, unrounded."""
    v = F.col(viewed) if isinstance(viewed, str) else viewed
    t = F.col(total) if isinstance(total, str) else total
    return (v * 100) / t


def score_band(viewed: Column | str = "viewed", total: Column | str = "total",
               inclusive: bool = False) -> Column:
    """Score of a pair: 10, 4, 2 or 0. ``inclusive=True`` makes each band's
    lower bound inclusive (so 25, 50, 90 percent score 2, 4, 10)."""
    v = (F.col(viewed) if isinstance(viewed, str) else viewed) * 100
    t = F.col(total) if isinstance(total, str) else total
    if inclusive:
        return (F.when(v >= t * 90, 10).when(v >= t * 50, 4)
                .when(v >= t * 25, 2).otherwise(0)).cast("int")
    return (F.when(v > t * 90, 10)
            .when((v > t * 50) & (v < t * 90), 4)
            .when((v > t * 25) & (v < t * 50), 2)
            .otherwise(0)).cast("int")


def band_name(viewed: Column | str = "viewed", total: Column | str = "total") -> Column:
    """Name of the completion band, exact boundaries separate."""
    v = (F.col(viewed) if isinstance(viewed, str) else viewed) * 100
    t = F.col(total) if isinstance(total, str) else total
    return (F.when(v < t * 25, "under_25").when(v == t * 25, "at_25")
            .when(v < t * 50, "25_to_50").when(v == t * 50, "at_50")
            .when(v < t * 90, "50_to_90").when(v == t * 90, "at_90")
            .otherwise("over_90"))


def band_score(band: Column | str) -> Column:
    """Score of a band name."""
    b = F.col(band) if isinstance(band, str) else band
    expr = F.lit(0)
    for name, score in BAND_SCORES.items():
        expr = F.when(b == name, score).otherwise(expr)
    return expr.cast("int")
