"""Grouped measures, rankings and top-k selections.

Top-k is ``orderBy(...).limit(k)``, which Spark plans as a distributed
take-ordered (each partition keeps its own k best, then one merge), so no
full sort of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def magnitude(df: DataFrame, by: Sequence[str], measure: Column, name: str, descending: bool = True) -> DataFrame:
    """One row per group of ``by`` with ``measure`` as ``name``, largest first.

    NULL group values form their own group; equal measures are ordered by
    the group columns so the output order is reproducible.
    """
    out = df.groupBy(*by).agg(measure.alias(name))
    first = F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()
    return out.orderBy(first, *[F.col(c).asc_nulls_first() for c in by])


def ranking_order(measure: str, by: Sequence[str], highest: bool) -> list[Column]:
    """Best-first order on ``measure``; ties broken by the group columns ascending, NULL first."""
    first = F.col(measure).desc_nulls_last() if highest else F.col(measure).asc_nulls_first()
    return [first, *[F.col(c).asc_nulls_first() for c in by]]


def top_n(
    grouped: DataFrame,
    measure: str,
    by: Sequence[str],
    n: int,
    highest: bool = True,
    rank_name: str | None = None,
) -> DataFrame:
    """The ``n`` best groups of an already aggregated DataFrame, best first.

    With ``rank_name`` the rows also get their position 1..n (computed on
    the at most ``n`` selected rows).
    """
    order = ranking_order(measure, by, highest)
    best = grouped.orderBy(*order).limit(n)
    if rank_name is None:
        return best
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order))).orderBy(rank_name)
