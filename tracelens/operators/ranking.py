"""Top-k per group that stays parallel when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    spread_by: list[str], spread: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` by ``order``.

    Stage one ranks inside (group, hash(spread_by) mod ``spread``) sub-groups,
    so a hot group is split over ``spread`` tasks; the union of each
    sub-group's first k rows holds the group's first k, and stage two ranks
    only those candidates.  ``order`` must be a total order (include a unique
    tie-breaker) for the result to be exact.
    """
    salted = df.withColumn("_sub", F.pmod(F.hash(*spread_by), F.lit(spread)))
    first = Window.partitionBy(*keys, "_sub").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k).drop("_sub", "_r"))
