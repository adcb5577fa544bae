"""Top-k with ties, per group, without one task holding a whole group.

Ranking is ``1 + (number of rows in the group with a greater value)``, so
every row tied at the cut is kept.  The rows are first ranked inside
``(group, salt)`` sub-groups, where the salt is a hash of the row's own key;
only rows ranked at most ``k`` there can have a group rank of at most ``k``,
and every row that beats a survivor also survives.  Ranking the survivors
again per group therefore gives exact group ranks for all rows with rank up
to ``k``, while the second window sees at most ``salt_buckets * (k + ties)``
rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_with_ties(
    df: DataFrame,
    value: str,
    k: int,
    key: list[str],
    group: list[str] | None = None,
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows of ``df`` whose descending rank of ``value`` within ``group`` is at most ``k``.

    ``key`` identifies a row inside its group and spreads a hot group over
    ``salt_buckets`` sub-groups.
    """
    group = group or []
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc())
    survivors = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(F.col(value).desc()) if group else Window.orderBy(
        F.col(value).desc()
    )
    ranked = survivors.withColumn(rank_col, F.rank().over(final))
    return ranked.where(F.col(rank_col) <= k).drop("_salt", "_local")
