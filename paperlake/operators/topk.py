"""Top-k per group without gathering a whole group into one task.

A window ``row_number`` over a large group sorts that group in a single task.
When ``k`` is a literal, Spark inserts a partial ``WindowGroupLimit`` before the
shuffle, so each map task forwards at most ``k`` rows per group.  When ``k``
varies per group (a page offset), the same effect is obtained by ranking first
within ``(group, salt)`` sub-groups, keeping ``k`` rows of each, and ranking the
survivors: no task then sees more than ``salts * k`` rows of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int | str,
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
    salt_on: Sequence[str] | None = None,
) -> DataFrame:
    """Rows ranked ``1..k`` within each group of ``keys`` by ``order``.

    ``k`` is an int or the name of a column holding the per-row limit.  The order
    must be total (end it with a unique key) for the result to be deterministic.
    ``salt_on`` names the columns hashed into sub-groups (default: all columns).
    """
    keys = list(keys)
    if isinstance(k, int):
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    limit = F.col(k)
    salt_cols = list(salt_on) if salt_on else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    first = Window.partitionBy(*keys, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= limit).drop("_r", "_salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= limit)
