"""Per-group top-k that stays parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | str,
                    salt_key: str, rank_name: str = "rank", salts: int = DEFAULT_SALTS) -> DataFrame:
    """The first k rows of every group under ``order``, with their 1-based rank.

    Two phases: rows are first ranked inside (group, salt) sub-groups, where the
    salt is a hash of ``salt_key``, and only each sub-group's first k survive;
    the final ranking then sees at most ``salts * k`` rows per group. A group
    holding a third of all rows is thus split over ``salts`` tasks instead of
    being sorted in one. ``k`` is a number or the name of a per-row column.
    ``order`` must be a total order for the result to be deterministic.
    """
    limit = F.col(k) if isinstance(k, str) else F.lit(int(k))
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_key), F.lit(int(salts))))
    local = salted.withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order)))
    survivors = local.where(F.col("__r") <= limit).drop("__r", "__salt")
    ranked = survivors.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= limit).withColumn(rank_name, F.col(rank_name).cast("int"))
