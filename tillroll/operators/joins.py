"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of one key to one task, so a customer who
places a third of all orders makes one task do a third of the join.  The
salted join spreads the rows of known hot keys over ``salts`` tasks and
copies only the matching rows of the other side to each of them; every
other key joins as usual.  The result is exactly that of the plain join for
any choice of hot keys, so a key just below the threshold may count as hot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def find_hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Every key that holds at least ``share`` of the rows with a key.

    One pass over the key column fills a frequent-items sketch of fixed size
    in each task.  The sketch never counts a frequent key too low, and too high by
    less than a twentieth of the threshold, so no hot key is missed and
    only about ``1 / share`` keys reach the driver whatever the size of ``df``.
    """
    tracked = min(math.ceil(100 / share), 1_000_000)
    found = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {math.ceil(2 / share)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    ).first()
    return [item["item"] for item in found["top"] if item["count"] >= share * found["n"]]


def salted_join(
    big: DataFrame, small: DataFrame, key: str, hot_keys: list, salts: int | None = None, how: str = "inner"
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading the rows of ``hot_keys``.

    Rows of ``big`` with a hot key get a salt from a hash of the whole row
    (stable across task retries); rows of ``small`` with a hot key are
    copied once per salt.  By default there are as many salts as shuffle
    partitions, so a hot key spreads over all tasks however many there are.  ``how`` is ``inner`` or ``left`` (``big`` kept).
    """
    if not hot_keys:
        return big.join(small, on=key, how=how)
    salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.col(key).isin(*hot_keys)
    salted_big = big.withColumn(
        SALT,
        F.when(hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(F.lit(0)).cast("long"),
    )
    salted_small = small.withColumn(
        SALT,
        F.explode(
            F.when(hot, F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
            .otherwise(F.array(F.lit(0).cast("long")))
        ),
    )
    return salted_big.join(salted_small, on=[key, SALT], how=how).drop(SALT)
