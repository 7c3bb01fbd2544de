"""Cut a corpus into shards of near equal size by histogram sort.

Rows are ordered by a hash of their text, equal texts side by side.  To find
where the shards end, the exact number of bytes between candidate keys is
counted over all partitions at once, and the candidates close in on each
boundary until it is within the tolerance.  Only then do rows move, once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.numbering import number_within

# Candidate keys for each boundary in one round of counting.
PROBES = 32
_HALF = 1 << 63


def _key(hash_: int, tie: int) -> int:
    """Hash and tie-breaker (signed 64-bit each) as one number that sorts alike."""
    return (hash_ + _HALF << 64) + tie + _HALF


def keys_up_to(keys: list[int]) -> Column:
    """How many of the sorted ``keys`` are at most a row's (_hash, _tie)."""
    hashes = np.array([(k >> 64) - _HALF for k in keys], np.int64)
    ties = np.array([(k & (1 << 64) - 1) - _HALF for k in keys], np.int64)

    @F.pandas_udf("int")
    def count(hash_: pd.Series, tie: pd.Series) -> pd.Series:
        values, tie = hash_.to_numpy(np.int64), tie.to_numpy(np.int64)
        first, last = np.searchsorted(hashes, values, "left"), np.searchsorted(hashes, values, "right")
        at = first.copy()
        for a, b in set(zip(first[first < last], last[first < last])):
            rows = first == a
            rows &= last == b
            at[rows] = a + np.searchsorted(ties[a:b], tie[rows], "right")
        return pd.Series(at)

    return count("_hash", "_tie")


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which to cut ``rows`` (_hash, _tie, size) into ``shards`` parts of near equal total size.

    A cut is settled when the size below it is within ``tolerance`` of a shard,
    or when no candidate is left between the rows around it.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    low, high = [0] * len(goals), [(1 << 128) - 1] * len(goals)
    best = [(goal, 0) for goal in goals]
    ends = F.struct("_hash", "_tie")
    while open_ := [i for i in range(len(goals)) if best[i][0] > tolerance * total / shards and high[i] > low[i]]:
        probes = sorted({low[i] + (high[i] - low[i]) * k // PROBES for i in open_ for k in range(PROBES + 1)})
        counted = rows.groupBy(keys_up_to(probes).alias("gap")).agg(F.sum("size").alias("size"), F.min(ends).alias("first"), F.max(ends).alias("last"))
        gaps = {r["gap"]: r for r in counted.collect()}  # one row a candidate at most
        below, sizes = 0, []
        for gap in range(len(probes)):
            below += gaps[gap]["size"] if gap in gaps else 0
            sizes.append(below)
        for i in open_:
            best[i] = min(best[i], *((abs(size - goals[i]), probe) for size, probe in zip(sizes, probes)))
            # The boundary lies in the gap after the last candidate with too little below it.
            gap = max((k for k, size in enumerate(sizes) if size <= goals[i]), default=-1) + 1
            if gap in gaps:
                low[i], high[i] = _key(*gaps[gap]["first"]), _key(*gaps[gap]["last"])
            else:
                high[i] = low[i]
    return sorted(key for _, key in best)


def shard_by_bytes(rows: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps) to ``rows``.

    ``rows`` needs doc_id, ``size`` and ``text_hash``; it is read several times,
    so it should be stored.  Rows with one text_hash lie side by side and share a
    shard unless its boundary falls among them.  Rows without a doc_id come
    first among their equals; rows equal in both stay together.  Columns of ``rows``
    named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    keyed = rows.withColumns({
        "_hash": F.coalesce("text_hash", F.lit(0).cast("long")), "_tie": F.coalesce("doc_id", F.lit(-_HALF).cast("long"))
    })
    cuts = find_splitters(keyed, shards, tolerance)
    return number_within(keyed.withColumn("shard", keys_up_to(cuts)), "shard", ["_hash", "_tie"], "slot").select(*rows.columns, "shard", "slot")
