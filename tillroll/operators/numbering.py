"""Dense row numbers within groups, computed without a single-task window.

``row_number()`` over a window partitioned by a group sends every row of a
group to one task; a group holding a third of all rows would stall there.
Here rows are range-partitioned and sorted by (group, order), the layout is
pinned with a reliable checkpoint, and each row's number is its position in
its task plus the number of rows of its group in earlier tasks.  Only a
bookkeeping table with one row per (group, task) pair that actually occurs
is aggregated and joined back; since tasks hold contiguous key ranges, it
has about as many rows as there are tasks plus groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

_PART, _MONO, _FIRST, _START = "_nb_part", "_nb_mono", "_nb_first", "_nb_start"


def number_within(df: DataFrame, group: str | None, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group`` value, in ``order``.

    With ``group`` None the whole DataFrame is one group.  Rows equal in
    (group, order) are numbered in an unspecified but fixed order.
    """
    shared_dir(df.sparkSession)  # where checkpoints go
    keys = ([group] if group else []) + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    placed = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(_MONO, F.monotonically_increasing_id())
    by = ([group] if group else []) + [_PART]
    pieces = placed.groupBy(*by).agg(F.min(_MONO).alias(_FIRST), F.count(F.lit(1)).alias("_nb_rows"))
    earlier = Window.partitionBy(*([group] if group else [])).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        *[F.col(c).alias(f"_nb_key_{i}") for i, c in enumerate(by)],
        _FIRST,
        F.coalesce(F.sum("_nb_rows").over(earlier), F.lit(0)).alias(_START),
    )
    # Null-safe, so rows whose group is NULL keep their numbers too.
    matches = [F.col(c).eqNullSafe(F.col(f"_nb_key_{i}")) for i, c in enumerate(by)]
    return (
        placed.join(starts, on=matches)
        .withColumn(name, F.col(_START) + F.col(_MONO) - F.col(_FIRST))
        .drop(_PART, _MONO, _FIRST, _START, *[f"_nb_key_{i}" for i in range(len(by))])
    )
