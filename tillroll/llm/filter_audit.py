"""What each of several filters removes, in every order that they could be applied.

Each filter is a table of the ids that fail it.  Left-semi and left-anti joins with
these tables, one filter after the other, part the documents into classes that fail
the same filters.  A prefix of an order leaves the classes that none of its filters touch, so the
survivors, removals and losses of all orders follow from the class sizes:
documents are joined once per filter, not once per order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS = bytes(range(65, 91))


def failure_classes(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``docs`` (doc_id, ...) with ``failed``: the letters of the filters whose ids a row is among.

    ``failing`` maps a letter to a table of ids in a column ``doc_id``.
    """
    classes = docs.withColumn("failed", F.lit(""))
    for letter, ids in failing.items():
        removed = classes.join(ids, "doc_id", "left_semi").withColumn("failed", F.concat("failed", F.lit(letter)))
        # Stored after each filter: both sides of the next one read it.
        classes = removed.unionByName(classes.join(ids, "doc_id", "left_anti")).checkpoint()
    return classes


def audit_orders(docs: DataFrame, failing: dict[str, DataFrame], losses: dict[str, DataFrame]) -> DataFrame:
    """Counts for every part of ``docs`` (doc_id, part), every order of the filters and every step of it.

    ``failing`` maps each filter's letter to the ids that fail it; ``losses`` maps
    column names to the ids whose removal that column counts.  Returns part,
    filter_order, step (from 1), kept after the step, removed by it,
    redundant (failing its filter, but removed before), unique_fails (failing no other
    filter), the columns of ``losses``, and shapley: what the step's filter removes,
    summed over all orders.

    Repeated ids fail together, and rows without an id fail nothing.  A NULL
    part counts as the empty string.  Every part has all its rows, also where nothing fails.  Other columns are ignored.
    """
    marked = docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"))
    for name, ids in losses.items():
        once = ids.select("doc_id", F.lit(1).alias(name)).where("doc_id IS NOT NULL").distinct()
        marked = marked.join(once, "doc_id", "left")
    sizes = failure_classes(marked, failing).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *(F.count(name).alias(name) for name in losses)
    )
    orders = ["".join(order) for order in permutations(failing)]
    steps = sizes.select("*", F.explode(F.lit(orders)).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(failing)))).alias("step")
    )
    own = F.col("failed").contains(F.substr("filter_order", "step", F.lit(1)))
    reached = F.call_function("translate", "failed", F.substr("filter_order", F.lit(1), F.col("step") - 1), F.lit("")) == F.col("failed")
    # Each of the filters that a document fails comes first in an equal share of all orders.
    first = F.expr(f"{factorial(len(failing))} div length(failed)")

    def total(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(reached & ~own, F.col("n")).alias("kept"), total(reached & own, F.col("n")).alias("removed"),
        total(~reached & own, F.col("n")).alias("redundant"), total(own & (F.length("failed") == 1), F.col("n")).alias("unique_fails"),
        *(total(reached & own, F.col(name)).alias(name) for name in losses), total(own, F.col("n") * first).alias("shapley"),
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """Ids of the rows of ``docs`` (doc_id, digest) whose digest a smaller id has too; a NULL digest equals none.

    Joined by digest and id together, so that a digest with very many copies is spread out.
    """
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return docs.where("doc_id IS NOT NULL AND digest IS NOT NULL").join(first, ["digest", "doc_id"], "left_anti").select("doc_id")


def text_measures(text: Column | str) -> Column:
    """Words between ASCII white space, different ones among them, letters A-Z and characters; 0 for NULL."""

    @F.pandas_udf("struct<words:long,distinct_words:long,capitals:long,chars:long>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            words = data.split()
            rows.append((len(words), len(set(words)), len(data) - len(data.translate(None, _CAPITALS)), len(text or "")))
        return pd.DataFrame(rows, columns=["words", "distinct_words", "capitals", "chars"])

    return measure(text)
