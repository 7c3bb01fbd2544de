"""Customers who belong together because they share email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.joins import find_hot_keys, salted_join


def link_accounts(customers: DataFrame) -> DataFrame:
    """Per customer id, the account it belongs to and the number of ids in that account.

    Takes cleaned customers.  Ids that share an address are linked, also through
    others; an email without ``@`` links nothing.  An account is named after its smallest id.
    """
    known = customers.where(F.col("customer_id").isNotNull())
    # Ids and addresses are the nodes of one graph.  The prefixes keep them apart and
    # sort ids first, so the smallest node of an account is its smallest id.
    edges = known.where(F.contains("email", F.lit("@"))).select(
        F.concat(F.lit("c"), "customer_id").alias("a"), F.concat(F.lit("e"), "email").alias("b")
    )
    linked = connected_components(edges).where(F.startswith("node", F.lit("c"))).select(
        F.substring("node", 2, 2**31 - 1).alias("customer_id"), F.substring("component", 2, 2**31 - 1).alias("account_id")
    )
    accounts = (
        known.select("customer_id").distinct().join(linked, "customer_id", "left")
        .select("customer_id", F.coalesce("account_id", "customer_id").alias("account_id"))
    ).checkpoint()
    sizes = accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("customers"))
    joined = salted_join(accounts, sizes, "account_id", find_hot_keys(accounts, "account_id"))
    return joined.select("customer_id", "account_id", "customers")
