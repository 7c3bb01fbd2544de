"""Staging models: typed, trimmed views over the warehouse raw tables.

The select lists are SQL text so that the same definition serves both the
DataFrame functions and the persistent ``CREATE VIEW`` statements of the
batch flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.numeric import INT_MAX, INT_MIN, MONEY_LIMIT, MONEY_TYPE


def money_sql(column: str) -> str:
    """SQL rounding a double column to exact cents; overflow raises."""
    return (
        f"CASE WHEN abs({column}) >= {MONEY_LIMIT}D "
        f"THEN raise_error(concat('money value out of range for decimal(12,2): ', CAST({column} AS STRING))) "
        f"ELSE CAST({column} AS {MONEY_TYPE}) END"
    )


def quantity_sql(column: str) -> str:
    """SQL narrowing a bigint column to int; overflow raises."""
    return (
        f"CASE WHEN {column} < {INT_MIN} OR {column} > {INT_MAX} "
        f"THEN raise_error(concat('quantity out of range for int: ', CAST({column} AS STRING))) "
        f"ELSE CAST({column} AS INT) END"
    )


STG_CUSTOMERS_SELECT = (
    "customer_id",
    "lower(trim(email)) AS email",
    "upper(trim(state)) AS state",
    "CAST(created_at AS TIMESTAMP) AS created_at",
)

STG_ORDERS_SELECT = (
    "order_id",
    "customer_id",
    "CAST(order_ts AS TIMESTAMP) AS order_ts",
    "upper(trim(status)) AS status",
    f"{money_sql('order_total')} AS order_total",
)

STG_ORDER_ITEMS_SELECT = (
    "order_id",
    "product_id",
    "category",
    f"{money_sql('unit_price')} AS unit_price",
    f"{quantity_sql('quantity')} AS quantity",
    f"{money_sql('line_amount')} AS line_amount",
)

STAGING_MODELS = {
    "stg_customers": ("customers", STG_CUSTOMERS_SELECT),
    "stg_orders": ("orders", STG_ORDERS_SELECT),
    "stg_order_items": ("order_items", STG_ORDER_ITEMS_SELECT),
}


def staging_view_sql(model: str, raw_namespace: str) -> str:
    """The SELECT statement of a staging view over ``<raw_namespace>.<table>``."""
    table, select = STAGING_MODELS[model]
    return f"SELECT {', '.join(select)} FROM {raw_namespace}.{table}"


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with trimmed lower-case email and upper-case state."""
    return raw_customers.selectExpr(*STG_CUSTOMERS_SELECT)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with upper-case status and the total as decimal(12,2)."""
    return raw_orders.selectExpr(*STG_ORDERS_SELECT)


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    """Order lines with money as decimal(12,2) and quantity as int."""
    return raw_items.selectExpr(*STG_ORDER_ITEMS_SELECT)
