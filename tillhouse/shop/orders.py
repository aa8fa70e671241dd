"""Revenue and customer reports over orders and their items.

Where possible, items are pre-aggregated by order before being joined to orders. The join then has
one row per order on each side, which avoids skew from large orders, and it reuses the aggregation's
shuffle. Monetary amounts are rounded to cents and summed exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, substring, try_divide, when

from tillhouse.functions.numbers import is_finite, money
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import first_per_group, top_k_per_group
from tillhouse.operators.selections import select_by_conditions
from tillhouse.shop.tables import Items, Orders, Products


def _aggregate_by_order(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the exact `total` and `n_items` per order. Null order ids form a single group."""
    return items.groupBy("order_id").agg(
        F.sum(money("subtotal")).alias("total"),
        count("*").alias("n_items"),
        *extra_aggs,
    )


def order_item_join(orders: Orders, items: Items) -> DataFrame:
    """Join items to their orders, dropping unmatched items."""
    return join_lookup(items, orders, ["order_id"]).select(
        "item_id",
        *orders.columns,
        substring(col("order_id").cast("string"), 1, 1).alias("order_first_char"),
        "product_id",
        "quantity",
        "subtotal",
        "unit_price",
    )


def order_totals(items: Items) -> DataFrame:
    """Return the total value of each order, including refunds."""
    totals = _aggregate_by_order(items.dropna(subset="order_id"))
    return totals.select("order_id", col("total").cast("double").alias("order_total"))


def average_order_revenue(items: Items) -> DataFrame:
    """Return total revenue, the number of orders with items, and average revenue per order."""
    revenue = F.sum("total").cast("double")
    n_orders = count("order_id")
    return _aggregate_by_order(items).agg(
        revenue.alias("total_revenue"),
        n_orders.alias("n_orders"),
        try_divide(revenue, n_orders).alias("avg_revenue"),
    )


def largest_order(items: Items) -> DataFrame:
    """Return the order with the highest total and the maximum subtotal across all items.

    Ties are broken by the lowest order id.
    """
    totals = _aggregate_by_order(items, F.max(money("subtotal")).alias("max_subtotal"))
    is_candidate = col("order_id").isNotNull() & col("total").isNotNull()
    sort_key = struct((-col("total")).alias("negated"), "order_id", "total")
    summary = totals.agg(
        F.min(when(is_candidate, sort_key)).alias("best"),
        F.max("max_subtotal").cast("double").alias("max_subtotal"),
    )
    return summary.dropna(subset="best").select(
        "best.order_id",
        col("best.total").cast("double").alias("order_total"),
        "max_subtotal",
    )


def orders_by_status(orders: Orders) -> DataFrame:
    """Count orders by status, without normalizing the status values."""
    return orders.groupBy("order_status").agg(count("*").alias("n_orders"))


def order_selections(orders: Orders) -> DataFrame:
    """Apply the predefined status and id filters to orders in a single scan."""
    status = col("order_status")
    order_id = col("order_id")
    is_pending = status.contains("PENDING")
    return select_by_conditions(
        orders,
        {
            "complete": status == "COMPLETE",
            "pending": is_pending,
            "over_100": order_id > 100,
            "over_100_or_pending": (order_id > 100) | is_pending,
            "over_1000_pending_or_canceled": (order_id > 1000)
            & (is_pending | (status == "CANCELED")),
            "over_1000_not_complete": (order_id > 1000) & (status != "COMPLETE"),
        },
    )


def revenue_per_day(orders: Orders, items: Items) -> DataFrame:
    """Return daily revenue, item count and order count for orders of any status that have items."""
    return (
        orders.join(_aggregate_by_order(items), "order_id")
        .groupBy("order_date")
        .agg(
            F.sum("total").cast("double").alias("revenue"),
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_orders"),
        )
    )


def cancelled_large_orders(
    orders: Orders, items: Items, status: str = "CANCELED", threshold: float = 1000
) -> DataFrame:
    """Return orders whose status contains `status` and whose total is at least `threshold`."""
    cancelled_orders = orders.filter(col("order_status").contains(status))
    large_orders = order_totals(items).filter(col("order_total") >= threshold)
    return cancelled_orders.join(large_orders, "order_id")


def top_customer_per_day(orders: Orders, items: Items) -> DataFrame:
    """Return the customer with the highest item subtotal per day, breaking ties by lowest id."""
    max_subtotals = (
        items.filter(is_finite("subtotal"))
        .groupBy("order_id")
        .agg(F.max("subtotal").alias("subtotal"))
    )
    joined = orders.dropna(subset="customer_id").join(max_subtotals, "order_id")
    top_customers = first_per_group(
        joined, ["order_date"], [desc("subtotal"), "customer_id"]
    )
    return top_customers.select("order_date", "customer_id", "subtotal")


def top_spender_per_day(orders: Orders, items: Items) -> DataFrame:
    """Return the customer with the highest total spend per day, breaking ties by lowest id."""
    daily_spend = (
        orders.dropna(subset="customer_id")
        .join(_aggregate_by_order(items).dropna(subset="total"), "order_id")
        .groupBy("order_date", "customer_id")
        .agg(F.sum("total").alias("revenue"))
    )
    top_spenders = first_per_group(
        daily_spend, ["order_date"], [desc("revenue"), "customer_id"]
    )
    return top_spenders.withColumn("revenue", col("revenue").cast("double"))


def category_revenue_leaders(
    orders: Orders,
    items: Items,
    products: Products,
    status: str = "COMPLETE",
    k: int = 5,
) -> DataFrame:
    """Return the top k products by revenue per month and category, for orders in `status`."""
    order_months = orders.filter(col("order_status") == status).select(
        "order_id", substring("order_date", 1, 7).alias("order_month")
    )
    # Aggregate before joining products, so a hot product key has only one row per month.
    revenue = (
        join_lookup(
            items.select("order_id", "product_id", "subtotal"),
            order_months,
            ["order_id"],
        )
        .groupBy("order_month", "product_id")
        .agg(F.sum(money("subtotal")).alias("revenue"))
        .dropna(subset="revenue")
        .join(products, "product_id")
    )
    group_keys = ["order_month", "category_id"]
    top_products = top_k_per_group(
        revenue, group_keys, [desc("revenue"), "product_id"], k
    )
    return top_products.select(
        *group_keys, "place", "product_id", col("revenue").cast("double")
    )
