"""Entry points that run the shop reports on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.shop import auctions, best_purchases, bid_replay, orders, products
from tillhouse.shop.tables import BIDS, ITEMS, ORDERS, PRODUCTS


def order_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to their orders."""
    return orders.order_item_join(
        ORDERS.load(spark, data_dir), ITEMS.load(spark, data_dir)
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value of each order."""
    return orders.order_totals(ITEMS.load(spark, data_dir))


def average_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and average revenue per order."""
    return orders.average_order_revenue(ITEMS.load(spark, data_dir))


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the highest total and the maximum subtotal across all items."""
    return orders.largest_order(ITEMS.load(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return orders.orders_by_status(ORDERS.load(spark, data_dir))


def order_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders matching each predefined filter."""
    return orders.order_selections(ORDERS.load(spark, data_dir))


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, item count and order count per order date."""
    return orders.revenue_per_day(
        ORDERS.load(spark, data_dir), ITEMS.load(spark, data_dir)
    )


def cancelled_large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled orders with a total of at least 1000."""
    return orders.cancelled_large_orders(
        ORDERS.load(spark, data_dir), ITEMS.load(spark, data_dir)
    )


def top_customer_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest item subtotal per day."""
    return orders.top_customer_per_day(
        ORDERS.load(spark, data_dir), ITEMS.load(spark, data_dir)
    )


def top_spender_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest total spend per day."""
    return orders.top_spender_per_day(
        ORDERS.load(spark, data_dir), ITEMS.load(spark, data_dir)
    )


def category_revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by completed-order revenue per month and category."""
    return orders.category_revenue_leaders(
        ORDERS.load(spark, data_dir),
        ITEMS.load(spark, data_dir),
        PRODUCTS.load(spark, data_dir),
    )


def products_sorted_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's global position by ascending and by descending price."""
    return products.products_sorted_by_price(PRODUCTS.load(spark, data_dir))


def product_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five products by price and by id."""
    return products.product_top_lists(PRODUCTS.load(spark, data_dir))


def category_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by price within each category."""
    return products.category_price_ranking(PRODUCTS.load(spark, data_dir))


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive products in each category."""
    return products.category_top_products(PRODUCTS.load(spark, data_dir))


def category_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's product ids by ascending and by descending price."""
    return products.category_price_lists(PRODUCTS.load(spark, data_dir))


def auction_bid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid count and maximum closing price per auction and item."""
    return auctions.auction_bid_counts(BIDS.load(spark, data_dir))


def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auction count and the min, mean and max number of bids per auction item."""
    return auctions.auction_summary(BIDS.load(spark, data_dir))


def auction_high_price_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bids with a closing price above 100, sorted by auction."""
    return auctions.bid_listing(BIDS.load(spark, data_dir), "price > 100")


def distinct_auction_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bids and count the occurrences of each."""
    return auctions.distinct_bids(BIDS.load(spark, data_dir))


def auction_bid_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's bid counts, lead changes and winner, using a bid increment of 1."""
    return bid_replay.replay_auctions(BIDS.load(spark, data_dir))


def daily_unbeaten_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Pareto frontier of purchases by quantity and unit price."""
    tables = ORDERS.load(spark, data_dir), ITEMS.load(spark, data_dir)
    return best_purchases.unbeaten_purchases(*tables)
