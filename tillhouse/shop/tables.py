"""Table definitions for the web shop exports. Orders, items and products are headerless CSV."""

from typing import Annotated

from pyspark.sql import DataFrame

from tillhouse.sources.tables import Table

ORDERS = Table(
    "shop_orders",
    "order_id bigint, order_date string, customer_id bigint, order_status string",
)
ITEMS = Table(
    "shop_order_items",
    "item_id bigint, order_id bigint, product_id bigint, quantity int, subtotal double, "
    "unit_price double",
)
PRODUCTS = Table(
    "shop_products",
    "product_id bigint, category_id bigint, product_name string, product_description string, "
    "price double, image_url string",
)
BIDS = Table(
    "auction_bids",
    "auctionid bigint, bid double, bidtime double, bidder string, bidderrate int, openbid int, "
    "price int, item string",
    header=True,
)

Orders = Annotated[DataFrame, ORDERS]
Items = Annotated[DataFrame, ITEMS]
Products = Annotated[DataFrame, PRODUCTS]
Bids = Annotated[DataFrame, BIDS]
