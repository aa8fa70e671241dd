"""DuckDB SQL reference implementations of the shop queries, used for comparison in tests."""

from tillhouse.functions.duckdb_sql import to_money

_SUBTOTAL_SUM = f"sum({to_money('subtotal')})"
_ORDER_ITEMS = "shop_order_items JOIN shop_orders USING (order_id)"
_PRICED_PRODUCTS = "shop_products WHERE NOT isnan(price)"

ORDER_ITEM_JOIN = f"""
SELECT item_id, order_id, order_date, customer_id, order_status,
       left(order_id::VARCHAR, 1) AS order_first_char, product_id, quantity, subtotal, unit_price
FROM {_ORDER_ITEMS}
"""

ORDER_TOTALS = f"""
SELECT order_id, {_SUBTOTAL_SUM}::DOUBLE AS order_total
FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

AVERAGE_ORDER_REVENUE = f"""
SELECT {_SUBTOTAL_SUM}::DOUBLE AS total_revenue, count(DISTINCT order_id) AS n_orders,
       total_revenue / nullif(n_orders, 0) AS avg_revenue
FROM shop_order_items
"""

LARGEST_ORDER = f"""
SELECT *, (SELECT max({to_money("subtotal")})::DOUBLE FROM shop_order_items) AS max_subtotal
FROM ({ORDER_TOTALS}) WHERE order_total IS NOT NULL
ORDER BY order_total DESC, order_id LIMIT 1
"""

ORDERS_BY_STATUS = (
    "SELECT order_status, count(*) AS n_orders FROM shop_orders GROUP BY ALL"
)

ORDER_SELECTIONS = """
SELECT 'complete' AS selection, * FROM shop_orders WHERE order_status = 'COMPLETE'
UNION ALL
SELECT 'pending', * FROM shop_orders WHERE order_status LIKE '%PENDING%'
UNION ALL
SELECT 'over_100', * FROM shop_orders WHERE order_id > 100
UNION ALL
SELECT 'over_100_or_pending', * FROM shop_orders
WHERE order_id > 100 OR order_status LIKE '%PENDING%'
UNION ALL
SELECT 'over_1000_pending_or_canceled', * FROM shop_orders
WHERE order_id > 1000 AND (order_status LIKE '%PENDING%' OR order_status = 'CANCELED')
UNION ALL
SELECT 'over_1000_not_complete', * FROM shop_orders
WHERE order_id > 1000 AND order_status <> 'COMPLETE'
"""

REVENUE_PER_DAY = f"""
SELECT order_date, {_SUBTOTAL_SUM}::DOUBLE AS revenue, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders
FROM {_ORDER_ITEMS} GROUP BY order_date
"""

CANCELLED_LARGE_ORDERS = f"""
SELECT order_id, order_date, customer_id, order_status, {_SUBTOTAL_SUM}::DOUBLE AS order_total
FROM {_ORDER_ITEMS} WHERE order_status LIKE '%CANCELED%'
GROUP BY ALL HAVING {_SUBTOTAL_SUM} >= 1000
"""

TOP_CUSTOMER_PER_DAY = f"""
SELECT order_date, customer_id, subtotal
FROM {_ORDER_ITEMS} WHERE isfinite(subtotal) AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY subtotal DESC, customer_id) = 1
"""

TOP_SPENDER_PER_DAY = f"""
SELECT order_date, customer_id, {_SUBTOTAL_SUM}::DOUBLE AS revenue
FROM {_ORDER_ITEMS} WHERE customer_id IS NOT NULL
GROUP BY order_date, customer_id HAVING revenue IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, customer_id) = 1
"""

CATEGORY_REVENUE_LEADERS = f"""
WITH monthly AS (
    SELECT left(order_date, 7) AS order_month, category_id, product_id, {_SUBTOTAL_SUM}::DOUBLE AS revenue
    FROM {_ORDER_ITEMS} JOIN shop_products USING (product_id)
    WHERE order_status = 'COMPLETE' GROUP BY ALL HAVING revenue IS NOT NULL)
SELECT order_month, category_id,
       row_number() OVER (
           PARTITION BY order_month, category_id ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, revenue
FROM monthly QUALIFY place <= 5
"""

PRODUCTS_SORTED_BY_PRICE = """
SELECT product_id, product_name, price,
       row_number() OVER (ORDER BY known ASC NULLS LAST, product_id) AS asc_pos,
       row_number() OVER (ORDER BY known DESC NULLS LAST, product_id) AS desc_pos
FROM (SELECT *, if(isnan(price), NULL, price) AS known FROM shop_products)
"""

PRODUCT_TOP_FIVE = " UNION ALL ".join(
    f"""(SELECT '{name}' AS list_name, row_number() OVER (ORDER BY {order_by})::INT AS place,
                product_id, product_name, price
         FROM {source} QUALIFY place <= 5)"""
    for name, source, order_by in [
        ("dearest", _PRICED_PRODUCTS, "price DESC, product_id DESC"),
        ("cheapest", _PRICED_PRODUCTS, "price, product_id"),
        ("lowest_id", "shop_products", "product_id"),
        ("highest_id", "shop_products", "product_id DESC"),
    ]
)

CATEGORY_PRICE_RANKING = f"""
SELECT product_id, category_id, product_name, price,
       row_number() OVER (PARTITION BY category_id ORDER BY price DESC, product_id) AS price_rank
FROM {_PRICED_PRODUCTS}
"""

CATEGORY_TOP_PRODUCTS = f"""
SELECT category_id, price_rank::INT AS place, product_id, product_name, price
FROM ({CATEGORY_PRICE_RANKING}) WHERE price_rank <= 5
"""

CATEGORY_PRICE_LISTS = f"""
SELECT category_id, count(*) AS n_products,
       string_agg(product_id, ',' ORDER BY price, product_id) AS ids_ascending,
       string_agg(product_id, ',' ORDER BY price DESC, product_id) AS ids_descending
FROM {_PRICED_PRODUCTS} GROUP BY category_id
"""

AUCTION_BID_COUNTS = """
SELECT auctionid, item, count(*) AS n_rows, count(bid) AS n_bids, max(price) AS max_price
FROM auction_bids GROUP BY ALL
"""

AUCTION_SUMMARY = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT auctionid FROM auction_bids)) AS n_auctions,
       min(n_rows) AS min_bids, avg(n_rows) AS avg_bids, max(n_rows) AS max_bids
FROM ({AUCTION_BID_COUNTS})
"""

AUCTION_HIGH_PRICE_BIDS = "SELECT * FROM auction_bids WHERE price > 100"

DISTINCT_AUCTION_BIDS = "SELECT *, count(*) AS n_copies FROM auction_bids GROUP BY ALL"

AUCTION_BID_REPLAY = """
WITH RECURSIVE bids AS MATERIALIZED (
    SELECT auctionid, bid, bidder, row_number() OVER (
        PARTITION BY auctionid ORDER BY bidtime, bid DESC, bidder NULLS LAST) AS turn
    FROM auction_bids WHERE auctionid IS NOT NULL AND isfinite(bid) AND isfinite(bidtime)),
replayed(auctionid, n_bids, n_accepted, n_lead_changes, winner, winning_bid) AS (
    SELECT auctionid, turn, 1::BIGINT, 0::BIGINT, bidder, bid FROM bids WHERE turn = 1
    UNION ALL
    SELECT auctionid, turn, n_accepted + tops::INT,
           n_lead_changes + (tops AND bidder IS DISTINCT FROM winner)::INT,
           if(tops, bidder, winner), if(tops, bid, winning_bid)
    FROM (SELECT r.*, turn, bid, bidder, bid >= winning_bid + 1 AS tops
          FROM replayed r JOIN bids b ON r.auctionid = b.auctionid AND turn = n_bids + 1))
SELECT * FROM replayed QUALIFY n_bids = max(n_bids) OVER (PARTITION BY auctionid)
"""

DAILY_UNBEATEN_PURCHASES = f"""
WITH purchases AS (
    SELECT order_date, quantity, unit_price, count(*) AS n_items, min(item_id) AS first_item_id
    FROM {_ORDER_ITEMS} WHERE quantity IS NOT NULL AND isfinite(unit_price) GROUP BY ALL)
SELECT * FROM purchases p WHERE NOT EXISTS (
    FROM purchases o
    WHERE o.order_date IS NOT DISTINCT FROM p.order_date
      AND o.quantity >= p.quantity AND o.unit_price >= p.unit_price
      AND (o.quantity > p.quantity OR o.unit_price > p.unit_price))
"""
