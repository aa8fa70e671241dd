"""Statistics and listings of auction bids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, struct

from tillhouse.shop.tables import Bids


def auction_bid_counts(bids: Bids, view: str = "bids") -> DataFrame:
    """Return the bid count and maximum closing price per auction and item.

    Registers the bids as a temporary view named `view`.
    """
    bids.createOrReplaceTempView(view)
    return bids.sparkSession.sql(
        """
        SELECT auctionid, item, count(*) AS n_rows, count(bid) AS n_bids, max(price) AS max_price
        FROM IDENTIFIER(:view)
        GROUP BY auctionid, item
        """,
        args={"view": view},
    )


def auction_summary(bids: Bids) -> DataFrame:
    """Return the auction count and the min, mean and max number of bids per auction item."""
    bid_counts = bids.groupBy("auctionid", "item").agg(count("*").alias("n_bids"))
    return bid_counts.agg(
        # Wrap the id in a struct so that null counts as one distinct auction.
        count_distinct(struct("auctionid")).alias("n_auctions"),
        F.min("n_bids").alias("min_bids"),
        avg("n_bids").alias("avg_bids"),
        F.max("n_bids").alias("max_bids"),
    )


def bid_listing(bids: Bids, condition: str = "price > 100") -> DataFrame:
    """Filter bids by a SQL condition and sort them by auction, then by time.

    The additional sort keys also let a skewed auction span multiple tasks.
    """
    return bids.filter(condition).orderBy("auctionid", "bidtime", "bid", "bidder")


def distinct_bids(bids: Bids) -> DataFrame:
    """Deduplicate bids and count the occurrences of each."""
    return bids.groupBy(bids.columns).agg(count("*").alias("n_copies"))
