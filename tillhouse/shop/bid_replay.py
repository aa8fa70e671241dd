"""Sequential replay of auctions, where accepting a bid depends on previously accepted bids."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.user_rules import Batches, Columns, map_groups, map_partitions
from tillhouse.shop.tables import Bids

_OUTCOME_SCHEMA = "n_bids bigint, n_accepted bigint, n_lead_changes bigint, winner string, winning_bid double"


def without_hopeless_bids(batches: Batches) -> Iterator[Columns]:
    """Drop bids below their auction's running maximum. The input must be in replay order.

    Dropped bids are counted in `n_bids` of the preceding retained row. A bid below an earlier one
    is always rejected, regardless of whether the earlier bid was accepted and of the auction's
    other bids, so each task can prune its own partition before the shuffle.
    """
    for batch in batches:
        auction_ids = batch["auctionid"].to_numpy()
        bids = batch["bid"].to_numpy()
        group_ids = np.cumsum(np.append(True, auction_ids[1:] != auction_ids[:-1]))
        ranks = group_ids * len(bids) + np.unique(bids, return_inverse=True)[1]
        indices = np.flatnonzero(ranks == np.maximum.accumulate(ranks))
        yield batch.take(indices).append_column(
            "n_bids", np.diff(indices, append=len(batch))
        )


def replay(increment: float, _auction: tuple, batches: Batches) -> Iterator[tuple]:
    """Accept the first bid, then each bid at least `increment` above the last accepted one."""
    n_bids = n_accepted = n_lead_changes = 0
    leader, price = None, -np.inf
    for batch in batches:
        n_bids += sum(batch["n_bids"].to_pylist())
        for bid, bidder in zip(batch["bid"].to_pylist(), batch["bidder"].to_pylist()):
            if bid >= price + increment:
                n_lead_changes += n_accepted > 0 and bidder != leader
                n_accepted = n_accepted + 1
                leader = bidder
                price = bid
    yield n_bids, n_accepted, n_lead_changes, leader, price


def replay_auctions(bids: Bids, increment: float = 1.0) -> DataFrame:
    """Replay each auction in time order and return its bid counts, lead changes and winner.

    Ties on time are broken by descending amount, then by bidder name. Bids without an auction id,
    a finite amount or a finite time are excluded. Null bidders are treated as the same bidder.
    """
    if not increment >= 0:
        raise ValueError("the increment must not be negative")
    valid = bids.filter(
        col("auctionid").isNotNull() & is_finite("bid") & is_finite("bidtime")
    )
    valid = valid.select("auctionid", "bidtime", "bid", "bidder")
    order_by = ["bidtime", desc("bid"), asc_nulls_last("bidder")]
    pruned_schema = f"{valid.schema.toDDL()}, n_bids bigint"
    pruned = map_partitions(
        valid, without_hopeless_bids, pruned_schema, ["auctionid", *order_by]
    )
    return map_groups(
        pruned, ["auctionid"], order_by, partial(replay, increment), _OUTCOME_SCHEMA
    )
