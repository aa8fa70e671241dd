"""The daily Pareto frontier (skyline) of purchases by quantity and unit price.

Dominance is only a partial order, so a top-k sort cannot select the frontier. However, the frontier
of a union can be computed from the frontiers of its subsets, so it can be aggregated with a
reduce-by-key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.folds import reduce_by_key
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.user_rules import Columns
from tillhouse.shop.tables import Items, Orders


def keep_unbeaten(left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
    """Merge the `purchases` lists row by row, combining ties and dropping dominated purchases."""
    inputs = left["purchases"], right["purchases"]
    purchases = pa.concat_arrays([array.flatten() for array in inputs])
    row_ids = np.concatenate([array.value_parent_indices() for array in inputs])
    columns = [row_ids, *(field.to_numpy() for field in purchases.flatten())]

    sort_indices = np.lexsort(columns[2::-1])
    row_ids, quantities, prices, counts, item_ids = (
        column[sort_indices] for column in columns
    )
    key_changed = [
        values[1:] != values[:-1] for values in (row_ids, quantities, prices)
    ]
    starts = np.flatnonzero(np.append(True, np.any(key_changed, axis=0)))

    # A purchase is on the frontier if its price exceeds all later prices in its row. Later rows'
    # price ranks are offset downwards so that one reverse cumulative maximum covers all rows.
    ranks = np.unique(prices[starts], return_inverse=True)[1] - row_ids[starts] * len(
        starts
    )
    suffix_max = np.maximum.accumulate(ranks[::-1])[::-1]
    mask = np.append(ranks[:-1] > suffix_max[1:], True)

    merged = (
        quantities[starts],
        prices[starts],
        np.add.reduceat(counts, starts),
        np.minimum.reduceat(item_ids, starts),
    )
    frontier = pa.StructArray.from_arrays(
        [field[mask] for field in merged], type=purchases.type
    )
    offsets = np.searchsorted(row_ids[starts][mask], np.arange(len(left) + 1))
    return {"purchases": pa.ListArray.from_arrays(offsets, frontier)}


def unbeaten_purchases(
    orders: Orders, items: Items, per: str = "order_date"
) -> DataFrame:
    """Return the Pareto frontier of items by quantity and price, grouped by the order column `per`.

    Items tied on both are aggregated into one row with their count and minimum id. Items with no
    matching order, a null quantity or no finite price are excluded.
    """
    purchase = struct(
        "quantity",
        (col("unit_price") + 0.0).alias("unit_price"),  # Normalize -0.0 to 0.0.
        lit(1).cast("bigint").alias("n_items"),
        col("item_id").alias("first_item_id"),
    )
    valid_items = items.filter(col("quantity").isNotNull() & is_finite("unit_price"))
    singletons = join_lookup(
        valid_items, orders.select("order_id", per), ["order_id"]
    ).select(per, F.array(purchase).alias("purchases"))
    return reduce_by_key(singletons, [per], keep_unbeaten).select(
        per, inline("purchases")
    )
