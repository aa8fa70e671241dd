"""Product listings and rankings by price. Ties are broken by id, so ordering is deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnan,
    lit,
    when,
)

from tillhouse.operators import lists, ranking
from tillhouse.operators.joins import join_aggregate
from tillhouse.shop.tables import Products

_LISTING_COLUMNS = ("product_id", "product_name", "price")


def _price_or_null() -> Column:
    return when(~isnan("price"), col("price"))


def _filter_priced(products: DataFrame) -> DataFrame:
    return products.filter(col("price").isNotNull() & ~isnan("price"))


def _price_desc_order() -> list[Column]:
    return [desc("price"), asc("product_id")]


def products_sorted_by_price(products: Products) -> DataFrame:
    """Return each product's global position by ascending and by descending price.

    In both directions, ties are broken by ascending id and null or NaN prices sort last. A single
    sort is therefore enough: the descending order is derived by reversing the sequence of
    equal-price groups while preserving the order within each group.
    """
    ranked = ranking.with_global_row_number(
        products.select(*_LISTING_COLUMNS, _price_or_null().alias("known_price")),
        [asc_nulls_last("known_price"), "product_id"],
        "asc_pos",
    )
    priced = ranked.dropna(subset="known_price")
    n_lower_priced = F.min("asc_pos") - 1
    price_groups = priced.groupBy("known_price").agg(
        n_lower_priced.alias("n_cheaper"), F.max("asc_pos").alias("n_not_dearer")
    )
    n_higher_priced = priced.agg(count("*")).scalar() - col("n_not_dearer")
    desc_pos = n_higher_priced + col("asc_pos") - col("n_cheaper")
    return join_aggregate(ranked, price_groups, ["known_price"], "left").select(
        *_LISTING_COLUMNS, "asc_pos", coalesce(desc_pos, "asc_pos").alias("desc_pos")
    )


def product_top_lists(products: Products, k: int = 5) -> DataFrame:
    """Return the top k and bottom k products by price and by id."""

    def with_sort_keys(df: DataFrame, price_key: Column, id_key: Column) -> DataFrame:
        return df.select(
            *_LISTING_COLUMNS, price_key.alias("price_key"), id_key.alias("id_key")
        )

    price, constant_price = col("price"), lit(0.0)
    id_asc = col("product_id")
    id_desc = bitwise_not("product_id")
    candidates = {
        "dearest": with_sort_keys(_filter_priced(products), -price, id_desc),
        "cheapest": with_sort_keys(_filter_priced(products), price, id_asc),
        "lowest_id": with_sort_keys(products, constant_price, id_asc),
        "highest_id": with_sort_keys(products, constant_price, id_desc),
    }
    top = ranking.top_k_per_input(candidates, ["price_key", "id_key"], k)
    return top.select("list_name", "place", *_LISTING_COLUMNS)


def category_price_ranking(products: Products) -> DataFrame:
    """Rank priced products within each category by descending price."""
    priced = _filter_priced(products).select(
        "product_id", "category_id", "product_name", "price"
    )
    return ranking.with_group_row_number(
        priced, ["category_id"], _price_desc_order(), "price_rank"
    )


def category_top_products(products: Products, k: int = 5) -> DataFrame:
    """Return the k most expensive products in each category."""
    top = ranking.top_k_per_group(
        _filter_priced(products), ["category_id"], _price_desc_order(), k
    )
    return top.select("category_id", "place", *_LISTING_COLUMNS)


def category_price_list_pieces(products: Products) -> DataFrame:
    """Return each category's product ids sorted by price, in chunks of bounded size.

    Both sort directions are included; the `falling` column is true for the descending list.
    """
    exploded = _filter_priced(products).withColumn(
        "falling", explode(lit([False, True]))
    )
    sort_price = when(col("falling"), -col("price")).otherwise(col("price"))
    return lists.build_list_chunks(
        exploded.select(
            "category_id", "falling", sort_price.alias("sort_price"), "product_id"
        ),
        keys=["category_id", "falling"],
        order=["sort_price", "product_id"],
        text=col("product_id").cast("string"),
        separator=",",
        totals=[count("*").alias("n_products")],
    )


def category_price_lists(products: Products) -> DataFrame:
    """Return one row per category with its product ids by ascending and by descending price."""
    is_descending = col("falling")
    return (
        category_price_list_pieces(products)
        .groupBy("category_id")
        .agg(
            F.sum(when(is_descending, col("n_products"))).alias("n_products"),
            lists.concat_chunks(",", where=~is_descending).alias("ids_ascending"),
            lists.concat_chunks(",", where=is_descending).alias("ids_descending"),
        )
    )
