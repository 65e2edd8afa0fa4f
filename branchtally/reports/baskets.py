"""Market basket analysis of the products that customers hold together.

Pairs are generated per distinct basket rather than per sale or customer. Customers with the same product set
are aggregated first, and a few hundred baskets cover nearly all of them. The rare account with very many
products is split into chunks, so that no single row or task holds all of its pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.operators.columns import union_all
from branchtally.operators.lookup import lookup
from branchtally.sources.scratch import Scratch, materialize

_CHUNK_SIZE = 128


def product_cross_holding(
    sales: DataFrame, customers: DataFrame, chunk_size: int = _CHUNK_SIZE
) -> DataFrame:
    """Compute the shared customer count, attach rate and lift per segment and ordered product pair."""
    with Scratch() as scratch:
        baskets = materialize(
            _build_baskets(sales, customers, chunk_size, scratch), "baskets"
        )

    basket_items = baskets.selectExpr("*", "posexplode(products) AS (place, product)")
    holders = basket_items.groupBy("segment", "product").agg(
        F.sum("customers").alias("n_holders"),
        F.expr("sum(IF(chunk = 0 AND place = 0, customers, 0)) AS counted_once"),
    )
    buyers = holders.groupBy("segment").agg(F.sum("counted_once").alias("n_buyers"))
    other_shares = holders.join(buyers, "segment").selectExpr(
        "segment", "product AS other_product", "n_holders / n_buyers AS other_share"
    )

    pairs = (
        _count_product_pairs(baskets)
        .join(holders, ["segment", "product"])
        .join(other_shares, ["segment", "other_product"])
    )
    return pairs.selectExpr(
        "segment",
        "product",
        "other_product",
        "n_both",
        "n_holders",
        "n_both / n_holders AS attach_rate",
        "n_both / n_holders / other_share AS lift",
    )


def _build_baskets(
    sales: DataFrame, customers: DataFrame, chunk_size: int, scratch: Scratch
) -> DataFrame:
    """Count ``customers`` per set of ``products``. Chunks of a large set carry the customer ID in ``owner``.

    Products are hash-partitioned into chunks, offset so that the first product is always in chunk 0.
    """
    holdings = scratch.store(
        sales.select("customer_id", "product").dropna().distinct(), "holdings"
    )
    agg_exprs = F.ceil(F.count("*") / chunk_size).alias("n_chunks"), F.min(
        "product"
    ).alias("first_product")
    holders = scratch.store(
        holdings.groupBy("customer_id").agg(*agg_exprs).join(customers, "customer_id"),
        "holders",
    )
    chunked = lookup(holdings, holders, "customer_id", spread_by="product").filter(
        "n_chunks > 0"
    )
    chunked = chunked.withColumn(
        "chunk", F.expr("pmod(bigint(hash(product)) - hash(first_product), n_chunks)")
    )
    chunks = chunked.groupBy("customer_id", "segment", "n_chunks", "chunk").agg(
        F.sort_array(F.collect_list("product")).alias("products")
    )
    owner = F.expr("IF(n_chunks > 1, customer_id, NULL) AS owner")
    return chunks.groupBy("segment", owner, "n_chunks", "chunk", "products").agg(
        F.count("*").alias("customers")
    )


def _count_product_pairs(baskets: DataFrame) -> DataFrame:
    unchunked = baskets.filter("owner IS NULL").withColumn(
        "other_products", F.col("products")
    )
    left_chunks = baskets.filter("owner IS NOT NULL").withColumn(
        "partner", F.expr("explode(sequence(0, n_chunks - 1))")
    )
    right_chunks = left_chunks.selectExpr(
        "owner", "partner AS chunk", "chunk AS partner", "products AS other_products"
    )
    join_keys = ["owner", "chunk", "partner"]
    chunk_pairs = union_all(
        [unchunked, left_chunks.repartition(*join_keys).join(right_chunks, join_keys)]
    )
    pairs = chunk_pairs.withColumn("product", F.explode("products")).withColumn(
        "other_product", F.explode("other_products")
    )
    non_self_pairs = pairs.filter("product <> other_product")
    return non_self_pairs.groupBy("segment", "product", "other_product").agg(
        F.sum("customers").alias("n_both")
    )
