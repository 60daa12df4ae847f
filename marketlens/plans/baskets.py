"""Products bought together: what to offer for the products that are already in a cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schema import Marketplace


def cart_suggestions(m: Marketplace, min_orders: int = 2) -> DataFrame:
    """Further products for carts of one or two products, with confidence and lift.

    A suggestion was bought together with the whole cart in at least ``min_orders`` orders. Sets grow one product at a
    time, and only sets that are frequent enough themselves are extended, so rare combinations are never formed.
    ``cart_product_b`` is null for a cart of one product.
    """
    items = m.order_items.select("order_id", "product_id").distinct()
    baskets = items.agg(F.count_distinct("order_id")).scalar()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = items.join(sold.select("product_id"), "product_id", "left_semi")
    a, b, c = (kept.select("order_id", F.col("product_id").alias(name)) for name in "abc")
    in_order = a.join(b, "order_id").where("a < b")
    pairs = in_order.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_orders)
    triples = in_order.join(pairs.select("a", "b"), ["a", "b"], "left_semi").join(c, "order_id").where("b < c")
    triples = triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_orders)

    def offers(sets: DataFrame, *splits: tuple[str, str | None, str]) -> DataFrame:
        """One row for each way to split a set into cart and suggestion."""
        ways = [
            F.struct(
                F.col(first).alias("cart_product_a"),
                (F.col(second) if second else F.lit(None).cast("string")).alias("cart_product_b"),
                F.col(offer).alias("suggested_product"),
            )
            for first, second, offer in splits
        ]
        return sets.select(F.col("together").alias("orders_together"), F.inline(F.array(*ways)))

    single = sold.select(F.col("product_id").alias("cart_product_a"), F.col("orders").alias("cart_orders"))
    double = pairs.select(F.col("a").alias("cart_product_a"), F.col("b").alias("cart_product_b"), F.col("together").alias("cart_orders"))
    ones = offers(pairs, ("a", None, "b"), ("b", None, "a")).join(single, "cart_product_a")
    twos = offers(triples, ("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a")).join(double, ["cart_product_a", "cart_product_b"])
    offered = sold.select(F.col("product_id").alias("suggested_product"), F.col("orders").alias("offer_orders"))
    confidence = F.col("orders_together") / F.col("cart_orders")
    return ones.unionByName(twos).join(offered, "suggested_product").select(
        "cart_product_a",
        "cart_product_b",
        "suggested_product",
        "orders_together",
        "cart_orders",
        confidence.alias("confidence"),
        (confidence / (F.col("offer_orders") / baskets)).alias("lift"),
    )
