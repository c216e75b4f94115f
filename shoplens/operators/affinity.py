"""Exact product co-purchase counts, even when one order contains much of the catalog.

A regular order has a bounded number of lines, so counting its product pairs is linear in the input size.
Bulk orders are never exploded into product pairs. Products that occur in exactly the same bulk orders form
an equivalence *class*, identified by its smallest product code. Blocks of classes are compared by matrix
multiplication, keeping only the top matches per class. Ties are broken by product code, so only the first
few codes of a class can reach the top k through bulk orders alone.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    conv,
    desc,
    explode,
    log2,
    md5,
    substring,
    when,
)

from shoplens.functions import matrices
from shoplens.functions.hashing import hash_bucket
from shoplens.operators.frames import union_all
from shoplens.operators.ranking import top_k_per_group
from shoplens.workspace import materialize

# Candidate line-count thresholds for separating regular orders from bulk orders.
BULK_THRESHOLDS = (128, 512)
CLASSES_PER_BLOCK = 2048


def get_top_co_purchases(
    lines: DataFrame, k: int = 5, bulk_lines: int | None = None
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, from distinct ``(order_number, product_code)`` lines.

    ``confidence`` is the fraction of the product's orders that also contain the other product. Orders with more
    than ``bulk_lines`` lines are treated as bulk, which affects only performance; by default the threshold
    with the lowest estimated cost is used.
    """
    lines = materialize(lines.select("order_number", "product_code"))
    sizes = materialize(lines.groupBy("order_number").count())
    bulk_orders = sizes.filter(
        col("count")
        > (choose_bulk_threshold(sizes) if bulk_lines is None else bulk_lines)
    )
    bulk_orders = materialize(bulk_orders.select("order_number"))
    if bulk_orders.isEmpty():
        pair_counts = _count_co_purchases(lines)
    else:
        regular_counts = _count_co_purchases(
            lines.join(bulk_orders, "order_number", "left_anti")
        )
        pair_counts = _add_bulk_order_counts(
            regular_counts, lines.join(bulk_orders, "order_number", "left_semi"), k
        )
    top_pairs = top_k_per_group(
        pair_counts, ["product_code"], [desc("shared_orders"), "other_code"], k
    )
    confidence = (col("shared_orders") / col("count")).alias("confidence")
    with_order_counts = top_pairs.join(
        lines.groupBy("product_code").count(), "product_code"
    )
    return with_order_counts.select(
        "product_code", "rank", "other_code", "shared_orders", confidence
    )


def choose_bulk_threshold(sizes: DataFrame) -> int:
    """Return the threshold with the lowest worst-case cost, given each order's line ``count``.

    Each additional bulk order can double the number of classes within the others, so when there is one
    very large order it is cheaper to treat many medium-sized orders as regular.
    """
    large_orders = sizes.filter(col("count") > min(BULK_THRESHOLDS))
    histogram = [
        (2**bits, count)
        for bits, count in large_orders.groupBy(ceil(log2("count"))).count().collect()
    ]

    def estimate_cost(threshold: int) -> int:
        max_classes = 2 ** min(
            64, sum(count for size, count in histogram if size > threshold)
        )
        return sum(
            count * (size if size <= threshold else min(size, max_classes)) ** 2
            for size, count in histogram
        )

    return min(BULK_THRESHOLDS, key=estimate_cost)


def _count_co_purchases(lines: DataFrame) -> DataFrame:
    baskets = lines.groupBy("order_number").agg(
        collect_list("product_code").alias("basket")
    )
    basket_items = baskets.select("basket", explode("basket").alias("product_code"))
    pairs = basket_items.withColumn(
        "other_code", explode(array_remove("basket", col("product_code")))
    )
    return pairs.groupBy("product_code", "other_code").agg(
        F.count("*").alias("shared_orders")
    )


def _add_bulk_order_counts(
    regular_counts: DataFrame, bulk_order_lines: DataFrame, k: int
) -> DataFrame:
    """Return total counts for all regular-order pairs and for bulk-order pairs that could reach the top ``k``."""
    # A 128-bit fingerprint identifies a product's set of bulk orders without collecting it into an array.
    digest = md5(col("order_number").cast("string"))
    hash_halves = [
        bit_xor(conv(substring(digest, start, 16), 16, -10).cast("bigint"))
        for start in (1, 17)
    ]
    fingerprints = bulk_order_lines.groupBy("product_code").agg(
        concat_ws(":", *hash_halves).alias("print"), F.count("*").alias("orders")
    )
    fingerprints = materialize(fingerprints)
    class_ids = materialize(
        fingerprints.groupBy("print").agg(F.min("product_code").alias("class"))
    )
    classes = materialize(
        fingerprints.join(class_ids, "print").select("product_code", "class", "orders")
    )
    other_classes = classes.toDF("other_code", "other_class", "other_orders")
    class_orders = materialize(
        bulk_order_lines.toDF("order_number", "class").join(
            class_ids, "class", "left_semi"
        )
    )

    # Keep k + 1 candidates, because a product may appear among its own class's candidates.
    top_codes = top_k_per_group(
        other_classes, ["other_class"], ["other_code"], k + 1
    ).drop("rank")
    candidates = _top_overlapping_classes(class_orders, class_ids.count(), k + 1).join(
        materialize(top_codes), "other_class"
    )
    top_candidates = top_k_per_group(
        candidates, ["class"], [desc("bulk_orders"), "other_code"], k + 1
    )
    bulk_pairs = classes.join(
        materialize(top_candidates.select("class", "other_code", "bulk_orders")),
        "class",
    )
    bulk_pairs = bulk_pairs.filter(col("product_code") != col("other_code"))

    regular_pairs = materialize(
        regular_counts.join(classes, "product_code", "left").join(
            other_classes, "other_code", "left"
        )
    )
    pairs_with_classes = regular_pairs.dropna(subset=["class", "other_class"])
    overlapping_pairs = pairs_with_classes.join(
        _count_shared_bulk_orders(pairs_with_classes, class_orders),
        ["class", "other_class"],
    )
    # A pair may appear in all three DataFrames; the max then selects its total (regular + bulk) count.
    counts = [
        bulk_pairs.selectExpr(
            "product_code", "other_code", "bulk_orders AS shared_orders"
        ),
        regular_pairs.select("product_code", "other_code", "shared_orders"),
        overlapping_pairs.selectExpr(
            "product_code", "other_code", "shared_orders + bulk_orders AS shared_orders"
        ),
    ]
    return (
        union_all(counts)
        .groupBy("product_code", "other_code")
        .agg(F.max("shared_orders").alias("shared_orders"))
    )


def _top_overlapping_classes(
    class_orders: DataFrame, class_count: int, k: int
) -> DataFrame:
    """Return, for each class, the ``k`` classes that share the most bulk orders with it.

    Class pairs are generated and pruned within each tile's task, so the full set is never shuffled.
    """
    blocked = class_orders.withColumn(
        "block", hash_bucket("class", math.ceil(class_count / CLASSES_PER_BLOCK))
    )
    order_blocks = materialize(
        blocked.select("order_number", col("block").alias("other_block")).distinct()
    )
    left_df = blocked.join(order_blocks, "order_number").select(
        "block", "other_block", "class", "order_number"
    )
    right_df = left_df.toDF("other_block", "block", "class", "order_number")
    tiles = left_df.groupBy("block", "other_block").cogroup(
        right_df.groupBy("block", "other_block")
    )
    tile_top_k = tiles.applyInArrow(
        lambda left, right: matrices.top_k_by_shared_orders(left, right, k),
        "class string, other_class string, bulk_orders bigint",
    )
    return top_k_per_group(
        tile_top_k, ["class"], [desc("bulk_orders"), "other_class"], k
    ).drop("rank")


def _count_shared_bulk_orders(pairs: DataFrame, class_orders: DataFrame) -> DataFrame:
    """Count shared bulk orders per class pair, joining on the class with fewer orders first to limit fan-out."""
    left_is_rarer = col("orders") <= col("other_orders")
    ordered_pair = when(left_is_rarer, array("class", "other_class")).otherwise(
        array("other_class", "class")
    )
    class_pairs = pairs.select(
        "class",
        "other_class",
        ordered_pair[0].alias("rarer"),
        ordered_pair[1].alias("commoner"),
    ).distinct()
    candidate_orders = class_pairs.join(
        class_orders.withColumnRenamed("class", "rarer"), "rarer"
    )
    shared_orders = candidate_orders.join(
        class_orders.withColumnRenamed("class", "commoner"),
        ["commoner", "order_number"],
    )
    return materialize(
        shared_orders.groupBy("class", "other_class").agg(
            F.count("*").alias("bulk_orders")
        )
    )
