"""Product recommendations for customers and for arbitrary sets of seed products.

Vector search runs once per distinct user or seed. The resulting top-k lists are then joined back
to every row that references them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, inline, size, struct

from shoplens.functions.arrays import collect_in_order
from shoplens.functions.vectors import distance_to_score
from shoplens.operators.catalog import PRODUCT_FIELDS, enrich_with_catalog
from shoplens.operators.events import USER_FEATURES
from shoplens.operators.joins import HotKeys
from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.search import (
    DEFAULT_TOP_K,
    MAX_TOP_K,
    ExactSearch,
    to_queries,
    validate_top_k,
    rank_candidates,
)
from shoplens.operators.users import UserDirectory
from shoplens.workspace import materialize

# Neighbours to over-fetch per seed, to allow for filtering out products already purchased.
EXTRA_NEIGHBOURS = 7


def recommend_for_customers(
    customers: DataFrame,
    users: UserDirectory,
    search: ExactSearch,
    products: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend ``k`` products with catalog details for every customer, including those unknown to the model."""
    resolved = users.resolve(customers.select(*USER_FEATURES))
    resolved = materialize(resolved.select("customer_number", "user_embedding_id"))
    nearest = search.nearest(
        to_queries(users.store, resolved.select("user_embedding_id")), k
    )
    user_recs = materialize(
        enrich_with_catalog(nearest, products).withColumnRenamed(
            "query_id", "user_embedding_id"
        )
    )
    customer_recs = HotKeys(resolved, "user_embedding_id").join(
        resolved, user_recs, ["customer_number"]
    )
    return customer_recs.select(
        "customer_number",
        "user_embedding_id",
        "rank",
        *PRODUCT_FIELDS,
        "distance",
        "score"
    )


def recommend_from_seeds(
    seeds: DataFrame,
    group_by: Sequence[str],
    search: ExactSearch,
    k: int = DEFAULT_TOP_K,
    few_seeds: bool = False,
) -> DataFrame:
    """Return each group's ``k`` items nearest to any of its ``seed`` codes, excluding self-matches.

    ``because_of`` is the nearest seed. Fetching the top ``k`` per seed is sufficient: any other item
    is already outranked by ``k`` neighbours of that seed. Set ``few_seeds`` to save a shuffle when
    each group's seeds are known to fit in one task, such as the seeds of a single message.
    """
    seeds = materialize(seeds.select(*group_by, "seed"))
    neighbours = search.similar(seeds.select("seed"), k).withColumnRenamed(
        "query_id", "seed"
    )
    pairs = HotKeys(seeds, "seed").join(
        seeds, materialize(neighbours.drop("rank", "score")), group_by
    )
    if few_seeds:
        pairs = pairs.repartition(*group_by)
    nearest_seed = F.min(struct("distance", col("seed").alias("because_of"))).alias(
        "nearest"
    )
    closest = (
        pairs.groupBy(*group_by, "product_code")
        .agg(nearest_seed)
        .select(*group_by, "product_code", "nearest.*")
    )
    return top_k_per_group(closest, group_by, ["distance", "product_code"], k).select(
        *group_by,
        "rank",
        "product_code",
        "because_of",
        "distance",
        distance_to_score(col("distance")).alias("score")
    )


def recommend_unpurchased(
    purchases: DataFrame, search: ExactSearch, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` unpurchased items nearest to any purchased ``product_code``, per ``customer_number``.

    Shared neighbour lists are sufficient for most customers. If a seed's list is too short to guarantee
    the customer's top ``k``, that seed falls back to a full search excluding the customer's purchases.
    """
    fetch_k = min(validate_top_k(k) + EXTRA_NEIGHBOURS, MAX_TOP_K)
    purchased = materialize(
        purchases.select("customer_number", "product_code")
        .toDF("query_id", "id")
        .distinct()
    )
    sort_key = struct("distance", "product_code")
    similar = (
        search.similar(purchased.select("id"), fetch_k)
        .groupBy("query_id")
        .agg(collect_in_order(sort_key, "rank"))
    )
    seeds = HotKeys(purchased, "id").join(
        purchased, materialize(similar.toDF("id", "neighbours")), ["query_id"]
    )

    candidates = _min_distance_per_candidate(
        seeds.select("query_id", inline("neighbours"))
    )
    eligible = candidates.join(
        purchased.toDF("query_id", "product_code"),
        ["query_id", "product_code"],
        "left_anti",
    )
    top_k = materialize(rank_candidates(eligible, k))

    fallback_seeds = materialize(
        seeds.filter(size("neighbours") == fetch_k)
        .select("query_id", "id", array_max("neighbours").alias("list_end"))
        .join(
            top_k.filter(col("rank") == k).select(
                "query_id", sort_key.alias("last_place")
            ),
            "query_id",
            "left",
        )
        .filter(col("last_place").isNull() | (col("list_end") < col("last_place")))
        .select("query_id", "id")
    )
    if not fallback_seeds.isEmpty():
        fallback = search.candidates_excluding(fallback_seeds, purchased, k)
        top_k = rank_candidates(
            _min_distance_per_candidate(
                fallback.unionByName(top_k.select(*fallback.columns))
            ),
            k,
        )
    return top_k.withColumnRenamed("query_id", "customer_number")


def collect_product_codes(
    ranked: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Return one row per query, with its id in ``key_col`` and its ranked product codes in ``output_col``."""
    return (
        ranked.groupBy("query_id")
        .agg(collect_in_order("product_code", "rank"))
        .toDF(key_col, output_col)
    )


def _min_distance_per_candidate(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("query_id", "product_code").agg(
        F.min("distance").alias("distance")
    )
