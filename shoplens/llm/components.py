"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit

from shoplens.llm.frames import broadcast_if_small
from shoplens.workspace import create_scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for each non-root node of an edge list; the root is the minimum reachable id.

    Edges point from the larger id to a parent. In each iteration a node keeps only its minimum parent, its other
    parents are connected to that one, and pointer jumping to the grandparent halves path lengths. High-degree
    nodes are only aggregated or joined on; their neighbours are never collected.
    """
    spark = edges.sparkSession
    scratch_dir = create_scratch_folder(spark, "components")
    edges = edges.toDF("one", "other").withColumn("moved", lit(True))
    for iteration in count():
        # Unlike a checkpoint, writing a table also resets Spark's size estimates, which every join would multiply.
        observation = Observation()
        parents = _canonicalize_edges(edges)
        parents.observe(observation, count_if("moved").alias("moved")).write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        parents = (
            spark.read.schema(parents.schema)
            .parquet(f"{scratch_dir}/{iteration}")
            .select("id", "parent")
        )
        if not observation.get["moved"]:
            return parents.toDF("id", "component")
        min_parents = broadcast_if_small(
            parents.groupBy("id").agg(F.min("parent").alias("least"))
        )
        edges = (
            parents.join(min_parents, "id")
            .join(min_parents.toDF("parent", "above"), "parent", "left")
            .selectExpr(
                "if(parent = least, id, least) AS one",
                "coalesce(above, parent) AS other",
                "parent != least OR above IS NOT NULL AS moved",
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("id"), least("one", "other").alias(
        "parent"
    )
    return (
        edges.filter(col("one") != col("other"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
