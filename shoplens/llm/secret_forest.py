"""Random forest classifier for findings, trained with Spark ML and evaluated as a native column expression."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    sequence,
    size,
    struct,
    when,
)

from shoplens.llm.expressions import let
from shoplens.llm.frames import bounded_sample, checkpoint_frame
from shoplens.llm.secret_features import extract_features
from shoplens.workspace import create_scratch_folder

_TREES_SCHEMA = "array<array<struct<feature: int, threshold: double, low: int, high: int, share: double>>>"


@dataclass(frozen=True)
class SecretForest:
    """A forest serialized as JSON, with one node list per tree, root first. A leaf lists itself as both children."""

    trees: str
    depth: int

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        path: str | None = None,
        num_trees: int = 32,
        max_depth: int = 9,
        max_examples: int = 200_000,
        seed: int = 0,
    ) -> "SecretForest":
        """Train on at most ``max_examples`` rows of ``value, before, after, path, is_secret`` and save to a new path.

        Unlabelled rows are dropped. Both classes must be present.
        """
        spark = labelled_df.sparkSession
        finding = struct("value", "before", "after", "path").alias("finding")
        valid_df = checkpoint_frame(
            labelled_df.select(
                finding, col("is_secret").cast("double").alias("label")
            ).dropna()
        )
        sample_df = bounded_sample(valid_df, max_examples, "finding")
        train_df = checkpoint_frame(
            sample_df.select(
                array_to_vector(extract_features(col("finding"))).alias("features"),
                "label",
            )
        )
        if train_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
            raise ValueError("training needs both secrets and false positives")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        path = path or f"{create_scratch_folder(spark, 'secret-forest')}/model"
        classifier.fit(train_df).save(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretForest":
        """Load the forest from the node table of a saved Spark ML model."""
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        trees: dict[int, list[dict]] = {}
        node_depths: dict[tuple[int, int], int] = {}
        for node in sorted(nodes_df.collect(), key=lambda row: (row.treeID, row.id)):
            secret_fraction = node.impurityStats[1] / sum(node.impurityStats)
            entry = {
                "feature": 0,
                "threshold": 0.0,
                "low": node.id,
                "high": node.id,
                "share": secret_fraction,
            }
            if node.leftChild >= 0:
                entry |= {
                    "feature": node.split.featureIndex,
                    "threshold": node.split.leftCategoriesOrThreshold[0],
                }
                entry |= {"low": node.leftChild, "high": node.rightChild}
                for child in (node.leftChild, node.rightChild):
                    node_depths[node.treeID, child] = (
                        node_depths.get((node.treeID, node.id), 0) + 1
                    )
            trees.setdefault(node.treeID, []).append(entry)
        return cls(
            json.dumps(list(trees.values())), max(node_depths.values(), default=1)
        )

    def probability(self, finding: Column) -> Column:
        """Return the probability that a finding is a secret: the fraction of secrets in its leaf, averaged over trees.

        Unlike the Spark ML model's ``transform``, this works on array elements, so a document never has to be
        exploded into rows and regrouped with a shuffle.
        """
        trees = from_json(lit(self.trees), _TREES_SCHEMA)

        def score_tree(tree: Column, features: Column) -> Column:
            def descend(node_id: Column, _: Column) -> Column:
                node = tree[node_id]
                return when(
                    features[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])

            return tree[aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)][
                "share"
            ]

        def score_forest(features: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + score_tree(tree, features)
            ) / size(trees)

        return let(extract_features(finding), score_forest)
