"""An inverted-file (IVF) index for cosine search: vectors are partitioned into cells by nearest k-means centroid."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size

from shoplens.functions import matrices
from shoplens.functions.vectors import is_nonzero_vector, l2_normalize, vector_sum
from shoplens.sources.files import partitioned_writer, read_parquet
from shoplens.workspace import materialize

DEFAULT_CELLS = 10
# Only the centroids are broadcast; this limit caps them at 2 MB for 32 dimensions.
MAX_CELLS = 8192
TRAINING_TOLERANCE = 1e-3
CELLS_SCHEMA = "cell int, centroid array<double>, size bigint"


@dataclass
class CellIndex:
    """An IVF index. ``members`` has ``id, embedding, cell, distance``; ``centroids[i]`` is cell ``i``'s centroid."""

    members: DataFrame
    centroids: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_cells: int = DEFAULT_CELLS,
        seed: int = 42,
        seeding: str = "k-means||",
    ) -> "CellIndex":
        """Fit centroids and index the ``(id, embedding)`` rows with a nonzero embedding.

        Inputs with few distinct directions may produce fewer than ``num_cells`` cells.
        For thousands of cells, ``seeding="random"`` is much faster and gives similar quality.
        """
        if not 1 <= num_cells <= MAX_CELLS:
            raise ValueError(
                f"the number of cells must be from 1 to {MAX_CELLS}, not {num_cells}"
            )
        valid_vectors = materialize(
            vectors.filter(is_nonzero_vector("embedding")).select("id", "embedding")
        )
        return cls.around(
            _fit_centroids(valid_vectors, num_cells, seed, seeding), valid_vectors
        )

    @classmethod
    def around(cls, centroids: np.ndarray, vectors: DataFrame) -> "CellIndex":
        """Build an index from existing centroids by assigning each nonzero vector to the nearest one."""
        index = cls(vectors, centroids)
        assigned = vectors.filter(is_nonzero_vector("embedding")).withColumn(
            "home", index.nearest_cells("embedding", 1)
        )
        cell = col("home.cells")[0].alias("cell")
        index.members = materialize(
            assigned.select("id", "embedding", cell, "home.distance")
        )
        return index

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, id_type: str = "string"
    ) -> "CellIndex":
        """Load a saved index. The vectors are read lazily."""
        cells = sorted(read_parquet(spark, f"{path}/centroids", CELLS_SCHEMA).collect())
        schema = f"id {id_type}, embedding array<float>, cell int, distance double"
        index = cls(
            read_parquet(spark, f"{path}/vectors", schema),
            np.array([cell.centroid for cell in cells]),
        )
        index.sizes = [cell.size for cell in cells]
        return index

    def save(self, path: str) -> None:
        """Write the vectors and centroids. Vectors are partitioned by cell to allow partition pruning."""
        partitioned_writer(self.members, ["cell"]).parquet(f"{path}/vectors")
        self.centroid_table().coalesce(1).write.parquet(f"{path}/centroids")

    @property
    def cell_count(self) -> int:
        return len(self.centroids)

    @cached_property
    def sizes(self) -> list[int]:
        counts = dict(self.members.groupBy("cell").count().collect())
        return [counts.get(cell, 0) for cell in range(self.cell_count)]

    def bundles(self, max_members: int) -> list[int]:
        """Return a group id per cell, grouping neighbouring cells with at most ``max_members`` vectors in total."""
        return matrices.partition_cells(
            self.centroids, np.array(self.sizes), max_members
        ).tolist()

    def centroid_table(self) -> DataFrame:
        columns = {
            "cell": pa.array(range(self.cell_count), pa.int32()),
            "centroid": pa.array(list(self.centroids), pa.list_(pa.float64())),
            "size": pa.array(self.sizes, pa.int64()),
        }
        return self.members.sparkSession.createDataFrame(
            pa.table(columns), CELLS_SCHEMA
        )

    @cached_property
    def _shared_centroids(self):
        return self.members.sparkSession.sparkContext.broadcast(self.centroids)

    def nearest_cells(self, vector: Column | str, k: int) -> Column:
        """Return a struct of the ``k`` nearest ``cells``, nearest first, and the ``distance`` to the first."""
        result_type = "struct<cells: array<int>, distance: double>"
        if not self.cell_count:
            return lit(None).cast(result_type)
        centroids = self._shared_centroids

        @arrow_udf(result_type)
        def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
            return matrices.nearest_cells(vectors, centroids.value, k)

        # Marked nondeterministic only so that Spark does not duplicate the UDF call in inferred filters.
        return nearest_cells_udf.asNondeterministic()(vector)

    def cells_in_reach(
        self, vector: Column | str, max_distance: Column | str
    ) -> Column:
        """Return every cell that could contain a vector within ``max_distance`` of ``vector``."""
        centroids = self._shared_centroids
        radius_by_cell = dict(
            self.members.groupBy("cell").agg(F.max("distance")).collect()
        )
        radii = np.array(
            [radius_by_cell.get(cell, 0.0) for cell in range(self.cell_count)]
        )

        @arrow_udf("array<int>")
        def candidate_cells_udf(vectors: pa.Array, distances: pa.Array) -> pa.Array:
            return matrices.cells_in_reach(vectors, distances, centroids.value, radii)

        return candidate_cells_udf.asNondeterministic()(vector, max_distance)

    def search_effort(self, queries: DataFrame) -> DataFrame:
        """Count the neighbours ``found`` and vectors ``scanned`` per probe ``step``.

        Each query row has an ``embedding`` and the ``cells`` that contain its neighbours.
        """
        centroids = self._shared_centroids
        sizes = np.array(self.sizes)
        partial_sums = queries.mapInArrow(
            lambda batches: (
                matrices.search_effort(batch, centroids.value, sizes)
                for batch in batches
            ),
            "step bigint, found bigint, scanned bigint",
        )
        return partial_sums.groupBy("step").agg(
            F.sum("found").alias("found"), F.sum("scanned").alias("scanned")
        )


def _fit_centroids(
    vectors: DataFrame, num_cells: int, seed: int, seeding: str
) -> np.ndarray:
    dimension = vectors.agg(F.max(size("embedding"))).first()[0]
    if dimension is None:
        return np.empty((0, 0))
    normalized = vectors.select(l2_normalize(col("embedding")).alias("direction"))
    if num_cells == 1:
        total = np.array(
            normalized.agg(vector_sum(col("direction"), dimension)).first()[0]
        )
        centroids = np.array([total if total.any() else np.ones(dimension)])
    else:
        kmeans = KMeans(
            k=num_cells,
            seed=seed,
            distanceMeasure="cosine",
            solver="block",
            tol=TRAINING_TOLERANCE,
        )
        kmeans.setInitMode(seeding)
        model = kmeans.fit(
            normalized.select(array_to_vector(col("direction")).alias("features"))
        )
        centroids = np.array(model.clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
