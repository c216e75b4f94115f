"""Resumable job for the periodic recommender refresh."""

import logging
from dataclasses import dataclass

from shoplens.jobs.embeddings import load_stores
from shoplens.jobs.learning import train_factors
from shoplens.jobs.recommendations import publish_recommendations
from shoplens.jobs.training_set import build_training_set, read_training_set
from shoplens.models.factors import DEFAULT_BLOCKS
from shoplens.operators.search import DEFAULT_TOP_K
from shoplens.schemas import EMBEDDING_DIM
from shoplens.sources import filesystem
from shoplens.sources.commits import write_once
from shoplens.sources.tables import Shop
from shoplens.sources.vector_store import VectorStore

log = logging.getLogger(__name__)


class ModelValidationError(RuntimeError):
    """The new model failed validation and must not be served."""


@dataclass(frozen=True)
class RefreshJob:
    """A single refresh. Each needs its own ``folder`` (e.g. one per week), which tracks completed steps."""

    shop: Shop
    folder: str
    items: VectorStore
    users: VectorStore
    recommendations: str
    dimension: int = EMBEDDING_DIM
    seed: int = 42
    k: int = DEFAULT_TOP_K
    blocks: int = DEFAULT_BLOCKS

    def run(self) -> list[str]:
        """Run the pending steps and return their names. Every step is idempotent."""
        steps = {
            "prepare": self.prepare,
            "train": self.train,
            "deploy": self.deploy,
            "recommend": self.recommend,
        }
        pending = [
            name
            for name in steps
            if not filesystem.exists(self.shop.spark, f"{self.folder}/done/{name}")
        ]
        for name in pending:
            log.info("refresh step: %s", name)
            steps[name]()
            filesystem.make_folder(self.shop.spark, f"{self.folder}/done/{name}")
        return pending

    def prepare(self) -> None:
        build_training_set(self.shop.spark, self.shop, f"{self.folder}/training_set")

    def train(self) -> str:
        """Train this refresh's model unless it already exists, and return its path."""

        def fit(path: str) -> None:
            training = read_training_set(self.shop.spark, f"{self.folder}/training_set")
            if train_factors(
                training, path, self.dimension, self.seed, self.blocks
            ).items.isEmpty():
                raise ModelValidationError(
                    "the training set has no rating on the scale"
                )

        return write_once(self.shop.spark, f"{self.folder}/trained", fit)

    def deploy(self) -> None:
        export_paths = (
            f"{self.train()}/{store.kind}_export" for store in (self.items, self.users)
        )
        for report in load_stores(
            *export_paths, self.items, self.users, self.dimension, multi_line=True
        ):
            if report.abort:
                raise ModelValidationError(
                    f"the {report.kind} export was refused: {report.abort}"
                )

    def recommend(self) -> None:
        publish_recommendations(
            self.shop,
            self.users.read(),
            self.items.read(),
            self.recommendations,
            self.k,
        )
