"""Command registration and shared CLI options."""

import os
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.embeddings import ITEM, USER
from shoplens.operators.search import DEFAULT_TOP_K
from shoplens.sources.database import Database
from shoplens.sources.lake import GZIP, PLAIN
from shoplens.sources.vector_store import VectorStore

Options = Mapping[str, dict]


def required(flag: str, help_text: str, **kwargs) -> Options:
    return {flag: {"required": True, "help": help_text, **kwargs}}


def optional(flag: str, help_text: str, **kwargs) -> Options:
    return {flag: {"help": help_text, **kwargs}}


DATA_OPTION = required("--data", "folder of the shop's Parquet tables")
TARGET_OPTION = required("--target", "where to write")
FOLDER_OPTION = required(
    "--folder", "the job's own folder, for its progress and its outputs"
)
ITEM_STORE_OPTION = required("--item-store", "folder of the item vector store")
VECTOR_STORE_OPTIONS = {
    **ITEM_STORE_OPTION,
    **required("--user-store", "folder of the user vector store"),
}
LAKE_OPTIONS = {
    **required("--lake", "folder of the enriched events"),
    **optional(
        "--compression",
        "how the lake's new files are compressed",
        choices=[GZIP, PLAIN],
        default=GZIP,
    ),
}
TOP_K_OPTION = optional(
    "-k", "products per list, 1 to 50", type=int, default=DEFAULT_TOP_K
)
MULTI_LINE_OPTION = optional(
    "--multi-line",
    "CSV values may hold line breaks; files are not split",
    action="store_true",
)
OUTPUT_OPTION = optional(
    "--output", "write the rows to a new Parquet dataset instead of showing the first"
)
CREDENTIAL_OPTIONS = {
    **optional("--user", "database user"),
    **optional(
        "--password-variable",
        "name of the environment variable that holds the password",
    ),
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler's name and docstring."""

    run: Callable[[SparkSession, Namespace], int | None]
    options: Options

    def add_to(self, subparsers) -> None:
        summary = self.run.__doc__
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"), help=summary, description=summary
        )
        for flag, kwargs in self.options.items():
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


class CommandRegistry(list[Command]):
    def add(self, *option_groups: Options):
        """Return a decorator that registers a ``(spark, options)`` handler as a command."""

        def register(handler):
            self.append(
                Command(
                    handler,
                    {
                        flag: kwargs
                        for group in option_groups
                        for flag, kwargs in group.items()
                    },
                )
            )
            return handler

        return register


def get_vector_stores(
    spark: SparkSession, options: Namespace
) -> tuple[VectorStore, VectorStore]:
    """Return the item store and the user store."""
    return VectorStore(spark, options.item_store, ITEM), VectorStore(
        spark, options.user_store, USER
    )


def get_database(url: str, options: Namespace) -> Database:
    return Database(
        url,
        options.user,
        os.environ[options.password_variable] if options.password_variable else None,
    )


def write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(50, truncate=60)
