"""Load exported model embeddings into the vector stores."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from shoplens.models.cell_index import DEFAULT_CELLS
from shoplens.operators.embeddings import (
    validate_export_lines,
    get_invalid_lines,
    get_latest_valid_lines,
    upsert_vectors,
)
from shoplens.schemas import EMBEDDING_DIM
from shoplens.sources.commits import CommitLog
from shoplens.sources.vector_store import VectorStore, read_unnumbered_export
from shoplens.workspace import (
    materialize,
    materialize_with_aggregates,
    run_concurrently,
)

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "line_no bigint, id_text string, embedding_text string, problem string"
)


@dataclass(frozen=True)
class LoadReport:
    """Result of loading one export file. ``abort``, if set, is the reason its store was left unchanged."""

    kind: str
    lines_read: int = 0
    ids_stored: int = 0
    abort: str | None = None


def load_stores(
    item_file: str,
    user_file: str,
    item_store: VectorStore,
    user_store: VectorStore,
    dimension: int = EMBEDDING_DIM,
    cells: int = DEFAULT_CELLS,
    multi_line: bool = False,
) -> list[LoadReport]:
    """Overwrite the item store and then the user store, each atomically, and index both.

    Any invalid line aborts the load: an earlier file is not rolled back and a later one is skipped.
    """
    reports: list[LoadReport] = []
    for path, store in ((item_file, item_store), (user_file, user_store)):
        if any(report.abort for report in reports):
            reports.append(LoadReport(store.kind, abort="an earlier file was refused"))
        else:
            reports.append(
                replace_store(
                    read_unnumbered_export(store.spark, path, multi_line),
                    store,
                    dimension,
                )
            )
        log.log(
            logging.WARNING if reports[-1].abort else logging.INFO, "%s", reports[-1]
        )
    if not any(report.abort for report in reports):
        run_concurrently(
            item_store.spark,
            lambda: item_store.index(cells),
            lambda: user_store.index(cells),
        )
    return reports


def replace_store(
    lines: DataFrame, store: VectorStore, dimension: int = EMBEDDING_DIM
) -> LoadReport:
    """Overwrite a store with the latest line per id, aborting if any line is invalid."""
    validated = validate_export_lines(lines, store.kind, dimension).select(
        "line_no", "id", "embedding", "problem"
    )
    validated, (line_count, invalid_count) = materialize_with_aggregates(
        validated, count("*"), count("problem")
    )
    if invalid_count:
        invalid = validated.filter(col("problem").isNotNull())
        first_error = invalid.agg(min_by("problem", "line_no")).first()[0]
        first_error_line = validated.filter(
            col("line_no") <= invalid.agg(F.min("line_no")).scalar()
        ).count()
        reason = f"{invalid_count} invalid line(s), the first with {first_error} in line {first_error_line}"
        return LoadReport(store.kind, line_count, abort=reason)
    version = store.replace(get_latest_valid_lines(validated))
    return LoadReport(store.kind, line_count, store.read(version).count())


def upsert_store(
    lines: DataFrame, store: VectorStore, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Upsert valid lines into a store and its indexes, quarantine invalid ones, and return the outcome per id."""
    validated = materialize(validate_export_lines(lines, store.kind, dimension))
    quarantine(store).write(get_invalid_lines(validated))
    merged = materialize(
        upsert_vectors(store.read(), get_latest_valid_lines(validated))
    )
    store.update(merged)
    return merged


def quarantine(store: VectorStore) -> CommitLog:
    """Return the store's log of quarantined lines, which has one commit per upsert."""
    return CommitLog(store.spark, f"{store.path}/quarantine", QUARANTINE_SCHEMA)
