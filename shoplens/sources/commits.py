"""Write-once directories and tables built on them, providing atomic, idempotent writes.

Streaming jobs number their commits by micro-batch, so retrying a committed batch after a
failure is a no-op. Each table has a single writer. Nothing is renamed or deleted, so this also works on
object stores; cleanup of old versions and failed attempts is left to storage retention policies.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, struct
from pyspark.sql.types import StructType

from shoplens.functions.hashing import hash_bucket
from shoplens.sources import filesystem
from shoplens.sources.files import partitioned_writer
from shoplens.workspace import materialize_with_aggregates

MERGE_FAN_IN = 16
NEARBY_COMMITS = 32
PARALLEL_LISTINGS = 16
DEFAULT_BUCKETS = 16
ATTEMPT_COLUMN = "write_attempt"
_SUCCESS_MARKER_PREFIX = "_finished-"


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn`` with a new attempt path unless ``folder`` is already committed; return the data path."""
    if written_path(spark, folder) is None:
        attempt_id = str(uuid.uuid4())
        write_fn(f"{folder}/{ATTEMPT_COLUMN}={attempt_id}")
        filesystem.make_folder(spark, f"{folder}/{_SUCCESS_MARKER_PREFIX}{attempt_id}")
    return written_path(spark, folder)


def written_path(spark: SparkSession, folder: str) -> str | None:
    """Return the data path committed by ``write_once``, or None if no attempt has succeeded."""
    markers = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith(_SUCCESS_MARKER_PREFIX)
    ]
    return (
        f"{folder}/{ATTEMPT_COLUMN}={min(markers).removeprefix(_SUCCESS_MARKER_PREFIX)}"
        if markers
        else None
    )


def list_committed_paths(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Return the data paths of committed folders in input order, listing in parallel when there are many."""
    resolve_path = partial(written_path, spark)
    if len(folders) <= PARALLEL_LISTINGS:
        return list(filter(None, map(resolve_path, folders)))
    with ThreadPoolExecutor(PARALLEL_LISTINGS) as pool:
        return list(filter(None, pool.map(resolve_path, folders)))


class CommitLog:
    """A log of numbered commits. Read all commits as an append-only table, or the latest as a snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        folders: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.file_format = file_format
        self.options = dict(options or {})
        self.folders, self.sort_by = folders, sort_by

    def folder(self, number: int) -> str:
        return f"{self.path}/commit={number}"

    def has(self, number: int) -> bool:
        return written_path(self.spark, self.folder(number)) is not None

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest completed commit number, optionally restricted to those below ``before``."""
        # A stream's previous commit is almost always recent, so check those first to avoid listing the full history.
        for number in reversed(range(before or 0)[-NEARBY_COMMITS:]):
            if self.has(number):
                return number
        candidates = (
            number
            for number in reversed(self._started())
            if before is None or number < before
        )
        return next(filter(self.has, candidates), None)

    def next_number(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def write(
        self,
        df: DataFrame,
        number: int | None = None,
        pre_commit: Callable[[str], object] | None = None,
    ) -> int:
        """Write ``df`` as a commit (the next one by default), unless that commit is already complete.

        ``pre_commit`` is called with the data path before committing, to add underscore-prefixed directories.
        """
        number = self.next_number() if number is None else number
        df = df.select(*self.columns)
        writer = (
            partitioned_writer(df, self.folders, self.sort_by)
            if self.folders
            else df.write
        )

        def save(path: str) -> None:
            writer.format(self.file_format).options(**self.options).save(path)
            if pre_commit:
                pre_commit(path)

        write_once(self.spark, self.folder(number), save)
        return number

    def read(self, number: int) -> DataFrame:
        if not self.has(number):
            raise FileNotFoundError(self.folder(number))
        return self.scan([number]).drop("commit")

    def read_all(self) -> DataFrame:
        return self.scan(self._started()).drop("commit")

    def read_latest(self, before: int | None = None) -> DataFrame:
        latest = self.latest(before)
        return self.scan([] if latest is None else [latest]).drop("commit")

    def scan(self, commit_numbers: Iterable[int]) -> DataFrame:
        """Read the given commits, skipping incomplete ones. The ``commit`` column holds each row's commit number."""
        schema = f"{self.schema}, commit bigint"
        paths = list_committed_paths(
            self.spark, [self.folder(number) for number in commit_numbers]
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        return reader.option("basePath", self.path).load(paths).drop(ATTEMPT_COLUMN)

    def _started(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        )


class UpsertTable:
    """A merge-on-read table: commits store only changed rows, and reads return the latest row per key.

    Commits are numbered without gaps. Every 16th commit compacts the previous 15, every 256th the
    previous 255, and so on, which keeps both read and write amplification low.
    Rows are hash-partitioned into ``buckets`` directories by the first key. A table's bucket count must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        # Sorting by key lets a filter on the leading key skip most files.
        self.log = CommitLog(
            spark, path, f"{schema}, bucket int", folders=["bucket"], sort_by=keys
        )
        self.columns = self.log.columns[:-1]
        self.keys = list(keys)
        self.bucket = hash_bucket(
            col(keys[0]).cast(StructType.fromDDL(schema)[keys[0]].dataType), buckets
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit ``before``.

        ``matching`` must contain the first key column and may contain others. Only rows that match it
        are returned, and only their buckets are scanned.
        """
        commit_numbers = _get_covering_commits(
            self.log.next_number() if before is None else before
        )
        if not all(map(self.log.has, commit_numbers)):
            raise FileNotFoundError(
                f"{self.log.path} lacks one of the commits {commit_numbers}"
            )
        df = self.log.scan(commit_numbers)
        if commit_numbers and matching is not None:
            # Materialize first: Spark cannot split a skewed key in a join that directly follows an aggregation.
            lookup_keys, (bucket_ids,) = materialize_with_aggregates(
                matching.distinct(), collect_set(self.bucket)
            )
            df = df.filter(col("bucket").isin(bucket_ids)).join(
                lookup_keys, matching.columns, "left_semi"
            )
        return self._newest(df) if len(commit_numbers) > 1 else df.select(*self.columns)

    def upsert(self, df: DataFrame, number: int | None = None) -> int:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        number = self.log.next_number() if number is None else number
        commits_to_compact = set(_get_covering_commits(number)) - set(
            _get_covering_commits(number + 1)
        )
        if commits_to_compact:
            changes = df.select(*self.columns, lit(number).alias("commit"))
            df = self._newest(
                self.log.scan(commits_to_compact).drop("bucket").unionByName(changes)
            )
        return self.log.write(df.withColumn("bucket", self.bucket), number)

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(
            "commit", *[name for name in self.columns if name not in self.keys]
        )
        latest_df = df.groupBy(*self.keys).agg(max_by(values, "commit").alias("newest"))
        return latest_df.select(*self.keys, "newest.*").select(*self.columns)


def _get_covering_commits(count: int) -> list[int]:
    """Return the commits that, after compaction, cover all changes from the first ``count`` commits."""
    commit_numbers, span = [], 1
    while count:
        while count % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        commit_numbers.append(count - 1)
        count -= span
    return commit_numbers
