"""Point-in-time matching of captured URLs against blocklists and allowlists, as of each fetch.

A list is a changelog of ``list_name, pattern, action, effective_at`` entries. The action is ``block``, ``allow`` or
``remove``. A pattern is a host, which also matches its subdomains, with an optional prefix of whole path segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
)

from shoplens.llm.frames import AliasedFrame, broadcast_if_small, checkpoint_frame
from shoplens.operators.frames import with_columns_evaluated_once
from shoplens.operators.joins import HotKeys

# Scheme, user, host, port and path of a URL. Only the host is required.
_URL_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"
_ACTIONS = ["remove", "allow", "block"]
_MATCHED_RULE_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the changelog to SCD Type 2 rows of ``list_name, pattern, action, valid_from, valid_to``.

    An entry is valid until the next one for its list and pattern. ``valid_to`` is exclusive, and null for current
    entries. The strictest action wins timestamp ties, and an entry that repeats the current action is a no-op.
    Entries without a host, a timestamp or a known action are ignored; a null list name is treated as its own list.
    """
    host = _host_labels(col("pattern"))
    path = _path_segments(col("pattern"))
    strictness = array_position(lit(_ACTIONS), lower(trim("action"))).cast("int")
    valid_df = entries.select(
        "list_name",
        when(size(host) > 0, _build_pattern(host, path)).alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        strictness.alias("strictness"),
    ).filter("pattern IS NOT NULL AND valid_from IS NOT NULL AND strictness > 0")
    strictest_action = element_at(lit(_ACTIONS), F.max("strictness")).alias("action")
    deduped_df = valid_df.groupBy("list_name", "pattern", "valid_from").agg(
        strictest_action
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    changes_df = deduped_df.withColumn("before", lag("action").over(window)).filter(
        "before IS DISTINCT FROM action"
    )
    intervals_df = changes_df.withColumn(
        "valid_to", lead("valid_from").over(window)
    ).filter("action != 'remove'")
    return intervals_df.select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the winning rule, if any, to each capture based on its ``url`` and ``fetched_at``.

    Among the rules valid at fetch time, precedence goes to the longest host, then the longest path, then ``block``,
    then the list name that sorts last. A capture without a host or a timestamp matches nothing and is not blocked.
    Duplicate rows are evaluated independently, empty input gives empty output, and existing columns with the same
    names as the added ones are overwritten. The captures are checkpointed, so drop unneeded columns first.
    """
    intervals_df = broadcast_if_small(build_validity_intervals(entries))
    pattern = col("pattern")
    max_depths = intervals_df.agg(
        F.max(size(_host_labels(pattern))), F.max(size(_path_segments(pattern)))
    ).first()
    aliased = AliasedFrame(captures)
    indexed_df = checkpoint_frame(
        aliased.rows.withColumn("row", monotonically_increasing_id())
    )
    fetches_df = indexed_df.select(
        "row",
        aliased["url"].alias("url"),
        aliased["fetched_at"].cast("timestamp").alias("fetched_at"),
    )
    lookups_df = _explode_lookup_patterns(
        fetches_df, *(depth or 0 for depth in max_depths)
    )
    matched_df = HotKeys(lookups_df, "pattern").join(
        lookups_df, intervals_df, spread_by=["row"]
    )
    active_df = matched_df.filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    precedence = struct(
        "labels",
        "segments",
        expr("action = 'block' AS blocked"),
        *_MATCHED_RULE_COLUMNS
    )
    resolved_df = indexed_df.join(
        active_df.groupBy("row").agg(F.max(precedence).alias("entry")), "row", "left"
    )
    is_blocked = coalesce("entry.blocked", lit(False))
    return aliased.restore(
        resolved_df,
        blocked=is_blocked,
        **{name: col("entry")[name] for name in _MATCHED_RULE_COLUMNS}
    )


def _explode_lookup_patterns(
    fetches_df: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every pattern that could match it, up to the maximum depth used in the lists."""
    url = col("url")
    parsed_df = with_columns_evaluated_once(
        fetches_df, host=_host_labels(url), path=_path_segments(url)
    ).filter(size("host") > 0)
    label_counts = sequence(lit(1), least(size("host"), lit(max(max_labels, 1))))
    segment_counts = sequence(lit(0), least(size("path"), lit(max_segments)))
    exploded_df = parsed_df.withColumn("labels", explode(label_counts)).withColumn(
        "segments", explode(segment_counts)
    )
    pattern = _build_pattern(
        expr("slice(host, -labels, labels)"), expr("slice(path, 1, segments)")
    ).alias("pattern")
    return exploded_df.select("row", "fetched_at", "labels", "segments", pattern)


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(host: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(host, "."), segments)
