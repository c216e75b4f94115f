"""Secret scanning: high-recall patterns find candidates and a random forest filters out the false positives.

Null and empty texts have no findings, and a null or missing path is treated as empty. Texts are never
truncated. Rows are processed independently, so duplicates are kept and empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shoplens.llm.expressions import interleave, extract_matches, text_or_empty
from shoplens.llm.frames import AliasedFrame
from shoplens.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    CREDENTIAL_PREFIX_PATTERN,
)
from shoplens.llm.secret_forest import SecretForest
from shoplens.operators.frames import with_columns_evaluated_once

MASK = "[SECRET]"


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per finding: ``doc_id, start, value, before, after, path``. ``start`` is a 0-based character offset.

    Add an ``is_secret`` column to use these rows as training data for ``SecretForest.fit``.
    """
    aliased = AliasedFrame(docs)
    findings_df = _with_findings(aliased, path).withColumn(
        "row", monotonically_increasing_id()
    )
    exploded_df = findings_df.select(
        "row",
        aliased["doc_id"].alias("doc_id"),
        posexplode("findings").alias("place", "finding"),
    )
    end_offset = F.sum("finding.advance").over(
        Window.partitionBy("row").orderBy("place")
    )
    fields = [f"finding.{name}" for name in ("value", "before", "after", "path")]
    return exploded_df.select(
        "doc_id", (end_offset - length("finding.value")).alias("start"), *fields
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Mask every likely secret in ``text`` and add ``n_candidates`` and ``n_secrets``.

    ``path`` names the column holding each document's source path. Other columns pass through, but existing
    columns named like the two counts are overwritten. No shuffle is required.
    """

    def redact_finding(finding: Column, is_secret: Column) -> Column:
        return concat(
            finding["lead"], when(is_secret, mask).otherwise(finding["value"])
        )

    aliased = AliasedFrame(docs)
    predictions = transform(
        "findings", lambda finding: forest.probability(finding) >= threshold
    )
    redacted_text = interleave(
        col("gaps"), zip_with("findings", "verdicts", redact_finding)
    )
    return aliased.restore(
        with_columns_evaluated_once(
            _with_findings(aliased, path), verdicts=predictions
        ),
        text=when(array_contains("verdicts", True), redacted_text).otherwise(
            aliased["text"]
        ),
        n_candidates=size("verdicts").cast("long"),
        n_secrets=size(array_remove("verdicts", False)).cast("long"),
    )


def _with_findings(aliased: AliasedFrame, path: str | None) -> DataFrame:
    """Add ``findings`` and, for rows that have any, the surrounding text segments as ``gaps``."""
    text = text_or_empty(aliased["text"])
    gaps = col("gaps")
    context_chars = lit(CONTEXT_CHARS)

    def build_finding(match: Column, index: Column) -> Column:
        prefix = regexp_extract(match, CREDENTIAL_PREFIX_PATTERN, 0)
        return struct(
            prefix.alias("lead"),
            substr(match, length(prefix) + 1).alias("value"),
            right(concat(gaps[index], prefix), context_chars).alias("before"),
            left(gaps[index + 1], context_chars).alias("after"),
            (aliased[path] if path else lit(None)).cast("string").alias("path"),
            (length(gaps[index]) + length(match)).alias("advance"),
        )

    df = with_columns_evaluated_once(
        aliased.rows, found=extract_matches(text, CANDIDATE_PATTERN)
    )
    df = with_columns_evaluated_once(
        df, gaps=when(size("found") > 0, split(text, CANDIDATE_PATTERN))
    )
    return with_columns_evaluated_once(df, findings=transform("found", build_finding))
