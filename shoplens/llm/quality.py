"""Quality filtering with a short-circuit cascade that runs the rules with the most rejections per unit cost first.

Rule order affects the cost of a run and which rule a rejection is attributed to, never which documents are kept.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    expr,
    lit,
    reflect,
    struct,
    when,
)

from shoplens.llm.expressions import let, text_or_empty
from shoplens.llm.frames import AliasedFrame, bounded_sample, checkpoint_frame
from shoplens.llm.text_measures import METRICS
from shoplens.operators.frames import with_columns_evaluated_once


@dataclass(frozen=True)
class QualityRule:
    """A named filter rule. ``rejects`` is a SQL predicate over metrics; a null result does not reject."""

    name: str
    rejects: str


BASE_RULES = (
    QualityRule("too_short", "n_words < 10"),
    QualityRule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbol_heavy", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"
    ),
    QualityRule("stuttering", "100 * n_echoes > 40 * n_words"),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule("shouting", "100 * n_capitals > 50 * word_chars"),
    QualityRule("few_letters", "100 * n_non_letters > 60 * word_chars"),
    QualityRule("abusive", "n_insults >= 3 AND 100 * n_insults >= n_words"),
)


@dataclass(frozen=True)
class QualityProfile:
    """Sample statistics: mean nanoseconds per metric and document counts per set of failed rules."""

    costs: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def rejections(self, rule: QualityRule, after: Collection[QualityRule] = ()) -> int:
        """Count the sampled documents that pass every rule in ``after`` but are rejected by ``rule``."""
        prior_names = {prior_rule.name for prior_rule in after}
        return sum(
            count
            for failed_rules, count in self.outcomes.items()
            if rule.name in failed_rules and not failed_rules & prior_names
        )


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order. Each metric is computed once, and only for documents not yet rejected.

    Null text is treated as empty, and texts are never truncated. Rows are evaluated independently, so duplicate
    rows, null ids and other columns, regardless of name, do not affect the result. Empty input returns no rows.
    """

    rules: Sequence[QualityRule] = RULES
    measures: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=METRICS.copy
    )

    def tuned(
        self, docs: DataFrame, sample_size: int = 1000, free: Collection[str] = ()
    ) -> "Cascade":
        """Return a cascade with its rule order optimised on a sample of at most ``sample_size`` documents."""
        return self.ordered(self.profile(docs, sample_size), free)

    def profile(self, docs: DataFrame, sample_size: int) -> QualityProfile:
        """Time every required metric and evaluate every rule on a sample."""
        sample = bounded_sample(docs.select("doc_id", "text"), sample_size, "doc_id")
        metric_names = sorted(
            {name for rule in self.rules for name in self._needs(rule)}
        )
        timed_metrics = checkpoint_frame(
            sample.select(
                *[
                    _time_metric(self.measures[name]).alias(name)
                    for name in metric_names
                ]
            )
        )
        costs = timed_metrics.agg(
            *[
                coalesce(avg(f"{name}.nanos"), lit(0)).alias(name)
                for name in metric_names
            ]
        ).first()
        failed_rules = array_compact(
            array(*[when(expr(rule.rejects), rule.name) for rule in self.rules])
        )
        outcomes = (
            timed_metrics.select(
                *[col(f"{name}.value").alias(name) for name in metric_names]
            )
            .groupBy(failed_rules)
            .count()
        )
        return QualityProfile(
            costs.asDict(),
            {frozenset(rules): count for rules, count in outcomes.collect()},
        )

    def ordered(self, profile: QualityProfile, free: Collection[str] = ()) -> "Cascade":
        """Order the rules greedily by marginal rejections per marginal cost. Ties keep the current order.

        Metrics listed in ``free`` or already computed for an earlier rule add no cost.
        """
        remaining_rules = list(self.rules)
        ordered_rules = []
        computed_metrics = set(free)

        def score_rule(rule: QualityRule) -> tuple[float, float]:
            cost = 1 + sum(
                profile.costs[name]
                for name in self._needs(rule)
                if name not in computed_metrics
            )
            return profile.rejections(rule, after=ordered_rules) / cost, -cost

        while remaining_rules:
            best_rule = max(remaining_rules, key=score_rule)
            remaining_rules.remove(best_rule)
            ordered_rules.append(best_rule)
            computed_metrics.update(self._needs(best_rule))
        return replace(self, rules=tuple(ordered_rules))

    def judge(self, docs: DataFrame, report_metrics: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, the ``report_metrics``, ``kept`` and ``rejected_by``, the first rule that failed."""
        aliased = AliasedFrame(docs.select("doc_id", "text"))
        is_kept = col("rejected_by").isNull().alias("kept")
        return self._run(aliased, report_metrics).select(
            aliased["doc_id"].alias("doc_id"), *report_metrics, is_kept, "rejected_by"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        aliased = AliasedFrame(docs)
        return aliased.restore(
            self._run(aliased, ()).filter(col("rejected_by").isNull())
        )

    def _run(self, aliased: AliasedFrame, report_metrics: Sequence[str]) -> DataFrame:
        text = text_or_empty(aliased["text"])
        df = self._with_measures(
            aliased.rows.withColumn("rejected_by", lit(None).cast("string")),
            text,
            report_metrics,
        )
        for rule in self.rules:
            rejected_by = coalesce("rejected_by", when(expr(rule.rejects), rule.name))
            df = self._with_measures(df, text, self._needs(rule)).withColumn(
                "rejected_by", rejected_by
            )
        return df

    def _with_measures(
        self, df: DataFrame, text: Column, metric_names: Sequence[str]
    ) -> DataFrame:
        not_rejected = col("rejected_by").isNull()
        missing_metrics = [name for name in metric_names if name not in df.columns]
        metric_columns = {
            name: when(not_rejected, self.measures[name](text).cast("long"))
            for name in missing_metrics
        }
        return (
            with_columns_evaluated_once(df, **metric_columns) if metric_columns else df
        )

    def _needs(self, rule: QualityRule) -> list[str]:
        return [
            name for name in self.measures if re.search(rf"\b{name}\b", rule.rejects)
        ]


def _time_metric(metric: Callable[[Column], Column]) -> Column:
    """Return a metric's value and duration, timed on the executor to exclude planning and read time."""

    def get_nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    readings = let(
        text_or_empty(),
        lambda text: array(get_nano_time(), metric(text).cast("long"), get_nano_time()),
    )
    return let(
        readings,
        lambda values: struct(
            values[1].alias("value"), (values[2] - values[0]).alias("nanos")
        ),
    )
