"""Data quality rules, defined once and used for violation counts, row labels and alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
    when,
)

# Rule severities, from most to least severe. A row that fails no rule is valid.
SEVERITIES = ("rejected", "review", "warning")


@dataclass(frozen=True)
class Rule:
    """A named data quality check. ``fails`` is true for rows that violate it; null counts as passing."""

    name: str
    severity: str
    fails: Column

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"Rule {self.name} has the unknown severity {self.severity!r}"
            )


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return a sorted array of the names of the rules that a row fails."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return array_compact(array(*(when(rule.fails, rule.name) for rule in sorted_rules)))


def with_verdict(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``verdict``, which is the highest severity among the failed rules, or ``valid``."""
    verdict = lit("valid")
    for severity in reversed(SEVERITIES):
        rule_names = [rule.name for rule in rules if rule.severity == severity]
        if rule_names:
            verdict = when(
                arrays_overlap("failed_rules", lit(rule_names)), severity
            ).otherwise(verdict)
    checked = df.withColumn("failed_rules", failed_rules(rules))
    return checked.select(*df.columns, verdict.alias("verdict"), "failed_rules")


def count_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute the violation count and failure rate for each group and rule in a single pass.

    For pre-aggregated input, ``weight`` is the number of source rows that each row represents.
    """
    weight = lit(1) if weight is None else weight

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    totals = df.groupBy(*by).agg(
        count_where(lit(True)).alias("rows_checked"),
        *(count_where(r.fails).alias(r.name) for r in rules),
    )
    return totals.unpivot(
        [*by, "rows_checked"], [rule.name for rule in rules], "rule_name", "violations"
    ).select(
        *by,
        "rule_name",
        "violations",
        "rows_checked",
        try_divide("violations", "rows_checked").alias("failure_rate"),
    )


def threshold_breaches(report: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Return the rows of a ``count_violations`` report whose failure rate is strictly above the rule's threshold."""
    threshold_map = create_map(
        *(lit(item) for entry in thresholds.items() for item in entry)
    )
    with_threshold = report.withColumn(
        "rate_limit", try_element_at(threshold_map, "rule_name")
    )
    return with_threshold.where(col("failure_rate") > col("rate_limit"))
