"""Build incidents from groups of failed checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    isnull,
    lit,
    size,
    when,
)

from tidewatch.analysis.analyzers import RULE_ANALYZER, Analyzer, RuleAnalyzer
from tidewatch.analysis.replies import with_reply_text
from tidewatch.analysis.tasks import TASKS
from tidewatch.functions.json import json_object
from tidewatch.operators.correlation import affected_components
from tidewatch.schemas import OPEN


def analyze_with_fallback(
    groups: DataFrame, analyzer: Analyzer = RULE_ANALYZER
) -> DataFrame:
    """Add a classification, root cause and remediations, each using the results before it.

    A field with no usable reply falls back to the rules, and its task is listed in
    ``fallback_tasks``.
    """
    if isinstance(analyzer, RuleAnalyzer):
        for task in TASKS:
            groups = groups.withColumn(task.column, task.rule())
        return groups.withColumn("fallback_tasks", lit([task.name for task in TASKS]))

    columns = [*groups.columns, *[task.column for task in TASKS], "fallback_tasks"]
    groups = groups.withColumn("fallback_tasks", array().cast("array<string>"))
    for task in TASKS:
        updated_fallbacks = when(
            isnull("_answer"), array_append("fallback_tasks", task.name)
        )
        groups = (
            with_reply_text(analyzer.answer(groups, task))
            .withColumn("_answer", task.read(col("reply_text")))
            .withColumn(task.column, coalesce("_answer", task.rule()))
            .withColumn("fallback_tasks", coalesce(updated_fallbacks, "fallback_tasks"))
            .drop("reply", "reply_text", "_answer")
        )
    return groups.select(*columns)


def build_incidents(groups: DataFrame, analyzer: Analyzer = RULE_ANALYZER) -> DataFrame:
    """Build an open incident for each complete failure group, keeping the input columns."""
    metadata = {
        "check_count": size("checks"),
        "first_check_time": col("first_check_time"),
        "last_check_time": col("last_check_time"),
        "ai_provider": lit(analyzer.name),
    }
    return analyze_with_fallback(groups, analyzer).withColumns(
        {
            "status": lit(OPEN),
            "detected_at": col("last_check_time"),
            "resolved_at": lit(None).cast("timestamp_ltz"),
            "affected_components": affected_components(),
            "metadata": json_object(metadata),
        }
    )
