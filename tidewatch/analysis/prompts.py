"""LLM prompt templates and builders for groups of failed checks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from tidewatch.analysis.rules import CLASSES
from tidewatch.functions.json import JsonValue, deduplicate_members, object_members

# System messages that specify the output format the parsers expect. Analyzers can override these.
CLASSIFICATION_SYSTEM = (
    "A program reads your answer as a label. Write one category, spelled as in the list you are "
    "given, and nothing else."
)
ROOT_CAUSE_SYSTEM = (
    "Your answer goes into an incident record for whoever is on call. In two or three plain "
    "sentences, name the likeliest cause that the failed checks support."
)
REMEDIATION_SYSTEM = (
    "Each line of your answer becomes one item of a checklist. Write one complete step per line, "
    "the most urgent first, without headings or closing remarks."
)

# Prompt templates; the %s placeholders are filled in for each group.
CLASSIFICATION_PROMPT = """\
Classify the following data quality incident into one of these categories:
%s

Failed Checks:
%s

Return only the classification category name."""

ROOT_CAUSE_PROMPT = """\
Analyze the following data quality incident and provide a root cause explanation.

Table: %s
Classification: %s
Failed Checks:
%s

Provide a concise technical explanation of the root cause."""

REMEDIATION_PROMPT = """\
Based on the following incident, provide specific, actionable remediation steps.

Classification: %s
Root Cause: %s
Affected Checks: %s
Affected Tables: %s

Provide a numbered list of specific remediation steps that can be taken to resolve this incident."""


def classification_prompt() -> Column:
    """Build the classification prompt for a failure group."""

    def format_check(check: Column) -> Column:
        prefix = format_string("  - Type: %s, Table: %s", "check_type", "table_name")
        return concat_ws(", Details: ", prefix, _format_details(check["details"]))

    categories = lit("\n".join(f"- {name}" for name in CLASSES))
    lines = array_join(transform("checks", format_check), "\n")
    return format_string(CLASSIFICATION_PROMPT, categories, lines)


def root_cause_prompt() -> Column:
    """Build the root cause prompt. Requires the ``classification`` column."""

    def format_check(check: Column, index: Column) -> Column:
        details = regexp_replace(_format_details(check["details"]), r"^\{\}\z", "")
        return concat(
            format_string(
                "  %s. Type: %s, Status: FAILED", index + 1, col("check_type")
            ),
            _format_metric("Actual Value", check["actual_value"]),
            _format_metric("Threshold", check["threshold"]),
            coalesce(regexp_replace(details, r"^(?=\{)", ", Details: "), lit("")),
        )

    lines = array_join(transform("checks", format_check), "\n")
    return format_string(ROOT_CAUSE_PROMPT, "table_name", "classification", lines)


def remediation_prompt() -> Column:
    """Build the remediation prompt. Requires ``classification`` and ``root_cause_explanation``."""
    template_args = [
        "classification",
        "root_cause_explanation",
        size("checks"),
        "table_name",
    ]
    return format_string(REMEDIATION_PROMPT, *template_args)


def _format_metric(label: str, value: Column) -> Column:
    return when(value.isNull(), "").otherwise(format_string(f", {label}: %.2f", value))


def _format_details(details_json: Column) -> Column:
    """Format a JSON object as ``{name=value, name=value}``, sorted by name; null for non-objects."""
    members = deduplicate_members(object_members(details_json, JsonValue.display))
    pairs = transform(
        members, lambda member: concat_ws("=", member["name"], member["value"])
    )
    return concat(lit("{"), array_join(pairs, ", "), lit("}"))
