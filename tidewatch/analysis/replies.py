"""Parse LLM response bodies into labels, explanations and remediation steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    transform,
    upper,
    when,
)

from tidewatch.analysis.rules import CLASSES, rule_classification
from tidewatch.functions.json import JsonValue, member, with_json_object
from tidewatch.functions.text import trim_controls
from tidewatch.plans.frames import ensure_parallelism

CLASSIFICATION = "classification"
ROOT_CAUSE = "root_cause"
REMEDIATION = "remediation"

# Lines of at most this many characters are treated as headings or noise rather than steps.
SHORT_LINE_LENGTH = 10


def with_reply_text(replies: DataFrame) -> DataFrame:
    """Add ``reply_text``, extracted from either supported ``reply`` format, or null if blank."""
    text_fields = {
        "_choice": member("_body", "choices").at(0, "message", "content").tagged,
        "_block": member("_body", "content").at(0, "text").tagged,
    }
    text = coalesce(*[JsonValue(col(name)).string() for name in text_fields])
    return (
        with_json_object(replies, "_body", "reply", ["choices", "content"])
        .withColumns(text_fields)
        .withColumn("reply_text", when(text.rlike(r"[^\x00-\x20]"), text))
        .drop("_body", *text_fields)
    )


def as_label(text: Column) -> Column:
    """Strip quotes and the ``Category:`` prefix, then uppercase. The result may be empty."""
    stripped = regexp_replace(
        trim_controls(text), r"""^["']?(?:Category:)?|["']\z""", ""
    )
    return upper(trim_controls(stripped))


def as_steps(text: Column) -> Column:
    """Split a reply into steps without list markers; use the whole reply if no line qualifies."""

    def strip_list_marker(line: Column) -> Column:
        return trim_controls(
            regexp_replace(trim_controls(line), r"^(?:\d+[.)]\s*)?[-*]?", "")
        )

    lines = transform(split(text, "\n"), strip_list_marker)
    steps = F.filter(lines, lambda line: length(line) > SHORT_LINE_LENGTH)
    return when(size(steps) > 0, steps).when(text.isNotNull(), array(text))


def extract_replies(replies: DataFrame) -> DataFrame:
    """Add ``reply_text`` to recorded calls, trimming it for root cause replies."""
    text = col("reply_text")
    cleaned_text = when(col("task") == ROOT_CAUSE, trim_controls(text)).otherwise(text)
    return with_reply_text(ensure_parallelism(replies)).withColumn(
        "reply_text", cleaned_text
    )


def clean_classifications(replies: DataFrame) -> DataFrame:
    """Return the recorded classification calls with a normalized ``label`` column."""
    calls = with_reply_text(
        ensure_parallelism(replies).where(col("task") == CLASSIFICATION)
    )
    return calls.withColumn("label", as_label(col("reply_text")))


def parse_remediations(replies: DataFrame) -> DataFrame:
    """Return the recorded remediation calls with a parsed ``remediations`` array."""
    calls = with_reply_text(
        ensure_parallelism(replies).where(col("task") == REMEDIATION)
    )
    return calls.withColumn("remediations", as_steps(col("reply_text")))


def model_rule_agreement(replies: DataFrame) -> DataFrame:
    """Count calls by rule label and model label, with each pair's share and agreement verdict."""
    calls = replies.where(col("task") == CLASSIFICATION)
    calls = calls.withColumn("rule_label", rule_classification())
    # Safe to broadcast: at most one row for each of the five classes.
    totals = broadcast(calls.groupBy("rule_label").agg(count("*").alias("all_calls")))
    model_label = col("model_label")
    verdict = (
        when(model_label.isNull(), "no_answer")
        .when(model_label == col("rule_label"), "agrees")
        .when(model_label.isin(*CLASSES), "differs")
        .otherwise("unknown_label")
    )
    return (
        clean_classifications(calls)
        .withColumn("model_label", nullif(col("label"), lit("")))
        .groupBy("rule_label", "model_label")
        .agg(count("*").alias("calls"))
        .join(totals, "rule_label")
        .withColumns({"share": col("calls") / col("all_calls"), "verdict": verdict})
        .drop("all_calls")
    )
