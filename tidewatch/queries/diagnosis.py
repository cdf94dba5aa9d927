"""Queries that group failed checks and diagnose them using rules or a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidewatch.analysis import diagnosis, prompts, replies, rules
from tidewatch.analysis.analyzers import Analyzer, RecordedAnalyzer, choose_analyzer
from tidewatch.analysis.tasks import TASKS
from tidewatch.functions.times import instant
from tidewatch.jobs.incidents import analyze_failures, answer_prompts
from tidewatch.operators import correlation
from tidewatch.queries.incidents import SECOND_LOAD_FROM
from tidewatch.schemas import INCIDENT_FIELDS
from tidewatch.sources.inputs import scan_table
from tidewatch.sources.warehouse import Warehouse

_GROUP_KEY = ["last_seq", "table_name", "check_type"]


def correlate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed checks in threes per table and check type, including incomplete groups."""
    return correlation.correlate_failures(_load_check_log(spark, data_dir)).select(
        "table_name",
        "check_type",
        "group_no",
        col("checks.check_id").alias("check_ids"),
        "complete",
        "first_check_time",
        "last_check_time",
        "severity",
    )


def build_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rule-based incident record, including metadata, for each complete failure group."""
    incidents_df = diagnosis.build_incidents(_load_failure_groups(spark, data_dir))
    return incidents_df.select("last_seq", *INCIDENT_FIELDS.names)


def explain_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based root cause for each group of three failures."""
    explained_df = rules.explain_incidents(_load_failure_groups(spark, data_dir))
    return explained_df.select(*_GROUP_KEY, "root_cause_explanation")


def recommend_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based classification and remediation steps for each group of three failures."""
    remediations_df = rules.recommend_remediations(
        rules.classify_incidents(_load_failure_groups(spark, data_dir))
    )
    return remediations_df.select(
        *_GROUP_KEY, "classification", "recommended_remediations"
    )


def classification_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification prompt for each group of three failures."""
    groups_df = _load_failure_groups(spark, data_dir, for_prompts=True)
    return groups_df.select(
        *_GROUP_KEY, prompts.classification_prompt().alias("prompt")
    )


def root_cause_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the root cause prompt for each group of three failures."""
    groups_df = _load_failure_groups(spark, data_dir, for_prompts=True)
    classified_df = rules.classify_incidents(groups_df)
    return classified_df.select(
        *_GROUP_KEY, prompts.root_cause_prompt().alias("prompt")
    )


def remediation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the remediation prompt for each group of three failures."""
    explained_df = rules.explain_incidents(
        rules.classify_incidents(_load_failure_groups(spark, data_dir))
    )
    return explained_df.select(
        *_GROUP_KEY, prompts.remediation_prompt().alias("prompt")
    )


def extract_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reply text from each recorded model response."""
    extracted_df = replies.extract_replies(_load_model_replies(spark, data_dir))
    return extracted_df.select("call_id", "task", "reply_text")


def clean_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the model's classification replies to upper-case labels."""
    return replies.clean_classifications(_load_model_replies(spark, data_dir)).select(
        "call_id", "label"
    )


def parse_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's remediation replies into arrays of steps."""
    return replies.parse_remediations(_load_model_replies(spark, data_dir)).select(
        "call_id", "remediations"
    )


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the model's label matches the rules, differs, is unknown or is missing."""
    return replies.model_rule_agreement(_load_model_replies(spark, data_dir))


def analyze_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *analyzers: Analyzer,
    preferred_analyzer: str | None = None
) -> DataFrame:
    """Analyze each failure group with a model, falling back to the rules for each missing field.

    Uses the recorded replies unless one of the given analyzers is available.
    """
    analyzer = choose_analyzer(
        [*analyzers, RecordedAnalyzer(_load_model_replies(spark, data_dir))],
        preferred_analyzer,
    )
    warehouse = Warehouse.temporary(spark)
    analyze_failures(scan_table(spark, data_dir, "check_log"), warehouse, analyzer)
    analysis_columns = [task.column for task in TASKS]
    return warehouse.raised_incidents.read().select(
        *_GROUP_KEY, *analysis_columns, "fallback_tasks"
    )


def cache_model_replies(
    spark: SparkSession, data_dir: str, analyzer: Analyzer | None = None
) -> DataFrame:
    """Run two loads and report, for each prompt, whether it was sent and its new or cached reply.

    If no analyzer is given, each load uses the replies recorded up to the time of that load.
    """
    checks_df = scan_table(spark, data_dir, "check_log")
    replies_df = _load_model_replies(spark, data_dir)
    first_analyzer = RecordedAnalyzer(
        replies_df.where(col("called_at") < instant(SECOND_LOAD_FROM))
    )
    second_analyzer = RecordedAnalyzer(replies_df)
    reply_cache = Warehouse.temporary(spark).model_answers
    first_df = answer_prompts(
        checks_df, reply_cache, analyzer or first_analyzer, before=SECOND_LOAD_FROM
    )
    second_df = answer_prompts(
        checks_df, reply_cache, analyzer or second_analyzer, since=SECOND_LOAD_FROM
    )
    loads_df = first_df.withColumn("load_no", lit(1)).union(
        second_df.withColumn("load_no", lit(2))
    )
    result_columns = ["load_no", "prompt_id", "sent", "reply_text"]
    return loads_df.select(
        "last_seq", "task", "table_name", "check_type", *result_columns
    )


def _load_check_log(
    spark: SparkSession, data_dir: str, for_prompts: bool = False
) -> DataFrame:
    """Load the check log, pruning prompt-only columns by default since groups retain every column."""
    checks_df = scan_table(spark, data_dir, "check_log")
    return checks_df if for_prompts else checks_df.drop("details", "threshold")


def _load_failure_groups(
    spark: SparkSession, data_dir: str, for_prompts: bool = False
) -> DataFrame:
    groups_df = correlation.correlate_failures(
        _load_check_log(spark, data_dir, for_prompts)
    )
    return correlation.filter_complete_groups(groups_df)


def _load_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "model_replies")
