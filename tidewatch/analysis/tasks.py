"""The three analysis tasks run on each group of failed checks, in execution order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif

from tidewatch.analysis import prompts, replies, rules
from tidewatch.functions.text import trim_controls


@dataclass(frozen=True)
class Task:
    """An analysis task with its prompt, response parser and rule-based fallback."""

    name: str
    column: str
    system: str
    prompt: Callable[[], Column]
    read: Callable[[Column], Column]
    rule: Callable[[], Column]


TASKS = (
    Task(
        name=replies.CLASSIFICATION,
        column="classification",
        system=prompts.CLASSIFICATION_SYSTEM,
        prompt=prompts.classification_prompt,
        read=lambda text: nullif(replies.as_label(text), lit("")),
        rule=rules.rule_classification,
    ),
    Task(
        name=replies.ROOT_CAUSE,
        column="root_cause_explanation",
        system=prompts.ROOT_CAUSE_SYSTEM,
        prompt=prompts.root_cause_prompt,
        read=trim_controls,
        rule=rules.rule_root_cause,
    ),
    Task(
        name=replies.REMEDIATION,
        column="recommended_remediations",
        system=prompts.REMEDIATION_SYSTEM,
        prompt=prompts.remediation_prompt,
        read=replies.as_steps,
        rule=rules.rule_remediations,
    ),
)
