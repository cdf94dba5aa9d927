"""DuckDB reference SQL for the queries on failure groups and model replies.

Rule text and prompt templates are imported from the modules that define them.
"""

from collections.abc import Mapping

from tidewatch.analysis import prompts, rules
from tidewatch.queries import sql_parts as sql


def _literal(value: str | list[str]) -> str:
    if isinstance(value, list):
        return "[" + ", ".join(map(_literal, value)) + "]"
    return "'" + value.replace("'", "''") + "'"


def _case(column: str, mapping: Mapping, default: str | list[str]) -> str:
    branches = " ".join(
        f"WHEN '{key}' THEN {_literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {column} {branches} ELSE {_literal(default)} END"


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _format_two_decimals(value: str) -> str:
    return f"""CASE WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        ELSE CAST(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) END"""


def _remediation_steps_for(classification: str) -> str:
    return _case(classification, rules.STEPS_BY_CLASS, rules.DEFAULT_STEPS)


_RULE_CLASS = _case("check_type", rules.CLASS_BY_CHECK_TYPE, rules.UNKNOWN_CLASS)
_CAUSE_TEMPLATE = _case("check_type", rules.CAUSE_BY_CHECK_TYPE, rules.DEFAULT_CAUSE)

_DETAILS = f"""(
    SELECT '{{' || coalesce(string_agg(
        m.key || '=' || coalesce(json_extract_string(m.value, '$'), 'null'), ', ' ORDER BY m.key),
        '') || '}}'
    FROM json_each(bag) m HAVING bag IS NOT NULL)"""


def failure_groups(checks_relation: str, line_expr: str = "NULL") -> str:
    """Build a subquery that groups failures in threes and adds their rule-based diagnosis.

    ``line_expr`` is a SQL expression that formats check ``i`` of a group.
    """
    return f"""(
    SELECT table_name, check_type, n // 3 + 1 AS group_no, max(check_seq) AS last_seq,
        list(check_id ORDER BY n) AS check_ids, count(*) = 3 AS complete,
        arg_min_null(checked_at, n) AS first_check_time,
        arg_max_null(checked_at, n) AS last_check_time,
        CASE WHEN NOT complete THEN NULL
            WHEN bool_or(actual_value > 50 AND NOT isnan(actual_value)) THEN 'CRITICAL'
            ELSE 'HIGH' END AS severity,
        {sql.stable_id("table_name", "check_type", "last_seq", "check_ids[3]")} AS incident_id,
        list_sort(list_distinct([table_name, check_type])) AS affected_components,
        {_RULE_CLASS} AS classification,
        {_literal(rules.CAUSE_PREFIX)} || replace({_CAUSE_TEMPLATE}, '%s', table_name)
            AS root_cause_explanation,
        {_remediation_steps_for("classification")} AS recommended_remediations,
        string_agg(line, chr(10) ORDER BY n) AS lines
    FROM (
        SELECT *, {line_expr} AS line
        FROM (
            SELECT *, {sql.strict_json_object("details")} AS bag,
                row_number() OVER (PARTITION BY table_name, check_type ORDER BY check_seq) - 1 AS n,
                n % 3 + 1 AS i
            FROM {checks_relation}
            WHERE status = 'FAILED' AND table_name IS NOT NULL AND check_type IS NOT NULL))
    GROUP BY table_name, check_type, n // 3)"""


def _select_complete_groups(columns: str, line_expr: str = "NULL") -> str:
    groups_sql = failure_groups("check_log", line_expr)
    return f"SELECT last_seq, table_name, check_type, {columns} FROM {groups_sql} WHERE complete"


CORRELATE_FAILURES = f"""
SELECT table_name, check_type, group_no, check_ids, complete, first_check_time, last_check_time,
    severity
FROM {failure_groups("check_log")}
"""

BUILD_INCIDENTS = f"""
SELECT last_seq, incident_id, severity, 'OPEN' AS status, last_check_time AS detected_at,
    CAST(NULL AS TIMESTAMPTZ) AS resolved_at, classification, affected_components,
    root_cause_explanation, recommended_remediations,
    CAST(json_object(
        'check_count', 3, 'first_check_time', {sql.format_iso_timestamp("first_check_time")},
        'last_check_time', {sql.format_iso_timestamp("last_check_time")}, 'ai_provider', 'rules') AS VARCHAR)
        AS metadata
FROM {failure_groups("check_log")}
WHERE complete
"""

EXPLAIN_INCIDENTS = _select_complete_groups("root_cause_explanation")

RECOMMEND_REMEDIATIONS = _select_complete_groups(
    "classification, recommended_remediations"
)

_CATEGORIES = _literal("\n".join(f"- {name}" for name in rules.CLASSES))

CLASSIFICATION_PROMPTS = _select_complete_groups(
    f"printf({_literal(prompts.CLASSIFICATION_PROMPT)}, {_CATEGORIES}, lines) AS prompt",
    f"concat('  - Type: ', check_type, ', Table: ', table_name, ', Details: ' || {_DETAILS})",
)

ROOT_CAUSE_PROMPTS = _select_complete_groups(
    f"printf({_literal(prompts.ROOT_CAUSE_PROMPT)}, table_name, classification, lines) AS prompt",
    f"""concat('  ', i, '. Type: ', check_type, ', Status: FAILED',
        ', Actual Value: ' || {_format_two_decimals("actual_value")},
        ', Threshold: ' || {_format_two_decimals("threshold")},
        ', Details: ' || nullif({_DETAILS}, '{{}}'))""",
)

REMEDIATION_PROMPTS = _select_complete_groups(
    f"""printf({_literal(prompts.REMEDIATION_PROMPT)},
        classification, root_cause_explanation, '3', table_name) AS prompt"""
)

_UNQUOTED = (
    f"""regexp_replace(regexp_replace({_trim("answer")}, '^["'']', ''), '["'']$', '')"""
)
_UNNUMBERED = rf"regexp_replace({_trim('line')}, '^[0-9]+[.)][ \t-\r]*', '')"

_ANSWERS = f"""(
    SELECT *,
        if(task = 'root_cause', {_trim("answer")}, answer) AS reply_text,
        upper(replace({_trim(f"regexp_replace({_UNQUOTED}, '^Category:', '')")}, 'ß', 'SS'))
            AS "label",
        list_filter(
            list_transform(string_split(answer, chr(10)),
                lambda line: {_trim(f"regexp_replace({_UNNUMBERED}, '^[-*]', '')")}),
            lambda step: length(step) > 10) AS steps,
        if(len(steps) = 0, [answer], steps) AS remediations
    FROM (
        SELECT *,
            coalesce({sql.string("body", "choices[0].message.content")},
                {sql.string("body", "content[0].text")}) AS found,
            CASE WHEN {_trim("found")} <> '' THEN found END AS answer
        FROM (SELECT *, {sql.strict_json_object("reply")} AS body FROM model_replies)))"""

EXTRACT_REPLIES = f"SELECT call_id, task, reply_text FROM {_ANSWERS}"

CLEAN_CLASSIFICATIONS = (
    f"""SELECT call_id, "label" FROM {_ANSWERS} WHERE task = 'classification'"""
)

PARSE_REMEDIATIONS = (
    f"SELECT call_id, remediations FROM {_ANSWERS} WHERE task = 'remediation'"
)

MODEL_RULE_AGREEMENT = f"""
SELECT *, calls / sum(calls) OVER (PARTITION BY rule_label) AS "share",
    CASE
        WHEN model_label IS NULL THEN 'no_answer'
        WHEN model_label = rule_label THEN 'agrees'
        WHEN list_contains({_literal(list(rules.CLASSES))}, model_label) THEN 'differs'
        ELSE 'unknown_label'
    END AS verdict
FROM (
    SELECT {_RULE_CLASS} AS rule_label, nullif("label", '') AS model_label, count(*) AS calls
    FROM {_ANSWERS} WHERE task = 'classification' GROUP BY ALL)
"""

ANALYZE_WITH_FALLBACK = f"""
WITH latest AS (
    SELECT table_name, check_type,
        nullif(arg_max_null("label", call_id) FILTER (task = 'classification'), '') AS model_class,
        arg_max_null(reply_text, call_id) FILTER (task = 'root_cause') AS model_cause,
        arg_max_null(remediations, call_id) FILTER (task = 'remediation') AS model_steps
    FROM {_ANSWERS} GROUP BY table_name, check_type)
SELECT last_seq, table_name, check_type,
    coalesce(model_class, g.classification) AS classification,
    coalesce(model_cause, g.root_cause_explanation) AS root_cause_explanation,
    coalesce(model_steps, {_remediation_steps_for("coalesce(model_class, g.classification)")})
        AS recommended_remediations,
    list_concat(
        if(model_class IS NULL, ['classification'], []),
        if(model_cause IS NULL, ['root_cause'], []),
        if(model_steps IS NULL, ['remediation'], [])) AS fallback_tasks
FROM {failure_groups("check_log")} g LEFT JOIN latest USING (table_name, check_type)
WHERE complete
"""

_LOAD_NO = "if({} < TIMESTAMPTZ '2024-02-01 00:00:00Z', 1, 2)"

CACHE_MODEL_REPLIES = f"""
WITH asked AS (
    SELECT p.*, {_LOAD_NO.format("checked_at")} AS load_no
    FROM (
        SELECT *, 'classification' AS task FROM ({CLASSIFICATION_PROMPTS})
        UNION ALL SELECT *, 'root_cause' FROM ({ROOT_CAUSE_PROMPTS})
        UNION ALL SELECT *, 'remediation' FROM ({REMEDIATION_PROMPTS})) p
    JOIN check_log ON check_seq = last_seq),
offered AS (
    SELECT table_name, check_type, task, load_no, arg_max_null(reply_text, call_id) AS offer
    FROM {_ANSWERS} JOIN (VALUES (1), (2)) t(load_no) ON {_LOAD_NO.format("called_at")} <= load_no
    GROUP BY ALL),
known AS (
    SELECT *, if(load_no = 2, max(if(load_no = 1, offer, NULL)) OVER (PARTITION BY prompt), NULL)
        AS kept
    FROM asked LEFT JOIN offered USING (table_name, check_type, task, load_no))
SELECT last_seq, task, table_name, check_type, load_no, sha256(prompt) AS prompt_id,
    kept IS NULL AND last_seq = min(last_seq) OVER (PARTITION BY prompt, load_no) AS sent,
    coalesce(kept, offer) AS reply_text
FROM known
"""
