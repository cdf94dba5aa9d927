"""DuckDB reference SQL defining the expected results of the lineage queries."""

_GRAPH_CTES = """
WITH RECURSIVE
inputs AS (SELECT DISTINCT src AS job, dst AS tbl FROM lineage_edges WHERE rel = 'READS_FROM'),
outputs AS (SELECT DISTINCT src AS job, dst AS tbl FROM lineage_edges WHERE rel = 'WRITES_TO'),
feeds AS (SELECT DISTINCT i.tbl AS src, o.tbl AS dst FROM inputs i JOIN outputs o USING (job)),
flow AS (
    SELECT 'Table' AS src_type, tbl AS src, 'Job' AS dst_type, job AS dst FROM inputs
    UNION ALL
    SELECT 'Job', job, 'Table', tbl FROM outputs),
reaches(src, dst) AS (
    SELECT src, dst FROM feeds
    UNION
    SELECT r.src, f.dst FROM reaches r JOIN feeds f ON f.src = r.dst)
"""

_FIRST_LOAD = "min(if(declared_at < TIMESTAMPTZ '2024-02-01 00:00:00Z', 1, 2))"

MERGE_LINEAGE = f"""
SELECT 'node' AS element, node_label AS "label", node_name AS "name", node_type, NULL AS rel,
    NULL AS dst_label, NULL AS dst, {_FIRST_LOAD} AS first_load
FROM lineage_nodes GROUP BY node_label, node_name, node_type
UNION ALL
SELECT 'edge', src_label, src, NULL, rel, dst_label, dst, {_FIRST_LOAD}
FROM lineage_edges GROUP BY src_label, src, rel, dst_label, dst
"""

UPSTREAM_TABLES = f"""{_GRAPH_CTES}
SELECT dst AS "source", src AS affected_table, 2 AS depth FROM feeds
"""

UPSTREAM_CLOSURE = f"""{_GRAPH_CTES},
nearest(dst, src, hops) USING KEY (dst, src) AS (
    SELECT dst, src, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT n.dst, f.src, n.hops + 1
    FROM nearest n JOIN feeds f ON f.dst = n.src
    ANTI JOIN recurring.nearest known ON known.dst = n.dst AND known.src = f.src)
SELECT dst AS "source", src AS upstream_table, 2 * hops AS depth,
    src NOT IN (SELECT dst FROM feeds WHERE src <> dst) AS is_origin
FROM nearest
"""

DOWNSTREAM_DEPENDENCIES = f"""{_GRAPH_CTES}
SELECT o.job AS job_name, tbl AS table_name,
    coalesce(list(i.job ORDER BY i.job) FILTER (i.job IS NOT NULL), []) AS dependent_jobs
FROM outputs o LEFT JOIN inputs i USING (tbl)
GROUP BY o.job, tbl
"""

IMPACT_ANALYSIS = f"""{_GRAPH_CTES},
reached("source", "type", "name", distance) AS (
    SELECT tbl, 'Job', job, 1 FROM inputs
    UNION
    SELECT r."source", f.dst_type, f.dst, r.distance + 1
    FROM reached r JOIN flow f ON f.src_type = r."type" AND f.src = r."name"
    WHERE r.distance < 6)
SELECT * FROM reached
"""

DEPENDENT_JOB_PAIRS = f"""{_GRAPH_CTES}
SELECT o.job AS job_name, tbl AS table_name, i.job AS dependent_job
FROM outputs o LEFT JOIN inputs i USING (tbl)
"""

LINEAGE_LOOKUPS = f"""
WITH troubled AS (
    SELECT unnest(affected_components) FROM incidents WHERE status IN ('OPEN', 'INVESTIGATING'))
SELECT 'upstream' AS question, "source", affected_table AS table_name, NULL AS job_name,
    depth AS distance
FROM ({UPSTREAM_TABLES}) WHERE "source" IN (FROM troubled)
UNION ALL
SELECT 'dependencies', *, NULL FROM ({DEPENDENT_JOB_PAIRS})
WHERE job_name IN (SELECT src FROM lineage_edges WHERE rel = 'WRITES_TO' AND dst IN (FROM troubled))
UNION ALL
SELECT 'impact', "source", if("type" = 'Table', "name", NULL), if("type" = 'Job', "name", NULL),
    distance
FROM ({IMPACT_ANALYSIS}) WHERE "source" IN (FROM troubled)
"""

MONITORING_GAPS = """
SELECT *,
    CASE
        WHEN monitors = 0 THEN 'unmonitored'
        WHEN last_checked_at >= TIMESTAMPTZ '2024-02-23 00:00:00Z' THEN 'covered'
        ELSE 'silent'
    END AS coverage
FROM (
    SELECT node_name AS table_name,
        (SELECT count(DISTINCT src) FROM lineage_edges WHERE dst = node_name AND rel = 'READS_FROM')
            AS reader_jobs,
        (SELECT count(DISTINCT src) FROM lineage_edges WHERE dst = node_name AND rel = 'MONITORS')
            AS monitors,
        (SELECT max(checked_at) FROM check_log c
            WHERE c.table_name = node_name AND checked_at <= TIMESTAMPTZ '2024-03-01 00:00:00Z')
            AS last_checked_at
    FROM (SELECT DISTINCT node_name FROM lineage_nodes WHERE node_label = 'Table'))
"""

LINEAGE_CYCLES = f"""{_GRAPH_CTES}
SELECT there.src AS table_name, min(there.dst) AS cycle_id, count(*) AS cycle_size,
    there.src IN (SELECT src FROM feeds WHERE src = dst) AS feeds_itself
FROM reaches there JOIN reaches back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
"""

REBUILD_ORDER = f"""{_GRAPH_CTES},
needs AS (SELECT DISTINCT i.job, o.job AS needed FROM inputs i JOIN outputs o USING (tbl)),
closure(job, needed) AS (
    SELECT job, job FROM (SELECT job FROM inputs UNION SELECT job FROM outputs)
    UNION
    SELECT c.job, n.needed FROM closure c JOIN needs n ON n.job = c.needed),
members AS (
    SELECT there.job, min(there.needed) AS group_id
    FROM closure there JOIN closure back ON back.job = there.needed AND back.needed = there.job
    GROUP BY there.job),
group_needs AS MATERIALIZED (
    SELECT DISTINCT a.group_id, b.group_id AS needed
    FROM needs n JOIN members a ON a.job = n.job JOIN members b ON b.job = n.needed
    WHERE a.group_id <> b.group_id),
chains(group_id, wave) AS (
    SELECT group_id, 0 FROM members
    UNION
    SELECT n.group_id, c.wave + 1 FROM chains c JOIN group_needs n ON n.needed = c.group_id)
SELECT job AS job_name, group_id, max(wave) AS wave
FROM members JOIN chains USING (group_id)
GROUP BY job, group_id
"""

LINEAGE_COMPONENTS = """
WITH RECURSIVE
links AS (
    SELECT [src_label, src] AS here, [dst_label, dst] AS there FROM lineage_edges
    UNION
    SELECT [dst_label, dst], [src_label, src] FROM lineage_edges),
smallest(node, component_id) USING KEY (node) AS (
    SELECT node, node[1] || ':' || node[2]
    FROM (SELECT [node_label, node_name] AS node FROM lineage_nodes UNION SELECT here FROM links)
    UNION ALL
    SELECT known.node, min(s.component_id)
    FROM smallest s JOIN links ON here = s.node JOIN recurring.smallest known ON known.node = there
    WHERE s.component_id < known.component_id
    GROUP BY known.node)
SELECT node[1] AS node_label, node[2] AS node_name, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size
FROM smallest
"""


def _page_rank_step(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT tbl, 0.15 / n + 0.85 * (
            (SELECT coalesce(sum(score), 0) FROM scores_{step - 1}
                WHERE tbl NOT IN (SELECT dst FROM links)) / n
            + coalesce(received, 0)) AS score
        FROM ranked LEFT JOIN (
            SELECT src AS tbl, sum(score / input_count) AS received
            FROM links JOIN scores_{step - 1} s ON s.tbl = dst GROUP BY src) USING (tbl))"""


TABLE_CRITICALITY = f"""{_GRAPH_CTES},
ranked AS MATERIALIZED (
    SELECT tbl, count(*) OVER () AS n FROM (SELECT tbl FROM inputs UNION SELECT tbl FROM outputs)),
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY dst) AS input_count FROM feeds WHERE src <> dst),
scores_0 AS (SELECT tbl, 1 / n AS score FROM ranked),
{",".join(map(_page_rank_step, range(1, 21)))}
SELECT tbl AS table_name, score FROM scores_20
"""

INCIDENT_BLAST_RADIUS = f"""{_GRAPH_CTES},
troubles AS (
    SELECT * FROM (
        SELECT incident_id, unnest(list_distinct(affected_components)) AS table_name
        FROM incidents WHERE status IN ('OPEN', 'INVESTIGATING'))
    WHERE table_name IN (SELECT dst FROM lineage_edges)),
nearest(table_name, kind, node, distance) USING KEY (table_name, kind, node) AS (
    SELECT DISTINCT table_name, 'Table', table_name, 0 FROM troubles
    UNION ALL
    SELECT DISTINCT n.table_name, f.dst_type, f.dst, n.distance + 1
    FROM nearest n JOIN flow f ON f.src_type = n.kind AND f.src = n.node
    ANTI JOIN recurring.nearest known
        ON known.table_name = n.table_name AND known.kind = f.dst_type AND known.node = f.dst)
SELECT incident_id, table_name, count(*) FILTER (kind = 'Job') AS downstream_jobs,
    count(*) FILTER (kind = 'Table' AND distance > 0) AS downstream_tables,
    max(distance) AS max_distance
FROM troubles JOIN nearest USING (table_name)
GROUP BY incident_id, table_name
"""

INCIDENT_UPSTREAM_CAUSES = f"""{_GRAPH_CTES},
sightings AS (SELECT incident_id, detected_at, unnest(affected_components) AS tbl FROM incidents),
causes AS MATERIALIZED (
    SELECT effect.incident_id,
        first(cause.incident_id ORDER BY cause.detected_at DESC, cause.incident_id) AS cause_id
    FROM sightings effect
    JOIN reaches ON dst = effect.tbl AND src <> dst
    JOIN sightings cause ON cause.tbl = src
    WHERE cause.detected_at < effect.detected_at
        AND cause.detected_at >= effect.detected_at - INTERVAL 1 HOUR
    GROUP BY effect.incident_id),
chains(incident_id, cause_id, root_id, chain_length) AS (
    SELECT incident_id, cause_id, cause_id, 1 FROM causes
    UNION ALL
    SELECT c.incident_id, c.cause_id, above.cause_id, c.chain_length + 1
    FROM chains c JOIN causes above ON above.incident_id = c.root_id)
SELECT * FROM chains WHERE root_id NOT IN (SELECT incident_id FROM causes)
"""

TABLE_EXPOSURE = f"""{_GRAPH_CTES},
known AS (SELECT DISTINCT dst AS table_name FROM lineage_edges),
rests_on AS (
    SELECT dst AS table_name, src FROM reaches UNION SELECT table_name, table_name FROM known),
exposed AS (
    SELECT table_name, incident_id, detected_at, bool_or(src = table_name) AS is_own,
        list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity) AS urgency
    FROM rests_on JOIN (SELECT *, unnest(affected_components) AS src FROM incidents) USING (src)
    WHERE status IN ('OPEN', 'INVESTIGATING') GROUP BY ALL)
SELECT table_name,
    (SELECT count(*) - 1 FROM rests_on r WHERE r.table_name = known.table_name) AS upstream_count,
    count(*) FILTER (is_own) AS own_incidents, count(*) FILTER (NOT is_own) AS inherited_incidents,
    ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'][min(urgency)] AS worst_severity,
    min(detected_at) AS suspect_since
FROM known LEFT JOIN exposed USING (table_name)
GROUP BY known.table_name
"""
