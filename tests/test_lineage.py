"""Test lineage on handcrafted graphs and a generated graph with long chains and nested cycles."""

import random

import pytest

from tests.comparison import assert_matches_sql, get_reference_sql
from tests.rows import at, frame, incident, job, values, write_tables
from tests.sweeps import run_cases_concurrently
from tidewatch.jobs.lineage import merge_lineage, build_builtin_lineage
from tidewatch.operators import lineage
from tidewatch.operators.incident_lineage import table_exposure
from tidewatch.operators.lineage_structure import lineage_cycles, rebuild_order
from tidewatch.plans.reach import (
    multi_source_bfs,
    assign_source_bits,
    count_reached_per_step,
)
from tidewatch.plans.scratch import scratch_scope
from tidewatch.queries import lineage as queries
from tidewatch.schemas import EDGES, INCIDENTS


def names(spark, *node_names):
    return frame(spark, [(name,) for name in node_names], "name string")


@pytest.fixture(scope="module")
def deep_graph(tmp_path_factory):
    rng = random.Random(5)
    edges = []
    for n in range(40):
        edges += job(f"step{n}", [f"chain{n}"], [f"chain{n + 1}"])
        edges += job(f"turn{n}", [f"ring{n}"], [f"ring{(n + 1) % 40}"])
        edges += job(f"mix{n}", [f"t{rng.randrange(30)}"], [f"t{rng.randrange(30)}"])
    edges += job("back", ["chain12"], ["chain9"]) + job(
        "bridge", ["chain40"], ["ring0"]
    )
    incidents = [
        incident(
            f"i{n}",
            status="OPEN",
            detected_at=at(hours=n),
            affected_components=[f"chain{n}"],
        )
        for n in range(40)
    ]
    data_dir = tmp_path_factory.mktemp("deep")
    return write_tables(
        data_dir, lineage_edges=edges, lineage_nodes=[], incidents=incidents
    )


class TestDepthIsUnlimited:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, deep_graph):
        def assert_matches_reference(name):
            query = getattr(queries, name)
            assert_matches_sql(
                query(spark, deep_graph), get_reference_sql(query), deep_graph
            )

        yield from run_cases_concurrently(request, assert_matches_reference)

    @pytest.mark.parametrize(
        "name",
        [
            "rebuild_order",
            "lineage_cycles",
            "lineage_components",
            "upstream_closure",
            "incident_blast_radius",
            "incident_upstream_causes",
            "table_exposure",
        ],
    )
    def test_query(self, outcomes, name):
        outcomes[name].result()


def test_builtin_lineage_graph(spark, warehouse):
    for load_id in (1, 2):
        merge_lineage(*build_builtin_lineage(spark), warehouse, load_id)
    edges_df = warehouse.lineage_edges.read()
    assert values(warehouse.lineage_nodes.read(), "first_load") == [1] * 9
    assert values(edges_df, "first_load") == [1] * 8

    mart = "analytics_daily_revenue"
    writer_job = "computeDailyRevenue"
    upstream_df = lineage.find_upstream_tables(
        edges_df, names(spark, mart, "raw_events")
    )
    assert values(upstream_df) == [(mart, "raw_events", 2)]
    jobs_df = names(spark, writer_job)
    assert values(lineage.downstream_dependencies(edges_df, jobs_df)) == [
        (writer_job, mart, [])
    ]
    assert values(lineage.dependent_job_pairs(edges_df, jobs_df)) == [
        (writer_job, mart, None)
    ]
    impact_df = lineage.analyze_impact(
        edges_df, names(spark, "raw_events"), max_depth=100
    )
    assert (
        values(impact_df, "distance", "type") == [(1, "Job")] * 3 + [(2, "Table")] * 3
    )


def test_impact_analysis_follows_cycle_until_max_depth(spark):
    impact_df = lineage.analyze_impact(
        frame(spark, job("j", ["t"], ["t"]), EDGES), max_depth=8
    )
    assert values(impact_df, "distance", "name") == list(enumerate("jtjtjtjt", 1))


def test_single_source_traversal_uses_shortest_paths(spark):
    edges = job("shortcut", ["t0"], ["t3"])
    for n in range(30):
        edges += job(f"j{n}", [f"t{n}"], [f"t{n + 1}"])
    edges_df = frame(spark, edges, EDGES)
    source_df = names(spark, "t4")
    expected = [("t0", 4), ("t1", 6), ("t2", 4), ("t3", 2)]
    assert (
        values(lineage.upstream_closure(edges_df, source_df), "upstream_table", "depth")
        == expected
    )
    assert values(
        lineage.find_upstream_tables(edges_df, source_df, 2), "affected_table"
    ) == ["t0", "t2", "t3"]


def test_intermediate_rows_stay_bounded_through_hub_table_and_wide_job(
    spark, as_if_large
):
    inputs, outputs = ([f"{prefix}{n}" for n in range(300)] for prefix in ("in", "out"))
    edges = job("wide", inputs, outputs)
    for n in range(300):
        edges += job(f"reader{n}", ["hub"], [inputs[n]])
    edges_df = frame(spark, edges, EDGES)
    with scratch_scope() as scratch_dirs:
        reached_df = lineage.downstream_routes(edges_df).shortest(names(spark, "hub"))
        assert values(reached_df.groupBy("step").count()) == [
            (1, 300),
            (2, 300),
            (3, 1),
            (4, 300),
        ]
        assert (
            sum(spark.read.parquet(folder.path).count() for folder in scratch_dirs)
            < 1000
        )


def test_multi_source_bfs_packs_sources_into_bitmasks_through_wide_job(
    spark, as_if_large
):
    inputs, outputs = ([f"{prefix}{n}" for n in range(320)] for prefix in ("in", "out"))
    routes = lineage.downstream_routes(
        frame(spark, job("wide", inputs, outputs), EDGES)
    )
    reached_df = multi_source_bfs(
        routes, assign_source_bits(names(spark, *inputs).toDF("node"), ["node"])
    )
    assert reached_df.count() == 321 * 320 // 64
    counts_df = count_reached_per_step(reached_df).groupBy("step", "nodes").count()
    assert values(counts_df) == [(1, 1, 320), (2, 320, 320)]


def test_exposure_does_not_double_count_in_diamond_with_cycle(spark):
    edges = job("split", ["a"], ["b", "c"]) + job("d", ["b", "c"], ["d"])
    edges += job("back", ["d"], ["c"])
    incident_data = [
        *[("OPEN", "LOW", at(days=3), ["a", "a", "NULL_RATE"])] * 5,
        ("INVESTIGATING", "HIGH", None, ["b", "c"]),
        ("OPEN", "urgent", at(days=2), ["d", None]),
        ("RESOLVED", "CRITICAL", at(), ["a"]),
    ]
    columns = ["status", "severity", "detected_at", "affected_components"]
    rows = [
        incident(str(n), **dict(zip(columns, row)))
        for n, row in enumerate(incident_data)
    ]
    assert values(
        table_exposure(frame(spark, rows, INCIDENTS), frame(spark, edges, EDGES))
    ) == [
        ("a", 0, 5, 0, "LOW", at(days=3)),
        ("b", 1, 1, 5, "HIGH", at(days=3)),
        ("c", 3, 1, 6, "HIGH", at(days=2)),
        ("d", 3, 1, 6, "HIGH", at(days=2)),
    ]


def test_rebuild_order_handles_shared_tables_and_leaf_nodes(spark):
    edges = job("a", ["raw"], ["shared"]) + job("b", ["loop"], ["shared"])
    edges += job("c", ["shared"], ["loop"]) + job(
        "d", ["shared", "own"], ["own", "unread"]
    )
    edges += job("alone", ["raw"], [])
    assert values(rebuild_order(frame(spark, edges * 2, EDGES))) == [
        ("a", "a", 0),
        ("alone", "alone", 0),
        ("b", "b", 1),
        ("c", "b", 1),
        ("d", "d", 2),
    ]


def test_detects_self_loops_through_narrow_and_wide_jobs(spark):
    edges = job("narrow", ["a"], ["a"]) + job("wide", ["b", "x"], ["b", "y"])
    edges += job("there", ["c", "x"], ["d", "y"]) + job("back", ["d"], ["c", "y"])
    assert values(lineage_cycles(frame(spark, edges * 2, EDGES))) == [
        ("a", "a", 1, True),
        ("b", "b", 1, True),
        ("c", "c", 2, False),
        ("d", "c", 2, False),
    ]
