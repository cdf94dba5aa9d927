"""End-to-end tests that chain CLI commands as a user would."""

import pytest

from tests.rows import at, event_payload, message, values, write_tables
from tidewatch.cli import main


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root.path], spark)


def test_pipeline_from_ingestion_to_incident_resolution(
    run, warehouse, tmp_path, capsys
):
    order_payload = event_payload(
        "a", event_type="ORDER_PLACED", properties={"order_amount": 12.5}
    )
    write_tables(tmp_path, event_messages=[message(1, order_payload)])
    run("stream-ingest", "--messages", str(tmp_path / "event_messages.parquet"))
    run("refresh-revenue", "--run-at", "2024-02-02T01:00+01:00")
    assert values(warehouse.daily_revenue.read(), "total_revenue", "updated_at") == [
        (12.5, at(days=1))
    ]

    run("check-null-rates", "--first", "2024-02-01T00:01", "--last", "2024-02-01T00:07")
    run("stream-incidents")
    [incident_id] = values(warehouse.incidents.read(), "incident_id")
    run("resolve", incident_id, "--notes", "backfilled")
    run("show", "incidents")
    assert "backfilled" in capsys.readouterr().out


def test_stream_marts_reads_warehouse_events_by_default(run, warehouse, tmp_path):
    run("stream-marts")
    signup_payload = event_payload("a", event_type="USER_CREATED")
    write_tables(tmp_path, event_messages=[message(1, signup_payload)])
    run("ingest", "--messages", str(tmp_path / "event_messages.parquet"))
    run("stream-marts")
    assert values(warehouse.user_funnel.read(), "users_created") == [1]


def test_existing_output_path_is_not_overwritten(spark, run, tmp_path):
    output_path = str(tmp_path / "impact")
    run("merge-lineage")
    run("impact", "--start", "raw_events", "--max-depth", "1", "--output", output_path)
    with pytest.raises(Exception, match="already exists"):
        run("upstream", "--output", output_path)
    assert values(spark.read.parquet(output_path), "type") == ["Job"] * 3
