"""Tests for storing event properties as a typed VARIANT column."""

from tests.rows import at, event, frame, records, values
from tidewatch.jobs.ingest import insert_new_events, insert_new_typed_events
from tidewatch.jobs.migration import migrate_event_versions
from tidewatch.operators.marts import daily_revenue
from tidewatch.schemas import EVENTS

LONG_NUMBER = "0." + "1234567890" * 5


def orders(spark, *json_strings, **columns):
    rows = [
        event(
            "ORDER_PLACED", time=at(days=n), properties_json=properties_json, **columns
        )
        for n, properties_json in enumerate(json_strings)
    ]
    return frame(spark, rows, EVENTS)


def test_stored_variant_supports_typed_paths_without_precision_loss(
    spark, any_warehouse
):
    properties_json = f'{{"n":1,"n":2,"cart":{{"skus":["a","b"]}},"long":{LONG_NUMBER},"text":"7","no":null}}'
    insert_new_events(orders(spark, properties_json), any_warehouse)
    assert [insert_new_typed_events(any_warehouse) for _ in range(2)] == [1, 0]
    paths = ["n::int", "cart.skus[1]::string", "long::string", "no::int"]
    columns = [f"properties:{path} AS c{n}" for n, path in enumerate(paths)]
    result_df = any_warehouse.typed_events.read().selectExpr(
        *columns, "to_json(properties:text) AS j"
    )
    assert values(result_df) == [(2, "b", LONG_NUMBER, None, '"7"')]
