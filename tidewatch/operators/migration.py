"""Migration of stored events to the current schema version.

Version 1.1 only added properties. Version 2.0 moved an order's amount (in minor units) and currency
into ``total``, which the revenue mart does not read, and changed its item count to a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tidewatch.functions.json import (
    JsonValue,
    deduplicate_members,
    member,
    object_members,
    members_to_json,
    with_json_object,
)
from tidewatch.operators.events import is_event_type
from tidewatch.plans.frames import ensure_parallelism
from tidewatch.schemas import CURRENT_SCHEMA_VERSION, ORDER_PLACED

CURRENT = "current"
MIGRATED = "migrated"
HELD = "held"


def migrate_event_versions(events: DataFrame) -> DataFrame:
    """Migrate events where possible, returning every event with its ``outcome``.

    Adds ``original_version``, ``recovered_amount`` for converted orders, and ``held_reason`` for
    events that cannot be migrated and are left unchanged. Only version 2.0 orders are parsed, and
    no shuffle is required. The migration is idempotent: rerunning it changes no events.
    """
    version = col("schema_version")
    properties = col("properties_json")
    is_v2_order = version.eqNullSafe("2.0") & is_event_type(ORDER_PLACED)
    v2_properties = when(is_v2_order, properties)
    minor_units = JsonValue(col("_units"))
    is_integer = (minor_units.kind() == "number") & minor_units.text().rlike(
        r"^-?\d{1,18}\z"
    )
    amount = (when(is_integer, minor_units.number("decimal(18,0)")) / 100).cast(
        "decimal(18,2)"
    )
    held_reason = (
        when(
            ~version.isin(CURRENT_SCHEMA_VERSION, "1.1", "2.0"),
            "Unknown schema version",
        )
        .when(is_v2_order & isnull("_old"), "Properties are not a JSON object")
        .when(
            is_v2_order & isnull("recovered_amount"), "No whole number of minor units"
        )
    )
    is_held = isnotnull("held_reason")
    outcome = when(is_held, HELD).when(version == CURRENT_SCHEMA_VERSION, CURRENT)
    migrated_properties = when(isnotnull("recovered_amount"), _order_properties())
    return (
        with_json_object(
            ensure_parallelism(events), "_old", v2_properties, ["total", "items"]
        )
        .withColumn("_units", member("_old", "total").at("minor_units").tagged)
        .withColumn("recovered_amount", amount)
        .withColumn("held_reason", held_reason)
        .withColumns(
            {
                "outcome": outcome.otherwise(MIGRATED),
                "original_version": version,
                "schema_version": when(is_held, version).otherwise(
                    CURRENT_SCHEMA_VERSION
                ),
                "properties_json": migrated_properties.otherwise(properties),
            }
        )
        .drop("_old", "_units")
    )


def derive_migration_outcomes(events: DataFrame, migrated: DataFrame) -> DataFrame:
    """Derive each event's ``outcome`` after a migration from the log of migrated events."""
    version = col("schema_version")
    was_migrated = isnotnull("outcome")
    default_outcome = when(version == CURRENT_SCHEMA_VERSION, CURRENT).otherwise(HELD)
    joined = events.join(
        migrated.withColumn("outcome", lit(MIGRATED)), "event_id", "left"
    )
    return joined.withColumns(
        {
            "original_version": when(was_migrated, col("original_version")).otherwise(
                version
            ),
            "outcome": coalesce("outcome", default_outcome),
        }
    )


def _order_properties() -> Column:
    def make_entry(name: str, value: Column) -> Column:
        return struct(lit(name).alias("name"), value.alias("value"))

    item_count = member("_old", "items").string()
    replacements = array(
        make_entry("order_amount", col("recovered_amount").cast("string")),
        make_entry("currency", member("_old", "total").at("currency").json()),
        when(
            item_count.rlike(r"^\d++\z"),
            make_entry("items", regexp_replace(item_count, r"^0+(?=\d)", "")),
        ),
    )
    members = object_members("properties_json", JsonValue.json)
    other_members = F.filter(members, lambda entry: entry["name"] != "total")
    return members_to_json(
        deduplicate_members(concat(other_members, array_compact(replacements)))
    )
