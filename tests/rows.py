"""Builders for small test inputs. All rows, payloads and replies in the tests are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch import schemas

START = datetime(2024, 2, 1, tzinfo=UTC)
_id_counter = itertools.count(1)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def event(
    event_type="PRODUCT_VIEWED", user_id="ann", time=START, properties=None, **columns
):
    return {
        "event_id": f"e{next(_id_counter)}",
        "event_type": event_type,
        "event_time": time,
        "user_id": user_id,
        "schema_version": "1.0",
        "properties_json": json.dumps(properties or {}),
        "ingested_at": time or START,
        **columns,
    }


def order(amount, user_id="ann", time=START, **columns):
    return event("ORDER_PLACED", user_id, time, {"order_amount": amount}, **columns)


def payment(amount, user_id="ann", time=START, **columns):
    return event(
        "PAYMENT_PROCESSED", user_id, time, {"payment_amount": amount}, **columns
    )


def message(offset, payload, key=None, time=None):
    return {
        "msg_offset": offset,
        "msg_key": key,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "arrived_at": time or at(seconds=offset),
    }


def event_payload(event_id, **fields):
    return {"event_id": event_id, "timestamp": "2024-02-01T00:00:00Z", **fields}


def check(seq, status="FAILED", table_name="orders", check_type="NULL_RATE", **columns):
    return {
        "check_seq": seq,
        "check_id": f"c{seq}",
        "table_name": table_name,
        "check_type": check_type,
        "status": status,
        "checked_at": at(minutes=seq),
        **columns,
    }


def incident(incident_id, **columns):
    return {
        "incident_id": incident_id,
        "created_at": START,
        "updated_at": START,
        **columns,
    }


def job(name, reads=(), writes=()):
    common = {
        "src": name,
        "src_label": "Job",
        "dst_label": "Table",
        "declared_at": START,
    }
    tables = [("READS_FROM", table) for table in reads] + [
        ("WRITES_TO", table) for table in writes
    ]
    return [{**common, "rel": rel, "dst": table} for rel, table in tables]


def frame(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts. Unlike ``collect``, Arrow keeps timestamps timezone-aware."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as tuples sorted by Spark.

    A single column is returned as a list of scalars.
    """
    names = columns or df.columns
    rows = [tuple(row.values()) for row in records(df.select(*names).orderBy(*names))]
    return [row[0] for row in rows] if len(names) == 1 else rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_tables(data_dir: Path, **tables) -> str:
    """Append a Parquet file to each named input table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"{next(_id_counter):08d}.parquet"
        pq.write_table(_to_arrow_table(rows, schemas.INPUT_TABLES[name]), file)
    return str(data_dir)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))
