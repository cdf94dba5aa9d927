"""Helpers for document tables with an integer ``doc_id``, a ``text`` and optional extra columns.

Ids may be null or duplicated, so results are joined back on the id and a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tidewatch.plans.frames import join_null_safe, ensure_parallelism

ROW_KEY = ["doc_id", "row_hash"]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key_columns() -> list[Column]:
    """Return the :data:`ROW_KEY` columns. Only rows with the same id and text share a key."""
    doc_id = col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        xxhash64(doc_id, sanitized_text()).alias("row_hash"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and sanitized ``text``, partitioned across the available cores."""
    texts = ensure_parallelism(documents.select("doc_id", "text"))
    return texts.select(*row_key_columns(), sanitized_text().alias("text"))


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results to documents on the row key, nesting each input row in a ``row`` struct.

    The struct prevents name collisions between the caller's columns and internal ones.
    """
    rows = documents.select(struct("*").alias("row"), *row_key_columns())
    return join_null_safe(rows, results, ROW_KEY, "left")


def flatten_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any with the same name."""
    input_names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in input_names}
    columns |= {name: column.alias(name) for name, column in results.items()}
    return rows.select(*columns.values())
