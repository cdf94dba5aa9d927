"""Text helpers and deterministic, hash-based IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
)


def trim_controls(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return regexp_extract(text, r"(?s)^[\x00-\x20]*+(.*[^\x00-\x20])", 1)


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it on ASCII whitespace."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``n`` consecutive tokens, each joined by spaces."""
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (n - 1), lit(0)))
    return transform(
        start_tokens,
        lambda _, i: concat_ws(" ", *[tokens[i + offset] for offset in range(n)]),
    )


def stable_id(*parts: Column) -> Column:
    """Hash the parts into a deterministic ID so that reprocessed records can be deduplicated.

    Each part is length-prefixed to avoid collisions between nulls, empty strings and values
    that concatenate to the same text.
    """
    strings = [part.cast("string") for part in parts]
    length_prefixed = [
        coalesce(concat(length(text), lit(":"), text), lit("-")) for text in strings
    ]
    return md5(concat(*length_prefixed))
