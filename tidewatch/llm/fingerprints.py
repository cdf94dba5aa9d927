"""Homomorphic multiset fingerprints of texts, in built-in functions only.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of its text's vectors
modulo 2**32 in each lane. Hence the order of the paragraphs does not matter, while their number
does, and an edit is applied by adding and subtracting, without reading the rest of the text.

A vector's entries take only 16 bits, so the sum is also a random projection of the multiset, from
which :func:`likeness` is estimated. The hash guards against accident, not against an adversary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    xxhash64,
    zip_with,
)

from tidewatch.plans.frames import ensure_parallelism

LANES = 64
PARAGRAPH_SEPARATOR = "\n"
_MODULUS = 1 << 32


def with_fingerprints(
    documents: DataFrame, lanes: int = LANES, paragraph_break: str = PARAGRAPH_SEPARATOR
) -> DataFrame:
    """Add each text's ``fingerprint``, without a shuffle.

    A null or empty text has the zero vector, and a long one is hashed whole. Each row stands
    alone, so ids may be null or repeated. Other columns stay, unless one bears the result's name.
    No rows give no rows.
    """
    return ensure_parallelism(documents).withColumn(
        "fingerprint", fingerprint(col("text"), lanes, paragraph_break)
    )


def fingerprint(
    text: Column, lanes: int = LANES, paragraph_break: str = PARAGRAPH_SEPARATOR
) -> Column:
    """The sum of the vectors of the non-empty paragraphs between matches of a pattern."""
    paragraphs = array_remove(split(coalesce(text, lit("")), paragraph_break), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_vector(sums: Column, digest: Column) -> Column:
        return transform(
            sums, lambda own, lane: own + shiftright(xxhash64(lane, digest), 48)
        )

    sums = aggregate(digests, array_repeat(lit(0).cast("long"), lanes), add_vector)
    return transform(sums, _reduce_modulo)


def add(whole: Column, inserted: Column) -> Column:
    """The fingerprint after inserting the paragraphs that have the fingerprint ``inserted``."""
    return zip_with(whole, inserted, lambda a, b: _reduce_modulo(a + b))


def subtract_fingerprints(whole: Column, deleted: Column) -> Column:
    """The fingerprint after deleting the paragraphs that have the fingerprint ``deleted``."""
    return zip_with(whole, deleted, lambda a, b: _reduce_modulo(a - b))


def aggregate_fingerprints(
    rows: DataFrame, keys: Sequence[str], lanes: int = LANES
) -> DataFrame:
    """The sum of each group's ``fingerprint``, to compare whole sources or snapshots.

    Each task sends one row per group, so a group may be of any size.
    """
    sums = [
        F.sum(col("fingerprint")[lane].cast("decimal(28)")) for lane in range(lanes)
    ]
    reduced = [_reduce_modulo(coalesce(total, lit(0))) for total in sums]
    return rows.groupBy(*keys).agg(array(*reduced).alias("fingerprint"))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Roughly the share of paragraphs in common, from 0 to 1. Only equal fingerprints give 1.

    The error is about one over the square root of the number of lanes.
    """
    distance = _squared_norm(subtract_fingerprints(first, second))
    share = try_divide(distance, _squared_norm(first) + _squared_norm(second))
    return greatest(1 - coalesce(share, lit(0.0)), lit(0.0))


def to_hex(vector: Column) -> Column:
    """Eight lower-case digits for each lane."""
    return lower(
        array_join(transform(vector, lambda lane: lpad(F.hex(lane), 8, "0")), "")
    )


def from_hex(digits: Column) -> Column:
    """The inverse of :func:`to_hex`."""
    lanes = regexp_extract_all(digits, lit(".{8}"), 0)
    return transform(lanes, lambda lane: conv(lane, 16, 10).cast("long"))


def _reduce_modulo(lane: Column) -> Column:
    return pmod(lane, lit(_MODULUS)).cast("long")


def _squared_norm(vector: Column) -> Column:
    """The sum of squares, with each lane read as the nearest distance from a multiple."""

    def add_square(total: Column, lane: Column) -> Column:
        return total + F.pow(least(lane, _MODULUS - lane), 2)

    return aggregate(vector, lit(0.0), add_square)
