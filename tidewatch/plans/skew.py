"""Skew-resistant joins for data in which one key holds a large share of the rows.

Work is measured in slices of at most a quarter of an average shuffle partition. A key is hot when
it fills more than one slice, so the number of hot keys is bounded by the slice count regardless of
data size. Hot keys are detected by sampling. The sample only affects how work is distributed: every
row is processed, and results are the same for any sample.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tidewatch.plans.frames import estimated_bytes, join_null_safe
from tidewatch.plans.scratch import materialize_and_count

# A single task can handle up to this many rows, even if they all share a key.
UNSLICED_ROWS_SETTING = "spark.tidewatch.maxUnslicedRows"
DEFAULT_UNSLICED_ROWS = 200_000
MIN_SLICES = 128
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32

# Keys are broadcast as 64-bit hashes, so this many take 32 MB regardless of key length.
MAX_BROADCAST_KEYS = 4_000_000
# Up to this size in bytes, shuffling a table is faster than prefiltering it.
SMALL_TABLE_SETTING = "spark.tidewatch.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 64 << 20


class SlicePlan:
    """The slice count and sample size used to split a DataFrame.

    Triggers a count unless ``rows`` gives a close upper bound, so ``frame`` should be cheap to scan.
    """

    def __init__(self, frame: DataFrame, rows: int | None = None):
        conf = frame.sparkSession.conf
        max_unsliced_rows = int(
            conf.get(UNSLICED_ROWS_SETTING, str(DEFAULT_UNSLICED_ROWS))
        )
        shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        self._frame = frame
        self._rows = frame.count() if rows is None else rows
        target_slices = max(MIN_SLICES, SLICES_PER_PARTITION * shuffle_partitions)
        self.slices = (
            min(target_slices, self._rows) if self._rows > max_unsliced_rows else 1
        )
        self.samples_per_slice = min(SAMPLES_PER_SLICE, self._rows // self.slices)

    @property
    def is_needed(self) -> bool:
        """Whether the DataFrame is too large for a single task."""
        return self.slices > 1

    def sample(self) -> DataFrame:
        """Sample approximately ``samples_per_slice`` rows per slice."""
        return self._frame.sample(
            self.slices * self.samples_per_slice / self._rows, seed=0
        )


class SaltedJoin:
    """The skewed side of an equi-join, salted once and reusable across joins.

    Each hot key gets one salt per slice it fills, and matching rows on the other side are
    replicated for each salt. Other keys are unaffected. This also handles joins against an
    aggregate, which adaptive query execution (AQE) cannot split. The salt is a hash of the
    ``by`` columns (all columns by default), so it is deterministic across task retries.
    """

    def __init__(
        self,
        skewed_df: DataFrame,
        keys: Sequence[str],
        rows: int | None = None,
        by: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._skewed = skewed_df
        self._hot_keys = _hot_keys(SlicePlan(skewed_df.select(*keys), rows), keys)
        if self._hot_keys is not None:
            salt = pmod(xxhash64(*(by or skewed_df.columns)), col("_salts"))
            self._skewed = (
                self._with_salt_count(skewed_df)
                .withColumn("_salt", salt)
                .drop("_salts")
            )

    def join(self, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join with the skewed side on the left."""
        if self._hot_keys is None:
            return self._skewed.join(other_df, self._keys, how)
        exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
        replicated_df = (
            self._with_salt_count(other_df)
            .withColumn("_salt", exploded_salts)
            .drop("_salts")
        )
        return self._skewed.join(replicated_df, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _with_salt_count(self, frame: DataFrame) -> DataFrame:
        return join_null_safe(frame, self._hot_keys, self._keys, "left").fillna(
            {"_salts": 1}
        )


def _hot_keys(slice_plan: SlicePlan, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and their ``_salts`` counts with a broadcast hint, or None if there are none."""
    if not slice_plan.is_needed:
        return None
    salt_count = ceil(count("*") / slice_plan.samples_per_slice).alias("_salts")
    frequent_keys_df = (
        slice_plan.sample().groupBy(*keys).agg(salt_count).where("_salts > 1")
    )
    hot_keys_df, hot_key_count = materialize_and_count(frequent_keys_df)
    return broadcast(hot_keys_df) if hot_key_count else None


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Run a single join, salting the hot keys of the left side; see :class:`SaltedJoin`."""
    return SaltedJoin(skewed_df, keys, rows, by).join(other_df, how)


def adaptive_skew_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on a non-null key in a way that lets AQE split skewed partitions.

    AQE requires a shuffle directly below each side of the join. Wrapping the key in a struct forces
    that shuffle by preventing an aggregated side from reusing its existing partitioning.
    """
    wrapped_df = other_df.withColumn("_wrapped", struct(key)).drop(key)
    return skewed_df.join(wrapped_df, struct(key) == col("_wrapped"), how).drop(
        "_wrapped"
    )


def is_small_table(df: DataFrame) -> bool:
    """Return whether the table's estimated size is small enough to join without prefiltering."""
    max_bytes = df.sparkSession.conf.get(
        SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)
    )
    return estimated_bytes(df) <= int(max_bytes)


def prefilter_by_keys(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Return a superset of the stored rows that share a key with ``batch_df``, ahead of an exact join.

    Broadcasting the batch's key hashes filters the table during its scan, which avoids shuffling
    the whole table. The table is returned unchanged if it is small or the batch is too large to
    broadcast. Pass ``batch_size`` to avoid counting the batch.
    """
    if (
        is_small_table(stored_df)
        or (batch_df.count() if batch_size is None else batch_size) > MAX_BROADCAST_KEYS
    ):
        return stored_df
    key_hashes_df = broadcast(batch_df.select(xxhash64(*keys).alias("_key_hash")))
    return stored_df.join(
        key_hashes_df, xxhash64(*keys) == col("_key_hash"), "left_semi"
    )
