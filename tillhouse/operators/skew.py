"""Salting for skewed keys that hold a large share of all rows, such as a walk-in customer account.

Rows are counted per hash bucket of the key, which needs one narrow scan and a minimal shuffle.
A bucket with N times the target row count is split across N salt values. The salt counts of all hot
buckets sum to at most `BUCKETS`, so replicating a lookup table for them roughly doubles its size at
worst. Salting never changes results and does not rely on adaptive query execution (AQE).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.sizes import estimate_size_bytes, fits_broadcast

BUCKETS = 16_384
MIN_ROWS_PER_PART = 100_000
# An input of this size fits comfortably in a single task, regardless of key distribution.
SMALL_INPUT_BYTES = 16 * 1024 * 1024
# On-disk size a task can safely build a hash table from. The in-memory size is many times larger.
HASHED_BYTES_PER_TASK = 4 * 1024 * 1024

SALT = "_salt"


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class Skew:
    """The hot buckets of the key columns, with a salt count for each. Falsy if no bucket is hot."""

    keys: Sequence[str]
    parts: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        """Return a predicate that is true when a row's key hashes to a hot bucket."""
        return _bucket(self.keys).isin(list(self.parts))

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its bucket's salt values.

        The salt is derived from the input partition ID. Unlike a row hash, this can separate
        duplicate rows, and unlike a random number, it is stable across task retries.
        """
        return rows.withColumn(SALT, F.spark_partition_id() % self._part_count())

    def spread(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its bucket."""
        return rows.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._part_count() - 1))
        )

    def _part_count(self) -> Column:
        salt_counts = F.map_from_arrays(
            F.lit(list(self.parts)), F.lit(list(self.parts.values()))
        )
        return F.when(self.is_hot(), salt_counts[_bucket(self.keys)]).otherwise(1)


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough that a full shuffle is cheaper than profiling it."""
    return estimate_size_bytes(rows) <= SMALL_INPUT_BYTES


def measure_skew(rows: DataFrame, keys: Sequence[str]) -> Skew:
    """Find the hot buckets of `keys`. Triggers a Spark job unless `rows` is small."""
    return _measure_skews(rows, [keys])[0]


@dataclass(frozen=True)
class JoinKeyDistribution:
    """Skew statistics for a DataFrame that will be joined on each of `columns` separately."""

    rows: DataFrame
    columns: Sequence[str]

    @cached_property
    def skews(self) -> Mapping[str, Skew]:
        """The hot buckets of each column, computed in a single pass on first access."""
        return dict(
            zip(
                self.columns,
                _measure_skews(self.rows, [[name] for name in self.columns]),
            )
        )


def _measure_skews(rows: DataFrame, key_lists: Sequence[Sequence[str]]) -> list[Skew]:
    if is_small(rows):
        return [Skew(keys) for keys in key_lists]
    buckets_df = rows.select(F.posexplode(F.array(*map(_bucket, key_lists))))
    bucket_counts = buckets_df.groupBy(buckets_df.columns).count().collect()
    row_count = sum(bucket_size for _, _, bucket_size in bucket_counts) // len(
        key_lists
    )
    target_rows_per_salt = max(MIN_ROWS_PER_PART, row_count // BUCKETS + 1)
    salt_counts: list[dict[int, int]] = [{} for _ in key_lists]
    for key_index, bucket, bucket_size in bucket_counts:
        if bucket_size >= 2 * target_rows_per_salt:
            salt_counts[key_index][bucket] = bucket_size // target_rows_per_salt
    return [
        Skew(keys, hot_buckets) for keys, hot_buckets in zip(key_lists, salt_counts)
    ]


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to avoid sorting the other side, if `df` is small per partition.

    A DataFrame that can be broadcast, or that may be too large to hash, is returned unchanged.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        fits_broadcast(df)
        or estimate_size_bytes(df) > num_partitions * HASHED_BYTES_PER_TASK
    ):
        return df
    return df.hint("shuffle_hash")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    skew_like: DataFrame | JoinKeyDistribution | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup table with few rows per key.

    A lookup table within the session's broadcast threshold is left to Spark to broadcast. Larger
    tables use a shuffle join with hot keys salted. If `rows` is streaming or expensive to compute,
    pass a materialised DataFrame with a similar key distribution as `skew_like`; several joins can
    share its `JoinKeyDistribution`. Join keys must have the same type on both sides; `condition`
    may reference any other column from either side.
    """
    if not fits_broadcast(lookup_df):
        if isinstance(skew_like, JoinKeyDistribution):
            (skew,) = (skew_like.skews[key] for key in keys)
        else:
            skew = measure_skew(rows if skew_like is None else skew_like, keys)
        if skew:
            rows, lookup_df, keys = (
                skew.salt(rows),
                skew.spread(lookup_df),
                [*keys, SALT],
            )
    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), predicates, how).drop(
        SALT, *key_aliases.values()
    )
